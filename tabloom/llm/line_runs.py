"""Removing runs of lines that repeat across or within documents.

The corpus is seen as sequences of line numbers, and its suffixes are ranked by prefix doubling:
ranks of runs of 2^k lines, taken in pairs, give those of 2^(k+1). Suffixes with equal ranks
share a common prefix of that many lines. For every line the shortest runs with enough words that
start there and that end there are looked up in the ranks; where an equal run begins earlier in the
corpus, the run is a later copy and its lines are deleted. The union of such runs is every maximal
repeated run with enough words, except for its first occurrence: a line with enough words from the
maximal run's start up to it ends a shortest run within, and any other lies in the one that starts
where the maximal run does.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.session import Stages

#: A repeated run with fewer words than this stays.
MIN_WORDS = 50


def _runs(text: Column, min_words: int) -> Column:
    """Array of (place, line, digest, needs) of the lines with words: the place among them, the line
    number, the line's 128-bit digest, and the lengths in lines of the runs to look up from there on:
    the shortest one with enough words, and those that are the shortest up to their last line."""

    @F.pandas_udf("array<struct<place:int,line:int,digest:binary,needs:array<int>>>")
    def read(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            lines = [(i, line.encode("utf-8", "surrogatepass")) for i, line in enumerate(text.split("\n"))]
            lines = [(i, line, n) for i, line in lines if (n := len(line.split()))]
            sums = np.cumsum([0] + [n for *_, n in lines])
            ends = np.searchsorted(sums, sums[:-1] + min_words).tolist()
            starts = (np.searchsorted(sums, sums[1:] - min_words, "right") - 1).tolist()
            needs: list[set[int]] = [{end - p} if end <= len(lines) else set() for p, end in enumerate(ends)]
            for end, start in enumerate(starts, 1):
                if start >= 0:
                    needs[start].add(end - start)
            out.append([
                {"place": p, "line": i, "digest": hashlib.blake2b(line, digest_size=16).digest(), "needs": sorted(k)}
                for p, ((i, line, _), k) in enumerate(zip(lines, needs, strict=True))])
        return pd.Series(out, dtype=object)

    return read(F.coalesce(text, F.lit("")))


def _ranks(rows: DataFrame, by: list[str], stages: Stages) -> DataFrame:
    """Rank, in the order of `by`, of every combination that occurs twice or more.

    Ranks are increasing, not consecutive: numbers given partition by partition to sorted rows.
    """
    repeated = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return stages.write(repeated.orderBy(*by).withColumn("rank", F.monotonically_increasing_id()), "ranks")


def later_copies(lines: DataFrame, longest: int, stages: Stages) -> DataFrame:
    """(row, place, need) of every run of `need` lines that also begins earlier.

    `lines` has row, key, place, digest and needs, the lengths of the runs from there on to look
    up, `longest` at most. Earlier: a smaller key, then row, then place.
    """
    ranked = stages.write(lines.join(_ranks(lines, ["digest"], stages), "digest").select("row", "key", "place", "needs", "rank"), "level")
    found, width = [], 1
    while True:
        # Runs of width to 2 * width - 1 lines are two runs of `width` lines that may overlap.
        ends = ranked.select("row", F.col("place").alias("_end"), F.col("rank").alias("end_rank"))
        here = ranked.select("row", "key", "place", "rank", F.explode("needs").alias("need"))
        here = here.where((F.col("need") >= width) & (F.col("need") < 2 * width))
        found.append(here.withColumn("_end", F.col("place") + F.col("need") - width).join(ends, ["row", "_end"]).drop("_end"))
        width *= 2
        if width > longest:
            break
        after = ends.withColumn("place", F.col("_end") - width // 2).drop("_end")
        pairs = ranked.join(after, ["row", "place"])
        pairs = pairs.withColumnRenamed("rank", "first")
        longer = _ranks(pairs, ["first", "end_rank"], stages)
        ranked = stages.write(pairs.join(longer, ["first", "end_rank"]).select("row", "key", "place", "needs", "rank"), "level")
    runs = reduce(DataFrame.unionByName, found)
    runs = stages.write(runs.withColumn("_at", F.struct("key", "row", "place")), "runs")
    first = runs.groupBy("need", "rank", "end_rank").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return runs.join(first, ["need", "rank", "end_rank"]).where("_at > _first").select("row", "place", "need")


def remove_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with later copies of repeated line runs taken out of `text`, and with n_lines and
    removed_lines, the numbers (from 0) of the lines taken out.

    A run counts when it has `min_words` words or more, in one line or many; lines without a word
    don't interrupt it and stay. The first occurrence, by `key` (NULL first), stays. Repeated
    rows lose all but one copy. A NULL text stays NULL, with no lines. An empty table gives an
    empty result; input columns named like an output column are replaced.
    """
    stages = Stages(docs.sparkSession, "lines")
    own = [f"`{c}`" for c in docs.columns if c not in ("n_lines", "removed_lines")]
    # Row numbers are fixed by storing them: keys may be missing or repeated.
    docs = stages.write(docs.select(*own, F.monotonically_increasing_id().alias("_row")), "documents")
    lines = docs.select(F.col("_row").alias("row"), F.col(f"`{key}`").alias("key"), F.explode(_runs(F.col(text), min_words)).alias("l"))
    lines = stages.write(lines.select("row", "key", "l.*"), "lines")
    copies = later_copies(lines, min_words, stages)
    gone = copies.select("row", F.explode(F.sequence("place", F.col("place") + F.col("need") - 1)).alias("place")).distinct()
    gone = gone.join(lines.select("row", "place", "line"), ["row", "place"]).groupBy(F.col("row").alias("_row")).agg(
        F.sort_array(F.collect_list("line")).alias("removed_lines"))
    gone = stages.write(gone, "gone")
    stages.drop_all_but(docs, gone)

    @F.pandas_udf("string")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for text, lines in zip(texts, removed, strict=True):
            if text is not None and lines is not None and len(lines):
                drop = set(lines)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = docs.join(gone, "_row", "left")
    return joined.select(
        *[c for c in own if c != f"`{text}`"],
        without(F.col(f"`{text}`"), F.col("removed_lines")).alias(text),
        F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )
