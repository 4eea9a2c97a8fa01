"""Exact duplicates by radix partitioning from the first byte on.

Texts of equal length start as a group and are split by successive stretches of bytes. A group that is down to
one document, or whose texts have ended, is settled; only the others are split further. What is
compared is the bytes themselves, never a digest. Stretches grow from round to round, so the
number of rounds follows the logarithm of the longest repeated text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.session import Stages

#: Bytes compared in the first round, growth from round to round, and most bytes in a round.
FIRST, GROWTH, MOST = 64, 16, 1 << 20


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of `docs`, without its text, with keep_id, group_size and kept.

    Rows with identical texts form a group (a NULL text counts as empty); the row with the
    largest `key` stays, NULL keys coming last, and of several rows with that key exactly one.
    keep_id is the key of the row that stays. An empty table gives an empty result. Input
    columns named like an output column are replaced; carry what you need of the text, or join
    it back by key.

    Members of a group are counted before they are shuffled and a large group is never gathered:
    rows learn their group from a join whose skewed side can be split.
    """
    stages = Stages(docs.sparkSession, "copies")
    own = [f"`{c}`" for c in docs.columns if c not in (text, "keep_id", "group_size", "kept")]
    rest = docs.select(*own, F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("_bytes"))
    rest = rest.withColumn("_group", F.octet_length("_bytes").cast("long"))
    settled, start, width = [], 1, FIRST
    while True:
        rest = rest.withColumn("_part", F.substring("_bytes", start, width))
        shared = rest.groupBy("_group", "_part").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        # Numbered once and stored: a lost executor must not renumber groups.
        shared = stages.write(shared.withColumn("_next", F.monotonically_increasing_id()), "groups")
        # Groups grow in number with the documents: they are shuffled to their rows at every size.
        split = rest.join(shared.hint("merge"), ["_group", "_part"], "left")
        ended = F.col("_n").isNull() | (F.octet_length("_part") < width)
        split = split.withColumn("_settled", ended).select(
            *own, F.col("_next").alias("_group"), "_settled", F.when(~ended, F.col("_bytes")).alias("_bytes"))
        split = stages.write(split, "split")
        settled.append(split.where("_settled").select(*own, "_group", F.lit(len(settled)).alias("_round")))
        open_ones = split.where("not _settled")
        if open_ones.isEmpty():
            break
        rest = open_ones.drop("_settled")
        start, width = start + width, min(width * GROWTH, MOST)
    rows = reduce(DataFrame.unionByName, settled)
    single = rows.where(F.col("_group").isNull()).select(
        *own, F.col(f"`{key}`").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    # The row number settles ties between rows with the same key.
    copies = stages.write(rows.where(F.col("_group").isNotNull()).withColumn("_row", F.monotonically_increasing_id()), "copies")
    best = F.max(F.struct(F.col(f"`{key}`").alias("key"), F.col("_row").alias("row")))
    groups = copies.groupBy("_round", "_group").agg(F.count(F.lit(1)).alias("group_size"), best.alias("_best"))
    marked = copies.join(groups.hint("merge"), ["_round", "_group"]).select(
        *own, F.col("_best.key").alias("keep_id"), "group_size", (F.col("_row") == F.col("_best.row")).alias("kept"))
    return single.unionByName(marked)
