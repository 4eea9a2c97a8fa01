"""Runs of words that repeat themselves with a fixed period, found with a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8, ... words so that equal stretches share a name.
Where a stretch occurs again within twice its length, the distance proposes a period; neighbouring
occurrences at one distance form arithmetic progressions, of which the first stands for all. Each
proposal is extended both ways by comparing names from long to short. Documents are searched many
at a time, a unique word between any two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words searched at once, unless one document has more.
BLOCK_WORDS = 500_000
# The name of a stretch that occurs once: it equals no other.
ALONE = -1

RESULT = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """The names of all stretches of 1, 2, 4, ... words by where they start, while any occurs twice."""
    dictionary, size = [words], 1
    while size < len(words):
        names = dictionary[-1]
        at = np.flatnonzero((names[:-size] != ALONE) & (names[size:] != ALONE))
        pairs = names[at].astype(np.int64) << 32 | names[at + size]
        order = np.argsort(pairs)
        number = np.cumsum(np.diff(pairs[order], prepend=-1) != 0) - 1
        again = (np.bincount(number, minlength=1) > 1)[number]
        if not again.any():
            break
        longer = np.full(len(names), ALONE, np.int32)
        longer[at[order[again]]] = number[again]
        dictionary.append(longer)
        size *= 2
    return dictionary


def proposals(names: np.ndarray, size: int) -> np.ndarray:
    """Places (first row) and periods at which a stretch occurs next within twice its `size`."""
    at = np.flatnonzero(names != ALONE)
    order = at[np.argsort(names[at], kind="stable")]
    gap, step = np.zeros(len(names) + 1, np.int64), np.diff(order)
    near = (names[order[1:]] == names[order[:-1]]) & (step <= 2 * size)
    gap[order[:-1][near]] = step[near]
    first = np.flatnonzero((gap > 0) & (gap != np.roll(gap, 1)))
    return np.stack([first, gap[first]])


def find_runs(words: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all maximal runs in a sequence of word numbers, in order.

    A run of period q has 3q words or more, so a stretch of w words at its start, with w the least
    power of two from q on, occurs next q words later. For short periods the least length of a run
    leaves room for longer stretches, which rarely repeat by chance; so shorter ones are left out.
    """
    dictionary = basic_factors(words)
    shortest = (min_words // 2).bit_length() - 1
    found = [proposals(names, 1 << level) for level, names in enumerate(dictionary) if level >= shortest]
    if not found:
        return np.empty((0, 3), np.int64)
    start, period = np.unique(np.concatenate(found, axis=1), axis=1)
    end = start.copy()
    for level in range(len(dictionary) - 1, -1, -1):
        # What still matches is shorter than twice this size, so one step at each size is enough.
        names, size = np.append(dictionary[level], ALONE), 1 << level
        here, there = names[np.minimum(end, len(words))], names[np.minimum(end + period, len(words))]
        end += size * ((here == there) & (here != ALONE))
        back = np.where(start >= size, start - size, len(words))
        here, there = names[back], names[np.minimum(back + period, len(words))]
        start -= size * ((here == there) & (here != ALONE))
    length = end - start + period
    runs = np.stack([start, period, length], axis=1)[length >= np.maximum(min_words, min_repeats * period)]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def _search(texts: pa.Array, min_words: int, min_repeats: int) -> pa.StructArray:
    """RESULT for a few documents."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "").cast(pa.string())))
    words = split.flatten()
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    firsts = np.cumsum(counts) - counts
    empty = np.flatnonzero(counts == 1)
    empty = empty[pc.equal(pc.binary_length(words.take(pa.array(firsts[empty]))), 0).to_numpy(zero_copy_only=False)]
    doc = np.repeat(np.arange(len(counts)), counts)
    codes = words.dictionary_encode().indices.to_numpy()
    # Between documents stands a word that occurs nowhere else.
    spread = np.full(len(codes) + len(counts), ALONE, np.int32)
    spread[np.arange(len(codes)) + doc] = codes
    runs = find_runs(spread, min_words, min_repeats)
    owner = np.searchsorted(firsts + np.arange(len(counts)), runs[:, 0], side="right") - 1
    place = runs[:, 0] - owner  # among the words of all documents
    # A word goes if a run covers it after the run's first period.
    edge = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edge, place + runs[:, 2], 1)
    np.add.at(edge, place + runs[:, 1], -1)
    stays = np.cumsum(edge[:-1]) == 0
    kept = np.concatenate(([0], np.cumsum(np.bincount(doc[stays], minlength=len(counts)))))
    rest = words if stays.all() else words.filter(pa.array(stays))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), rest), " ")
    counts[empty] = 0
    fields = [place - firsts[owner], runs[:, 1], runs[:, 2]]
    listed = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], ["start", "length", "period"])
    offsets = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(counts)))))
    return pa.StructArray.from_arrays(
        [pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed), collapsed],
        ["n_words", "runs", "collapsed"])


def mark_runs(docs: DataFrame, text: str = "text", min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """All columns of `docs`, then n_words, runs and collapsed.

    A run is a stretch of at least `min_words` words and `min_repeats` periods, with its smallest
    period, that no neighbouring word extends. `runs` lists (start, length, period) in words, by
    start and period. `collapsed` is the text without what a run repeats after its first period,
    its words joined by single spaces. Words are what stands between ASCII white space. A NULL or
    empty text has no words. Each row is judged by itself; input columns named like a result are
    replaced.
    """
    if min_words < 2 or min_repeats < 3:
        raise ValueError("a run needs 2 words and 3 periods or more")

    @F.arrow_udf(RESULT)
    def search(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        # About 5 bytes a word: documents are searched in blocks of bounded size.
        block = np.cumsum(sizes.astype(np.int64)) // (5 * BLOCK_WORDS)
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [len(texts)])) if len(texts) else [0, 0]
        parts = [_search(texts.slice(a, b - a), min_words, min_repeats) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.chunked_array(parts).combine_chunks()

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "runs", "collapsed")]
    return docs.select(*kept, search(F.col(f"`{text}`")).alias("_found")).select(*kept, "_found.*")
