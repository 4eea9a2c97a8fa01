"""Removing byte strings that repeat within or across documents, by suffix arrays.

Every string of WINDOW bytes holds one anchor, its 16-byte stretch with the smallest hash; the
windows of a document that share an anchor form a stretch. Equal strings always lie in stretches
with equal anchors, so the work goes in two steps:

1. Only checksums of the stretches are shuffled, by anchor. A stretch equal to an earlier one is a
   later copy as a whole, and one whose anchor no different stretch has repeats nothing.
2. The bytes of the remaining stretches, each different one once, go to their anchor's shard. Those
   that differ on both sides of the anchor from all others there share no window. For the rest, a
   suffix array groups equal windows; all but the first of each group are later copies.

An anchor with very many different stretches, such as a common phrase, isn't kept together: each
of its windows goes to a shard of its own content. Copies that meet in one block of documents are
settled there, before any shuffle, so a passage in a third of all documents sends few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.suffix_array import suffix_array

WINDOW, _ANCHOR = 100, 16
#: Bytes beside an anchor, at most half of what a window has there and a multiple of 8.
BESIDE = (WINDOW - _ANCHOR) // 2 // 8 * 8
#: Bytes of distinct stretches that a suffix array is built over, unless one anchor has more.
SHARD_BYTES = 1 << 21
#: Different stretches that one anchor may bring to a shard; beyond it, its windows are dealt out singly.
BUSY = 5000
#: Bytes of text whose stretches are compared before they are shuffled.
BLOCK_BYTES = 1 << 23
GONE, OPEN, SINGLY = 0, 1, 2
_CHECKSUMS = {"anchor": pa.int64(), "digest": pa.int64(), "key": pa.int64(), "tie": pa.int64(), "place": pa.int64()}
_VERDICTS = {"key": pa.int64(), "tie": pa.int64(), "anchor": pa.int64(), "start": pa.int32(), "size": pa.int32(), "verdict": pa.int32()}
_PIECES = {"key": pa.int64(), "tie": pa.int64(), "anchor": pa.int64(), "start": pa.int32(), "end": pa.int32(), "bytes": pa.binary()}
_SPANS = {"key": pa.int64(), "tie": pa.int64(), "start": pa.int32(), "end": pa.int32()}
_SQL = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _schema(types: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {_SQL[kind]}" for name, kind in types.items())


def _batch(columns: list, types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))


def _rows(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return _batch(list(zip(*rows, strict=True)) if rows else [[] for _ in types], types)


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on, as one number."""
    out = data.astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] | out[step:] << np.uint64(8 * step)
    return out


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from every position on."""
    out = (words[:-8] * np.uint64(_STEP)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
    return (out ^ out >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, checksum, start and size of every stretch whose windows share an anchor."""
    if len(text) < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    hashes = _hashes(_words(np.frombuffer(text, np.uint8)))
    # The upper half orders the stretches, the place breaks ties: the first of equal ones counts.
    low = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    wide, size = WINDOW - _ANCHOR + 1, 1
    while 2 * size <= wide:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (wide - size)], low[wide - size:])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.append(0, np.flatnonzero(np.diff(at)) + 1)
    sizes = np.append(starts[1:], len(at)) + WINDOW - 1 - starts
    # A checksum of a stretch is the sum of its hashes times powers that count from its start.
    mixed = hashes ^ hashes >> np.uint64(32)
    sums = np.append(np.uint64(0), np.cumsum(mixed * _powers(_STEP, len(mixed))))
    digests = (sums[starts + sizes - _ANCHOR + 1] - sums[starts]) * _powers(_BACK, int(starts[-1]) + 1)[starts] + sizes.astype(np.uint64)
    return hashes[at[starts]].view(np.int64), digests.view(np.int64), starts, sizes


def _first_of(same: np.ndarray) -> np.ndarray:
    """For rows in order, the first of those that each one equals; `same`: a row equals the one before."""
    return np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))


def _same(*columns: np.ndarray) -> np.ndarray:
    out = np.zeros(len(columns[0]), bool)
    out[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return out


def _settled(found: list[tuple]) -> pa.RecordBatch:
    """The checksums of a block's stretches; later copies are marked by an odd place and spread out."""
    anchor, digest, key, tie, start, size = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((start, tie, key, digest, anchor))
    anchor, digest, key, tie, start, size = (c[order] for c in (anchor, digest, key, tie, start, size))
    first = _first_of(_same(anchor, digest))
    again = (key == key[first]) & (tie == tie[first]) & (start == start[first])  # the first one, or a repeated row
    anchor = np.where(again, anchor, tie + start * 0x5851F42D4C957F2D)
    take = ~again | (first == np.arange(len(first)))
    return _batch([c[take] for c in (anchor, digest, key, tie, start << 9 | size << 1 | ~again)], _CHECKSUMS)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, held = [], 0
    for batch in batches:
        for key, tie, text in zip(*batch.columns, strict=True):
            parts = stretches(text.as_py())
            n = len(parts[0])
            if n:
                found.append((*parts[:2], np.full(n, key.as_py()), np.full(n, tie.as_py()), *parts[2:]))
                held += len(text.as_buffer())
            if held > BLOCK_BYTES:
                yield _settled(found)
                found, held = [], 0
    if found:
        yield _settled(found)


def _judged(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """What is to be done with each stretch, from checksums sorted by all their columns.

    At most `limit` different stretches of one anchor are held back, until it is known how many it has.
    """
    none = np.zeros((5, 0), np.int64)
    last = waiting = none  # the first of the latest equal stretches; different ones of the latest anchor
    busy = None

    def verdicts(rows: np.ndarray, verdict: np.ndarray) -> pa.RecordBatch:
        anchor, _, key, tie, place = rows
        return _batch([key, tie, anchor, place >> 9, place >> 1 & 255, verdict], _VERDICTS)

    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns])
        copies = rows[4] & 1 == 1
        yield verdicts(rows[:, copies], np.full(copies.sum(), GONE))
        rows = np.concatenate([last, rows[:, ~copies]], 1)
        if not rows.shape[1]:
            continue
        first = _first_of(_same(rows[0], rows[1]))
        copies = (rows[2:] != rows[2:, first]).any(0)
        yield verdicts(rows[:, copies], np.full(copies.sum(), GONE))
        new = first == np.arange(len(first))
        new[:last.shape[1]] = False
        last = rows[:, first[-1:]]
        rows = np.concatenate([waiting, rows[:, new]], 1)
        if not rows.shape[1]:
            continue
        _, group, counts = np.unique(_first_of(_same(rows[0])), return_inverse=True, return_counts=True)
        many = (counts[group] > limit) | ((rows[0] == busy) if busy is not None else False)
        wait = (group == group[-1]) & ~many
        out = ~wait & (many | (counts[group] > 1))
        yield verdicts(rows[:, out], np.where(many, SINGLY, OPEN)[out])
        waiting, busy = rows[:, wait], int(rows[0, -1]) if many[-1] else None
    if waiting.shape[1] > 1:
        yield verdicts(waiting, np.full(waiting.shape[1], OPEN))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def _pieces(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The bytes to compare, by shard, and without bytes the spans already known to be later copies."""
    for batch in batches:
        row, keys, ties, listed = (batch.column(name) for name in ("row", "key", "tie", "stretches"))
        texts = row.field(text).cast(pa.binary())
        rows, held, single = [], 0, {}
        for key, tie, data, found in zip(keys.to_pylist(), ties.to_pylist(), texts, listed, strict=True):
            data, gone = data.as_py(), []
            for anchor, start, size, verdict in zip(*(c.to_pylist() for c in found.values.flatten()), strict=True):
                if verdict == GONE:
                    gone.append((start, start + size))
                elif verdict == OPEN:
                    rows.append((key, tie, anchor, start, start + size, data[start:start + size]))
                    held += size
                else:
                    for at in range(start, start + size - WINDOW + 1):
                        window, place = data[at:at + WINDOW], (key, tie, at)
                        before = single.setdefault(window, place)
                        if place != before:  # the earlier of the two goes on, the other is a copy
                            single[window] = min(place, before)
                            k, t, a = max(place, before)
                            rows.append((k, t, t ^ a, a, a + WINDOW, None))
            rows += [(key, tie, tie, start, end, None) for start, end in _merged(gone)]
            if held + WINDOW * len(single) > 1 << 23:
                yield _rows(rows + _singly(single), _PIECES)
                rows, held, single = [], 0, {}
        yield _rows(rows + _singly(single), _PIECES)


def _singly(windows: dict[bytes, tuple[int, int, int]]) -> list[tuple]:
    shard = lambda window: xxhash.xxh3_64_intdigest(window) - (1 << 63)
    return [(key, tie, shard(window), at, at + WINDOW, window) for window, (key, tie, at) in windows.items()]


def comparable(parts: list[bytes], anchors: list[int]) -> np.ndarray:
    """Whether each part, a stretch with the anchor given, may share a window with another part.

    Equal windows hold their anchor at the same place, and at least BESIDE bytes of them lie on one
    side of it. So a part whose anchor has other bytes on both sides than in all other parts shares none.
    """
    sizes = np.array([len(p) for p in parts])
    ends, values = np.cumsum(sizes), np.array(anchors, np.int64).view(np.uint64)
    words = _words(np.frombuffer(b"".join(parts) + bytes(_ANCHOR), np.uint8))
    hashes = _hashes(words)[:ends[-1]]
    part, first = np.unique(np.repeat(np.arange(len(parts)), sizes)[np.repeat(values, sizes) == hashes], return_index=True)
    at = np.flatnonzero(np.repeat(values, sizes) == hashes)[first]
    out = np.zeros(len(parts), bool)
    for offset, inside in ((-BESIDE, at - BESIDE >= (ends - sizes)[part]), (_ANCHOR, at + _ANCHOR + BESIDE <= ends[part])):
        mixed = values[part[inside]]
        for k in range(0, BESIDE, 8):
            mixed = (mixed ^ words[at[inside] + offset + k]) * np.uint64(_STEP)
            mixed ^= mixed >> np.uint64(31)
        _, group, counts = np.unique(mixed, return_inverse=True, return_counts=True)
        out[part[inside]] |= counts[group] > 1
    return out


def later_windows(parts: list[bytes]) -> list[list[tuple[int, int]]]:
    """For each part, the spans covered by windows that also begin earlier, in it or before it."""
    text = np.frombuffer(b"\0".join(parts) + bytes(WINDOW), np.uint8)
    sizes = np.array([len(p) for p in parts])
    begin = np.append(0, np.cumsum(sizes + 1)[:-1])
    letters = text[:begin[-1] + sizes[-1] + 1].astype(np.int64) + 2
    letters[begin[1:] - 1], letters[-1] = 1, 0
    whole = np.zeros(len(letters), bool)
    counts = np.maximum(sizes - WINDOW + 1, 0)
    whole[np.repeat(begin - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())] = True
    order = suffix_array(letters, WINDOW)
    order = order[whole[order]]
    # Whether each suffix has a window in common with the one before it.
    words, same = _words(text), np.ones(len(order) - 1, bool)
    for k in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        at = np.flatnonzero(same)
        same[at] = words[order[at] + k] == words[order[at + 1] + k]
    first = np.append(0, np.flatnonzero(~same) + 1)
    earliest = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(order))))
    later = np.sort(order[order != earliest])
    out: list[list[tuple[int, int]]] = [[] for _ in parts]
    if len(later):
        part = np.searchsorted(begin, later, "right") - 1
        cut = np.flatnonzero((np.diff(later) > 1) | (np.diff(part) > 0)) + 1
        for a, b in zip(np.append(0, cut).tolist(), np.append(cut, len(later)).tolist(), strict=True):
            i = int(part[a])
            out[i].append((int(later[a] - begin[i]), int(later[b - 1] - begin[i]) + WINDOW))
    return out


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of later copies from pieces sorted by anchor, key, tie and start."""
    found: list[tuple] = []
    waiting: list[tuple[bytes, tuple]] = []
    anchors: list[int] = []
    shard: list[tuple[bytes, tuple]] = []
    distinct: dict[bytes, tuple] = {}
    held, now = 0, None

    def solve(last: bool = False) -> None:
        if waiting:
            shard.extend(compress(waiting, comparable([x[0] for x in waiting], anchors)))
            waiting.clear()
            anchors.clear()
        if shard and (last or sum(len(x[0]) for x in shard) > SHARD_BYTES):
            for (_, (key, tie, start)), spans in zip(shard, later_windows([x[0] for x in shard]), strict=True):
                found.extend((key, tie, start + a, start + b) for a, b in spans)
            shard.clear()

    for batch in batches:
        for key, tie, anchor, start, end, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if text is None:
                found.append((key, tie, start, end))
                continue
            if anchor != now:
                if len(distinct) > 1:
                    waiting += distinct.items()
                    anchors += [now] * len(distinct)
                    held += sum(map(len, distinct))
                    if held > SHARD_BYTES:
                        solve()
                        held = 0
                distinct, now = {}, anchor
            place = (key, tie, start)
            if distinct.setdefault(text, place) != place:
                found.append((key, tie, start, end))
        yield _rows(found, _SPANS)
        found = []
    if len(distinct) > 1:
        waiting += distinct.items()
        anchors += [now] * len(distinct)
    solve(last=True)
    yield _rows(found, _SPANS)


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", busy: int = BUSY) -> DataFrame:
    """`docs` with the column kept, the UTF-8 bytes of `text` (NULL: empty) without every byte that a
    string of 100 bytes covers which also starts earlier, and the column removed, an array of
    (start, end) of the runs taken out.

    Earlier: in a document with a smaller `key` (an integer; NULL comes first), or before it in
    the same one. Overlapping copies count, and strings are judged on the input. Rows with the
    same key and text are one document listed repeatedly and get one result. An empty table gives
    an empty result; input columns named like an output column are replaced, any other name is free.
    `busy` (see BUSY) changes how the work is dealt out, not the result.
    """
    own = [c for c in docs.columns if c not in ("kept", "removed")]
    whole = lambda column: F.encode(F.coalesce(column, F.lit("")), "UTF-8")
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys([*own, text])]).alias("row"),
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-(2**63))).alias("key"), F.xxhash64(whole(F.col(f"`{text}`"))).alias("tie"))
    by_anchor = texts.select("key", "tie", whole(F.col("row")[text]).alias("bytes")).mapInArrow(_checksums, _schema(_CHECKSUMS)).repartition("anchor")
    judged = by_anchor.sortWithinPartitions(*_CHECKSUMS).mapInArrow(lambda batches: _judged(batches, busy), _schema(_VERDICTS))
    listed = judged.groupBy("key", "tie").agg(F.collect_list(F.struct("anchor", "start", "size", "verdict")).alias("stretches"))
    # Both joins take the same columns of the texts, so that these are shuffled once.
    pieces = texts.join(listed, ["key", "tie"]).mapInArrow(lambda batches: _pieces(batches, text), _schema(_PIECES))
    shards = pieces.repartition("anchor").sortWithinPartitions("anchor", "key", "tie", "start")
    spans = shards.mapInArrow(_matched, _schema(_SPANS)).groupBy("key", "tie").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("kept binary, removed array<struct<start:int,end:int>>")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans, strict=True):
            runs = _merged([(x["start"], x["end"]) for x in (found if found is not None else [])])
            borders = [0, *(x for run in runs for x in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))
            out.append((kept, [{"start": a, "end": b} for a, b in runs]))
        return pd.DataFrame(out, columns=["kept", "removed"])

    joined = texts.join(spans, ["key", "tie"], "left").withColumn("out", without(whole(F.col("row")[text]), F.col("spans")))
    return joined.select(*[F.col("row")[c].alias(c) for c in own], "out.kept", "out.removed")
