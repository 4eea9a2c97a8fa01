"""Near-duplicates by one-permutation MinHash.

One hash of every shingle fills all bins of a signature; empty bins borrow from filled ones by
fixed random walks (optimal densification), so short texts get full signatures. Bands of bins
put similar texts into common buckets. Within a bucket, all members are compared with one hub
only: a bucket of n texts gives n - 1 pairs. Every compared pair is decided on the full shingle
sets. New hubs are drawn, and texts compared with hubs outside their own component, until a round
brings few links. A last round then compares what is left: the members of a bucket that are still
in different components. So no link between texts that share a bucket is lost.

Parity sketches save most comparisons of full sets. A set's sketch holds, for each of 1,024
cells, whether an odd number of its shingles fall there. Two sketches differ in at most as many
cells as the sets differ in shingles, so a pair whose sketches differ in more than a link allows
is certainly none.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.components import components
from tabloom.session import Stages

#: Bins of a signature (a prime, so that every walk meets all bins), and bins in a band. Texts of
#: similarity 0.8 share no bucket with a probability of 4 in a million, of 0.85 with 1 in 10^8.
BINS, BAND = 251, 6
#: 64-bit numbers in the parity sketch of a set.
PARITY = 16
#: Rounds of hubs go on while they link at least this share of the texts that have candidates.
BUSY_SHARE = 0.05
REMEMBER_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBER_WORDS:
            self.clear()
        self[word] = known = xxhash.xxh3_64_intdigest(word)
        return known


_HASHES = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles, A-Z in lower case.

    Words are runs of characters other than ASCII white space. A text of fewer words is one
    shingle, a text without words has none.
    """
    split = text.encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, split), np.uint64, len(split))
    size = min(words, len(split))
    n = len(split) - size + 1
    joined = np.full(n, size, np.uint64)
    for k in range(size):
        joined = _mixed(joined + hashes[k:k + n])
    return np.unique(joined)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS minima per set of hashes; all sets must have an element."""
    sizes = np.array([len(s) for s in sets])
    mixed = _mixed(np.concatenate(sets))
    bins = ((mixed >> np.uint64(40)) % np.uint64(BINS)).astype(np.int64)
    empty = np.uint64(2**64 - 1)
    flat = np.full(len(sets) * BINS, empty)
    np.minimum.at(flat, np.repeat(np.arange(len(sets)) * BINS, sizes) + bins, _mixed(mixed))
    out = flat.reshape(-1, BINS)
    filled = out != empty
    draw = np.random.default_rng(7)
    step, start = draw.integers(1, BINS, BINS), draw.integers(0, BINS, BINS)
    row, at = np.nonzero(~filled)
    dense = out.copy()
    for t in range(BINS):
        if not len(row):
            break
        source = (start[at] + t * step[at]) % BINS
        found = filled[row, source]
        dense[row[found], at[found]] = out[row[found], source[found]]
        row, at = row[~found], at[~found]
    return dense


def buckets(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket per band."""
    n = BINS // BAND
    out = np.arange(1, n + 1, dtype=np.uint64)[None] + np.zeros((len(signature), 1), np.uint64)
    for k in range(BAND):
        out = _mixed(out + signature[:, k:n * BAND:BAND])
    return out.view(np.int64)


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """One row of PARITY numbers per set of hashes."""
    cells = 64 * PARITY
    at = np.concatenate([(s % np.uint64(cells)).astype(np.int64) + i * cells for i, s in enumerate(sets)])
    odd = (np.bincount(at, minlength=len(sets) * cells) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(-1, PARITY)


def _may_link(percent: int) -> Column:
    """Whether sizes and parity sketches of a pair leave room for a link."""
    n, hub_n = F.col("n").cast("long"), F.col("hub_n").cast("long")
    differ = sum((F.bit_count(F.get("parity", i).bitwiseXOR(F.get("hub_parity", i))) for i in range(PARITY)), F.lit(0))
    return (100 * F.least(n, hub_n) >= percent * F.greatest(n, hub_n)) & (
        (100 + percent) * differ <= (100 - percent) * (n + hub_n))


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _sketched(text: Column, words: int) -> Column:
    """Struct (n, digest, parity, buckets): a set's size, the digest that equal sets share, its sketch and buckets."""

    @F.pandas_udf("n long, digest binary, parity array<long>, buckets array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(texts), 500):
            sets = [shingles(text, words) for text in texts[at:at + 500]]
            full = [s for s in sets if len(s)]
            own = iter(zip(parities(full), buckets(signatures(full)), strict=True) if full else [])
            out += [(len(s), _digest(s), *next(own)) if len(s) else (0, None, None, None) for s in sets]
        _HASHES.clear()  # a worker outlives its tasks
        return pd.DataFrame(out, columns=["n", "digest", "parity", "buckets"])

    return sketch(F.coalesce(text, F.lit("")))


def _sets(text: Column, words: int) -> Column:
    """Struct (digest, hashes) of a text's shingle set."""

    @F.pandas_udf("digest binary, hashes array<long>")
    def read(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(text, words) for text in texts]
        _HASHES.clear()
        return pd.DataFrame({"digest": [_digest(s) for s in sets], "hashes": [s.view(np.int64) for s in sets]})

    # Called so, the function isn't moved below the join that picks the texts.
    return read.asNondeterministic()(F.coalesce(text, F.lit("")))


def _hub_pairs(placed: DataFrame, round_: int) -> DataFrame:
    """Every member of a bucket with the bucket's hub of this round, if in another component."""
    # The first hubs are the same text in as many buckets as possible, later ones differ.
    draw = F.xxhash64("node", F.lit(round_), *(["bucket"] if round_ else []))
    hubs = placed.groupBy("bucket").agg(F.min(F.struct(draw.alias("draw"), "node", "n", "parity", "component")).alias("h"))
    return placed.join(hubs, "bucket").where(F.col("component") != F.col("h.component")).select(
        "node", "n", "parity", "component", F.col("h.node").alias("hub"), F.col("h.n").alias("hub_n"),
        F.col("h.parity").alias("hub_parity"), F.col("h.component").alias("to"))


def _all_open_pairs(placed: DataFrame) -> DataFrame:
    """All pairs of bucket members in different components.

    One of the two always lies outside the bucket's largest component, so only those members
    are joined with the others: a bucket that one large group fills costs no more than its rest.
    """
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    open_ = parts.groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("size", "component")).alias("main"))
    left = placed.join(open_.where("parts > 1"), "bucket").withColumn("outside", F.col("component") != F.col("main.component"))
    hubs = left.where("outside").select(
        "bucket", F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("parity").alias("hub_parity"),
        F.col("component").alias("to"))
    return left.join(hubs, "bucket").where("component <> to AND (NOT outside OR node < hub)").select(
        "node", "n", "parity", "component", "hub", "hub_n", "hub_parity", "to")


def mark_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Every row of `docs`, without its text, with n_shingles, component_id and kept.

    Two texts are linked when their sets of `words`-word shingles have at least `percent` per
    cent of their union in common. component_id is the smallest `key` that links lead to, the
    row's own included; kept marks the rows with that key. A text without words (NULL, empty or
    blank) is linked with nothing. Rows with a NULL key take part, but give their key only where
    a component has no other; they are kept where component_id is NULL. Rows that share a key
    are kept or dropped together if their texts are alike. An empty table gives an empty result.
    Input columns named like an output column are replaced.
    """
    stages = Stages(docs.sparkSession, "near")
    own = [f"`{c}`" for c in docs.columns if c not in (text, "n_shingles", "component_id", "kept")]
    id_ = F.col(f"`{key}`")
    # The input's columns travel in one struct, where their names can't clash with ours.
    row, row_id = F.struct(*own).alias("row"), F.col(f"row.`{key}`")
    sketched = stages.write(docs.select(row, _sketched(F.col(text), words).alias("_s")).select("row", "_s.*"), "sketches")
    # Texts with equal sets are one node. A node's number is fixed by storing it.
    nodes = sketched.where("n > 0").groupBy("digest").agg(
        F.min(row_id).alias("low"), F.first("n").alias("n"), F.first("parity").alias("parity"), F.first("buckets").alias("buckets"))
    nodes = stages.write(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    members = stages.write(members.join(shared, "bucket"), "members")

    # Shingle sets of the nodes that share a bucket, from one text of each.
    wanted = members.select("node").distinct().join(nodes.select("node", "low", "digest"), "node")
    texts = docs.select(id_.alias("_key"), F.col(text).alias("_text")).join(wanted, F.col("_key").eqNullSafe(F.col("low")))
    sets = texts.select("node", "digest", _sets(F.col("_text"), words).alias("_own")).where("digest = _own.digest")
    sets = stages.write(sets.select("node", F.col("_own.hashes").alias("set")).dropDuplicates(["node"]), "sets")

    labels = members.select("node").distinct().join(nodes.select("node", "n", "parity"), "node")
    labels = stages.write(labels.withColumn("component", F.col("node")), "labels")
    busy = BUSY_SHARE * labels.count()
    round_, last = 0, False
    while True:
        placed = members.join(labels, "node")
        pairs = (_all_open_pairs(placed) if last else _hub_pairs(placed, round_)).where(_may_link(percent))
        pairs = pairs.select("node", "hub", "component", "to").distinct()
        both = pairs.join(sets, "node").join(sets.select(F.col("node").alias("hub"), F.col("set").alias("hub_set")), "hub")
        common = F.size(F.array_intersect("set", "hub_set"))
        linked = both.where(100 * common >= percent * (F.size("set") + F.size("hub_set") - common))
        links = stages.write(linked.select(F.col("component").alias("u"), F.col("to").alias("v")), "links")
        round_ += 1
        found = links.count()
        if found:
            merged = components(links, stages)
            then = labels.join(merged.select(F.col("node").alias("component"), F.col("component").alias("_to")), "component", "left")
            labels = stages.write(then.select("node", "n", "parity", F.coalesce("_to", "component").alias("component")), "labels")
        if last:
            break
        last = found <= busy

    named = nodes.select("node", "digest", "low").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select("digest", "component_id")
    out = sketched.drop("parity", "buckets").join(named, "digest", "left").select(
        "row.*", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(row_id).alias("component_id"))
    return out.withColumn("kept", id_.eqNullSafe(F.col("component_id")))
