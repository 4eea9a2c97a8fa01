"""Document quality from the quality of lines, labelled by a linear-chain conditional random field.

Every line gets a score from what it is made of and from the lines next to it; the chain adds how
well good and bad lines follow each other. Forward-backward sums give each line's probability of
being good, and their average, weighted by length, the document's. The field is trained on
documents known to be good or bad: at first all lines of a document take its label, then lines of
bad documents that look good are relabelled, and the field is trained again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most documents that the field is trained on.
MAX_DOCUMENTS = 4000
# Bytes of text looked at together, unless one document has more.
BLOCK_BYTES = 4_000_000
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "symbol": b"#*$%&|<>=_~^@\\/{}[]+", "stop": b".,;:?'\"()-", "shout": b"!",
}
# What a line says about itself, and the part of it that also counts for its neighbours.
N_OWN, N_SHARED = 12, 8


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of every text, lines per text, and bytes per line."""
    split = pc.split_pattern(pc.fill_null(texts, "").cast(pa.string()), "\n")
    lines, per_text = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(per_text)), per_text)
    size = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    _, offsets, data = lines.buffers()
    ends = np.frombuffer(offsets, np.int32)[lines.offset:lines.offset + len(lines) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends -= ends[0]
    share = []
    for members in KINDS.values():
        table = np.zeros(256, np.int32)
        table[list(members)] = 1
        count = np.concatenate(([0], np.cumsum(table[data], dtype=np.int64)))
        share.append(np.diff(count[ends]) / np.maximum(size, 1))
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines))
    n_words = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    codes, line = words.flatten().dictionary_encode().indices.to_numpy(), np.repeat(np.arange(len(lines)), n_words)
    same = (codes[1:] == codes[:-1]) & (line[1:] == line[:-1])
    repeats = np.bincount(line[1:][same], minlength=len(lines)) / n_words
    known = lines.dictionary_encode().indices.to_numpy().astype(np.int64) + owner * len(lines)
    again = np.ones(len(lines))
    again[np.unique(known, return_index=True)[1]] = 0
    upper, lower, digit, symbol, stop, shout = share
    capitals = upper / np.maximum(upper + lower, 1e-9)
    features = np.stack([
        capitals, digit, 4 * symbol, 4 * stop, 4 * shout, repeats, again * (size > 0), np.minimum(size / n_words / 20, 3),
        symbol > 0.05, repeats > 0.2, capitals > 0.5, np.ones(len(lines)),
    ], axis=1).astype(np.float32)
    # Neighbours in the same text; a missing one has no features.
    near = np.pad(features[:, :N_SHARED], ((1, 1), (0, 0)))
    edge = np.pad(owner, 1, constant_values=-1)
    before = near[:-2] * (edge[:-2] == owner)[:, None]
    after = near[2:] * (edge[2:] == owner)[:, None]
    return np.concatenate([features, before, after], axis=1), per_text, size


def _by_step(per_text: np.ndarray) -> list[np.ndarray]:
    """For each line number the places of the lines that have it, those of long texts first."""
    order = np.argsort(-per_text, kind="stable")
    first, sizes = (np.cumsum(per_text) - per_text)[order], per_text[order]
    left = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
    return [first[:n] + step for step, n in enumerate(left)]


@dataclass
class LineField:
    """The trained field: weights of the features of a good line, log-weights of (line, next line)
    pairs by goodness, and the slope and middle of the map from average to document score."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float = 1.0
    middle: float = 0.5

    def marginals(self, scores: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each line being good given the lines up to it, and what those after it add."""
        t, steps = self.pairs, _by_step(per_text)
        ahead, back = scores.astype(float), np.zeros(len(scores))
        for now, then in zip(steps[1:], steps):
            odds = ahead[then[:len(now)]]
            ahead[now] += np.logaddexp(odds + t[1, 1], t[0, 1]) - np.logaddexp(odds + t[1, 0], t[0, 0])
        for now, then in zip(steps[-2::-1], steps[:0:-1]):
            odds = scores[then] + back[then]
            back[now[:len(then)]] = np.logaddexp(odds + t[1, 1], t[1, 0]) - np.logaddexp(odds + t[0, 1], t[0, 0])
        return ahead, back

    def good_lines(self, features: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        return _chance(sum(self.marginals(features @ self.weights, per_text)))

    def document_scores(self, features: np.ndarray, per_text: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher for better documents."""
        return _chance(self.slope * (_average(self.good_lines(features, per_text), per_text, size) - self.middle))


def _chance(odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(odds / 2))


def _average(good: np.ndarray, per_text: np.ndarray, size: np.ndarray) -> np.ndarray:
    first, weight = np.cumsum(per_text) - per_text, np.maximum(size, 1)
    return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first) if len(first) else np.empty(0)


def _climb(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Follow a gradient upwards with steps scaled by its running mean and size (Adam)."""
    x, mean, power = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(x)
        mean, power = 0.9 * mean + 0.1 * g, 0.99 * power + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**i)) / (np.sqrt(power / (1 - 0.99**i)) + 1e-9)
    return x


def train(features: np.ndarray, per_text: np.ndarray, size: np.ndarray, labels: np.ndarray, steps: int = 150) -> LineField:
    """Fit the field to documents labelled 1 (good) or 0. Without both kinds all get one score."""
    k, share = features.shape[1], labels.mean() if len(labels) else 0.5
    field = LineField(np.zeros(k), np.zeros((2, 2)), 0.0)
    if not len(labels) or share in (0, 1):
        field.slope, field.middle = 1.0, -4.0 if share == 1 else 4.0 if share == 0 else 0.5
        return field
    steps_of = _by_step(per_text)
    now = np.concatenate(steps_of[1:]) if len(steps_of) > 1 else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(per_text)), per_text)
    lines = labels[owner].astype(float)
    x = np.zeros(k + 4)
    for _ in range(2):
        counts = np.array([[((1 - lines[now - 1]) * (1 - lines[now])).sum(), ((1 - lines[now - 1]) * lines[now]).sum()],
                           [(lines[now - 1] * (1 - lines[now])).sum(), (lines[now - 1] * lines[now]).sum()]])

        def gradient(x: np.ndarray) -> np.ndarray:
            field.weights, field.pairs = x[:k], x[k:].reshape(2, 2)
            scores = features @ field.weights
            ahead, back = field.marginals(scores, per_text)
            good = _chance(ahead + back)
            left, right = ahead[now - 1], scores[now] + back[now]
            joint = np.stack([np.zeros(len(now)), right, left, left + right]) + x[k:, None]
            joint = np.exp(joint - joint.max(axis=0))
            expected = (joint / joint.sum(axis=0)).sum(axis=1)
            return np.concatenate([features.T @ (lines - good), counts.ravel() - expected]) / len(lines) - 1e-4 * x

        x = _climb(gradient, x, steps, 0.1)
        field.weights, field.pairs = x[:k].copy(), x[k:].reshape(2, 2).copy()
        # Good-looking lines of bad documents count as good from now on.
        lines = np.where(labels[owner] == 1, 1.0, field.good_lines(features, per_text) > 0.5)
    average = _average(field.good_lines(features, per_text), per_text, size)
    # The map to a score treats both kinds alike in weight and keeps its slope finite.
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))

    def slope_gradient(m: np.ndarray) -> np.ndarray:
        miss = weight * (labels - _chance(m[0] * average + m[1]))
        return np.array([(miss * average).mean(), miss.mean()]) - 1e-4 * m

    a, b = _climb(slope_gradient, np.array([4.0, -2.0]), 2000, 0.1)
    field.slope, field.middle = float(a), float(-b / a)
    return field


def sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int = MAX_DOCUMENTS) -> DataFrame:
    """Up to `most` different labelled texts with their usual label, chosen by checksum, so that
    copies of one text count once. Only checksums are shuffled to choose them."""
    checksum = F.xxhash64(F.coalesce(text, F.lit(""))).alias("_sum")
    known = docs.select(F.col(key).alias("_key"), checksum).join(
        labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).where("_label is not null"), "_key")
    chosen = known.groupBy("_sum").agg((F.avg("_label") >= 0.5).cast("int").alias("_good")).orderBy("_sum").limit(most)
    texts = docs.select(checksum, F.coalesce(text, F.lit("")).alias("_text"))
    # At most `most` rows of two numbers are sent to every task.
    return texts.join(F.broadcast(chosen), "_sum").groupBy("_sum", "_good").agg(F.first("_text").alias("_text"))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = MAX_DOCUMENTS) -> LineField:
    """Train the field on at most `most` different texts that `labels` calls 1 (good) or 0 by `key`.

    Documents without a label are left out; a NULL text counts as empty.
    """
    rows = sample(docs, labels, key, text, label, most).select("_text", "_good").toArrow()
    texts = rows["_text"].combine_chunks()
    features, per_text, size = line_features(texts)
    return train(features, per_text, size, rows["_good"].to_numpy().astype(int))


def quality_score(text: Column, field: LineField) -> Column:
    """The score of each text, between 0 and 1, from the whole of it; a NULL text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES)) + 1), len(texts)]
        parts = [field.document_scores(*line_features(texts.slice(a, b - a))) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.array(np.concatenate(parts), pa.float64())

    return score(text)
