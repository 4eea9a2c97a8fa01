"""Finding secrets in texts: fixed patterns, then a character network for what they miss.

The patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Every
other run of token characters with a digit in it is a candidate: a small convolutional network
reads its characters and those around it and decides. The network is trained on labelled
findings: invented examples of both kinds, candidates of the texts that a pattern covers, as
secrets, and the rest as ordinary strings, but for those that a first network, trained without
them, takes for secrets: the patterns may have missed them. Half of the findings are shown without
their context, so that the network learns what secrets look like, not only the words before them.
Its scores are calibrated and its threshold set on strings it wasn't trained on.

All different strings of the texts take part. They are dealt into groups by their hash; each round
trains one copy of the network per group, on the executors, and goes on from the copies' mean.
"""

from __future__ import annotations

import copy
import random
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.session import Stages

#: The kinds in the order in which spans with one start are listed.
PATTERNS = {
    "assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
#: Each kind's shortest finding, and the group whose length counts.
SHORTEST = {"assign": (6, 2), "access": (20, 0), "hex": (24, 0)}
KINDS = [*PATTERNS, "learned"]
_KEYWORDS = ("passw", "secret", "token", "api")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{6,}")
SPANS = "array<struct<kind:string,start:long,end:long>>"

#: Characters read: before a candidate, its first and last ones, and after it.
BEFORE, HEAD, TAIL, AFTER = 20, 40, 12, 12
INSIDE = HEAD + TAIL
#: Invented examples of either class.
INVENTED = 1500
#: Different strings in a group, on average, and how often each group trains its copy.
GROUP, ROUNDS = 10_000, 5
#: Steps of a round, at least; larger groups take more, so that each round sees every string.
STEPS, BATCH = 80, 256
#: Means and counts are added up as whole numbers, so that their order can't change a network.
_UNIT = 1 << 30
RECALL = 0.99
#: No candidate needs a higher probability than this.
CERTAIN = 0.95
_WIDTH, _FILTERS = 4, 16
_CHARS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_.=-:\"' \n@"
_CODES = np.full(128, len(_CHARS) + 1, np.uint8)
_CODES[[ord(c) for c in _CHARS]] = np.arange(1, len(_CHARS) + 1)
_SYMBOLS = len(_CHARS) + 3  # 0: nothing there; the last one: not ASCII


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every pattern finding, in code points, by start and kind."""
    found = []
    lower = text.lower()
    for kind, pattern in PATTERNS.items():
        if kind == "assign" and not any(word in lower for word in _KEYWORDS) or kind == "access" and "AKIA" not in text:
            continue
        least, group = SHORTEST[kind]
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def candidates(text: str, spans: list[tuple[int, str, int]]) -> list[tuple[int, int, bool]]:
    """(start, end, covered) of every candidate; covered: a pattern finding overlaps it."""
    merged: list[list[int]] = []
    for start, _, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    starts = [x[0] for x in merged]
    out = []
    for m in _CANDIDATE.finditer(text):
        at = bisect_right(starts, m.end() - 1) - 1
        out.append((m.start(), m.end(), at >= 0 and merged[at][1] > m.start()))
    return out


def window(text: str, start: int, end: int) -> str:
    """The characters before a candidate, its first and last ones and those after it, at fixed places."""
    head, tail = text[start:min(end, start + HEAD)], text[max(start + HEAD, end - TAIL):end]
    return text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + head.ljust(HEAD, "\0") + tail.ljust(TAIL, "\0") + text[end:end + AFTER].ljust(AFTER, "\0")


def coded(windows: list[str]) -> np.ndarray:
    points = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4").reshape(-1, BEFORE + INSIDE + AFTER)
    return np.where(points == 0, 0, np.where(points < 128, _CODES[np.minimum(points, 127)], _SYMBOLS - 1)).astype(np.int64)


def invented(n: int, seed: int = 7) -> list[tuple[str, bool]]:
    """`n` windows of invented secrets and `n` of ordinary strings with digits."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("aaabcdeeefghiiklmnnooprrsstttuuvwy", k=draw.randint(3, 9)))
    some = lambda chars, low, high: "".join(draw.choices(chars, k=draw.randint(low, high)))
    digits, letters = "0123456789", _CHARS[10:62]
    number = lambda low, high: some(digits, low, high)
    secret = [
        lambda: some(digits + letters, 20, 48), lambda: some(digits + letters + "+/", 24, 64) + "==", lambda: some(digits + "abcdef", 16, 64),
        lambda: f"{some(letters, 2, 4).lower()}_{some(digits + letters, 24, 40)}", lambda: some(digits + letters[26:], 16, 32),
        lambda: f"{some(digits + letters, 18, 30)}.{some(digits + letters + '_-', 20, 60)}"]
    ordinary = [
        lambda: number(6, 18), lambda: ".".join(number(1, 3) for _ in range(4)), lambda: f"{word()}{number(1, 4)}", lambda: f"{word()}{number(1, 2)}.{word()}.com",
        lambda: f"20{number(2, 2)}-{number(2, 2)}-{number(2, 2)}", lambda: f"{word()}_{word()}_{number(1, 4)}.{draw.choice(['pdf', 'txt', 'html', 'jpg'])}",
        lambda: f"{word()}/{word()}-{word()}/{number(1, 6)}", lambda: f"{number(1, 3)}-{word()}-{word()}", lambda: f"{number(3, 3)}-{number(3, 4)}-{number(4, 4)}",
        lambda: f"{number(1, 4)}.{number(2, 6)}", lambda: f"{word().capitalize()}-{word()}.{number(1, 2)}", lambda: "-" * draw.randint(5, 40) + number(1, 3)]
    out = []
    for i in range(2 * n):
        string = draw.choice((ordinary, secret)[i % 2])()
        while not _CANDIDATE.fullmatch(string):
            string += draw.choice(digits)
        before = " ".join(word() for _ in range(5)) + draw.choice([" ", "\n", ": ", ' "', " ("])
        text = f"{before}{string}{draw.choice([' ', ', ', chr(10), chr(34), ')'])}{word()} {word()}"
        out.append((window(text, len(before), len(before) + len(string)), bool(i % 2)))
    return out


_SHAPES = [(_WIDTH, _SYMBOLS, _FILTERS), (_FILTERS,), (3 * _FILTERS,), (1,)]
_CUTS = np.cumsum([np.prod(shape) for shape in _SHAPES])


def _parts(flat: np.ndarray) -> list[np.ndarray]:
    """Filters, their bias, the logistic unit's weights and its offset, as views of one array."""
    return [part.reshape(shape) for part, shape in zip(np.split(flat, _CUTS[:-1]), _SHAPES, strict=True)]


class Network:
    """One convolution over characters, its strongest answers before, inside and after the candidate,
    and a logistic unit on those; `threshold` applies to calibrated probabilities."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.values = np.zeros(_CUTS[-1])
        filters, _, weights, _ = _parts(self.values)
        filters[:], weights[:] = draw.normal(0, 0.3, filters.shape), draw.normal(0, 0.3, weights.shape)
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        filters, bias, _, _ = _parts(self.values.astype(np.float32))
        n = codes.shape[1] - _WIDTH + 1
        answers = np.take(filters[0] + bias, codes[:, :n], 0)
        for k in range(1, _WIDTH):
            answers += np.take(filters[k], codes[:, k:k + n], 0)
        cuts = [0, BEFORE - _WIDTH + 1, BEFORE + INSIDE - _WIDTH + 1, n]
        at = np.concatenate([answers[:, a:b].argmax(1) + a for a, b in zip(cuts, cuts[1:])], 1)
        return answers[np.arange(len(codes))[:, None], at, np.arange(3 * _FILTERS) % _FILTERS], at

    def logits(self, codes: np.ndarray) -> np.ndarray:
        _, _, weights, offset = _parts(self.values)
        parts = [np.maximum(self._pooled(codes[i:i + 2000])[0], 0) @ weights + offset[0] for i in range(0, len(codes), 2000)]
        return np.concatenate([np.zeros(0), *parts])

    def secret(self, codes: np.ndarray) -> np.ndarray:
        odds = self.scale * self.logits(codes) + self.shift
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50))) >= self.threshold

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = BATCH, seed: int = 1, rate: float = 0.02) -> None:
        """Adam on the logistic loss; batches hold as many secrets as other strings, each class in an
        order that comes back to a string only after all others."""
        draw = np.random.default_rng(seed)
        half = batch // 2
        groups = [np.flatnonzero(labels == x) for x in (0, 1)]
        orders = [np.concatenate([draw.permutation(g) for _ in range(-(-steps * half // len(g)))]) for g in groups]
        first, second = np.zeros_like(self.values), np.zeros_like(self.values)
        _, _, weights, offset = _parts(self.values)
        for step in range(1, steps + 1):
            rows = np.concatenate([order[(step - 1) * half:step * half] for order in orders])
            x, y = codes[rows].copy(), labels[rows]
            alone = draw.random(len(rows)) < 0.5
            x[alone, :BEFORE] = x[alone, -AFTER:] = 0
            pooled, at = self._pooled(x)
            active = np.maximum(pooled, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ weights + offset[0], -50, 50))) - y) / len(rows)
            back = error[:, None] * weights * (pooled > 0)
            filters = np.zeros(_SHAPES[0])
            place = np.arange(3 * _FILTERS) % _FILTERS
            for k in range(_WIDTH):
                np.add.at(filters[k], (np.take_along_axis(x, at + k, 1), place[None]), back)
            grad = np.concatenate([filters.ravel(), back.sum(0).reshape(3, _FILTERS).sum(0), active.T @ error, [error.sum()]])
            first += 0.1 * (grad - first)
            second += 0.01 * (grad * grad - second)
            self.values -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float) -> None:
        self.calibrate_scores(self.logits(codes), labels, np.ones(len(labels)), recall)

    def calibrate_scores(self, z: np.ndarray, labels: np.ndarray, times: np.ndarray, recall: float) -> None:
        """Fit scale and shift of scores, each found a number of times, to the labels by Newton steps,
        and take the highest threshold up to `CERTAIN` that still finds the share `recall` of the secrets."""
        x, p = np.stack([z, np.ones_like(z)], 1), np.array([1.0, 0.0])
        secret, other = times[labels > 0].sum(), times[labels == 0].sum()
        soft = np.where(labels > 0, (secret + 1) / (secret + 2), 1 / (other + 2))
        loss = lambda p: times @ (np.logaddexp(0, x @ p) - soft * (x @ p)) + ((p - [1, 0]) ** 2).sum() / 2
        for _ in range(30):
            q = 1 / (1 + np.exp(-np.clip(x @ p, -30, 30)))
            move = np.linalg.solve((x.T * (times * q * (1 - q))) @ x + np.eye(2), x.T @ (times * (q - soft)) + p - [1, 0])
            while np.abs(move).max() > 1e-9 and loss(p - move) > loss(p):
                move = move / 2
            p = p - move
        self.scale, self.shift = float(max(p[0], 1e-3)), float(p[1])
        order = np.argsort(z[labels > 0])
        missed = np.searchsorted(np.cumsum(times[labels > 0][order]), int((1 - recall) * secret), side="right")
        odds = self.scale * z[labels > 0][order][missed] + self.shift
        self.threshold = min(CERTAIN, float(1 / (1 + np.exp(-np.clip(odds, -50, 50)))))


def labelled(text: Column) -> Column:
    """Array of (window, secret): every candidate of a text and whether a pattern finding covers it."""

    @F.pandas_udf("array<struct<window:string,secret:boolean>>")
    def label(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"window": window(text, start, end), "secret": covered} for start, end, covered in candidates(text, pattern_spans(text))]
            for text in texts], dtype=object)

    return label(F.coalesce(text, F.lit("")))


def train(docs: DataFrame, text: str = "text", recall: float = RECALL, group: int = GROUP) -> Network:
    """Train the network on the labelled findings of all `docs` and on invented ones.

    Each different string counts once; about a fourth of all serves calibration only. Strings are
    dealt into groups of about `group`, and every group trains with all invented examples too.
    """
    spark = docs.sparkSession
    found = docs.select(F.explode(labelled(F.col(text))).alias("x")).select("x.*")
    strings = found.groupBy("secret", F.substring("window", BEFORE + 1, INSIDE).alias("string")).agg(F.min("window").alias("window"))
    stages = Stages(spark, "secret-candidates")
    strings = stages.write(strings, "strings")
    n_groups = -(-strings.count() // group) or 1
    dealt = strings.select(F.pmod(F.xxhash64("string"), F.lit(n_groups)).alias("group"), F.struct("window", "secret").alias("x"))
    empty = spark.range(n_groups).select(F.col("id").alias("group"), F.lit(None).cast(dealt.schema["x"].dataType).alias("x"))
    together = dealt.unionByName(empty).repartition(n_groups, "group").groupBy("group").agg(F.sort_array(F.collect_list("x")).alias("strings"))
    groups = stages.write(together, "groups")
    doubtful = _trained(groups, n_groups, recall, lambda codes: np.ones(len(codes), bool))
    network = _trained(groups, n_groups, recall, doubtful.secret)
    stages.drop(strings, groups)
    return network


def _trained(groups: DataFrame, n_groups: int, recall: float, doubtful: Callable[[np.ndarray], np.ndarray]) -> Network:
    """A network trained on all groups but for the ordinary strings that are `doubtful`."""
    network, made_up = Network(), invented(INVENTED)

    def totals(each: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """What `each` counts at each place in all groups, given their codes, labels and held-out rows."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for strings in batch.column("strings"):
                    rows = made_up + [(x["window"], x["secret"]) for x in strings.as_py()]
                    codes, labels = coded([x for x, _ in rows]), np.array([float(secret) for _, secret in rows])
                    held = np.random.default_rng(2).random(len(rows)) < 0.25
                    open_ones = np.flatnonzero((labels == 0) & (np.arange(len(rows)) >= len(made_up)))
                    used = np.delete(np.arange(len(rows)), open_ones[doubtful(codes[open_ones])])
                    at, n = each(codes[used], labels[used], held[used])
                    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(n, pa.int64())], names=["at", "n"])

        found = groups.select("strings").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").toArrow()
        return found["at"].to_numpy(), found["n"].to_numpy()

    def learn(codes: np.ndarray, labels: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own, larger = copy.deepcopy(network), int(np.bincount(labels[~held].astype(int)).max())
        own.fit(codes[~held], labels[~held], max(STEPS, -(-2 * larger // BATCH)), seed=turn, rate=0.02 / 2 ** turn)
        return np.arange(len(own.values)), np.rint(own.values * _UNIT).astype(np.int64)

    def score(codes: np.ndarray, labels: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Held-out strings by label and score, in hundredths."""
        z = np.rint(np.clip(network.logits(codes[held]), -500, 500) * 100).astype(np.int64)
        return np.unique(2 * z + labels[held].astype(np.int64), return_counts=True)

    for turn in range(ROUNDS):
        network.values = totals(learn)[1] / n_groups / _UNIT
    at, n = totals(score)
    network.calibrate_scores((at >> 1) / 100, at & 1, n, recall)
    return network


def find_spans(texts: pd.Series, network: Network) -> list[list[tuple[int, str, int]]]:
    """Pattern and learned findings of each text; all candidates of the texts are judged together."""
    found = [pattern_spans(text) for text in texts]
    open_ones = [(i, start, end) for i, text in enumerate(texts) for start, end, covered in candidates(text, found[i]) if not covered]
    texts = list(texts)
    for at in range(0, len(open_ones), 2000):
        part = open_ones[at:at + 2000]
        hits = network.secret(coded([window(texts[i], start, end) for i, start, end in part]))
        for (i, start, end), hit in zip(part, hits, strict=True):
            if hit:
                found[i].append((start, "learned", end))
    return [sorted(spans, key=lambda x: (x[0], KINDS.index(x[1]))) for spans in found]


def secrets(text: Column, network: Network) -> Column:
    """Array of (kind, start, end), in code points, by start; a NULL text has none."""

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for s, k, e in spans] for spans in find_spans(texts, network)], dtype=object)

    return scan(F.coalesce(text, F.lit("")))


def find_secrets(docs: DataFrame, text: str = "text", network: Network | None = None) -> DataFrame:
    """`docs` with a column secrets (see `secrets`) for every row; a column of that name is replaced.

    The network is trained on `docs` unless one is given. Empty texts and tables give no spans,
    repeated rows the same ones.
    """
    return docs.withColumn("secrets", secrets(F.col(text), network or train(docs, text)))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]", network: Network | None = None) -> DataFrame:
    """`docs` with `mark` in place of every secret in `text`; NULL texts stay NULL."""
    network = network or train(docs, text)

    @F.pandas_udf("string")
    def cover(texts: pd.Series) -> pd.Series:
        known = texts.fillna("")
        out = []
        for text, spans in zip(known, find_spans(known, network), strict=True):
            parts, at = [], 0
            for start, _, end in spans:
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join(parts) + text[at:])
        return pd.Series(out, index=texts.index, dtype=object).where(texts.notna(), None)

    return docs.withColumn(text, cover(F.col(text)))
