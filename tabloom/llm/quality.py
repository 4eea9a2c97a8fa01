"""Quality rules: fixed rules on text statistics, then robust multivariate outliers.

Everything is a DataFrame or SQL expression. The texts are read once, for their statistics.
Documents that pass the fixed rules are compared with their peers of the same language and
source: the minimum-covariance-determinant estimate (the mean and covariance of the half of the
documents that lie closest together) describes ordinary documents even where many are junk, and
a document too far from it, by Mahalanobis distance, is rejected.

The estimate comes from concentration steps: measure every document's distance under the present
estimate, take the closest share, estimate again. One aggregate does a step for all groups. It
sums moments per distance bin, so no group is sorted or gathered, however large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.session import Stages

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Transformed statistics, each with the least spread that ordinary documents are taken to have.
FEATURES = {"word_length": 0.08, "symbols": 0.06, "marks": 0.06, "capitals": 0.06, "copied_lines": 0.2, "repeats": 0.15}
#: Share of a group that an estimate rests on, and the steps that concentrate it.
CORE_SHARE = 0.6
STEPS = 5
#: Groups with fewer documents are judged by those of their language, then by all documents.
MIN_GROUP = 200
#: Share of ordinary (normally distributed) documents that the distance limit may reject.
REJECT_SHARE = 1e-6
_SALTS = 16


def statistics(text: Column, docs: DataFrame) -> DataFrame:
    """`docs` with the word, symbol, line and repetition counts of `text` (NULL: no words).

    A word is a run of characters other than ASCII white space. n_repeat_words counts the words
    covered by a three-word window that occurs twice or more in the text, n_dup_lines the lines
    with a word that equal an earlier line.
    """
    filled = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(filled, SPACES), lambda w: w != "")
    lines = F.filter(F.split(filled, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({
        "_words": words, "_lines": lines, "_chars": F.translate(filled, " \t\n\x0b\x0c\r", ""),
    })
    # Windows in order of a 64-bit hash of their words: equal ones are neighbours.
    at = lambda k: F.get("_words", k)
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.struct(
        F.xxhash64(at(i), at(i + 1), at(i + 2)).alias("hash"), i.alias("i")))
    out = out.withColumn("_sorted", F.when(F.size("_words") >= 3, F.sort_array(windows)))
    near = lambda k: F.get("_sorted", k)["hash"]
    repeated = F.filter("_sorted", lambda x, k: F.coalesce(x["hash"] == near(k + 1), F.lit(False)) | ((k > 0) & (x["hash"] == near(k - 1))))
    out = out.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.transform("_starts", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("_starts", k + 1) - i, F.lit(3))))
    long = lambda c: c.cast("long")
    return out.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        long(F.size("_words")).alias("n_words"),
        long(F.length("_chars")).alias("word_chars"),
        long(F.length("_chars") - F.length(F.translate("_chars", SYMBOLS, ""))).alias("n_symbols"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        long(F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))).alias("n_repeat_words"),
        long(F.size("_lines")).alias("n_lines"),
        long(F.regexp_count("_chars", F.lit(r"[^\p{L}\p{M}\p{N}]"))).alias("n_marks"),
        long(F.regexp_count("_chars", F.lit(r"\p{Lu}"))).alias("n_capitals"),
    )


def fails_base() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features() -> list[Column]:
    """The statistics as shares, by square root so that small shares spread like large ones."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [
        F.log(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)) + 1).alias("word_length"),
        share("n_symbols", "word_chars").alias("symbols"),
        share("n_marks", "word_chars").alias("marks"),
        share("n_capitals", "word_chars").alias("capitals"),
        share("n_dup_lines", "n_lines").alias("copied_lines"),
        share("n_repeat_words", "n_words").alias("repeats"),
    ]


def chi2_cdf(x: float, k: int) -> float:
    """Chi-squared distribution function by the series of the incomplete gamma function."""
    a, half = k / 2, x / 2
    if half <= 0:
        return 0.0
    term = total = 1 / a
    n = a
    while term > total * 1e-15:
        n += 1
        term *= half / n
        total += term
    return min(1.0, total * math.exp(-half + a * math.log(half) - math.lgamma(a)))


def chi2_quantile(p: float, k: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_cdf(middle, k) < p else (low, middle)
    return high


def _estimate(moments: DataFrame, keys: list[str], widen: float) -> DataFrame:
    """Mean and whitening matrix per key from moment sums (n, s_i, s_i_j).

    With the Cholesky factor L of the covariance, the whitening matrix W is its inverse: the
    squared length of W (x - mean) is the Mahalanobis distance. log_det is the determinant's.
    """
    # Few steps of many columns, written as SQL: every step is analysed anew.
    floors = [x ** 2 for x in FEATURES.values()]
    d = range(len(floors))
    add = lambda frame, columns: frame.withColumns({name: F.expr(text) for name, text in columns.items()})
    out = add(moments, {f"m{i}": f"s{i} / n" for i in d})
    out = add(out, {f"c{i}_{j}": f"{widen}D * (s{i}_{j} / n - m{i} * m{j})" for i in d for j in range(i)}
              | {f"c{i}_{i}": f"{widen}D * greatest(s{i}_{i} / n - m{i} * m{i}, 0D) + {floors[i]}D" for i in d})
    for j in d:
        left = {i: " - ".join([f"c{i}_{j}", *[f"l{i}_{k} * l{j}_{k}" for k in range(j)]]) for i in d if i >= j}
        out = add(out, {f"l{j}_{j}": f"sqrt({left[j]})"})
        out = add(out, {f"l{i}_{j}": f"({left[i]}) / l{j}_{j}" for i in d if i > j})
    for i in d:
        out = add(out, {f"w{i}_{i}": f"1 / l{i}_{i}"} | {
            f"w{i}_{j}": f"-({' + '.join(f'l{i}_{k} * w{k}_{j}' for k in range(j, i))}) / l{i}_{i}" for j in range(i)})
    kept = [f"m{i}" for i in d] + [f"w{i}_{j}" for i in d for j in range(i + 1)]
    return out.select(*keys, "n_group", *kept, F.expr(" + ".join(f"2 * ln(l{i}_{i})" for i in d)).alias("log_det"))


def _distance() -> Column:
    rows = [" + ".join(f"w{i}_{j} * ({x} - m{j})" for j, x in enumerate(list(FEATURES)[: i + 1])) for i in range(len(FEATURES))]
    return F.expr(" + ".join(f"power({row}, 2)" for row in rows))


def _moments() -> list[Column]:
    names = list(FEATURES)
    sums = [F.expr(f"sum({x}) AS s{i}") for i, x in enumerate(names)]
    products = [F.expr(f"sum({names[i]} * {names[j]}) AS s{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
    return [F.count(F.lit(1)).alias("n"), *sums, *products]


def _salted(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Join rows with their group's estimates; a large group is spread over several keys."""
    spread = estimates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return rows.withColumn("_salt", F.pmod(F.xxhash64(*FEATURES), F.lit(_SALTS)).cast("int")).join(
        spread, ["_group", "_salt"]).drop("_salt")


def ordinary_documents(rows: DataFrame, stages: Stages) -> DataFrame:
    """Minimum-covariance-determinant estimate of each `_group`: (_group, n_group, mean, whitening).

    Two starts are concentrated side by side, the group's mean and spread and its median with
    the least spreads; the one with the smaller determinant is taken. Distances are grouped in
    bins an eighth of a power of e wide, and the closest bins that hold CORE_SHARE of the group
    are summed.
    """
    names = list(FEATURES)
    d = len(names)
    # Covariance of the core alone is too small by this factor when documents are normal.
    widen = CORE_SHARE / chi2_cdf(chi2_quantile(CORE_SHARE, d), d + 2)
    means = _estimate(rows.groupBy("_group").agg(*_moments()).withColumn("n_group", F.col("n")), ["_group"], 1.0)
    medians = rows.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n_group"), *[F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(names)])
    flat = {f"w{i}_{j}": F.lit(1 / FEATURES[names[i]] if i == j else 0.0) for i in range(d) for j in range(i + 1)}
    medians = medians.withColumns(flat | {"log_det": F.lit(0.0)})
    now = stages.write(
        means.withColumn("_start", F.lit("mean")).unionByName(medians.withColumn("_start", F.lit("median"))), "start")
    for step in range(STEPS):
        near = _salted(rows, now).withColumn("_bin", F.floor(8 * F.log(_distance() + 1e-6)))
        bins = near.groupBy("_group", "_start", "n_group", "_bin").agg(*_moments())
        before = Window.partitionBy("_group", "_start").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
        core = bins.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(
            F.col("_before") < CORE_SHARE * F.col("n_group"))
        sums = [F.sum(c).alias(c) for c in bins.columns if c == "n" or c.startswith("s")]
        then = _estimate(core.groupBy("_group", "_start", "n_group").agg(*sums), ["_group", "_start"], widen)
        now, old = stages.write(then, f"step{step}"), now
        stages.drop(old)
    best = now.groupBy("_group").agg(F.min_by(F.struct(*[c for c in now.columns if c not in ("_group", "_start")]), "log_det").alias("e"))
    return best.select("_group", "e.*")


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Every row of `docs`, without its text, with its statistics, base_failed, distance and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated three-word windows;
    such documents, those with NULL or empty text among them, are rejected and have no distance.
    The others are kept unless their squared distance from the ordinary documents of their group
    passes the limit. NULL languages and sources form groups of their own. Repeated rows are
    judged each by itself and alike; an empty table gives an empty result. Input columns named
    like an output column are replaced.
    """
    stages = Stages(docs.sparkSession, "quality")
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals",
           "base_failed", "distance", "kept"]
    clean = docs.drop(*[c for c in own if c in docs.columns])
    measured = statistics(F.col(text), clean).drop(text).withColumn("base_failed", fails_base())
    spot = lambda *parts: F.to_json(F.struct(*[p.alias(f"p{i}") for i, p in enumerate(parts)]), {"ignoreNullFields": "false"})
    named = {lang: F.col(f"`{lang}`"), source: F.col(f"`{source}`")}
    measured = stages.write(measured.withColumns({
        "_own": spot(F.lit(2), *named.values()), "_lang": spot(F.lit(1), named[lang]), "_all": F.lit("all")}), "statistics")
    passed = measured.where(~F.col("base_failed"))
    levels = F.explode(F.array("_own", "_lang", "_all")).alias("_group")
    groups = stages.write(ordinary_documents(passed.select(levels, *features()), stages), "groups")
    # The finest level with enough documents speaks for a group.
    sized = groups.select("_group", "n_group")
    seen = passed.select("_own", "_lang", "_all").distinct()
    enough = lambda level: sized.where(F.col("n_group") >= MIN_GROUP).select(
        F.col("_group").alias(level), F.lit(True).alias(f"{level}_enough"))
    chosen = seen.join(enough("_own"), "_own", "left").join(enough("_lang"), "_lang", "left").select(
        "_own", F.when(F.col("_own_enough"), F.col("_own")).when(F.col("_lang_enough"), F.col("_lang")).otherwise(F.col("_all")).alias("_group"))
    judges = stages.write(chosen.join(groups, "_group").drop("_group").withColumnRenamed("_own", "_group"), "judges")
    limit = chi2_quantile(1 - REJECT_SHARE, len(FEATURES))
    plain = [F.col(f"`{c}`") for c in measured.columns if c not in ("_own", "_lang", "_all")]
    scored = _salted(measured.where(~F.col("base_failed")).select(*plain, F.col("_own").alias("_group"), *features()), judges)
    scored = scored.select(*plain, _distance().alias("distance"))
    failed = measured.where("base_failed").select(*plain, F.lit(None).cast("double").alias("distance"))
    return scored.unionByName(failed).withColumn("kept", F.coalesce(F.col("distance") <= limit, F.lit(False)))
