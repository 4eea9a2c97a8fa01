"""Column screening and rare-level collapse.

Screening learns, from the data, which feature columns are useless for a model:

* sparse: NULL ratio, rounded half-up to 4 places, above `max_null`;
* id_like: more levels (NULL counted as one) than `max_share` * rows;
* dominant: the largest level (NULL included) above `max_top` * rows;
* diffuse: no level reaching `min_top` * rows.

Categorical columns are tested in that order; numeric columns only for sparseness. A kept
categorical column is then collapsed: a non-NULL level survives when its cumulative count
(levels at least as large, ties together) is within `keep_cum` * rows or its own count
reaches `keep_min` * rows. Everything else, NULL included, becomes the catch-all level.

All thresholds are compared exactly, on integer counts scaled to whole percents (or on the
integer rounded ratio), never on summed doubles.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom import presets
from tabloom.functions.numbers import rounded_ratio
from tabloom.operators.profile import count_histogram, counted_levels, level_stats

ROLE_CATEGORICAL = "categorical"
ROLE_NUMERIC = "numeric"
VERDICT_KEPT = "kept"


def exceeds(count: Column, total: Column, share: float) -> Column:
    """count > share * total, exactly, for a share given as a decimal fraction."""
    frac = Fraction(str(share))
    return count * F.lit(frac.denominator) > total * F.lit(frac.numerator)


def at_most(count: Column, total: Column, share: float) -> Column:
    frac = Fraction(str(share))
    return count * F.lit(frac.denominator) <= total * F.lit(frac.numerator)


def at_least(count: Column, total: Column, share: float) -> Column:
    frac = Fraction(str(share))
    return count * F.lit(frac.denominator) >= total * F.lit(frac.numerator)


def sparse_flags(nulls: DataFrame, max_null: float = presets.MAX_NULL_RATIO) -> DataFrame:
    """(column, null_ratio, dropped) from `null_counts` output."""
    ratio = rounded_ratio(F.col("n_null"), F.col("n_rows"), 4)
    limit = int(round(max_null * 10_000))
    units = F.round(ratio * F.lit(10_000.0)).cast("bigint")
    return nulls.select("column", ratio.alias("null_ratio"), (units > F.lit(limit)).alias("dropped"))


def id_like_flags(stats: DataFrame, max_share: float = presets.MAX_LEVEL_SHARE) -> DataFrame:
    return stats.select(
        "column", "n_levels", exceeds(F.col("n_levels"), F.col("n_rows"), max_share).alias("dropped")
    )


def dominant_flags(stats: DataFrame, max_top: float = presets.MAX_TOP_SHARE) -> DataFrame:
    return stats.select(
        "column", "max_level_rows", exceeds(F.col("max_level_rows"), F.col("n_rows"), max_top).alias("dropped")
    )


def diffuse_flags(stats: DataFrame, min_top: float = presets.MIN_TOP_SHARE) -> DataFrame:
    return stats.select(
        "column", "max_level_rows", (~at_least(F.col("max_level_rows"), F.col("n_rows"), min_top)).alias("dropped")
    )


def verdicts(
    nulls: DataFrame,
    stats: DataFrame,
    categorical: list[str],
    max_null: float = presets.MAX_NULL_RATIO,
    max_share: float = presets.MAX_LEVEL_SHARE,
    max_top: float = presets.MAX_TOP_SHARE,
    min_top: float = presets.MIN_TOP_SHARE,
) -> DataFrame:
    """(column, role, verdict): the first rule that holds, else 'kept'.

    `nulls` covers every feature (null_counts output); `stats` covers the categoricals
    (level_stats output). Both are one row per column, so the join is tiny.
    """
    sparse = sparse_flags(nulls, max_null).select("column", F.col("dropped").alias("is_sparse"))
    n = F.col("n_rows")
    cat = stats.select(
        "column",
        exceeds(F.col("n_levels"), n, max_share).alias("is_id_like"),
        exceeds(F.col("max_level_rows"), n, max_top).alias("is_dominant"),
        (~at_least(F.col("max_level_rows"), n, min_top)).alias("is_diffuse"),
    )
    joined = sparse.join(cat, "column", "left")
    is_cat = F.col("column").isin(*categorical)
    verdict = (
        F.when(F.col("is_sparse"), F.lit("sparse"))
        .when(is_cat & F.col("is_id_like"), F.lit("id_like"))
        .when(is_cat & F.col("is_dominant"), F.lit("dominant"))
        .when(is_cat & F.col("is_diffuse"), F.lit("diffuse"))
        .otherwise(F.lit(VERDICT_KEPT))
    )
    role = F.when(is_cat, F.lit(ROLE_CATEGORICAL)).otherwise(F.lit(ROLE_NUMERIC))
    return joined.select("column", role.alias("role"), verdict.alias("verdict"))


def kept_levels(
    counts: DataFrame,
    kept_columns: DataFrame | list[str],
    keep_cum: float = presets.KEEP_CUM_SHARE,
    keep_min: float = presets.KEEP_MIN_SHARE,
) -> DataFrame:
    """(column, value, n): the levels that survive collapse in the kept columns.

    `kept_columns` lists the categorical columns that passed screening, as names or as a
    one-column (`column`) table. Both rules favour larger levels, so each column has a least count
    from which on its levels are kept; one number per column is broadcast and the levels filtered.
    """
    if isinstance(kept_columns, list):
        counts = counts.filter(F.col("column").isin(*kept_columns))
    else:
        counts = counts.join(F.broadcast(kept_columns.select("column")), "column", "left_semi")
    totals = level_stats(counts).select("column", "n_rows")
    hist = count_histogram(counts).join(F.broadcast(totals), "column")
    enough = at_most(F.col("cum_n"), F.col("n_rows"), keep_cum) | at_least(F.col("n"), F.col("n_rows"), keep_min)
    least = hist.filter(enough).groupBy("column").agg(F.min("n").alias("_least"))
    kept = counts.join(F.broadcast(least), "column").filter(F.col("value").isNotNull() & (F.col("n") >= F.col("_least")))
    return kept.select("column", "value", "n")


def keep_sets(counts: DataFrame, kept_columns: DataFrame | list[str], **thresholds) -> DataFrame:
    """(column, value, n, cum_n): `kept_levels` with the rows of all levels at least as large."""
    kept = kept_levels(counts, kept_columns, **thresholds)
    # Totals run over all levels, NULL included, but there is one entry per count, not per level.
    totals = count_histogram(counts)
    return kept.join(totals, ["column", "n"]).select("column", "value", "n", "cum_n")


class ScreeningProfile:
    """Statistics of a table that screening and collapse are learned from.

    One scan and one shuffle build everything: rows are counted per level of the categorical
    columns, and per NULL / non-NULL indicator of the other features. From that table come the categorical `counts` (value_counts) and the
    `nulls` of every feature. `materialize()` checkpoints it to the session's shared folder,
    so the several derived steps (verdicts, kept columns, cumulative counts) read the small
    counts table instead of rescanning the source, and a lost executor cannot undo it.
    """

    def __init__(self, df: DataFrame, categorical: list[str], features: list[str]):
        self.categorical = list(categorical)
        self.features = list(features)
        others = [c for c in self.features if c not in self.categorical]
        levels = {c: F.col(c) for c in self.categorical} | {c: F.when(F.col(c).isNotNull(), F.lit("")) for c in others}
        self._all = counted_levels(df, levels)
        self._derive()

    def _derive(self) -> None:
        self.counts = self._all.filter(F.col("column").isin(*self.categorical))
        self.nulls = self._all.filter(F.col("column").isin(*self.features)).groupBy("column").agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
            F.sum("n").alias("n_rows"),
        )

    def materialize(self) -> "ScreeningProfile":
        from tabloom.session import checkpointed

        self._all = checkpointed(self._all, "screening_counts")
        self._derive()
        return self

    def stats(self) -> DataFrame:
        return level_stats(self.counts)

    def verdicts(self, **thresholds) -> DataFrame:
        return verdicts(self.nulls, self.stats(), self.categorical, **thresholds)

    def kept_categoricals(self, verdict_table: DataFrame | None = None) -> DataFrame:
        v = verdict_table if verdict_table is not None else self.verdicts()
        return v.filter((F.col("role") == ROLE_CATEGORICAL) & (F.col("verdict") == VERDICT_KEPT)).select("column")

    def learn(self, max_levels: int) -> "ScreeningPlan":
        """Verdicts and kept levels in one job; levels stay on the executors past `max_levels`."""
        v = self.verdicts()
        keep = kept_levels(self.counts, self.kept_categoricals(v))
        none = F.lit(None).cast("string")
        rows = v.select("column", "role", "verdict", none.alias("value"), F.lit(0).alias("kind")).unionByName(
            keep.select("column", none.alias("role"), none.alias("verdict"), "value", F.lit(1).alias("kind"))
        )
        got = rows.limit(len(self.features) + max_levels + 1).collect()
        verdict_rows = [r for r in got if r["kind"] == 0]
        level_rows = [r for r in got if r["kind"] == 1]
        plan = ScreeningPlan({r["column"]: (r["role"], r["verdict"]) for r in verdict_rows})
        if len(verdict_rows) == len(self.features) and len(level_rows) <= max_levels:
            plan.levels = {}
            for r in level_rows:
                plan.levels.setdefault(r["column"], []).append(r["value"])
        else:
            plan.verdicts = {r["column"]: (r["role"], r["verdict"]) for r in v.collect()}
            plan.keep = keep.select("column", "value")
        return plan

    def keep_sets(self, verdict_table: DataFrame | None = None, kept: list[str] | None = None, **thresholds) -> DataFrame:
        """Keep-sets of the kept categorical columns; pass `kept` when the verdicts are known."""
        columns = kept if kept is not None else self.kept_categoricals(verdict_table)
        return keep_sets(self.counts, columns, **thresholds)


class ScreeningPlan:
    """What screening learned: a (role, verdict) per feature, and the kept levels of the
    kept categoricals, either collected (`levels`) or, when too many, as a table (`keep`)."""

    def __init__(self, verdicts: dict[str, tuple[str, str]]):
        self.verdicts = verdicts
        self.levels: dict[str, list[str]] | None = None
        self.keep: DataFrame | None = None

    def kept(self, role: str, order: list[str]) -> list[str]:
        return [c for c in order if self.verdicts.get(c, (None, None)) == (role, VERDICT_KEPT)]
