"""Device-telemetry jobs: profile, screen, repair, collapse and prepare the table for models.

Every job takes the Spark session and the folder that holds the `telemetry` table, and
returns a DataFrame. Column roles, thresholds and repairs come from `tabloom.presets` and can
be overridden by calling the operators directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom import presets
from tabloom.functions.cells import canonicalize
from tabloom.operators import profile as prof
from tabloom.operators import rates
from tabloom.operators import screen
from tabloom.operators.collapse import MAX_LITERAL_LEVELS, apply_plan
from tabloom.operators.rank import row_number_within
from tabloom.session import checkpointed, new_output_dir
from tabloom.sources.sinks import write_parquet
from tabloom.sources.tables import ROW_KEY, read_table

LABEL = presets.TELEMETRY_LABEL
CATEGORICAL = presets.TELEMETRY_CATEGORICAL
NUMERIC = presets.TELEMETRY_NUMERIC
FEATURES = presets.TELEMETRY_FEATURES


def load(spark: SparkSession, base: str, numbered: bool = False) -> DataFrame:
    return read_table(spark, base, "telemetry", numbered=numbered)


def screening_profile(df: DataFrame) -> screen.ScreeningProfile:
    """The screening statistics of a telemetry table, counted in one scan and checkpointed."""
    return screen.ScreeningProfile(df, CATEGORICAL, FEATURES).materialize()


def repair(df: DataFrame) -> DataFrame:
    """Fill missing protection state with 0 and map smart_screen spellings to canonical values.

    Types, column order and row count are unchanged.
    """
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in presets.TELEMETRY_FILLS:
            c = F.coalesce(c, F.lit(presets.TELEMETRY_FILLS[name]).cast(df.schema[name].dataType))
        elif name == "smart_screen":
            c = canonicalize(c, presets.SMART_SCREEN_SYNONYMS)
        out.append(c.alias(name))
    return df.select(*out)


# ---------------------------------------------------------------- shape and profiles


def telemetry_shape(spark: SparkSession, base: str) -> DataFrame:
    """Row and column count of the telemetry table."""
    return prof.table_shape(load(spark, base))


def telemetry_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Rows per label value."""
    return rates.class_balance(load(spark, base), LABEL)


def telemetry_null_ratios(spark: SparkSession, base: str) -> DataFrame:
    """NULL count and ratio (rounded half-up to 4 places) of every column."""
    df = load(spark, base)
    return prof.null_ratios(df, df.columns)


def telemetry_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per level of every categorical column, NULL as a level."""
    return prof.value_counts(load(spark, base), CATEGORICAL)


def telemetry_level_stats(spark: SparkSession, base: str) -> DataFrame:
    """Levels and largest-level rows of every categorical column."""
    counts = prof.value_counts(load(spark, base), CATEGORICAL)
    return prof.level_stats(counts).select("column", "n_levels", "max_level_rows")


def telemetry_cumulative_share(spark: SparkSession, base: str) -> DataFrame:
    """Each level's share and the running share from the most frequent level down."""
    return prof.cumulative_share(checkpointed(prof.value_counts(load(spark, base), CATEGORICAL), "value_counts"))


def telemetry_approx_level_stats(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based level counts and id-like verdicts: one pass, no shuffle of rows."""
    approx = prof.approx_level_stats(load(spark, base), CATEGORICAL)
    return approx.select(
        "column",
        "approx_levels",
        screen.exceeds(F.col("approx_levels"), F.col("n_rows"), presets.MAX_LEVEL_SHARE).alias("id_like"),
    )


# ---------------------------------------------------------------- screening


def telemetry_screen_sparse(spark: SparkSession, base: str) -> DataFrame:
    """NULL ratio (rounded half-up to 4 places) of every feature, dropped when above 0.4."""
    return screen.sparse_flags(prof.null_counts(load(spark, base), FEATURES))


def _categorical_stats(spark: SparkSession, base: str) -> DataFrame:
    return prof.level_stats(prof.value_counts(load(spark, base), CATEGORICAL))


def telemetry_screen_id_like(spark: SparkSession, base: str) -> DataFrame:
    """Level count of every categorical column, dropped when above 85% of the rows."""
    return screen.id_like_flags(_categorical_stats(spark, base))


def telemetry_screen_dominant(spark: SparkSession, base: str) -> DataFrame:
    """Largest level of every categorical column, dropped when it holds over 85% of the rows."""
    return screen.dominant_flags(_categorical_stats(spark, base))


def telemetry_screen_diffuse(spark: SparkSession, base: str) -> DataFrame:
    """Largest level of every categorical column, dropped when no level reaches 5% of the rows."""
    return screen.diffuse_flags(_categorical_stats(spark, base))


def telemetry_screen_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """One verdict per feature: sparse, id_like, dominant, diffuse or kept (raw statistics)."""
    return screening_profile(load(spark, base)).verdicts()


def telemetry_keep_sets(spark: SparkSession, base: str) -> DataFrame:
    """Kept levels of every categorical column that passes screening (raw statistics)."""
    return screening_profile(load(spark, base)).keep_sets()


def telemetry_keep_sets_repaired(spark: SparkSession, base: str) -> DataFrame:
    """Keep-sets learned after the two repairs instead of from the raw table."""
    return screening_profile(repair(load(spark, base))).keep_sets()


def telemetry_collapsed_level_counts(spark: SparkSession, base: str) -> DataFrame:
    """Kept levels per surviving column, and its levels after collapse (one more if any row
    falls into the catch-all). Computed from the counts alone, without another scan."""
    profile = screening_profile(load(spark, base))
    kept = profile.kept_categoricals()
    keep = profile.keep_sets().groupBy("column").agg(
        F.count(F.lit(1)).alias("n_kept"), F.sum("n").alias("kept_rows")
    )
    totals = profile.stats().join(F.broadcast(kept), "column", "left_semi").select("column", "n_rows")
    joined = totals.join(keep, "column", "left")
    n_kept = F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint")
    has_other = F.coalesce(F.col("kept_rows"), F.lit(0)) < F.col("n_rows")
    return joined.select("column", n_kept.alias("n_kept"), (n_kept + has_other.cast("bigint")).alias("n_levels"))


def telemetry_collapsed_target_rate(spark: SparkSession, base: str, column: str = "av_products_installed") -> DataFrame:
    """Detection rate per level of one column after rare levels and NULL are merged."""
    df = load(spark, base)
    per_level = df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("positives")
    )
    counts = checkpointed(per_level.select(F.lit(column).alias("column"), "value", "n", "positives"), "level_counts")
    totals = prof.level_stats(counts).select("column", "n_rows")
    cum = prof.cumulative_counts(counts).join(totals, "column")
    kept = F.col("value").isNotNull() & (
        screen.at_most(F.col("cum_n"), F.col("n_rows"), presets.KEEP_CUM_SHARE)
        | screen.at_least(F.col("n"), F.col("n_rows"), presets.KEEP_MIN_SHARE)
    )
    level = F.when(kept, F.col("value")).otherwise(F.lit(presets.OTHER_LEVEL))
    out = cum.groupBy(level.alias("level")).agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    return out.withColumn("rate", F.col("positives") / F.col("n"))


# ---------------------------------------------------------------- rates and repairs


def telemetry_target_rate(spark: SparkSession, base: str) -> DataFrame:
    """Detection rate per level (NULL included) of the four report columns, in one job."""
    return rates.target_rates(load(spark, base), presets.TARGET_RATE_COLUMNS, LABEL)


def telemetry_target_rate_all(spark: SparkSession, base: str) -> DataFrame:
    """Detection rate per level (NULL included) of every categorical column, in one job."""
    return rates.target_rates(load(spark, base), CATEGORICAL, LABEL)


def pivots(df: DataFrame, pairs: list[tuple[str, str]], label: str = LABEL) -> DataFrame:
    """Long-form two-way rate tables for several (row, column) pairs, tagged `row|column`.

    One scan counts the cells of every pair; the pivots then read that small table.
    """
    cells = checkpointed(rates.pair_cells(df, pairs, label), "pair_cells")
    return rates.pivot_cells(cells)


def telemetry_target_rate_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Two-way detection-rate tables for the three report pairs; empty cells show rate 0."""
    return pivots(load(spark, base), presets.TARGET_RATE_PAIRS)


def telemetry_smart_screen_canonical(spark: SparkSession, base: str) -> DataFrame:
    """Rows per raw smart_screen spelling with its canonical value."""
    counts = load(spark, base).groupBy(F.col("smart_screen").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("raw", canonicalize(F.col("raw"), presets.SMART_SCREEN_SYNONYMS).alias("canonical"), "n")


def telemetry_repair_apply(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write the repaired table (all 83 columns) and return the repaired fields per row."""
    path = output or new_output_dir(spark, "telemetry_repaired")
    write_parquet(repair(load(spark, base)), path)
    return spark.read.parquet(path).select("machine_identifier", "is_protected", "smart_screen")


def telemetry_index_categories(spark: SparkSession, base: str) -> DataFrame:
    """Level -> index per categorical column: most frequent first, ties by ascending text.

    NULL gets no index of its own (it maps to the unseen-value index, the level count).
    Positions come from a distributed sort, so an id-like column is not ranked in one task.
    """
    counts = prof.value_counts(load(spark, base), CATEGORICAL).filter(F.col("value").isNotNull())
    ranked = row_number_within(counts, "column", [F.desc("n"), F.asc("value")], "idx")
    return ranked.select("column", "value", "n", F.col("idx").cast("int"))


# ---------------------------------------------------------------- the prepared table


class PreparedTable:
    """The model-ready table and the plan learned to build it.

    Screening verdicts and keep-sets are learned from the raw table by default
    (`stats_on='raw'`), or after the repairs (`'repaired'`). Both are small: one row per
    feature, and the kept levels. With `repair_rows=True` the two repairs are applied to the
    rows before the keep-sets are; with `repair_rows=False` raw values are recoded as they are. Kept
    categoricals are collapsed to text, and rows with a NULL or NaN label or kept numeric are
    dropped. Column order: categoricals, numerics, label. `every_row` keeps incomplete rows and
    all numeric columns as well.
    """

    def __init__(self, raw: DataFrame, stats_on: str = "raw", repair_rows: bool = True, every_row: bool = False):
        if stats_on not in ("raw", "repaired"):
            raise ValueError("stats_on must be 'raw' or 'repaired'")
        repaired = repair(raw)
        source = raw if stats_on == "raw" else repaired
        self.plan = screening_profile(source).learn(MAX_LITERAL_LEVELS)
        self.verdicts = {c: v for c, (_, v) in self.plan.verdicts.items()}
        self.categorical = self.plan.kept(screen.ROLE_CATEGORICAL, CATEGORICAL)
        self.kept_numeric = self.plan.kept(screen.ROLE_NUMERIC, NUMERIC)
        self.numeric = list(NUMERIC) if every_row else self.kept_numeric
        collapsed = apply_plan(repaired if repair_rows else raw, self.plan, self.categorical)
        cols = self.categorical + self.numeric + [LABEL]
        # The number of the stored row, if there is one, comes along to draw its split.
        self.rows = collapsed.select(*cols, *[c for c in raw.columns if c == ROW_KEY])
        if not every_row:
            self.rows = self.rows.dropna(how="any", subset=self.numeric + [LABEL])
        self.table = self.rows.select(*cols)
        self.n_columns = len(cols)

    def roles(self, spark: SparkSession) -> DataFrame:
        """(position, column, role) of the table's columns, in table order."""
        roles = [(c, "categorical") for c in self.categorical] + [(c, "numeric") for c in self.numeric]
        roles.append((LABEL, "label"))
        rows = [(i, c, r) for i, (c, r) in enumerate(roles)]
        return spark.createDataFrame(rows, "position int, column string, role string")

    def levels(self, spark: SparkSession) -> DataFrame:
        """(column, value): the levels that keep their own value in the table."""
        if self.plan.levels is None:
            return self.plan.keep
        rows = [(c, v) for c, values in self.plan.levels.items() for v in values]
        return spark.createDataFrame(rows, "column string, value string")


def telemetry_prepare_training_table(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Repair, screen, collapse and drop incomplete rows; write the table and its roles.

    Returns the written model-ready table.
    """
    return write_prepared(PreparedTable(load(spark, base)), spark, output or new_output_dir(spark, "telemetry_prepared"))


def write_prepared(prepared: PreparedTable, spark: SparkSession, path: str) -> DataFrame:
    """Write a model-ready table and the roles of its columns, never over existing output, and
    return the written table."""
    write_parquet(prepared.table, f"{path}/table")
    write_parquet(prepared.roles(spark).coalesce(1), f"{path}/roles")
    return spark.read.parquet(f"{path}/table")


def telemetry_prepared_shape(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Raw rows, prepared columns and prepared rows; writes the prepared table (never over
    existing output)."""
    raw = load(spark, base)
    prepared = PreparedTable(raw)
    path = output or new_output_dir(spark, "telemetry_prepared")
    write_parquet(prepared.table, path)
    n_raw = raw.count()
    written = spark.read.parquet(path)
    return written.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(n_raw).cast("bigint").alias("n_rows_raw"),
        F.lit(prepared.n_columns).cast("int").alias("n_columns"),
        "n_rows",
    )


def telemetry_prepared_roles(spark: SparkSession, base: str) -> DataFrame:
    """The column roles of the model-ready table: each surviving feature with its role
    (categorical or numeric) and the label, in table order, with its position."""
    return PreparedTable(load(spark, base)).roles(spark)
