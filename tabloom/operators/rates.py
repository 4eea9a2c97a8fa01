"""Label rates per level, one column at a time or many in one job, and two-way pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that the levels of one pivot are spread over while its grid is built.
_SPREAD = 64


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (NULL as its own value): (label, n)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def target_rates(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """(column, value, n, positives, rate) for every level of every listed column.

    Values are text, NULL its own level. positives counts label = 1; a NULL label counts in n
    only. All columns are stacked and aggregated in one shuffle.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns], F.col(label).alias("__label"))
    stacked = text.unpivot(["__label"], columns, "column", "value")
    agg = stacked.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("__label") == 1).alias("positives")
    )
    return agg.withColumn("rate", F.col("positives") / F.col("n"))


def mutual_information(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """(column, n_levels, gain): how many bits each column's value tells about the label.

    gain sums p(v, y) log2(p(v, y) / (p(v) p(y))) over the pairs of a value and a label that occur
    together, NULL being a value. All columns are stacked and counted in one scan; the rest works on
    those counts. No rows give no output.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns], F.col(label).alias("_y"))
    cells = text.unpivot(["_y"], columns, "column", "value").groupBy("column", "value", "_y").agg(F.count(F.lit(1)).alias("_n"))
    # With n rows in all: gain = (sum of n log n over cells, less that over values and labels) / n + log n.
    bits = lambda n: n * F.log2(n)
    per_value = cells.groupBy("column", "value").agg(F.sum("_n").alias("_rows"), F.sum(bits(F.col("_n"))).alias("_cells"))
    values = per_value.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_levels"), F.sum("_rows").alias("_rows"), F.sum(F.col("_cells") - bits(F.col("_rows"))).alias("_joint"))
    labels = cells.groupBy("column", "_y").agg(F.sum("_n").alias("_rows")).groupBy("column").agg(F.sum(bits(F.col("_rows"))).alias("_labels"))
    gain = (F.col("_joint") - F.col("_labels")) / F.col("_rows") + F.log2("_rows")
    return values.join(labels, "column").select("column", "n_levels", gain.alias("gain"))


def target_rate_pivot(
    df: DataFrame,
    row: str,
    column: str,
    label: str,
    fill: float | None = 0.0,
) -> DataFrame:
    """Long-form two-way table: (row_value, col_value, n, rate) for every pair of a row level
    and a column level present in `df`, NULL being a level of each.

    Cells with no rows get n = 0 and rate = `fill`. Either column may have any number of levels.
    """
    cells = pair_cells(df, [(row, column)], label)
    out = pivot_cells(cells, fill)
    return out.select("row_value", "col_value", "n", "rate")


def pair_cells(df: DataFrame, pairs: list[tuple[str, str]], label: str) -> DataFrame:
    """(pair, row_value, col_value, n, p) for several column pairs in one scan and one shuffle.

    Each row contributes one (row level, column level) per pair, as text with NULL a level;
    p counts label = 1. Only pairs present in the data get a cell.
    """
    entries = [
        F.struct(
            F.lit(f"{row}|{col}").alias("pair"),
            F.col(row).cast("string").alias("row_value"),
            F.col(col).cast("string").alias("col_value"),
        )
        for row, col in pairs
    ]
    stacked = df.select(F.inline(F.array(*entries)), F.col(label).alias("__y"))
    return stacked.groupBy("pair", "row_value", "col_value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("__y") == 1).alias("p")
    )


def pivot_cells(cells: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """Complete two-way tables from `pair_cells` output: every row level of a pair meets every
    column level of that pair, with n = 0 and rate = `fill` where no row has both.

    The grid is a join of the pair's distinct levels, with the row levels dealt over several keys
    so that one pair's grid is built by many tasks.
    """
    rows = cells.select("pair", "row_value").distinct().withColumn("__part", F.pmod(F.xxhash64("row_value"), F.lit(_SPREAD)))
    columns = cells.select("pair", "col_value").distinct().withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SPREAD - 1).cast("long"))))
    grid = rows.join(columns, ["pair", "__part"]).select("pair", "row_value", "col_value")
    known = cells.select(*[F.col(c).alias(f"__{c}") for c in ("pair", "row_value", "col_value")], "n", "p")
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in ("pair", "row_value", "col_value")]
    rate = F.when(F.col("n") > 0, F.col("p") / F.col("n"))
    if fill is not None:
        rate = rate.otherwise(F.lit(float(fill)))
    return grid.join(known, same, "left").select(
        "pair", "row_value", "col_value", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), rate.cast("double").alias("rate"))
