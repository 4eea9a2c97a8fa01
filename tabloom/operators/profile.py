"""Column profiles computed for many columns in one pass.

The core table is `value_counts`: each task counts the levels of every listed column block by
block, and one `groupBy(column, value)` adds these counts up. So a hot value (one key holding a
third of the rows) never lands in one task. Level counts, the largest level, null counts, shares
and keep-sets all follow from that table, so a profile of 74 columns costs one scan and one
shuffle, not 74 of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabloom.functions.numbers import rounded_ratio

# Keys that the levels of one count are dealt over when they look up its running total.
_PARTS = 32
# Rows of about this many bytes are counted at a time.
_BLOCK_BYTES = 32 << 20


def stacked_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form (column, value) with every listed column as text; NULL values are kept."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return text.unpivot([], columns, "column", "value")


def counted_levels(df: DataFrame, levels: dict[str, Column]) -> DataFrame:
    """Rows per name and value of `levels`, as text: (column, value, n).

    Stacking the columns would turn every cell into a row of its own. Here the cells of a block of
    rows are counted column by column, whole numbers as numbers, and only the counts are stacked.
    """
    names = list(levels)
    rows = df.select(*[c.alias(f"_{i}") for i, c in enumerate(levels.values())])
    plain = [f.name if isinstance(f.dataType, IntegralType) else F.col(f.name).cast("string").alias(f.name) for f in rows.schema]
    limit = _BLOCK_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(block: pa.Table) -> Iterator[pa.RecordBatch]:
            for i, name in enumerate(names):
                value, n = block[i].value_counts().flatten()
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(n)), value.cast(pa.string()), n], names=["column", "value", "n"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= limit:
                yield from counted(pa.Table.from_batches(held))
                held = []
        if held:
            yield from counted(pa.Table.from_batches(held))

    parts = rows.select(*plain).mapInArrow(count, "column string, value string, n bigint")
    return parts.groupBy("column", "value").agg(F.sum("n").alias("n"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per level of each column, NULL counted as a level: (column, value, n)."""
    return counted_levels(df, {c: F.col(c) for c in columns})


def level_stats(counts: DataFrame) -> DataFrame:
    """Per column: n_levels (NULL included), max_level_rows and n_rows from `value_counts`.

    Every row has exactly one level per column, so the n of a column sum to the table's rows.
    """
    return counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_levels"),
        F.max("n").alias("max_level_rows"),
        F.sum("n").alias("n_rows"),
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: n_null and n_rows, from one aggregate over the table (no shuffle of rows).

    A floating-point NaN is not NULL here; empty text is not NULL either.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    wide = df.agg(*aggs)
    long = wide.unpivot(["__rows"], columns, "column", "n_null")
    return long.select("column", F.col("n_null").cast("bigint"), F.col("__rows").alias("n_rows"))


def null_ratios(df: DataFrame, columns: list[str], places: int = 4) -> DataFrame:
    """Per column: n_null and null_ratio = n_null / rows, rounded half-up."""
    counts = null_counts(df, columns)
    return counts.select(
        "column", "n_null", rounded_ratio(F.col("n_null"), F.col("n_rows"), places).alias("null_ratio")
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def count_histogram(counts: DataFrame) -> DataFrame:
    """(column, n, cum_n): for each count that levels of a column have, the rows of all its levels
    with at least that count.

    It has at most sqrt(2 * rows) entries per column, so an id-like column with a level per row
    never becomes one huge window partition.
    """
    hist = counts.groupBy("column", "n").agg(F.count(F.lit(1)).alias("levels"))
    order = Window.partitionBy("column").orderBy(F.desc("n")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hist.select("column", "n", F.sum(F.col("n") * F.col("levels")).over(order).alias("cum_n"))


def cumulative_counts(counts: DataFrame) -> DataFrame:
    """Add cum_n: the rows of all levels of the same column with at least this level's n.

    Tied levels share one total, looked up in the histogram of counts. Nearly all levels of an
    id-like column have the same n, so each entry is repeated under several keys and the levels
    are dealt over these.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("_part")
    hist = count_histogram(counts).select("column", "n", "cum_n", parts)
    dealt = counts.withColumn("_part", F.pmod(F.xxhash64("value"), F.lit(_PARTS)).cast("int"))
    return dealt.join(hist, ["column", "n", "_part"]).drop("_part")


def cumulative_share(counts: DataFrame) -> DataFrame:
    """(column, value, n, share, cum_share), shares of the column's total rows."""
    totals = level_stats(counts).select("column", "n_rows")
    cum = cumulative_counts(counts).join(totals, "column")
    return cum.select(
        "column",
        "value",
        "n",
        (F.col("n") / F.col("n_rows")).alias("share"),
        (F.col("cum_n") / F.col("n_rows")).alias("cum_share"),
    )


def approx_level_stats(df: DataFrame, columns: list[str], rsd: float = 0.02) -> DataFrame:
    """Per column: approx_levels, a HyperLogLog++ estimate of distinct values plus one for NULL.

    The columns are stacked and grouped by column name, so each task keeps one fixed-size
    sketch per column and the shuffle carries one sketch per column and task, whatever the
    number of rows or levels. (One wide aggregate with a sketch per column would give the
    generated code tens of thousands of buffer fields.)
    """
    stacked = stacked_text(df, columns)
    return stacked.groupBy("column").agg(
        (F.approx_count_distinct("value", rsd) + F.max(F.col("value").isNull().cast("int")))
        .cast("bigint")
        .alias("approx_levels"),
        F.count(F.lit(1)).alias("n_rows"),
    )
