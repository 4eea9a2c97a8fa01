"""Key lookups and first-row-per-key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def semi_join_keys(df: DataFrame, keys: DataFrame, on: str, key: str = "key") -> DataFrame:
    """Rows of `df` whose `on` equals some key, compared as text; repeated keys do not
    multiply rows. No broadcast hint: adaptive execution broadcasts the key list when its
    measured size is under the threshold, and shuffles both sides otherwise."""
    k = keys.select(F.col(key).cast("string").alias("__key"))
    return df.join(k, F.col(on).cast("string") == F.col("__key"), "left_semi")


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per key: the row with the smallest `order_by`.

    An aggregate (`min_by` over a struct of the row) rather than a window, so rows of one key
    are combined map-side before the shuffle and a hot key never gathers in one task.
    """
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    first = df.groupBy(key).agg(F.min_by(row, F.col(order_by)).alias("__row"))
    return first.select(key, *[F.col(f"__row.{c}").alias(c) for c in others])


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "n") -> DataFrame:
    """Sum of `value` per exact (case-sensitive) `key`; partial sums are combined map-side."""
    return df.groupBy(key).agg(F.sum(value).alias(name))
