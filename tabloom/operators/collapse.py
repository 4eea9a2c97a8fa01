"""Applying a learned keep-set: unkept levels and NULL become one catch-all level."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabloom import presets

# Keep-sets up to this many levels in all are inlined as literal IN lists (the optimizer turns
# them into hash sets); larger ones are applied with joins, so nothing unbounded is collected.
MAX_LITERAL_LEVELS = 50_000

# A whole number as Spark writes it.
_WHOLE_NUMBER = re.compile("0|-?[1-9][0-9]*")


def collapse(
    df: DataFrame,
    keep: DataFrame,
    columns: list[str],
    other: str = presets.OTHER_LEVEL,
    max_literal: int = MAX_LITERAL_LEVELS,
) -> DataFrame:
    """Replace each listed column by its text if that is a kept level, else `other`.

    `keep` has (column, value). The result columns are strings and never NULL. Other
    columns pass through unchanged and keep their position.
    """
    keep = keep.select("column", "value").filter(F.col("column").isin(*columns))
    rows = keep.limit(max_literal + 1).collect()
    if len(rows) <= max_literal:
        levels: dict[str, list[str]] = defaultdict(list)
        for row in rows:
            levels[row["column"]].append(row["value"])
        return collapse_levels(df, levels, columns, other)
    return _collapse_by_join(df, keep, columns, other)


def collapse_levels(df: DataFrame, levels: dict[str, list[str]], columns: list[str],
                    other: str = presets.OTHER_LEVEL) -> DataFrame:
    """`collapse` with the kept levels already at hand, inlined as literal IN lists."""
    out = []
    for name in df.columns:
        if name in columns:
            text = F.col(name).cast("string")
            value, kept = text, levels.get(name, [])
            if isinstance(df.schema[name].dataType, IntegralType):  # only kept numbers have to become text
                value, kept = F.col(name), [int(v) for v in kept if v and _WHOLE_NUMBER.fullmatch(v) and -(1 << 63) <= int(v) < 1 << 63]
            expr = F.when(value.isin(*kept), text).otherwise(F.lit(other)) if kept else F.lit(other)
            out.append(expr.alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def apply_plan(df: DataFrame, plan, columns: list[str], other: str = presets.OTHER_LEVEL) -> DataFrame:
    """Collapse `columns` with a learned screening plan (collected levels, or a keep table)."""
    if plan.levels is not None:
        return collapse_levels(df, plan.levels, columns, other)
    return collapse(df, plan.keep, columns, other)


def _collapse_by_join(df: DataFrame, keep: DataFrame, columns: list[str], other: str) -> DataFrame:
    """Join-based collapse for keep-sets too large to inline; each join is an equi-join that
    adaptive execution broadcasts when the column's keep-set is small."""
    order = df.columns
    out = df
    for name in columns:
        flag = f"__kept_{name}"
        levels = keep.filter(F.col("column") == name).select(
            F.col("value").alias(f"__v_{name}"), F.lit(True).alias(flag)
        )
        out = out.join(levels, F.col(name).cast("string") == F.col(f"__v_{name}"), "left")
        text = F.col(name).cast("string")
        out = out.withColumn(name, F.when(F.col(flag), text).otherwise(F.lit(other))).drop(
            f"__v_{name}", flag
        )
    return out.select(*order)
