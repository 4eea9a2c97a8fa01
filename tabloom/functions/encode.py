"""Fixed-vocabulary dummy coding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dummy_columns(c: Column, vocabulary: list[str], prefix: str, blanks: list[str] | tuple[str, ...] = ("", "-")) -> list[Column]:
    """One 0/1 int column per vocabulary slot, named `<prefix>_<slot>`.

    An exact, case-sensitive match sets its slot; NULL or a blank token sets none; any other
    value sets the last slot, so every block sums to 0 or 1.
    """
    listed = vocabulary[:-1]
    out = []
    for slot, level in enumerate(listed):
        out.append(F.when(c == F.lit(level), 1).otherwise(0).alias(f"{prefix}_{slot}"))
    other = c.isNotNull() & ~c.isin(*blanks) & ~c.isin(*listed)
    out.append(F.when(other, 1).otherwise(0).alias(f"{prefix}_{len(listed)}"))
    return out
