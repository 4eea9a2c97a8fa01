"""Numeric reading and arithmetic on text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.sources.typed import DECIMAL_TEXT, INTEGER_TEXT


def plain_number(c: Column) -> Column:
    """The text as a double if it is a plain decimal number (sign, digits, fraction), else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def plain_integer(c: Column, type_name: str = "bigint") -> Column:
    """The text as an integer if it is optionally signed digits that fit, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def price_midpoint(a: Column, b: Column) -> Column:
    """Mean of two prices given as text; NULL when either is absent or not a number."""
    return (plain_number(a) + plain_number(b)) / F.lit(2.0)


def intraday_return(open_px: Column, close_px: Column, digits: int | None = 2) -> Column:
    """(close - open) / open * 100, rounded half-up unless `digits` is None; NULL for a zero, absent
    or bad price."""
    o, c = plain_number(open_px), plain_number(close_px)
    percent = F.try_divide(c - o, F.when(o != 0, o)) * F.lit(100.0)
    return percent if digits is None else F.round(percent, digits)


def as_text(c: Column) -> Column:
    """A value as text: integers in plain decimal, strings as stored, NULL stays NULL."""
    return c.cast("string")


def rounded_ratio(num: Column, den: Column, places: int = 4) -> Column:
    """num / den rounded half-up to `places` decimals, computed exactly in integers.

    Rounding the binary quotient can land on the wrong side of a tie; this cannot. The whole
    number of units is (2*num*10^places + den) div (2*den), taken with `pmod` so that the
    final division is exact. NULL when den is not positive.
    """
    scale = 10 ** places
    q = num.cast("bigint") * F.lit(2 * scale) + den.cast("bigint")
    d = den.cast("bigint") * F.lit(2)
    units = F.round((q - F.pmod(q, d)) / d)
    return F.when(den > 0, units / F.lit(float(scale)))
