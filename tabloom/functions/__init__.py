"""Column expressions. Each is a native Spark expression applied across whole tables; no Python UDFs."""

from tabloom.functions.cells import (
    blank_placeholders,
    canonicalize,
    encode_booleans,
    split_measure,
    strip_units,
    trim_ws,
)
from tabloom.functions.encode import dummy_columns
from tabloom.functions.numbers import as_text, intraday_return, plain_number, price_midpoint, rounded_ratio

__all__ = [
    "as_text",
    "blank_placeholders",
    "canonicalize",
    "dummy_columns",
    "encode_booleans",
    "intraday_return",
    "plain_number",
    "price_midpoint",
    "rounded_ratio",
    "split_measure",
    "strip_units",
    "trim_ws",
]
