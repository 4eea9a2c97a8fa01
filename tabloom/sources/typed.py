"""Typing of text fields against a fixed schema; unreadable values become NULL.

A schema is never inferred. Integers must be optionally signed decimal digits that fit the
column's width; floating-point columns take a plain decimal number. Anything else (`NA`,
`NaN`, `inf`, ` 12`, `1.5` in an integer column, `15,6`) gives NULL while the rest of the
row is kept. Spark's own casts trim blanks and accept `NaN`/`Infinity`, hence the guards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# \z, unlike $, does not overlook a line end after the value.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
}


def spark_type(name: str) -> T.DataType:
    try:
        return _SPARK_TYPES[name]
    except KeyError:
        raise ValueError(f"unknown column type {name!r}") from None


def schema_of(columns: list[tuple[str, str]]) -> T.StructType:
    """Nullable StructType from an ordered (name, type) list."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in columns])


def typed_value(text: Column, type_name: str, empty_is_null: bool = True) -> Column:
    """Read one text value as `type_name`, NULL when it does not read exactly."""
    if type_name == "string":
        if empty_is_null:
            return F.when(text != F.lit(""), text)
        return text
    if type_name in ("int", "long"):
        target = spark_type(type_name)
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))
    if type_name in ("float", "double"):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(spark_type(type_name)))
    raise ValueError(f"unknown column type {type_name!r}")


def type_fields(
    df: DataFrame, columns: list[tuple[str, str]], keep: list[str] | None = None
) -> DataFrame:
    """Project a `fields` array to typed, named columns, in schema order."""
    keep = keep or []
    out = [F.col(k) for k in keep]
    for i, (name, type_name) in enumerate(columns):
        out.append(typed_value(F.get(F.col("fields"), i), type_name).alias(name))
    return df.select(*out)


def read_typed_csv(spark, path: str, columns: list[tuple[str, str]], header_word: str | None = None):
    """Read CSV text files with a header against a fixed (name, type) schema.

    Lines are parsed one at a time (quotes honoured, nothing trimmed); blank, malformed,
    wrong-width and header lines are left out, and each field is typed by `typed_value`, so an
    unreadable value is NULL while the rest of its row is kept. The schema is never inferred.
    """
    from tabloom.sources import csvline

    header_word = header_word if header_word is not None else columns[0][0]
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    recs = csvline.valid_records(lines, len(columns), header_word)
    return type_fields(recs, columns)
