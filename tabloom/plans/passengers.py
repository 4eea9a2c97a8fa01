"""Passenger-list jobs: column cuts, key lookups, first line per id and a cohort summary.

Lines are split on commas with no quote handling. Except for the plain column cut, each line
is first stripped of white space at both ends (a trailing carriage return included), and
header lines (first field `passenger_id`) are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom import presets
from tabloom.functions.cells import trim_ws
from tabloom.functions.numbers import plain_integer, plain_number
from tabloom.operators.keys import first_per_key, semi_join_keys
from tabloom.session import new_output_dir
from tabloom.sources.sinks import staged_with_text, tab_joined
from tabloom.sources.tables import read_table, select_positions, split_literal

HEADER = presets.PASSENGER_HEADER


def load_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "passenger_lines")


def load_keys(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "passenger_keys")


def split_trimmed(lines: DataFrame) -> DataFrame:
    """Add `parts`: the trimmed line split on ','; header lines are removed."""
    parts = split_literal(trim_ws(F.col("line")), ",")
    out = lines.withColumn("parts", parts)
    return out.filter(~F.get(F.col("parts"), 0).eqNullSafe(F.lit(HEADER)))


def part(i: int) -> Column:
    return F.get(F.col("parts"), i)


def clean_keys(keys: DataFrame) -> DataFrame:
    """Distinct non-empty keys, trimmed, as `key` text."""
    k = keys.select(trim_ws(F.col("key")).alias("key")).filter(F.col("key") != "")
    return k.distinct()


def passenger_select_columns(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Fields 0, 1, 9 and 11 of every raw line ('' past the end), written tab-separated."""
    cut = select_positions(load_lines(spark, base), [0, 1, 9, 11], ",", keep=["line_id"])
    path = output or new_output_dir(spark, "passenger_columns")
    return staged_with_text(cut, path, tab_joined("f0", "f1", "f9", "f11"), "passenger_columns")


def passenger_first_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The line with the smallest line_id for each passenger id."""
    lines = split_trimmed(load_lines(spark, base)).withColumn("passenger_id", part(0))
    lines = lines.filter(F.col("passenger_id") != "")
    first = first_per_key(lines.select("passenger_id", "line_id", "line"), "passenger_id", "line_id")
    return first.select("passenger_id", "line_id", "line")


def passenger_semi_join_keys(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose passenger id is in the key list; repeated keys do not repeat lines."""
    lines = split_trimmed(load_lines(spark, base)).withColumn("passenger_id", part(0))
    lines = lines.filter(F.col("passenger_id") != "")
    keys = clean_keys(load_keys(spark, base))
    return semi_join_keys(lines, keys, "passenger_id", "key").select("line_id", "passenger_id")


def passenger_keyed_extract(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Each listed passenger found with an age, once, with the survival flag of its first line.

    The key list is read once; the result is also written as tab-separated lines.
    """
    lines = split_trimmed(load_lines(spark, base))
    lines = lines.filter(F.coalesce(part(4), F.lit("")) != "")
    lines = lines.select(part(0).alias("passenger_id"), part(1).alias("survived"), "line_id")
    keys = clean_keys(load_keys(spark, base))
    found = semi_join_keys(lines, keys, "passenger_id", "key")
    out = first_per_key(found, "passenger_id", "line_id").select("passenger_id", "survived")
    path = output or new_output_dir(spark, "passenger_extract")
    return staged_with_text(out, path, tab_joined("passenger_id", "survived"), "passenger_extract")


def passenger_cohort_summary(spark: SparkSession, base: str, match: str = "male") -> DataFrame:
    """Survivors, rows matching `match` in field 3, all other rows, and mean age (2 places)."""
    lines = split_trimmed(load_lines(spark, base)).filter(F.size("parts") >= 5)
    return lines.agg(
        F.coalesce(F.sum(plain_integer(part(1))), F.lit(0)).cast("bigint").alias("survived_total"),
        F.count_if(part(3) == F.lit(match)).alias("n_match"),
        F.count_if(~(part(3) == F.lit(match))).alias("n_rest"),
        F.round(F.avg(plain_number(part(4))), 2).alias("avg_age"),
    )
