"""Telemetry CSV feed: parse raw upload lines into the typed 83-column table, quarantine the rest.

Each line is parsed alone as CSV (see `tabloom.sources.csvline`). A valid record has exactly
83 fields and is not the header line. Fields are typed against the fixed telemetry schema,
never inferred: an empty field is NULL, and a numeric field that does not read exactly
(`NA`, `NaN`, `inf`, ` 12`, `1.5` in an integer column, an integer beyond 32 bits) is NULL
while the rest of the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom import presets
from tabloom.operators import rates
from tabloom.plans.telemetry import PreparedTable, write_prepared
from tabloom.session import checkpointed, new_output_dir
from tabloom.sources import csvline
from tabloom.sources.sinks import write_parquet
from tabloom.sources.tables import read_lines, read_table
from tabloom.sources.typed import type_fields

WIDTH = len(presets.TELEMETRY_COLUMNS)
HEADER = presets.TELEMETRY_NAMES[0]

# The columns reported back by the ingest jobs (the written table holds all 83).
REPORTED = [
    "line_id", "machine_identifier", "av_sig_version", "smart_screen", "is_protected", "os_build",
    "city_identifier", "census_primary_disk_total_capacity", "census_total_physical_ram",
    "census_internal_primary_diagonal_display_size_in_inches", "census_internal_battery_number_of_charges",
    "has_detections",
]


def load_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "telemetry_upload_lines")


def parse(lines: DataFrame) -> DataFrame:
    """Feed lines with their `fields`, `n_fields` and `reason` (NULL for a valid record)."""
    return csvline.parse_lines(lines, WIDTH, HEADER)


def typed_from_parsed(parsed: DataFrame) -> DataFrame:
    recs = parsed.filter(F.col("reason").isNull())
    return type_fields(recs, presets.TELEMETRY_COLUMNS, keep=["line_id"])


def bad_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "reason", "n_fields")


def typed_records(lines: DataFrame) -> DataFrame:
    """line_id and the 83 typed telemetry columns for every valid record."""
    return typed_from_parsed(parse(lines))


def bad_lines(lines: DataFrame) -> DataFrame:
    """(line_id, reason, n_fields) for every line that is not a valid record."""
    return bad_from_parsed(parse(lines))


def telemetry_ingest_csv(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Append the typed records (line_id + 83 columns) to a table; return the reported columns."""
    path = output or new_output_dir(spark, "telemetry_ingested")
    write_parquet(typed_records(load_lines(spark, base)), path, mode="append")
    return spark.read.parquet(path).select(*REPORTED)


def telemetry_upload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines that are not valid records, with the reason and their field count."""
    return bad_lines(load_lines(spark, base))


def files_to_training_table(spark: SparkSession, files: str, output: str | None = None) -> DataFrame:
    """Turn raw telemetry CSV files into the stored model-ready table and its column roles.

    The files are read line by line with the fixed schema and typed once; screening, repairs and
    recoding then work as for the telemetry table. Returned: per kept categorical column and value,
    its stored rows and how many of them are detections.
    """
    path = output or new_output_dir(spark, "telemetry_from_files")
    lines = read_lines(spark, files).withColumnRenamed("value", "line")
    typed = checkpointed(type_fields(csvline.valid_records(lines, WIDTH, HEADER), presets.TELEMETRY_COLUMNS), "telemetry_from_files")
    prepared = PreparedTable(typed)
    table = write_prepared(prepared, spark, path)
    if not prepared.categorical:
        return spark.createDataFrame([], "column string, value string, n bigint, positives bigint")
    return rates.target_rates(table, prepared.categorical, presets.TELEMETRY_LABEL).drop("rate")
