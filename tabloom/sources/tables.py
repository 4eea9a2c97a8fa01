"""Readers for stored tables and raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    """Location of the Parquet table `name` under the folder `base`."""
    return f"{base.rstrip('/')}/{name}.parquet"


# A scan with at most this many splits holds at most this many times
# spark.sql.files.maxPartitionBytes, small enough to deal round-robin cheaply.
SMALL_SCAN_SPLITS = 4
# Most partitions a small table is dealt into.
MAX_SPREAD = 256


# Number of a stored row, fixed by its file's path below the table's folder and its place in it.
ROW_KEY = "_row_key"


def read_table(spark: SparkSession, base: str, name: str, spread: bool = True, numbered: bool = False) -> DataFrame:
    """Load a stored table with its own types.

    A Parquet file splits only at row groups, so a small table written as one row group
    scans in a single task even when Spark cuts the file into several splits (the others
    come back empty). With `spread`, a small table (at most `SMALL_SCAN_SPLITS` splits and
    fewer than the session's cores) is dealt round-robin over the cores (at most
    `MAX_SPREAD` partitions) once, so the CPU-heavy steps after it (stacking dozens of
    columns, regex parsing, model fitting) run in parallel. A larger table is read as it
    is, so no shuffle is added to large inputs. `numbered` adds `ROW_KEY`, which tells repeated
    rows apart and is the same in every session.
    """
    df = spark.read.parquet(table_path(base, name))
    if numbered:
        below = F.substring_index("_metadata.file_path", f"/{name}.parquet", -1)
        df = df.withColumn(ROW_KEY, F.xxhash64(below, "_metadata.row_index"))
    if spread:
        cores = min(spark.sparkContext.defaultParallelism, MAX_SPREAD)
        splits = df.rdd.getNumPartitions()
        if splits <= SMALL_SCAN_SPLITS and splits < cores:
            df = df.repartition(cores)
    return df


def dealt_out(df: DataFrame) -> DataFrame:
    """Rows of a scan with fewer splits than the session has cores, dealt round-robin over the cores.

    For rows that cost far more to work on than to move, such as lines to parse: a file splits only
    at its row groups, so one large file may otherwise be the work of a single task.
    """
    cores = min(df.sparkSession.sparkContext.defaultParallelism, MAX_SPREAD)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (`value`) per text line of a file or folder; blank lines are kept."""
    return spark.read.option("lineSep", "\n").text(path)


def split_literal(line, sep: str = ","):
    """Array of fields split on the literal `sep`, with no quote handling; empties kept."""
    return F.split(line, _escape(sep), -1)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def read_delimited(
    df: DataFrame, names: list[str], sep: str = ",", line: str = "line", keep: list[str] | None = None
) -> DataFrame:
    """Name the fields of delimited text lines by position. A field past the end is NULL."""
    keep = keep if keep is not None else [c for c in df.columns if c != line]
    parts = split_literal(F.col(line), sep)
    return df.select(*keep, *[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def select_positions(df: DataFrame, positions: list[int], sep: str = ",", line: str = "line",
                     prefix: str = "f", keep: list[str] | None = None) -> DataFrame:
    """Cut fields by 0-based position from raw lines; a position past the end gives ''."""
    keep = keep if keep is not None else [c for c in df.columns if c != line]
    parts = split_literal(F.col(line), sep)
    return df.select(*keep, *[F.coalesce(F.get(parts, p), F.lit("")).alias(f"{prefix}{p}") for p in positions])
