"""Quote-aware parsing of CSV text lines, one line at a time, inside the JVM.

Each line is parsed alone: comma separator, double-quote quoting (a quoted field may hold
commas, a doubled quote stands for one quote, the enclosing quotes are removed) and nothing
trimmed. A quote inside an unquoted field is an ordinary character.

Everything here is a Column expression built from `rlike`, `regexp_extract_all` and
`transform`, so parsing stays in whole-stage code and the line table is never shuffled.
Possessive quantifiers keep the Java regex engine linear on long lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.cells import WHITE_SPACE

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'[^",][^,]*+'
# A whole line of well-formed fields: quoted, unquoted or empty, joined by commas.
WELL_FORMED = rf"^(?:{_QUOTED}|{_UNQUOTED}|)(?:,(?:{_QUOTED}|{_UNQUOTED}|))*+\z"
# One field per match once a comma is put in front of the line.
_FIELD = rf",({_QUOTED}|[^,]*+)"
BLANK = rf"^{WHITE_SPACE}*\z"

REASON_BLANK = "blank"
REASON_MALFORMED = "malformed"
REASON_HEADER = "header"
REASON_FIELD_COUNT = "field_count"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Array of the field texts of a well-formed line, quotes removed.

    For a malformed line the array is best effort; check `is_well_formed` first.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK)


def is_well_formed(line: Column) -> Column:
    return line.rlike(WELL_FORMED)


def parse_lines(df: DataFrame, width: int, header_word: str, line: str = "line") -> DataFrame:
    """Add `fields` (array<string>), `n_fields` and `reason` to a table of text lines.

    `reason` is NULL for a valid record, else the first that applies of 'blank',
    'malformed', 'header' (first field exactly `header_word`) and 'field_count'
    (not exactly `width` fields). `n_fields` is NULL for blank and malformed lines.
    """
    text = F.col(line)
    fields = csv_fields(text)
    parsed = df.withColumn("_blank", is_blank(text)).withColumn(
        "_formed", is_well_formed(text)
    )
    usable = ~F.col("_blank") & F.col("_formed")
    parsed = parsed.withColumn("fields", F.when(usable, fields))
    parsed = parsed.withColumn("n_fields", F.size("fields").cast("int"))
    reason = (
        F.when(F.col("_blank"), F.lit(REASON_BLANK))
        .when(~F.col("_formed"), F.lit(REASON_MALFORMED))
        .when(F.get(F.col("fields"), 0) == F.lit(header_word), F.lit(REASON_HEADER))
        .when(F.col("n_fields") != F.lit(width), F.lit(REASON_FIELD_COUNT))
    )
    parsed = parsed.withColumn("reason", reason)
    parsed = parsed.withColumn("n_fields", F.when(usable, F.col("n_fields")))
    return parsed.drop("_blank", "_formed")


def valid_records(df: DataFrame, width: int, header_word: str, line: str = "line") -> DataFrame:
    """Rows of `df` that are valid `width`-field records, with their `fields` array."""
    parsed = parse_lines(df, width, header_word, line)
    return parsed.filter(F.col("reason").isNull()).drop("reason", "n_fields")


def quarantine(
    df: DataFrame, width: int, header_word: str, key: str = "line_id", line: str = "line"
) -> DataFrame:
    """One row per line that is not a valid record: key, reason and field count."""
    parsed = parse_lines(df, width, header_word, line)
    return parsed.filter(F.col("reason").isNotNull()).select(key, "reason", "n_fields")


def named_fields(df: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Project a `fields` array to one string column per name, by position."""
    keep = keep or []
    cols = [F.col(k) for k in keep]
    cols += [F.get(F.col("fields"), i).alias(name) for i, name in enumerate(names)]
    return df.select(*cols)


def read_csv_records(spark: SparkSession, path: str, names: list[str], header_word: str) -> DataFrame:
    """Text columns `names` from CSV files whose quoted values may hold line breaks.

    A line break inside quotes belongs to the value, one outside ends the record. Values are exact:
    nothing is trimmed, and an empty one is ''. Header records (first value `header_word`) and
    records with another number of values are left out. As a quote may open anywhere, a file is
    read from its start by one task; many files are read by many.
    """
    damaged = "_damaged"
    rows = (
        spark.read.schema(", ".join(f"`{name}` string" for name in [*names, damaged]))
        .option("columnNameOfCorruptRecord", damaged)
        .option("columnPruning", False)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .csv(path)
    )
    rows = rows.where(F.col(damaged).isNull())
    whole = rows.select(*[F.coalesce(F.col(f"`{name}`"), F.lit("")).alias(name) for name in names])
    return whole.where(F.col(f"`{names[0]}`") != header_word)
