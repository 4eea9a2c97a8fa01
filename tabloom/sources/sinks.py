"""Writers. Every writer takes the destination as an argument and never deletes anything else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Save a table as Parquet; by default refuse to overwrite existing output."""
    df.write.mode(mode).parquet(path)
    return path


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> str:
    """Headerless delimited text that replaces earlier output.

    Values are written as they are: no trimming, empty text stays empty and a value that
    holds the separator or a quote is quoted with doubled quotes.
    """
    (
        df.write.mode(mode)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def write_text(df: DataFrame, path: str, column: str | Column, mode: str = "overwrite") -> str:
    """One text line per row from a single string column."""
    col = F.col(column) if isinstance(column, str) else column
    df.select(col.alias("value")).write.mode(mode).text(path)
    return path


def tab_joined(*cols: str | Column) -> Column:
    """Render columns as one tab-separated line; NULL renders as empty text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat_ws("\t", *[F.coalesce(t, F.lit("")) for t in texts])


def staged_with_text(df: DataFrame, path: str, line: Column, name: str = "result") -> DataFrame:
    """Stage `df` once in the shared folder, write its text rendering to `path` from the
    stage, and return the stage: the source is read and computed a single time."""
    from tabloom.session import checkpointed

    stage = checkpointed(df, name)
    write_text(stage, path, line)
    return stage
