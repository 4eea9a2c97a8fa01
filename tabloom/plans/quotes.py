"""Daily stock-quote jobs: named fields, intraday return and price midpoint per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom import presets
from tabloom.functions.numbers import intraday_return, price_midpoint
from tabloom.session import checkpointed, new_output_dir
from tabloom.sources.sinks import staged_with_text, tab_joined
from tabloom.sources.tables import read_delimited, read_table, split_literal


def load_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quote_lines")


def quote_read_delimited(spark: SparkSession, base: str) -> DataFrame:
    """Fields 0 to 6 as text, split on ',' with no quote handling; absent fields are NULL."""
    return read_delimited(load_lines(spark, base), presets.QUOTE_FIELDS, ",", keep=["line_id"])


def _parts(spark: SparkSession, base: str) -> DataFrame:
    return load_lines(spark, base).withColumn("parts", split_literal(F.col("line"), ","))


def quote_intraday_return(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """(close - open) / open * 100 per line, rounded to 2 places; written one line per quote."""
    p = F.col("parts")
    out = _parts(spark, base).select(
        "line_id",
        F.get(p, 0).alias("symbol"),
        F.get(p, 1).alias("trade_date"),
        intraday_return(F.get(p, 2), F.get(p, 5)).alias("return_pct"),
    )
    path = output or new_output_dir(spark, "quote_returns")
    line = F.format_string("%s\t%s\t%s", F.coalesce("symbol", F.lit("")), F.coalesce("trade_date", F.lit("")),
                           F.coalesce(F.col("return_pct").cast("string"), F.lit("")))
    return staged_with_text(out, path, line, "quote_returns")


def quote_price_midpoint(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Mean of fields 2 and 5 per line, unrounded; written tab-separated."""
    p = F.col("parts")
    out = _parts(spark, base).select(
        "line_id",
        F.get(p, 0).alias("symbol"),
        F.get(p, 1).alias("trade_date"),
        price_midpoint(F.get(p, 2), F.get(p, 5)).alias("midpoint"),
    )
    path = output or new_output_dir(spark, "quote_midpoints")
    return staged_with_text(out, path, tab_joined("symbol", "trade_date", "midpoint"), "quote_midpoints")


def quote_daily_average_return(spark: SparkSession, base: str) -> DataFrame:
    """Mean intraday return of each stock on each day, with its lines and those with a return.

    Lines without a date form a group of their own; repeated lines count each time.
    """
    p = F.col("parts")
    lines = _parts(spark, base).select(
        F.get(p, 0).alias("symbol"), F.get(p, 1).alias("trade_date"), intraday_return(F.get(p, 2), F.get(p, 5), None).alias("pct"))
    return lines.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("pct").alias("n_returns"), F.avg("pct").alias("avg_return_pct"))


def quote_market_beta(spark: SparkSession, base: str) -> DataFrame:
    """How strongly each stock moves with the market: covariance of its daily average returns with
    the mean return of all stocks on the same days, divided by the variance of the latter.

    beta is NULL for a single day or a market that stood still, apart from rounding.
    """
    days = checkpointed(quote_daily_average_return(spark, base).where("trade_date is not null and avg_return_pct is not null"), "daily_returns")
    market = days.groupBy("trade_date").agg(F.avg("avg_return_pct").alias("market"))
    both = days.join(market, "trade_date")
    moved = F.var_pop("market") > F.lit(1e-20) * (1 + F.max(F.col("market") * F.col("market")))
    beta = F.when(moved, F.covar_pop("avg_return_pct", "market") / F.var_pop("market"))
    return both.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_days"), F.avg("avg_return_pct").alias("mean_return_pct"), beta.alias("beta"))
