"""Reference SQL (DuckDB dialect) for the quote jobs."""

from __future__ import annotations

_P = "string_split(line, ',')"
_NUM = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def _number(i: int) -> str:
    x = f"{_P}[{i + 1}]"
    return f"(CASE WHEN regexp_full_match({x}, {_NUM}) THEN TRY_CAST({x} AS DOUBLE) END)"


QUOTE_READ_DELIMITED_SQL = f"""
SELECT line_id, {_P}[1] AS symbol, {_P}[2] AS trade_date, {_P}[3] AS open_px, {_P}[4] AS high_px,
       {_P}[5] AS low_px, {_P}[6] AS close_px, {_P}[7] AS volume
FROM quote_lines"""

# Half-up rounding of the decimal text of the quotient, as Spark's round does.
QUOTE_INTRADAY_RETURN_SQL = f"""
SELECT line_id, {_P}[1] AS symbol, {_P}[2] AS trade_date,
       round(CAST(CAST(({_number(5)} - {_number(2)}) / nullif({_number(2)}, 0) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE
         AS return_pct
FROM quote_lines"""

QUOTE_PRICE_MIDPOINT_SQL = f"""
SELECT line_id, {_P}[1] AS symbol, {_P}[2] AS trade_date, ({_number(2)} + {_number(5)}) / 2 AS midpoint
FROM quote_lines"""

QUOTE_DAILY_AVERAGE_RETURN_SQL = f"""
SELECT {_P}[1] AS symbol, {_P}[2] AS trade_date, count(*)::BIGINT AS n_lines, count(pct)::BIGINT AS n_returns, avg(pct) AS avg_return_pct
FROM (SELECT line, ({_number(5)} - {_number(2)}) / nullif({_number(2)}, 0) * 100 AS pct FROM quote_lines) GROUP BY 1, 2"""

QUOTE_MARKET_BETA_SQL = f"""
WITH days AS (SELECT * FROM ({QUOTE_DAILY_AVERAGE_RETURN_SQL}) WHERE trade_date IS NOT NULL AND avg_return_pct IS NOT NULL),
both_returns AS (SELECT *, avg(avg_return_pct) OVER (PARTITION BY trade_date) AS market FROM days)
SELECT symbol, count(*)::BIGINT AS n_days, avg(avg_return_pct) AS mean_return_pct,
       CASE WHEN var_pop(market) > 1e-20 * (1 + max(market * market)) THEN covar_pop(avg_return_pct, market) / var_pop(market) END AS beta
FROM both_returns GROUP BY symbol"""

QUERIES = {
    "quote_daily_average_return": QUOTE_DAILY_AVERAGE_RETURN_SQL,
    "quote_market_beta": QUOTE_MARKET_BETA_SQL,
    "quote_read_delimited": QUOTE_READ_DELIMITED_SQL,
    "quote_intraday_return": QUOTE_INTRADAY_RETURN_SQL,
    "quote_price_midpoint": QUOTE_PRICE_MIDPOINT_SQL,
}
