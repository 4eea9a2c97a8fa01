"""Reference SQL (DuckDB dialect) for the passenger jobs."""

from __future__ import annotations

_TRIM = "regexp_replace(line, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
_LINES = f"lines AS (SELECT line_id, line, string_split({_TRIM}, ',') AS parts FROM passenger_lines WHERE string_split({_TRIM}, ',')[1] <> 'passenger_id')"
_KEYS = "keys AS (SELECT DISTINCT regexp_replace(key, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS k FROM passenger_keys WHERE regexp_replace(key, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') <> '')"

PASSENGER_SELECT_COLUMNS_SQL = """
SELECT line_id, coalesce(string_split(line, ',')[1], '') AS f0, coalesce(string_split(line, ',')[2], '') AS f1,
       coalesce(string_split(line, ',')[10], '') AS f9, coalesce(string_split(line, ',')[12], '') AS f11
FROM passenger_lines"""

PASSENGER_FIRST_PER_KEY_SQL = f"""WITH {_LINES}
SELECT parts[1] AS passenger_id, arg_min(line_id, line_id) AS line_id, arg_min(line, line_id) AS line
FROM lines WHERE parts[1] <> '' GROUP BY 1"""

PASSENGER_SEMI_JOIN_KEYS_SQL = f"""WITH {_LINES}, {_KEYS}
SELECT line_id, parts[1] AS passenger_id FROM lines WHERE parts[1] <> '' AND parts[1] IN (SELECT k FROM keys)"""

PASSENGER_KEYED_EXTRACT_SQL = f"""WITH {_LINES}, {_KEYS}
SELECT parts[1] AS passenger_id, arg_min(parts[2], line_id) AS survived
FROM lines WHERE coalesce(parts[5], '') <> '' AND parts[1] IN (SELECT k FROM keys) GROUP BY 1"""

_NUM = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

PASSENGER_COHORT_SUMMARY_SQL = f"""WITH {_LINES}
SELECT coalesce(sum(CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END), 0)::BIGINT
         AS survived_total,
       count(*) FILTER (WHERE parts[4] = 'male')::BIGINT AS n_match,
       count(*) FILTER (WHERE parts[4] <> 'male')::BIGINT AS n_rest,
       round(avg(CASE WHEN regexp_full_match(parts[5], {_NUM}) THEN TRY_CAST(parts[5] AS DOUBLE) END), 2) AS avg_age
FROM lines WHERE len(parts) >= 5"""

QUERIES = {
    "passenger_select_columns": PASSENGER_SELECT_COLUMNS_SQL,
    "passenger_first_per_key": PASSENGER_FIRST_PER_KEY_SQL,
    "passenger_semi_join_keys": PASSENGER_SEMI_JOIN_KEYS_SQL,
    "passenger_keyed_extract": PASSENGER_KEYED_EXTRACT_SQL,
    "passenger_cohort_summary": PASSENGER_COHORT_SUMMARY_SQL,
}
