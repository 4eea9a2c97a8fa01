"""Reference SQL (DuckDB dialect) for the listing jobs, over a view named `listing_lines`."""

from __future__ import annotations

from tabloom import presets
from tabloom.plans.csv_sql import parsed_lines_sql

_FIELDS = presets.LISTING_FIELDS
_RECS = f"recs AS (SELECT line_id, fields FROM ({parsed_lines_sql('listing_lines', 66, 'vin')}) WHERE reason IS NULL)"
_NAMES = "[" + ", ".join(f"'{n}'" for n in _FIELDS) + "]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"


def _base(x: str) -> str:
    return f"replace({_trim(x)}, '--', '')"


def _units(x: str, units: list[str]) -> str:
    return f"regexp_replace({x}, '([0-9]) (?:{'|'.join(units)})', '\\1', 'g')"


def _clean(x: str) -> str:
    u = _units(_base(x), presets.LISTING_UNITS)
    return f"regexp_replace(regexp_replace({u}, '(?i)false', '0', 'g'), '(?i)true', '1', 'g')"


def _measure(x: str, sep: str) -> tuple[str, str]:
    t = f"translate({_units(_base(x), ['RPM'])}, '\",', '')"
    parts = f"string_split({t}, '{sep}')"
    return (f"CASE WHEN len({parts}) = 2 THEN {parts}[1] END", f"CASE WHEN len({parts}) = 2 THEN {parts}[2] END")


_HP, _HP_RPM = _measure(f"fields[{presets.POWER_POSITION + 1}]", presets.POWER_SEPARATOR)
_TQ, _TQ_RPM = _measure(f"fields[{presets.TORQUE_POSITION + 1}]", presets.TORQUE_SEPARATOR)

LISTING_QUARANTINE_SQL = (
    f"SELECT line_id, reason, n_fields FROM ({parsed_lines_sql('listing_lines', 66, 'vin')}) WHERE reason IS NOT NULL"
)

_READ_COLS = ["vin", "back_legroom", "description", "exterior_color", "frame_damaged", "listing_id", "major_options",
              "maximum_seating", "mileage", "power", "price", "torque", "year"]

LISTING_READ_QUOTED_SQL = f"WITH {_RECS}\nSELECT line_id, " + ", ".join(
    f"fields[{_FIELDS.index(c) + 1}] AS {c}" for c in _READ_COLS
) + " FROM recs"

_EXPLODED = f"{_RECS},\nex AS (SELECT line_id, (generate_subscripts(fields, 1) - 1)::INTEGER AS position, unnest(fields) AS value FROM recs)"

LISTING_CELL_REWRITE_SQL = f"WITH {_EXPLODED}\nSELECT line_id, position, value AS raw, {_clean('value')} AS cleaned FROM ex"

LISTING_SPLIT_POWER_TORQUE_SQL = f"""WITH {_RECS}
SELECT line_id, {_HP} AS power_hp, {_HP_RPM} AS power_rpm, {_TQ} AS torque_lbft, {_TQ_RPM} AS torque_rpm,
       ({_HP}) IS NOT NULL AND ({_TQ}) IS NOT NULL AS complete
FROM recs"""


def _dummies(cell) -> str:
    cols = []
    for position, vocab in presets.LISTING_VOCABULARIES:
        v = cell(f"fields[{position + 1}]")
        listed = vocab[:-1]
        name = _FIELDS[position]
        for slot, level in enumerate(listed):
            cols.append(f"CASE WHEN {v} = '{level}' THEN 1 ELSE 0 END AS {name}_{slot}")
        in_listed = ", ".join(f"'{x}'" for x in listed)
        cols.append(f"CASE WHEN {v} NOT IN ('', '-', {in_listed}) THEN 1 ELSE 0 END AS {name}_{len(listed)}")
    return ",\n  ".join(cols)


LISTING_DUMMY_ENCODE_SQL = f"WITH {_RECS}\nSELECT line_id,\n  {_dummies(_base)}\nFROM recs"


def _number(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({x} AS DOUBLE) END"


LISTING_NUMERIC_TABLE_SQL = f"WITH {_RECS}\nSELECT line_id, " + ", ".join(
    f"{_number(_units(_base(f'fields[{p + 1}]'), presets.LISTING_UNITS))} AS {_FIELDS[p]}"
    for p in presets.LISTING_NUMERIC_POSITIONS
) + " FROM recs"

LISTING_DISTINCT_VALUES_SQL = f"""WITH {_EXPLODED}
SELECT position, {_NAMES}[position + 1] AS field_name, value, count(*)::BIGINT AS n FROM ex GROUP BY position, value"""

_MISSING = ", ".join(f"'{t}'" for t in presets.MISSING_TOKENS)

LISTING_PROFILE_REPORT_SQL = f"""WITH {_EXPLODED}
SELECT position, {_NAMES}[position + 1] AS field_name, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE value IS NULL OR value IN ({_MISSING}))::BIGINT AS n_missing,
       count(*) FILTER (WHERE value IS NULL OR value IN ({_MISSING})) / count(*) AS missing_ratio,
       count(DISTINCT value)::BIGINT AS n_distinct
FROM ex GROUP BY position"""

LISTING_CLEAN_COUNTS_SQL = f"""WITH p AS ({parsed_lines_sql('listing_lines', 66, 'vin')})
SELECT count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_valid,
       count(*) FILTER (WHERE reason IS NULL AND (({_HP}) IS NULL OR ({_TQ}) IS NULL))::BIGINT AS n_incomplete,
       count(*) FILTER (WHERE reason IS NULL AND ({_HP}) IS NOT NULL AND ({_TQ}) IS NOT NULL)::BIGINT AS n_written
FROM p"""

_KEPT = ", ".join(f"{_clean(f'fields[{p + 1}]')} AS {_FIELDS[p]}" for p in presets.LISTING_KEPT_POSITIONS)

# The cleaned table: kept fields rewritten, power and torque split, dummies of rewritten values.
LISTING_CLEAN_SQL = f"""WITH {_RECS}
SELECT line_id, {_KEPT},
       {_HP} AS power_hp, {_HP_RPM} AS power_rpm, {_TQ} AS torque_lbft, {_TQ_RPM} AS torque_rpm,
       {_dummies(_clean)}
FROM recs WHERE ({_HP}) IS NOT NULL AND ({_TQ}) IS NOT NULL"""

LISTING_HEAD_SAMPLE_SQL = f"SELECT line_id, line FROM listing_lines ORDER BY line_id LIMIT {presets.HEAD_SAMPLE_ROWS}"



def _number(name: str) -> str:
    x = _units(_base(f"fields[{_FIELDS.index(name) + 1}]"), presets.LISTING_UNITS)
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({x} AS DOUBLE) END)"


_NAME = {c: _trim(f"fields[{_FIELDS.index(c) + 1}]") for c in ("make_name", "model_name")}

LISTING_PRICE_COMPARISON_SQL = f"""WITH {_RECS},
cars AS (SELECT line_id, {_NAME['make_name']} AS make_name, {_NAME['model_name']} AS model_name,
                {_number('year')} AS year, {_number('price')} AS price FROM recs)
SELECT *, count(*) OVER alike AS n_like, median(price) OVER alike AS median_price, price / nullif(median(price) OVER alike, 0) AS price_ratio
FROM cars WHERE price IS NOT NULL AND year IS NOT NULL AND make_name NOT IN ('', '-', '--') AND model_name NOT IN ('', '-', '--')
WINDOW alike AS (PARTITION BY make_name, model_name, year)"""

QUERIES = {
    "listing_price_comparison": LISTING_PRICE_COMPARISON_SQL,
    "listing_quarantine": LISTING_QUARANTINE_SQL,
    "listing_read_quoted": LISTING_READ_QUOTED_SQL,
    "listing_cell_rewrite": LISTING_CELL_REWRITE_SQL,
    "listing_split_power_torque": LISTING_SPLIT_POWER_TORQUE_SQL,
    "listing_dummy_encode": LISTING_DUMMY_ENCODE_SQL,
    "listing_numeric_table": LISTING_NUMERIC_TABLE_SQL,
    "listing_distinct_values": LISTING_DISTINCT_VALUES_SQL,
    "listing_profile_report": LISTING_PROFILE_REPORT_SQL,
    "listing_stream_profile": LISTING_PROFILE_REPORT_SQL,
    "listing_clean_counts": LISTING_CLEAN_COUNTS_SQL,
    "listing_head_sample": LISTING_HEAD_SAMPLE_SQL,
    "listing_clean": LISTING_CLEAN_SQL,
}
