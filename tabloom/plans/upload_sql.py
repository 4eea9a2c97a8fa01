"""Reference SQL (DuckDB dialect) for the telemetry feed jobs, over `telemetry_upload_lines`."""

from __future__ import annotations

from tabloom import presets
from tabloom.plans.csv_sql import parsed_lines_sql
from tabloom.plans.upload import REPORTED

_PARSED = parsed_lines_sql("telemetry_upload_lines", len(presets.TELEMETRY_COLUMNS), presets.TELEMETRY_NAMES[0])
_DUCK_TYPES = {"int": "INTEGER", "long": "BIGINT", "float": "FLOAT"}


def _typed(i: int, type_name: str) -> str:
    x = f"fields[{i + 1}]"
    if type_name == "string":
        return f"CASE WHEN {x} <> '' THEN {x} END"
    if type_name in ("int", "long"):
        return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {_DUCK_TYPES[type_name]}) END"
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST({x} AS {_DUCK_TYPES[type_name]}) END"
    )


_TYPES = dict(presets.TELEMETRY_COLUMNS)
_INDEX = {name: i for i, name in enumerate(presets.TELEMETRY_NAMES)}

TELEMETRY_INGEST_CSV_SQL = "SELECT line_id, " + ", ".join(
    f"{_typed(_INDEX[c], _TYPES[c])} AS {c}" for c in REPORTED if c != "line_id"
) + f" FROM ({_PARSED}) WHERE reason IS NULL"

TELEMETRY_UPLOAD_QUARANTINE_SQL = f"SELECT line_id, reason, n_fields FROM ({_PARSED}) WHERE reason IS NOT NULL"

_ALL_TYPED = ", ".join(f"{_typed(i, t)} AS {n}" for i, (n, t) in enumerate(presets.TELEMETRY_COLUMNS))
TYPED_UPLOADS_SQL = f"SELECT {_ALL_TYPED} FROM ({_PARSED}) WHERE reason IS NULL"
_NULLS = ", ".join(f"count(*) FILTER (WHERE {n} IS NULL) AS {n}" for n in presets.TELEMETRY_NAMES)

UPLOAD_STREAM_NULL_RATIOS_SQL = f"""
SELECT "column", __rows::BIGINT AS n_rows, n_null::BIGINT AS n_null, n_null / __rows AS null_ratio
FROM (SELECT count(*) AS __rows, {_NULLS} FROM ({TYPED_UPLOADS_SQL}))
UNPIVOT INCLUDE NULLS (n_null FOR "column" IN ({', '.join(presets.TELEMETRY_NAMES)}))"""

QUERIES = {
    "telemetry_ingest_csv": TELEMETRY_INGEST_CSV_SQL,
    "upload_stream_ingest": TELEMETRY_INGEST_CSV_SQL,
    "telemetry_upload_quarantine": TELEMETRY_UPLOAD_QUARANTINE_SQL,
    "upload_stream_null_ratios": UPLOAD_STREAM_NULL_RATIOS_SQL,
}
