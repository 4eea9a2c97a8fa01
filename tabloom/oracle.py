"""All reference SQL statements (DuckDB dialect), keyed by the job they describe.

The statements read views named after the tables (`telemetry`, `listing_lines`, ...). They
restate each job's result independently of the Spark code, for testing.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from tabloom.plans import listing_sql, passengers_sql, quotes_sql, telemetry_sql, text_sql, upload_sql

    out: dict[str, str] = {}
    for module in (telemetry_sql, listing_sql, upload_sql, passengers_sql, quotes_sql, text_sql):
        out.update(module.QUERIES)
    return out
