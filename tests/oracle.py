"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if v is None:
        return ("null",)
    return ("s", str(v))


def _key(row):
    return tuple(_norm(v) for v in row)


def compare(spark_df, sql: str, base: str, tol: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result, empty when they agree."""
    cols, expected = duckdb_rows(sql, base)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    problems = []
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    g = sorted(got, key=lambda r: repr(_key(r)))
    e = sorted(expected, key=lambda r: repr(_key(r)))
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        problems.append(f"{c}: {a} vs {b}")
                    continue
                fx, fy = float(x), float(y)
                if math.isnan(fx) and math.isnan(fy):
                    continue
                if abs(fx - fy) > tol * max(1.0, abs(fy)):
                    problems.append(f"{c}: {a} vs {b}")
            elif _norm(x) != _norm(y):
                problems.append(f"{c}: {a} vs {b}")
        if len(problems) > 5:
            break
    return problems
