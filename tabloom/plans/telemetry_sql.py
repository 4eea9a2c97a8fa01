"""Reference SQL (DuckDB dialect) for the telemetry jobs, over a view named `telemetry`.

Each constant states, independently of the Spark code, what the job of the same name
returns; the tests run both and compare. Column lists are spelled out from the presets.
"""

from __future__ import annotations

from tabloom import presets

_CATS = presets.TELEMETRY_CATEGORICAL
_FEATS = presets.TELEMETRY_FEATURES
_NUMS = presets.TELEMETRY_NUMERIC
_ALL = presets.TELEMETRY_NAMES


def _in_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_SMART_SCREEN_CASE = (
    "CASE "
    + " ".join(
        f"WHEN smart_screen IN ({_in_list(spellings)}) THEN '{canonical}'"
        for canonical, spellings in presets.SMART_SCREEN_SYNONYMS.items()
    )
    + " ELSE smart_screen END"
)

REPAIRED_TELEMETRY_SQL = (
    f"SELECT * REPLACE (coalesce(is_protected, 0) AS is_protected, {_SMART_SCREEN_CASE} AS smart_screen) "
    "FROM telemetry"
)


def _value_counts(src: str) -> str:
    text = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _CATS)
    return (
        f"SELECT \"column\", value, count(*)::BIGINT AS n FROM "
        f"(SELECT {text} FROM {src}) UNPIVOT INCLUDE NULLS (value FOR \"column\" IN ({', '.join(_CATS)})) "
        f"GROUP BY ALL"
    )


def _null_counts(src: str, cols: list[str]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in cols)
    return (
        f"SELECT \"column\", n_null::BIGINT AS n_null, __rows::BIGINT AS n_rows FROM "
        f"(SELECT count(*) AS __rows, {counts} FROM {src}) "
        f"UNPIVOT INCLUDE NULLS (n_null FOR \"column\" IN ({', '.join(cols)}))"
    )


def _screen_ctes(src: str) -> str:
    """CTEs vc, ls, nulls, tot, verdicts, kept, cum, keep over the table `src`."""
    return f"""
src AS ({src}),
vc AS ({_value_counts('src')}),
tot AS (SELECT count(*)::BIGINT AS total_rows FROM src),
ls AS (SELECT "column", count(*)::BIGINT AS n_levels, max(n)::BIGINT AS max_rows FROM vc GROUP BY 1),
nulls AS ({_null_counts('src', _FEATS)}),
verdicts AS (
  SELECT nl."column",
         CASE WHEN nl."column" IN ({_in_list(_CATS)}) THEN 'categorical' ELSE 'numeric' END AS role,
         CASE WHEN (2 * nl.n_null * 10000 + tot.total_rows) // (2 * tot.total_rows) > 4000 THEN 'sparse'
              WHEN ls.n_levels * 100 > tot.total_rows * 85 THEN 'id_like'
              WHEN ls.max_rows * 100 > tot.total_rows * 85 THEN 'dominant'
              WHEN ls.max_rows * 100 < tot.total_rows * 5 THEN 'diffuse'
              ELSE 'kept' END AS verdict
  FROM nulls nl LEFT JOIN ls USING ("column") CROSS JOIN tot),
kept AS (SELECT "column" FROM verdicts WHERE role = 'categorical' AND verdict = 'kept'),
cum AS (
  SELECT vc.*, (sum(n) OVER (PARTITION BY "column" ORDER BY n DESC
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cum_n
  FROM vc WHERE "column" IN (SELECT "column" FROM kept)),
keep AS (
  SELECT "column", value, n, cum_n FROM cum CROSS JOIN tot
  WHERE value IS NOT NULL AND (cum_n * 100 <= tot.total_rows * 85 OR n * 100 >= tot.total_rows * 5))"""


_RAW = _screen_ctes("SELECT * FROM telemetry")
_REPAIRED = _screen_ctes(REPAIRED_TELEMETRY_SQL)

TELEMETRY_SHAPE_SQL = f"SELECT count(*)::BIGINT AS n_rows, {len(_ALL)}::INTEGER AS n_columns FROM telemetry"

TELEMETRY_CLASS_BALANCE_SQL = "SELECT has_detections, count(*)::BIGINT AS n FROM telemetry GROUP BY 1"

TELEMETRY_NULL_RATIOS_SQL = (
    f"SELECT \"column\", n_null, ((2 * n_null * 10000 + n_rows) // (2 * n_rows)) / 10000.0 AS null_ratio "
    f"FROM ({_null_counts('telemetry', _ALL)})"
)

TELEMETRY_VALUE_COUNTS_SQL = _value_counts("telemetry")

TELEMETRY_LEVEL_STATS_SQL = (
    f"SELECT \"column\", count(*)::BIGINT AS n_levels, max(n)::BIGINT AS max_level_rows "
    f"FROM ({_value_counts('telemetry')}) GROUP BY 1"
)

TELEMETRY_CUMULATIVE_SHARE_SQL = f"""
WITH vc AS ({_value_counts('telemetry')}), tot AS (SELECT count(*) AS total_rows FROM telemetry)
SELECT "column", value, n, n / tot.total_rows AS share,
       (sum(n) OVER (PARTITION BY "column" ORDER BY n DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / tot.total_rows AS cum_share
FROM vc CROSS JOIN tot"""

TELEMETRY_SCREEN_SPARSE_SQL = f"""
SELECT "column", ((2 * n_null * 10000 + n_rows) // (2 * n_rows)) / 10000.0 AS null_ratio,
       (2 * n_null * 10000 + n_rows) // (2 * n_rows) > 4000 AS dropped
FROM ({_null_counts('telemetry', _FEATS)})"""

_LS = f"""WITH vc AS ({_value_counts('telemetry')}), tot AS (SELECT count(*)::BIGINT AS total_rows FROM telemetry),
ls AS (SELECT "column", count(*)::BIGINT AS n_levels, max(n)::BIGINT AS max_level_rows FROM vc GROUP BY 1)"""

TELEMETRY_SCREEN_ID_LIKE_SQL = f"{_LS}\nSELECT \"column\", n_levels, n_levels * 100 > total_rows * 85 AS dropped FROM ls CROSS JOIN tot"

TELEMETRY_SCREEN_DOMINANT_SQL = (
    f"{_LS}\nSELECT \"column\", max_level_rows, max_level_rows * 100 > total_rows * 85 AS dropped FROM ls CROSS JOIN tot"
)

TELEMETRY_SCREEN_DIFFUSE_SQL = (
    f"{_LS}\nSELECT \"column\", max_level_rows, max_level_rows * 100 < total_rows * 5 AS dropped FROM ls CROSS JOIN tot"
)

TELEMETRY_SCREEN_VERDICTS_SQL = f"WITH {_RAW}\nSELECT \"column\", role, verdict FROM verdicts"

TELEMETRY_KEEP_SETS_SQL = f"WITH {_RAW}\nSELECT \"column\", value, n, cum_n FROM keep"

TELEMETRY_KEEP_SETS_REPAIRED_SQL = f"WITH {_REPAIRED}\nSELECT \"column\", value, n, cum_n FROM keep"

TELEMETRY_COLLAPSED_LEVEL_COUNTS_SQL = f"""WITH {_RAW}
SELECT k."column", count(keep.value)::BIGINT AS n_kept,
       (count(keep.value) + CASE WHEN coalesce(sum(keep.n), 0) < max(tot.total_rows) THEN 1 ELSE 0 END)::BIGINT AS n_levels
FROM kept k LEFT JOIN keep USING ("column") CROSS JOIN tot GROUP BY 1"""

TELEMETRY_COLLAPSED_TARGET_RATE_SQL = """
WITH lv AS (SELECT CAST(av_products_installed AS VARCHAR) AS value, count(*) AS n,
                   count(*) FILTER (WHERE has_detections = 1) AS positives FROM telemetry GROUP BY 1),
tot AS (SELECT count(*) AS total_rows FROM telemetry),
cum AS (SELECT lv.*, sum(n) OVER (ORDER BY n DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_n
        FROM lv),
lab AS (SELECT CASE WHEN value IS NOT NULL AND (cum_n * 100 <= total_rows * 85 OR n * 100 >= total_rows * 5) THEN value
                    ELSE 'zzz_others' END AS level, n, positives FROM cum CROSS JOIN tot)
SELECT level, sum(n)::BIGINT AS n, sum(positives)::BIGINT AS positives, sum(positives) / sum(n) AS rate
FROM lab GROUP BY 1"""


def _target_rates(cols: list[str]) -> str:
    text = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in cols)
    return f"""
SELECT "column", value, count(*)::BIGINT AS n, count(*) FILTER (WHERE y = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE y = 1) / count(*) AS rate
FROM (SELECT has_detections AS y, {text} FROM telemetry)
     UNPIVOT INCLUDE NULLS (value FOR "column" IN ({', '.join(cols)}))
GROUP BY 1, 2"""


TELEMETRY_TARGET_RATE_SQL = _target_rates(presets.TARGET_RATE_COLUMNS)

TELEMETRY_TARGET_RATE_ALL_SQL = _target_rates(_CATS)


def _pivot(src: str, row: str, col: str) -> str:
    return f"""
SELECT '{row}|{col}' AS pair, r.v AS row_value, c.v AS col_value, coalesce(cell.n, 0)::BIGINT AS n,
       coalesce(cell.p / cell.n, 0.0) AS rate
FROM (SELECT DISTINCT CAST({row} AS VARCHAR) AS v FROM {src}) r
CROSS JOIN (SELECT DISTINCT CAST({col} AS VARCHAR) AS v FROM {src}) c
LEFT JOIN (SELECT CAST({row} AS VARCHAR) AS rv, CAST({col} AS VARCHAR) AS cv, count(*) AS n,
                  count(*) FILTER (WHERE has_detections = 1) AS p FROM {src} GROUP BY 1, 2) cell
  ON cell.rv IS NOT DISTINCT FROM r.v AND cell.cv IS NOT DISTINCT FROM c.v"""


TELEMETRY_TARGET_RATE_PIVOT_SQL = "\nUNION ALL\n".join(_pivot("telemetry", a, b) for a, b in presets.TARGET_RATE_PAIRS)

TELEMETRY_SMART_SCREEN_CANONICAL_SQL = (
    f"SELECT smart_screen AS raw, {_SMART_SCREEN_CASE} AS canonical, count(*)::BIGINT AS n FROM telemetry GROUP BY 1"
)

TELEMETRY_REPAIR_APPLY_SQL = (
    f"SELECT machine_identifier, coalesce(is_protected, 0) AS is_protected, {_SMART_SCREEN_CASE} AS smart_screen "
    "FROM telemetry"
)

TELEMETRY_INDEX_CATEGORIES_SQL = f"""
SELECT "column", value, n,
       (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1)::INTEGER AS idx
FROM ({_value_counts('telemetry')}) WHERE value IS NOT NULL"""


def _numeric_ok(c: str) -> str:
    return (
        f"((SELECT verdict FROM verdicts WHERE \"column\" = '{c}') <> 'kept' "
        f"OR ({c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))))"
    )


_PREPARED_FILTER = " AND ".join(["has_detections IS NOT NULL"] + [_numeric_ok(c) for c in _NUMS])


def _collapsed(c: str) -> str:
    return (
        f"CASE WHEN CAST({c} AS VARCHAR) IN (SELECT value FROM keep WHERE \"column\" = '{c}') "
        f"THEN CAST({c} AS VARCHAR) ELSE 'zzz_others' END AS {c}"
    )


_PREPARED_COLS = sorted(set(presets.TARGET_RATE_COLUMNS) | {c for pair in presets.TARGET_RATE_PAIRS for c in pair})



def _prepared(columns: list[str], source: str = "telemetry") -> str:
    """CTEs up to `prepared`: the complete rows of `source` with the given columns collapsed."""
    return (
        f"{_RAW},\nprepared AS (SELECT has_detections, {', '.join(_collapsed(c) for c in columns)} "
        f"FROM {source} WHERE {_PREPARED_FILTER})"
    )


_PREPARED = _prepared(_PREPARED_COLS)
_REPAIRED_SOURCE = f"({REPAIRED_TELEMETRY_SQL})"

PREPARED_CLASS_BALANCE_SQL = f"WITH {_PREPARED}\nSELECT has_detections, count(*)::BIGINT AS n FROM prepared GROUP BY 1"

PREPARED_TARGET_RATE_SQL = f"""WITH {_PREPARED}
SELECT "column", value, count(*)::BIGINT AS n, avg(y) AS rate
FROM (SELECT has_detections AS y, {', '.join(presets.TARGET_RATE_COLUMNS)} FROM prepared)
     UNPIVOT INCLUDE NULLS (value FOR "column" IN ({', '.join(presets.TARGET_RATE_COLUMNS)}))
WHERE "column" IN (SELECT "column" FROM kept)
GROUP BY 1, 2"""


def _prepared_pivot(row: str, col: str) -> str:
    body = _pivot("prepared", row, col)
    both = f"(SELECT count(*) FROM kept WHERE \"column\" IN ('{row}', '{col}')) = 2"
    return f"SELECT * FROM ({body}) WHERE {both}"


PREPARED_TARGET_RATE_PIVOT_SQL = f"WITH {_prepared(_PREPARED_COLS, _REPAIRED_SOURCE)}\n" + "\nUNION ALL\n".join(
    _prepared_pivot(a, b) for a, b in presets.TARGET_RATE_PAIRS
)

# The repaired model-ready rows of `telemetry`, as CTEs up to one named `prepared`.
PREPARED_TELEMETRY_CTES = _prepared(_CATS, _REPAIRED_SOURCE)

TELEMETRY_FEATURE_RELEVANCE_SQL = f"""WITH {PREPARED_TELEMETRY_CTES},
cells AS (SELECT "column", value, has_detections AS y, count(*) AS n
          FROM prepared UNPIVOT (value FOR "column" IN ({', '.join(_CATS)}))
          WHERE "column" IN (SELECT "column" FROM kept) GROUP BY ALL),
shares AS (SELECT "column", value, n / sum(n) OVER (PARTITION BY "column") AS p,
                  sum(n) OVER (PARTITION BY "column", value) / sum(n) OVER (PARTITION BY "column") AS p_value,
                  sum(n) OVER (PARTITION BY "column", y) / sum(n) OVER (PARTITION BY "column") AS p_label FROM cells)
SELECT "column", count(DISTINCT value)::BIGINT AS n_levels, sum(p * log2(p / (p_value * p_label))) AS gain
FROM shares GROUP BY 1"""

TELEMETRY_PREPARED_SHAPE_SQL = f"""WITH {_RAW}
SELECT (SELECT count(*) FROM telemetry)::BIGINT AS n_rows_raw,
       ((SELECT count(*) FROM verdicts WHERE verdict = 'kept') + 1)::INTEGER AS n_columns,
       (SELECT count(*) FROM telemetry WHERE {_PREPARED_FILTER})::BIGINT AS n_rows"""

_ORDER = ", ".join(
    f"('{c}', {i}, '{'categorical' if c in _CATS else 'numeric'}')" for i, c in enumerate(_CATS + _NUMS)
)

TELEMETRY_PREPARED_ROLES_SQL = f"""WITH {_RAW},
roles AS (SELECT * FROM (VALUES {_ORDER}) AS t("column", idx, role))
SELECT (row_number() OVER (ORDER BY idx) - 1)::INTEGER AS position, "column", role
FROM roles WHERE "column" IN (SELECT "column" FROM verdicts WHERE verdict = 'kept')
UNION ALL
SELECT (SELECT count(*) FROM verdicts WHERE verdict = 'kept')::INTEGER, 'has_detections', 'label'"""

QUERIES = {
    "telemetry_prepared_roles": TELEMETRY_PREPARED_ROLES_SQL,
    "telemetry_shape": TELEMETRY_SHAPE_SQL,
    "telemetry_class_balance": TELEMETRY_CLASS_BALANCE_SQL,
    "telemetry_null_ratios": TELEMETRY_NULL_RATIOS_SQL,
    "telemetry_value_counts": TELEMETRY_VALUE_COUNTS_SQL,
    "telemetry_level_stats": TELEMETRY_LEVEL_STATS_SQL,
    "telemetry_cumulative_share": TELEMETRY_CUMULATIVE_SHARE_SQL,
    "telemetry_screen_sparse": TELEMETRY_SCREEN_SPARSE_SQL,
    "telemetry_screen_id_like": TELEMETRY_SCREEN_ID_LIKE_SQL,
    "telemetry_screen_dominant": TELEMETRY_SCREEN_DOMINANT_SQL,
    "telemetry_screen_diffuse": TELEMETRY_SCREEN_DIFFUSE_SQL,
    "telemetry_screen_verdicts": TELEMETRY_SCREEN_VERDICTS_SQL,
    "telemetry_keep_sets": TELEMETRY_KEEP_SETS_SQL,
    "telemetry_keep_sets_repaired": TELEMETRY_KEEP_SETS_REPAIRED_SQL,
    "telemetry_collapsed_level_counts": TELEMETRY_COLLAPSED_LEVEL_COUNTS_SQL,
    "telemetry_collapsed_target_rate": TELEMETRY_COLLAPSED_TARGET_RATE_SQL,
    "telemetry_target_rate": TELEMETRY_TARGET_RATE_SQL,
    "telemetry_target_rate_all": TELEMETRY_TARGET_RATE_ALL_SQL,
    "telemetry_target_rate_pivot": TELEMETRY_TARGET_RATE_PIVOT_SQL,
    "telemetry_smart_screen_canonical": TELEMETRY_SMART_SCREEN_CANONICAL_SQL,
    "telemetry_repair_apply": TELEMETRY_REPAIR_APPLY_SQL,
    "telemetry_index_categories": TELEMETRY_INDEX_CATEGORIES_SQL,
    "prepared_class_balance": PREPARED_CLASS_BALANCE_SQL,
    "prepared_target_rate": PREPARED_TARGET_RATE_SQL,
    "prepared_target_rate_pivot": PREPARED_TARGET_RATE_PIVOT_SQL,
    "telemetry_prepared_shape": TELEMETRY_PREPARED_SHAPE_SQL,
    "telemetry_feature_relevance": TELEMETRY_FEATURE_RELEVANCE_SQL,
}
