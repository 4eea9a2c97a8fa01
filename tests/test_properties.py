"""Property checks: the line parser agrees with Python's csv module, and screening costs the
same number of Spark jobs whatever the number of columns."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.operators.screen import ScreeningProfile
from tabloom.sources import csvline

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\t-x1')), max_size=6)
RECORD = st.lists(FIELD, min_size=1, max_size=6)


def _encode(fields, quoting):
    buf = io.StringIO()
    csv.writer(buf, quoting=quoting, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=25, deadline=None)
@given(st.lists(RECORD, min_size=1, max_size=40), st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_parser_matches_python_csv(spark, records, quoting):
    lines = [_encode(r, quoting) for r in records]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: (r.reason, r.fields) for r in csvline.parse_lines(df, 6, "\u0000").collect()}
    for i, (line, record) in enumerate(zip(lines, records)):
        reason, fields = got[i]
        if line.strip() == "":
            assert reason == "blank"
            continue
        expected = next(csv.reader([line]))
        assert fields == expected == record
        assert reason == (None if len(record) == 6 else "field_count")


def _jobs_for(spark, columns):
    rows = [tuple(f"{c}{(i * 7 + j) % 5}" for j, c in enumerate(columns)) for i in range(60)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    sc = spark.sparkContext
    group = f"screen-{len(columns)}"
    sc.setJobGroup(group, "screening")
    try:
        profile = ScreeningProfile(df, columns, columns).materialize()
        kept = [r["column"] for r in profile.verdicts().collect() if r["verdict"] == "kept"]
        profile.keep_sets(kept=kept).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_screening_job_count_does_not_grow_with_columns(spark):
    few = _jobs_for(spark, [f"a{i}" for i in range(3)])
    many = _jobs_for(spark, [f"b{i}" for i in range(30)])
    assert few == many


def _brute_force(counts):
    """Verdict and kept levels computed directly from the screening rules."""
    n = sum(c for _, c in counts)
    nulls = sum(c for v, c in counts if v is None)
    levels = len(counts)
    top = max(c for _, c in counts)
    ratio_units = (2 * nulls * 10000 + n) // (2 * n)
    if ratio_units > 4000:
        return "sparse", set()
    if levels * 100 > n * 85:
        return "id_like", set()
    if top * 100 > n * 85:
        return "dominant", set()
    if top * 100 < n * 5:
        return "diffuse", set()
    kept = set()
    for v, c in counts:
        cum = sum(c2 for _, c2 in counts if c2 >= c)
        if v is not None and (cum * 100 <= n * 85 or c * 100 >= n * 5):
            kept.add(v)
    return "kept", kept


LEVEL_COUNTS = st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=12)


@settings(max_examples=20, deadline=None)
@given(LEVEL_COUNTS, st.integers(min_value=0, max_value=30))
def test_screening_rules_match_brute_force(spark, sizes, null_rows):
    counts = [(f"v{i}", c) for i, c in enumerate(sizes)]
    if null_rows:
        counts.append((None, null_rows))
    rows = [(v,) for v, c in counts for _ in range(c)]
    df = spark.createDataFrame(rows, "c string")
    profile = ScreeningProfile(df, ["c"], ["c"])
    verdict = profile.verdicts().collect()[0]["verdict"]
    kept = {r["value"] for r in profile.keep_sets().collect()}
    assert (verdict, kept) == _brute_force(counts)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10**12), st.integers(min_value=1, max_value=10**12)),
                min_size=1, max_size=50))
def test_rounded_ratio_matches_exact_half_up(spark, pairs):
    from fractions import Fraction

    from pyspark.sql import functions as F

    from tabloom.functions.numbers import rounded_ratio

    rows = [(min(a, b), b) for a, b in pairs]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"), 4)).collect()]
    for (a, b), g in zip(rows, got):
        units = int(Fraction(a, b) * 10000 + Fraction(1, 2))
        assert g == units / 10000.0
