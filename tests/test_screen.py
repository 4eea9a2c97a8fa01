"""Screening verdicts and keep-sets on small tables with known level counts (100 rows each)."""

import pytest

from tabloom.operators.collapse import collapse
from tabloom.operators.screen import ScreeningProfile


def table(spark, counts):
    rows = []
    for value, n in counts:
        rows += [(value,)] * n
    return spark.createDataFrame(rows, "c string")


def singletons(k, prefix="s"):
    return [(f"{prefix}{i:03d}", 1) for i in range(k)]


CASES = [
    ([("a", 60), ("b", 20), ("c", 10), ("d", 6), ("e", 4)], "kept", {"a", "b", "c", "d"}),
    ([("a", 70), ("b", 4), ("c", 3), ("d", 3)] + singletons(20), "kept", {"a", "b", "c", "d"}),
    ([("a", 50), ("b", 30)] + [(f"t{i}", 4) for i in range(5)], "kept", {"a", "b"}),
    ([("a", 81), ("b", 4)] + singletons(15), "kept", {"a", "b"}),
    ([("a", 60), (None, 40)], "kept", {"a"}),
    ([("a", 59), (None, 41)], "sparse", None),
    ([("a", 85), ("b", 15)], "kept", {"a", "b"}),
    ([("a", 86), ("b", 14)], "dominant", None),
    (singletons(100), "id_like", None),
    ([(f"l{i}", 4) for i in range(25)], "diffuse", None),
    ([(f"l{i:02d}", 5) for i in range(20)], "kept", {f"l{i:02d}" for i in range(20)}),
]


@pytest.mark.parametrize("counts,verdict,kept", CASES)
def test_verdict_and_keep_set(spark, counts, verdict, kept):
    df = table(spark, counts)
    profile = ScreeningProfile(df, ["c"], ["c"])
    assert profile.verdicts().collect()[0]["verdict"] == verdict
    keep = {r["value"] for r in profile.keep_sets().collect()}
    assert keep == (kept or set())


def test_collapse_keeps_row_count_and_maps_null(spark):
    df = table(spark, [("a", 60), ("e", 4), (None, 36)])
    keep = spark.createDataFrame([("c", "a")], "column string, value string")
    out = collapse(df, keep, ["c"])
    got = {r["c"]: r["count"] for r in out.groupBy("c").count().collect()}
    assert got == {"a": 60, "zzz_others": 40}


def test_collapse_by_join_matches_literal_lists(spark):
    df = table(spark, [("a", 3), ("b", 2), (None, 1)])
    keep = spark.createDataFrame([("c", "a"), ("c", "b")], "column string, value string")
    small = sorted(r["c"] for r in collapse(df, keep, ["c"]).collect())
    joined = sorted(r["c"] for r in collapse(df, keep, ["c"], max_literal=0).collect())
    assert small == joined == ["a", "a", "a", "b", "b", "zzz_others"]


def test_learned_plan_with_and_without_collected_levels(spark):
    from tabloom.operators.collapse import apply_plan

    df = table(spark, [("a", 60), ("b", 20), ("c", 10), ("d", 6), ("e", 4)])
    profile = ScreeningProfile(df, ["c"], ["c"])
    small = profile.learn(max_levels=100)
    large = profile.learn(max_levels=0)
    assert small.levels == {"c": ["a", "b", "c", "d"]} or sorted(small.levels["c"]) == ["a", "b", "c", "d"]
    assert large.levels is None and large.verdicts == small.verdicts
    one = sorted(r["c"] for r in apply_plan(df, small, ["c"]).collect())
    two = sorted(r["c"] for r in apply_plan(df, large, ["c"]).collect())
    assert one == two and one.count("zzz_others") == 4
