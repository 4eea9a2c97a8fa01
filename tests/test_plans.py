"""Plan shape: no Python in the hot path, no shuffle where none is needed, and results that
do not depend on how the input is partitioned."""

import os

from pyspark.sql import functions as F

from tabloom.operators.collapse import collapse_levels
from tabloom.operators.profile import value_counts
from tabloom.operators.rank import row_number_within
from tabloom.plans import listing, passengers, telemetry, upload


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_line_parsing(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for df in (listing.cleaned_table(listing.load_lines(spark, base)),
               upload.typed_records(upload.load_lines(spark, base))):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_listing_cleaner_does_not_shuffle(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "listing_lines.parquet"))
    assert "Exchange" not in plan(listing.cleaned_table(lines))


def test_value_counts_is_one_shuffle_and_partition_independent(spark, data_dir):
    df = telemetry.load(spark, os.path.join(data_dir, "sf0.001"))
    cols = ["smart_screen", "os_build", "census_os_version"]
    one = value_counts(df.repartition(1), cols)
    many = value_counts(df.repartition(7), cols)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    text = plan(value_counts(df, telemetry.CATEGORICAL))
    assert text.count("Exchange hashpartitioning") <= 1


def test_levels_are_counted_without_stacking_cells(spark):
    rows = [(7, "a", 0.5, True, 1), (-7, "a", None, None, 0), (None, "", 1e20, True, 1), (7, None, float("nan"), False, None)] * 3
    df = spark.createDataFrame(rows, "i bigint, s string, d double, b boolean, y int").repartition(2)
    columns = ["i", "s", "d", "b"]
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in columns], "y").unpivot(["y"], columns, "column", "value")
    assert "Expand" not in plan(value_counts(df, columns))
    assert sorted(map(str, value_counts(df, columns).collect())) == sorted(
        str(r).replace("count=", "n=") for r in stacked.groupBy("column", "value").count().collect())


def test_whole_numbers_are_recoded_as_their_text(spark):
    df = spark.createDataFrame([(5,), (-(2**63),), (12,), (None,)], "x bigint")
    got = collapse_levels(df, {"x": ["5", "012", "x", str(-(2**63)), "9" * 30]}, ["x"], "other")
    assert [r.x for r in got.collect()] == ["5", str(-(2**63)), "other", "other"]
    assert "cast(x" not in plan(got).split("IN", 1)[0].split("CASE WHEN", 1)[1]


def test_distributed_row_numbers_match_a_window(spark):
    from pyspark.sql import Window

    rows = [(g, v) for g in ("a", "b") for v in range(50)] + [("c", 1)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    ours = row_number_within(df, "g", [F.desc("v")], "rn")
    w = Window.partitionBy("g").orderBy(F.desc("v"))
    ref = df.withColumn("rn", F.row_number().over(w) - 1)
    assert ours.select("g", "v", "rn").exceptAll(ref).count() == 0


def test_semi_join_keys_are_trimmed_and_counted_once(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = passengers.passenger_semi_join_keys(spark, base)
    assert got.count() == got.select("line_id").distinct().count()


def test_keep_sets_do_not_depend_on_partitioning(spark, data_dir):
    from tabloom.operators.screen import ScreeningProfile

    df = telemetry.load(spark, os.path.join(data_dir, "odd"))
    one = ScreeningProfile(df.repartition(1), telemetry.CATEGORICAL, telemetry.FEATURES).keep_sets()
    many = ScreeningProfile(df.repartition(11), telemetry.CATEGORICAL, telemetry.FEATURES).keep_sets()
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_row_numbers_when_one_group_spans_many_partitions(spark):
    # One hot group holds most rows, so range partitioning splits it across tasks.
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6)
    out = row_number_within(df, "g", [F.asc("v")], "rn")
    bad = out.filter(F.col("rn") != F.col("v")).count()
    assert bad == 0 and out.count() == len(rows)
