"""Jobs without reference SQL: checked by laws, brute force, round trips and held-out accuracy."""

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from pyspark.ml import PipelineModel

from tabloom import presets
from tabloom.operators import profile as P
from tabloom.operators import rates
from tabloom.plans import listing, telemetry, training
from tabloom.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_level_counts_are_close_to_exact(spark, base):
    approx = {r.column: r for r in telemetry.telemetry_approx_level_stats(spark, base).collect()}
    exact = {r.column: r.n_levels for r in telemetry.telemetry_level_stats(spark, base).collect()}
    n = telemetry.load(spark, base).count()
    within = sum(abs(approx[c].approx_levels - exact[c]) <= 0.05 * exact[c] for c in exact)
    assert within >= 0.95 * len(exact)
    for c, levels in exact.items():
        if abs(levels - 0.85 * n) > 0.1 * 0.85 * n:
            assert approx[c].id_like == (levels * 100 > n * 85)


def test_listing_approx_distinct_counts_exact_when_small(spark, base):
    approx = {r.position: r.approx_distinct for r in listing.listing_approx_distinct_counts(spark, base).collect()}
    exact = {r.position: r.n_distinct for r in listing.listing_profile_report(spark, base).collect()}
    assert set(approx) == set(range(66))
    for p, e in exact.items():
        if e <= 100:
            assert approx[p] == e
        else:
            assert abs(approx[p] - e) <= 0.05 * e


def test_equal_rows_are_split_independently(spark, tmp_path):
    spark.createDataFrame([(1,)] * 2000, "x int").coalesce(3).write.parquet(str(tmp_path / "t.parquet"))
    rows = training.random_split(read_table(spark, str(tmp_path), "t", numbered=True)).groupBy("split").count().collect()
    assert all(abs(r["count"] - 2000 * {"train": 0.6, "test": 0.4}[r["split"]]) < 4 * math.sqrt(0.24 * 2000) for r in rows)
    # Files of one name in different folders number their rows differently.
    for part in "ab":
        spark.createDataFrame([(i,) for i in range(50)], "x int").coalesce(1).write.parquet(str(tmp_path / "u.parquet" / f"p={part}"))
        folder = tmp_path / "u.parquet" / f"p={part}"
        next(folder.glob("*.parquet")).rename(folder / "same.parquet")
        for crc in folder.glob(".*.crc"):
            crc.unlink()
    numbered = read_table(spark, str(tmp_path), "u", numbered=True)
    assert numbered.select("_row_key").distinct().count() == 100


def test_trained_model_is_saved_and_loaded(spark, base, tmp_path):
    path = str(tmp_path / "forest")
    rows = training.telemetry_train_stored_table(spark, base, "forest", output=path).collect()
    balance = {r.has_detections: r.n for r in training.prepared_class_balance(spark, base).collect()}
    for label, n in balance.items():
        assert sum(r.n_rows for r in rows if r.has_detections == label) == n
    assert all(0 <= r.n_correct <= r.n_rows and r.model == "forest" for r in rows)
    scored = training.training_table(spark, base).score(PipelineModel.load(path))
    assert scored.where("prediction = has_detections").count() == sum(r.n_correct for r in rows)
    with pytest.raises(ValueError):
        training.telemetry_train_stored_table(spark, base, "svm")


def test_information_of_made_up_columns(spark):
    """One column decides the label, one is half the story, one says nothing."""
    rows = [("x", "p", None, 1), ("x", "q", None, 1), ("y", "p", None, 0), ("y", "p", None, 0)]
    df = spark.createDataFrame(rows, "a string, b string, c string, y int")
    gain = {r.column: (r.n_levels, r.gain) for r in rates.mutual_information(df, ["a", "b", "c"], "y").collect()}
    assert gain["a"] == (2, 1.0) and gain["c"] == (1, 0.0)
    half = 0.25 * math.log2(0.25 / (0.75 * 0.5)) + 0.25 * math.log2(0.25 / (0.25 * 0.5)) + 0.5 * math.log2(0.5 / (0.75 * 0.5))
    assert gain["b"][0] == 2 and math.isclose(gain["b"][1], half)
    assert rates.mutual_information(df.limit(0), ["a"], "y").count() == 0


def test_prepared_table_round_trip(spark, base, tmp_path):
    out = telemetry.telemetry_prepare_training_table(spark, base, output=str(tmp_path / "prep"))
    prepared = telemetry.PreparedTable(telemetry.load(spark, base))
    assert out.columns == prepared.categorical + prepared.numeric + [presets.TELEMETRY_LABEL]
    assert out.exceptAll(prepared.table).count() == 0 and prepared.table.exceptAll(out).count() == 0
    nulls = out.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in out.columns]).collect()[0]
    assert all(v == 0 for v in nulls)
    roles = spark.read.parquet(str(tmp_path / "prep" / "roles")).collect()
    assert len(roles) == len(out.columns)


def test_prepared_shape_refuses_to_overwrite(spark, base, tmp_path):
    path = str(tmp_path / "shape")
    telemetry.telemetry_prepared_shape(spark, base, output=path).collect()
    with pytest.raises(Exception):
        telemetry.telemetry_prepared_shape(spark, base, output=path).collect()


def test_listing_clean_writes_what_it_returns(spark, base, tmp_path):
    path = str(tmp_path / "clean")
    table = listing.listing_clean(spark, base, output=path)
    assert len(table.columns) == 67  # line_id + 66 fields
    back = spark.read.option("quote", '"').option("escape", '"').csv(path)
    assert back.count() == table.count()
    assert len(back.columns) == 66
    dummy = table.select(*[c for c in table.columns if c[-1].isdigit() and c.rsplit("_", 1)[0] in
                           {presets.LISTING_FIELDS[p] for p, _ in presets.LISTING_VOCABULARIES}])
    assert len(dummy.columns) == 34


def test_cumulative_share_top_is_one(spark, base):
    cs = P.cumulative_share(P.value_counts(telemetry.load(spark, base), ["smart_screen", "os_build"]))
    tops = cs.groupBy("column").agg(F.max("cum_share").alias("m")).collect()
    assert all(math.isclose(r.m, 1.0) for r in tops)


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = training.random_split(df.repartition(1), 0.6, 11, key=["k"])
    b = training.random_split(df.repartition(9), 0.6, 11, key=["k"])
    assert a.exceptAll(b).count() == 0
    share = a.filter("split = 'train'").count() / 2000
    assert abs(share - 0.6) <= 4 * math.sqrt(0.24 / 2000)
