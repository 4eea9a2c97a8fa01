"""Small worked examples, run through the jobs on tables the tests write themselves."""

import os

from pyspark.sql import functions as F

from tabloom.operators.keys import sum_by_key
from tabloom.plans import listing, passengers


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_passenger_lookup_and_summary(spark, tmp_path):
    # Made-up passenger lines for the test: a repeated id, an empty age, an unknown sex,
    # a trailing carriage return and a short line.
    lines = [
        "passenger_id,survived,pclass,sex,age",
        "1,0,3,male,20",
        "2,1,1,female,40",
        "3,1,3,female,25\r",
        "3,0,3,female,25",
        "5,0,3,male,",
        "7,1,1,unknown,56",
        "9,1",
    ]
    keys = ["1", " 3 ", "5", "7\t", "9", "", "01", "3"]
    base = str(tmp_path)
    write_table(spark, base, "passenger_lines", list(enumerate(lines)), "line_id long, line string")
    write_table(spark, base, "passenger_keys", list(enumerate(keys)), "line_id long, key string")

    found = passengers.passenger_keyed_extract(spark, base, output=str(tmp_path / "out"))
    assert sorted(tuple(r) for r in found.collect()) == [("1", "0"), ("3", "1"), ("7", "1")]

    summary = passengers.passenger_cohort_summary(spark, base).collect()[0]
    assert (summary.survived_total, summary.n_match, summary.n_rest) == (3, 2, 4)
    assert summary.avg_age == 33.2

    semi = passengers.passenger_semi_join_keys(spark, base).collect()
    assert sorted(r.line_id for r in semi) == [1, 3, 4, 5, 6, 7]

    first = {r.passenger_id: r.line_id for r in passengers.passenger_first_per_key(spark, base).collect()}
    assert first == {"1": 1, "2": 2, "3": 3, "5": 5, "7": 6, "9": 7}


def test_sum_by_key_and_code_point_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("b", 3), ("B", 1)], "word string, n long")
    out = sum_by_key(df, "word", "n").orderBy("word").collect()
    assert [tuple(r) for r in out] == [("B", 1), ("a", 1), ("b", 5)]


def test_missing_and_distinct_profile_of_odd_values(spark, tmp_path):
    # Made-up listing records: field 1 takes the values under test, the rest is filler.
    values = ["x", "x", "-", " ", "  ", '"1,5"']
    filler = ",".join(["f"] * 64)
    lines = [",".join(listing.FIELDS)] + [f"id{i},{v},{filler}" for i, v in enumerate(values)] + ["", '"broken']
    base = str(tmp_path)
    write_table(spark, base, "listing_lines", list(enumerate(lines)), "line_id long, line string")
    report = {r.position: r for r in listing.listing_profile_report(spark, base, output=str(tmp_path / "rep")).collect()}
    field = report[1]
    assert (field.n_rows, field.n_missing, field.n_distinct) == (6, 2, 5)
    assert abs(field.missing_ratio - 2 / 6) < 1e-12
    bad = {r.line_id: r.reason for r in listing.listing_quarantine(spark, base).collect()}
    assert bad == {0: "header", 7: "blank", 8: "malformed"}
    values_seen = {r.value for r in listing.listing_distinct_values(spark, base).filter(F.col("position") == 1).collect()}
    assert values_seen == {"x", "-", " ", "  ", "1,5"}
