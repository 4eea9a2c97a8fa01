"""Cell rewrites, measure splits, dummies, canonical spellings and price arithmetic."""

from pyspark.sql import functions as F

from tabloom import presets
from tabloom.functions import (
    blank_placeholders,
    canonicalize,
    dummy_columns,
    encode_booleans,
    intraday_return,
    price_midpoint,
    rounded_ratio,
    split_measure,
    strip_units,
    trim_ws,
)


def one_col(spark, values, f):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(f(F.col("v"))).collect()]


def test_placeholders(spark):
    assert one_col(spark, ["--", "a--b", "-"], blank_placeholders) == ["", "ab", "-"]


def test_units_follow_digits_only(spark):
    got = one_col(spark, ["35.1 in", "5 seats", "2 inches", "built in", "18.5 gal", "5,750 RPM"], strip_units)
    assert got == ["35.1", "5", "2ches", "built in", "18.5", "5,750"]


def test_booleans_any_case_and_inside_words(spark):
    assert one_col(spark, ["True", "FALSE", "Trueno", "x"], encode_booleans) == ["1", "0", "1no", "x"]


def test_trim_removes_tabs_and_carriage_returns(spark):
    assert one_col(spark, [" \tFalse\t", "a b\r", ""], trim_ws) == ["False", "a b", ""]


def test_power_split(spark):
    df = spark.createDataFrame([("177 hp @ 5,750 RPM",), ("",), ("1 hp @ 2 hp @ 3",)], "v string")
    hp, rpm = split_measure(strip_units(F.col("v"), ["RPM"]), " hp @ ")
    assert [tuple(r) for r in df.select(hp, rpm).collect()] == [("177", "5750"), (None, None), (None, None)]


def test_dummy_slots(spark):
    vocab = dict(presets.LISTING_VOCABULARIES)[56]
    df = spark.createDataFrame([("CVT",), ("X",), ("-",), ("Others",), ("",), (None,)], "v string")
    rows = df.select(*dummy_columns(F.col("v"), vocab, "t")).collect()
    assert ["".join(str(x) for x in r) for r in rows] == ["00100", "00001", "00000", "00001", "00000", "00000"]


def test_canonical_spellings(spark):
    got = one_col(spark, ["OFF", "oFF", None, "", " Off", "Promprt"],
                  lambda c: canonicalize(c, presets.SMART_SCREEN_SYNONYMS))
    assert got == ["Off", "oFF", None, "Warn", " Off", "Prompt"]


def test_price_measures(spark):
    df = spark.createDataFrame([("10", "11"), ("8", "7"), ("0", "1"), ("x", "2"), ("", "n/a")], "o string, c string")
    rows = df.select(price_midpoint(F.col("o"), F.col("c")), intraday_return(F.col("o"), F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [(10.5, 10.0), (7.5, -12.5), (0.5, None), (None, None), (None, None)]


def test_rounded_ratio_is_exact_at_ties(spark):
    # 1/20000 = 0.00005 sits exactly on a tie at 4 places; half-up gives 0.0001.
    df = spark.createDataFrame([(1, 20000), (3, 8), (0, 5), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"), 4)).collect()]
    assert got == [0.0001, 0.375, 0.0, 0.6667]


def test_whole_token_rewrites(spark):
    got = one_col(spark, ["2 inches", "35.1 in", "5 in.", "Trueno", "true", "TRUE,false"],
                  lambda c: encode_booleans(strip_units(c, whole_token=True), whole_token=True))
    assert got == ["2 inches", "35.1", "5.", "Trueno", "1", "1,0"]
