"""Per-line CSV parsing: validity reasons, field counts and field values."""

from pyspark.sql import functions as F

from tabloom.sources import csvline


def parse(spark, lines, width=3, header="h"):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    rows = csvline.parse_lines(df, width, header).orderBy("line_id").collect()
    return [(r["reason"], r["n_fields"], r["fields"]) for r in rows]


def test_reasons(spark):
    got = parse(spark, ["a,b,c", "a,,", '"a,b",c,d', "a,b", "a,b,c,d", "", "  \t", '"abc', '"a"b,c,d', "h,x,y", "h"])
    reasons = [g[0] for g in got]
    assert reasons == [None, None, None, "field_count", "field_count", "blank", "blank", "malformed",
                       "malformed", "header", "header"]
    assert [g[1] for g in got] == [3, 3, 3, 2, 4, None, None, None, None, 3, 1]


def test_field_values(spark):
    got = parse(spark, ['"a,b",c,""', '"x""y",z,w"v', ' a , b ,c'])
    assert got[0][2] == ["a,b", "c", ""]
    assert got[1][2] == ['x"y', "z", 'w"v']
    assert got[2][2] == [" a ", " b ", "c"]


def test_quarantine_lists_only_bad_lines(spark):
    df = spark.createDataFrame([(1, "a,b,c"), (2, ""), (3, "a")], "line_id long, line string")
    rows = csvline.quarantine(df, 3, "h").orderBy("line_id").collect()
    assert [(r.line_id, r.reason, r.n_fields) for r in rows] == [(2, "blank", None), (3, "field_count", 1)]


def test_named_fields(spark):
    df = spark.createDataFrame([(1, "a,b,c")], "line_id long, line string")
    recs = csvline.valid_records(df, 3, "h")
    out = csvline.named_fields(recs, ["x", "y", "z"], keep=["line_id"]).collect()[0]
    assert (out.line_id, out.x, out.y, out.z) == (1, "a", "b", "c")
    assert recs.select(F.size("fields")).collect()[0][0] == 3
