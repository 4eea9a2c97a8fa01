"""Round trips through the readers and writers."""

import os

from pyspark.sql import functions as F

from tabloom.sources.sinks import tab_joined, write_delimited, write_parquet, write_text
from tabloom.sources.tables import read_delimited, read_lines, read_parquet


def test_text_lines_round_trip_keeps_blank_lines(spark, tmp_path):
    # Made-up lines for the test, including blank and white-space-only ones.
    lines = ["first line", "", "   ", "\tlast"]
    path = str(tmp_path / "lines")
    write_text(spark.createDataFrame([(x,) for x in lines], "v string").coalesce(1), path, "v")
    assert [r.value for r in read_lines(spark, path).collect()] == lines


def test_delimited_round_trip_keeps_spaces_quotes_and_empties(spark, tmp_path):
    rows = [("a", " b ", ""), ('x,"y"', "", "z")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = str(tmp_path / "csv")
    write_delimited(df.coalesce(1), path)
    back = (spark.read.option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path).fillna(""))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_parquet_refuses_to_overwrite(spark, tmp_path):
    import pytest

    df = spark.range(3)
    path = write_parquet(df, str(tmp_path / "t"))
    assert read_parquet(spark, path).count() == 3
    with pytest.raises(Exception):
        write_parquet(df, path)


def test_delimited_fields_by_position(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, "a,b,c,d")], "line_id long, line string")
    out = read_delimited(df, ["x", "y", "z"], ",", keep=["line_id"]).orderBy("line_id").collect()
    assert [(r.x, r.y, r.z) for r in out] == [("a", "b", None), ("a", "b", "c")]


def test_tab_joined_renders_nulls_as_empty(spark):
    df = spark.createDataFrame([("a", None, 1.5)], "a string, b string, c double")
    assert df.select(tab_joined("a", "b", "c")).collect()[0][0] == "a\t\t1.5"


def test_read_lines_of_a_folder(spark, tmp_path):
    folder = tmp_path / "many"
    folder.mkdir()
    for i in range(3):
        (folder / f"f{i}.txt").write_text(f"line {i}\n\nend\n")
    df = read_lines(spark, str(folder))
    assert df.count() == 9
    assert df.filter(F.col("value") == "").count() == 3
    assert os.path.isdir(str(folder))


def test_typed_csv_reader_types_exactly_and_skips_bad_lines(spark, tmp_path):
    from tabloom.sources.typed import read_typed_csv

    # Made-up CSV for the test: header, a good row, unreadable numbers, a short row, a blank line.
    path = tmp_path / "t.csv"
    path.write_text('id,n,x\na,1,2.5\n"b, c", 12,inf\nd,9999999999,1.5\ne,1\n\n')
    df = read_typed_csv(spark, str(path), [("id", "string"), ("n", "int"), ("x", "float")])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("a", 1, 2.5), ("b, c", None, None), ("d", None, 1.5)]


def test_command_line_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    from tabloom.__main__ import main
    from tabloom.jobs import available

    assert "telemetry_screen_verdicts" in available() and "upload_stream_ingest" in available()
    assert main(["--list"]) == 0
    assert "listing_profile_report" in capsys.readouterr().out
    out = str(tmp_path / "shape")
    assert main(["telemetry_shape", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).collect()[0].n_columns == 83


def test_line_end_inside_a_value_is_not_overlooked(spark):
    from tabloom.sources import csvline, typed

    # Lines as a Windows program would leave them, made up for the test.
    df = spark.createDataFrame([("1\r", '"c"\r'), ("1", '"c"')], "n string, line string")
    got = df.select(typed.typed_value(df.n, "int").alias("n"), csvline.is_well_formed(df.line).alias("ok")).collect()
    assert [tuple(r) for r in got] == [(None, False), (1, True)]


def test_pivot_of_many_levels_is_complete(spark):
    from tabloom.operators.rates import target_rate_pivot

    df = spark.range(10_050).selectExpr("id % 2 AS r", "id AS c", "1 AS y")
    out = target_rate_pivot(df, "r", "c", "y")
    assert out.count() == 2 * 10_050 and out.where("n = 1 and rate = 1.0").count() == 10_050


def test_streams_read_tables_of_several_files(spark, data_dir, tmp_path):
    from tabloom.plans import text
    from tabloom.streaming import feeds

    spark.read.parquet(f"{data_dir}/sf0.001/text_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/text_lines.parquet")
    streamed = feeds.text_word_count_stream(spark, str(tmp_path)).select("word", "n")
    batch = text.text_word_count(spark, str(tmp_path)).select("word", "n")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
