"""Jobs that read files: records over several lines, words by file, telemetry files, and prices."""

import math
import os

from pyspark.sql import functions as F

from tabloom.__main__ import main
from tabloom.plans import listing, prices, text, upload
from tabloom.sources.csvline import read_csv_records


def test_records_may_span_lines(spark, tmp_path):
    """Made-up files with line breaks, doubled quotes, carriage returns, and damaged records."""
    (tmp_path / "a.csv").write_bytes(b'id,note,n\n1,"two\nlines, ""quoted""",x\n 2 ,,\n\n3,too few\n4,too,many,values\n')
    (tmp_path / "b.csv").write_bytes(b'id,note,n\n5,"\n\n\r\n",""\nid,again,header\n6,5" wide,-')
    rows = {tuple(r) for r in read_csv_records(spark, str(tmp_path), ["id", "note", "n"], "id").collect()}
    assert rows == {("1", 'two\nlines, "quoted"', "x"), (" 2 ", "", ""), ("5", "\n\n\r\n", ""), ("6", '5" wide', "-")}
    assert read_csv_records(spark, str(tmp_path), ["id", "note", "n"], "id").select("n").count() == 4


def test_words_are_indexed_by_file(spark, tmp_path):
    names = {"a.txt": "the cat\tThe\n\nthe", "deep/er/b c+d%20é.txt": "cat\r\ncat,", "empty.txt": " \n\t"}
    for name, content in names.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(content, encoding="utf-8", newline="")
    rows = {tuple(r) for r in text.word_index(spark, str(tmp_path / "in")).collect()}
    other = "deep/er/b c+d%20é.txt"
    assert rows == {("the", "a.txt", 2, 1), ("The", "a.txt", 1, 1), ("cat", "a.txt", 1, 2), ("cat", other, 1, 2), ("cat,", other, 1, 1)}


def test_telemetry_files_give_one_result_however_lines_are_dealt(spark, data_dir, tmp_path):
    lines = upload.load_lines(spark, os.path.join(data_dir, "odd")).select("line")
    lines.coalesce(1).write.text(str(tmp_path / "one"))
    lines.repartition(7).write.text(str(tmp_path / "seven"))
    out = str(tmp_path / "out")
    one = upload.files_to_training_table(spark, str(tmp_path / "one"), out)
    seven = upload.files_to_training_table(spark, str(tmp_path / "seven"))
    assert one.count() > 0 and one.exceptAll(seven).count() == 0 and seven.exceptAll(one).count() == 0
    table = spark.read.parquet(f"{out}/table")
    roles = [r["column"] for r in spark.read.parquet(f"{out}/roles").orderBy("position").collect()]
    assert table.columns == roles and {r.n for r in one.groupBy("column").agg(F.sum("n").alias("n")).collect()} == {table.count()}
    try:
        upload.files_to_training_table(spark, str(tmp_path / "one"), out)
    except Exception as error:
        assert "exist" in str(error).lower()
    else:
        raise AssertionError("existing output was overwritten")


def test_price_model_report(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.1")
    rows = {r.split: r for r in prices.listing_price_model(spark, base, output=str(tmp_path / "model")).collect()}
    assert sum(r.n_rows for r in rows.values()) == prices.numeric_listings(listing.load_lines(spark, base)).count()
    assert rows["train"].n_rows > 1000 and all(r.mae <= r.rmse for r in rows.values())
    assert rows["test"].rmse <= 1.1 * rows["test"].baseline_rmse and rows["train"].rmse < rows["train"].baseline_rmse


def test_price_model_learns_a_made_up_rule(spark):
    """The price is ten times `a`, which a third of the rows lack; `b` never has a value."""
    rows = spark.range(900).selectExpr("id as line_id", "if(id % 3 = 0, null, double(id % 10)) as a", "double(null) as b", "10.0D * (id % 10) as price")
    scored = prices.fit_prices(rows).transform(rows)
    miss = scored.where("a is not null").agg(F.avg(F.abs(F.col("prediction") - F.col("price")))).collect()[0][0]
    assert miss < 18 and scored.count() == 900  # always guessing the mean misses by 25
    filled = scored.where("a is null").select("_a", "_b").distinct().collect()
    assert len(filled) == 1 and math.isclose(filled[0]["_a"], 4.5, abs_tol=0.1) and filled[0]["_b"] == 0


def test_streams_resume_from_the_command_line(spark, data_dir, tmp_path, capsys):
    base, work = os.path.join(data_dir, "sf0.001"), str(tmp_path / "work")
    for _ in range(2):
        assert main(["text_word_count_stream", base, "--work", work, "--show", "1"]) == 0
    batches = [name for name in os.listdir(f"{work}/changes") if name.startswith("batch_id=")]
    assert len(batches) == 1 and "only showing top 1 row" in capsys.readouterr().out
