"""Streams resume after a stop without losing or repeating lines, and equal the batch jobs."""

import os

from pyspark.sql import functions as F

from tabloom.plans import text, upload
from tabloom.plans.listing import profile_report
from tabloom.streaming import feeds


def land(spark, df, folder, parts):
    """Write `df` as `parts` files ordered by line_id into `folder`, one file per part."""
    bounds = df.agg(F.min("line_id"), F.max("line_id")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = df.filter((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step))
        path = os.path.join(folder, f"tmp-part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def publish(path, folder, i):
    """Move one written part's data file into the watched folder (an atomic rename)."""
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.rename(os.path.join(path, name), os.path.join(folder, f"feed-{i:03d}.parquet"))


def test_word_count_stream_resumes_without_double_counting(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    lines = text.load_lines(spark, base)
    feed = tmp_path / "feed"
    feed.mkdir()
    parts = land(spark, lines, str(tmp_path), 3)
    src = feeds.FeedSource(str(feed), max_files_per_trigger=1)
    changes, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")
    publish(parts[0], str(feed), 0)
    publish(parts[1], str(feed), 1)
    feeds.word_count_stream(spark, src, changes, ckpt, lines.schema)
    publish(parts[2], str(feed), 2)
    feeds.word_count_stream(spark, src, changes, ckpt, lines.schema)
    # A rerun with nothing new changes nothing.
    feeds.word_count_stream(spark, src, changes, ckpt, lines.schema)
    got = {r.word: r.n for r in feeds.latest(spark, changes, ["word"], ["n"]).collect()}
    want = {r.word: r.n for r in text.word_counts(lines).collect()}
    assert got == want


def test_upload_ingest_resumes_and_replays_idempotently(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    lines = upload.load_lines(spark, base)
    feed = tmp_path / "feed"
    feed.mkdir()
    parts = land(spark, lines, str(tmp_path), 4)
    src = feeds.FeedSource(str(feed), max_files_per_trigger=1)
    table, quarantine, ckpt = (str(tmp_path / n) for n in ("table", "quarantine", "ckpt"))
    for i in range(2):
        publish(parts[i], str(feed), i)
    feeds.ingest_upload_stream(spark, src, table, quarantine, ckpt, lines.schema)
    for i in range(2, 4):
        publish(parts[i], str(feed), i)
    feeds.ingest_upload_stream(spark, src, table, quarantine, ckpt, lines.schema)
    # Re-running the last batch (as after a crash before its commit) overwrites, never appends.
    last = max(int(p.split("=")[1]) for p in os.listdir(table) if p.startswith("batch_id="))
    redo = spark.read.parquet(os.path.join(str(feed), "feed-003.parquet"))
    upload.typed_records(redo).write.mode("overwrite").parquet(f"{table}/batch_id={last}")
    got = feeds.read_ingested(spark, table)
    assert got.count() == got.select("line_id").distinct().count()
    want = upload.typed_records(lines)
    assert sorted(got.columns) == sorted(want.columns)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
    bad = spark.read.parquet(quarantine).drop("batch_id")
    assert bad.count() == upload.bad_lines(lines).count()


def test_listing_stream_profile_equals_batch_profile(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    got = feeds.listing_stream_profile(spark, base, output=str(tmp_path / "out"))
    want = profile_report(spark.read.parquet(os.path.join(base, "listing_lines.parquet")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.count() == got.count() == 66


def test_stateful_profiles_resume_without_double_counting(spark, data_dir, tmp_path):
    from tabloom.operators.profile import null_counts
    from tabloom.plans import listing

    base = os.path.join(data_dir, "odd")
    for name, run, read, batch in [
        ("telemetry_upload_lines", feeds.upload_null_count_stream, feeds.read_null_ratios,
         lambda df: null_counts(upload.typed_records(df), [c for c in upload.typed_records(df).columns if c != "line_id"])),
        ("listing_lines", feeds.listing_value_stream, feeds.read_listing_profile,
         lambda df: listing.profile_report(df)),
    ]:
        lines = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        work = tmp_path / name
        feed = work / "feed"
        feed.mkdir(parents=True)
        parts = land(spark, lines, str(work), 3)
        src = feeds.FeedSource(str(feed), max_files_per_trigger=1)
        changes, ckpt = str(work / "changes"), str(work / "ckpt")
        publish(parts[0], str(feed), 0)
        run(spark, src, changes, ckpt, lines.schema)
        publish(parts[1], str(feed), 1)
        publish(parts[2], str(feed), 2)
        run(spark, src, changes, ckpt, lines.schema)
        run(spark, src, changes, ckpt, lines.schema)
        got = read(spark, changes)
        want = batch(lines)
        if name == "telemetry_upload_lines":
            got_rows = {r.column: (r.n_rows, r.n_null) for r in got.collect()}
            want_rows = {r.column: (r.n_rows, r.n_null) for r in want.collect()}
        else:
            got_rows = {r.position: (r.n_rows, r.n_missing, r.n_distinct) for r in got.collect()}
            want_rows = {r.position: (r.n_rows, r.n_missing, r.n_distinct) for r in want.collect()}
        assert got_rows == want_rows, name


def test_lines_of_one_file_are_parsed_by_every_core(spark, data_dir, tmp_path):
    lines = upload.load_lines(spark, os.path.join(data_dir, "sf0.01"))
    lines.coalesce(1).write.parquet(str(tmp_path / "feed"))
    table = str(tmp_path / "table")
    feeds.ingest_upload_stream(spark, feeds.FeedSource(str(tmp_path / "feed")), table, str(tmp_path / "bad"), str(tmp_path / "ckpt"), lines.schema)
    written = spark.read.parquet(table)
    assert written.count() == upload.typed_records(lines).count()
    assert written.select(F.input_file_name()).distinct().count() == spark.sparkContext.defaultParallelism


def test_devices_are_scored_once_with_the_saved_model(spark, data_dir, tmp_path):
    from tabloom.plans import training

    base = os.path.join(data_dir, "sf0.01")
    stored, model = training.saved_model(spark, base)
    saved = {p: os.stat(os.path.join(d, p)).st_mtime_ns for d, _, files in os.walk(os.path.dirname(stored.path)) for p in files}
    lines = upload.load_lines(spark, base)
    # Made-up repeats of valid lines, one with another label: the label must not change the score.
    records = upload.typed_records(lines).where("has_detections = 1").select("line_id").limit(3)
    again = lines.join(records, "line_id").select(
        (F.col("line_id") + 10_000_000).alias("line_id"), "received_at", F.regexp_replace("line", "1$", "0").alias("line"))
    lines = lines.unionByName(again)
    feed = tmp_path / "feed"
    feed.mkdir()
    parts = [tmp_path / f"part-{i}" for i in range(3)]
    for i, part in enumerate(parts):
        lines.where(F.pmod("line_id", F.lit(3)) == i).coalesce(1).write.parquet(str(part))
    src, table, ckpt = feeds.FeedSource(str(feed), max_files_per_trigger=1), str(tmp_path / "table"), str(tmp_path / "ckpt")
    publish(str(parts[0]), str(feed), 0)
    feeds.score_upload_stream(spark, src, stored, model, table, ckpt, lines.schema)
    publish(str(parts[1]), str(feed), 1)
    publish(str(parts[2]), str(feed), 2)
    for _ in range(2):  # the second run finds nothing new
        feeds.score_upload_stream(spark, src, *training.saved_model(spark, base), table, ckpt, lines.schema)
    rows = {r.line_id: r for r in spark.read.parquet(table).collect()}
    typed = upload.typed_records(lines)
    assert spark.read.parquet(table).count() == len(rows) == typed.count()
    missing = {r.line_id for r in typed.where(~stored.complete()).select("line_id").collect()}
    assert {k for k, r in rows.items() if r.probability is None} == missing == {k for k, r in rows.items() if r.prediction is None}
    known = [r for r in rows.values() if r.prediction is not None and r.has_detections is not None]
    assert all(r.prediction == (r.probability > 0.5) for r in known)
    for r in again.collect():
        one, two = rows[r.line_id], rows[r.line_id - 10_000_000]
        assert (one.has_detections, two.has_detections) == (0, 1) and one.probability == two.probability
    majority = max(sum(r.has_detections == y for r in known) for y in (0, 1)) / len(known)
    assert len(known) < 1000 or sum(r.prediction == r.has_detections for r in known) / len(known) >= majority - 0.02
    assert saved == {p: os.stat(os.path.join(d, p)).st_mtime_ns for d, _, files in os.walk(os.path.dirname(stored.path)) for p in files}
