"""Structured Streaming jobs over line feeds that arrive as Parquet files in a folder.

Each job reads new files as micro-batches and keeps its progress in a checkpoint folder, so
a stopped job restarted with the same checkpoint resumes where it left off: nothing is lost
and nothing is counted twice.

* `ingest_upload_stream` is stateless. Every micro-batch is parsed and typed, and valid
  records and quarantined lines go to `<table>/batch_id=N` and `<quarantine>/batch_id=N`.
  A replayed batch has the same id and the same lines and overwrites its own folder, which
  makes the sink idempotent.
* `score_upload_stream` writes the same way: each micro-batch's records with the predictions of a
  saved classifier, which is loaded once and never refitted.
* The counting jobs are stateful streaming aggregations. Each micro-batch appends the rows
  whose counts changed (update mode) with the batch id to a change log, and the current
  result is the latest row per key (`max_by(.., batch_id)`). The state store holds one row
  per key; the change log grows with the batches and the keys each one changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabloom import presets
from tabloom.ml import models as M
from tabloom.plans import listing as L
from tabloom.plans import upload as U
from tabloom.plans.text import words
from tabloom.plans.training import TrainingTable, saved_model
from tabloom.session import compiled_in_parts, new_output_dir
from tabloom.sources import csvline
from tabloom.sources.tables import dealt_out, table_path


@dataclass
class FeedSource:
    """A folder of Parquet files that a stream reads, oldest first."""

    folder: str
    glob: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


def table_source(spark: SparkSession, base: str, name: str) -> FeedSource:
    """A stored table read as a stream: the files of its folder, or its one file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return FeedSource(table_path(base, name)) if status.isDirectory() else FeedSource(base, f"{name}.parquet")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _start(stream: DataFrame, batch_fn, checkpoint: str, mode: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- telemetry upload ingestion


def parsed_batch(batch: DataFrame) -> DataFrame:
    """The parsed lines of a micro-batch, kept so that each line is parsed once and by any core.

    Unless they are kept, Spark moves the test for valid records, which parses the line, to before
    the lines are dealt out: the task that reads a file would parse all of it.
    """
    return U.parse(dealt_out(batch)).persist()


def ingest_upload_stream(
    spark: SparkSession,
    source: FeedSource,
    table: str,
    quarantine: str,
    checkpoint: str,
    schema,
    once: bool = True,
) -> StreamingQuery:
    """Parse the upload feed into the typed telemetry table and a quarantine table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_batch(batch)
        try:
            U.typed_from_parsed(parsed).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
            U.bad_from_parsed(parsed).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    stream = source.read(spark, schema)
    return _run(_start(stream, write_batch, checkpoint, "append", once), once)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested rows: line_id and the 83 typed columns (the batch id is dropped)."""
    return spark.read.parquet(table).drop("batch_id")


# ---------------------------------------------------------------- scoring uploaded devices


def score_upload_stream(
    spark: SparkSession,
    source: FeedSource,
    stored: TrainingTable,
    model: PipelineModel,
    table: str,
    checkpoint: str,
    schema,
    once: bool = True,
) -> StreamingQuery:
    """Score every valid record of the upload feed with a saved classifier as it arrives.

    Records are repaired and recoded with the levels of the stored training table the model was
    fitted on. Written per record: line_id, the label as read, the probability of a detection and
    the prediction, both NULL where a numeric feature has no value.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_batch(batch)
        records = stored.recode(U.typed_from_parsed(parsed)).withColumn("complete", stored.complete())
        scored = M.score(model, records, presets.TELEMETRY_LABEL, keep=["line_id", "complete"])
        known = lambda c: F.when(F.col("complete"), F.col(c)).alias(c)
        out = scored.select("line_id", presets.TELEMETRY_LABEL, known("probability"), known("prediction"))
        try:
            with compiled_in_parts(batch.sparkSession):
                out.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return _run(_start(source.read(spark, schema), write_batch, checkpoint, "append", once), once)


# ---------------------------------------------------------------- change-log results


def _append_changes(path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write_batch


def latest(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current result in a change log: for each key, the values of its latest batch."""
    log = spark.read.parquet(path)
    row = F.struct(*[F.col(v) for v in values])
    cur = log.groupBy(*keys).agg(F.max_by(row, F.col("batch_id")).alias("__cur"))
    return cur.select(*keys, *[F.col(f"__cur.{v}").alias(v) for v in values])


def word_count_stream(
    spark: SparkSession, source: FeedSource, changes: str, checkpoint: str, schema, once: bool = True
) -> StreamingQuery:
    """Running word counts over text lines."""
    stream = source.read(spark, schema)
    counts = stream.select(F.explode(words(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _run(_start(counts, _append_changes(changes), checkpoint, "update", once), once)


def upload_null_count_stream(
    spark: SparkSession, source: FeedSource, changes: str, checkpoint: str, schema, once: bool = True
) -> StreamingQuery:
    """Running valid-record and NULL counts of every typed telemetry column."""
    stream = source.read(spark, schema)
    typed = U.typed_records(stream)
    cols = presets.TELEMETRY_NAMES
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    counts = typed.agg(*aggs).withColumn("__key", F.lit(0))
    return _run(_start(counts, _append_changes(changes), checkpoint, "update", once), once)


def read_null_ratios(spark: SparkSession, changes: str) -> DataFrame:
    cols = presets.TELEMETRY_NAMES
    cur = latest(spark, changes, ["__key"], ["__rows", *cols])
    long = cur.unpivot(["__rows"], cols, "column", "n_null")
    return long.select(
        "column",
        F.col("__rows").cast("bigint").alias("n_rows"),
        F.col("n_null").cast("bigint").alias("n_null"),
        (F.col("n_null") / F.col("__rows")).alias("null_ratio"),
    )


def listing_value_stream(
    spark: SparkSession, source: FeedSource, changes: str, checkpoint: str, schema, once: bool = True
) -> StreamingQuery:
    """Running (position, value) record counts of the valid listing records."""
    stream = source.read(spark, schema)
    recs = csvline.valid_records(stream, L.WIDTH, L.HEADER)
    cells = recs.select(F.posexplode("fields").alias("position", "value"))
    counts = cells.groupBy(F.col("position").cast("int").alias("position"), "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _run(_start(counts, _append_changes(changes), checkpoint, "update", once), once)


def read_listing_profile(spark: SparkSession, changes: str, tokens: list[str] = presets.MISSING_TOKENS) -> DataFrame:
    dv = latest(spark, changes, ["position", "value"], ["n"])
    missing = F.col("value").isNull() | F.col("value").isin(*tokens)
    per = dv.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("n_missing"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    return per.select(
        "position",
        F.get(L.field_names(), F.col("position")).alias("field_name"),
        F.col("n_rows").cast("bigint"),
        F.col("n_missing").cast("bigint"),
        (F.col("n_missing") / F.col("n_rows")).alias("missing_ratio"),
        F.col("n_distinct").cast("bigint"),
    )


# ---------------------------------------------------------------- jobs over stored tables


def _schema(spark: SparkSession, base: str, name: str):
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet").schema


def upload_stream_ingest(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Stream the upload feed into the typed table; return the reported columns."""
    out = output or new_output_dir(spark, "upload_stream")
    name = "telemetry_upload_lines"
    ingest_upload_stream(spark, table_source(spark, base, name), f"{out}/table", f"{out}/quarantine",
                         f"{out}/checkpoint", _schema(spark, base, name))
    return read_ingested(spark, f"{out}/table").select(*U.REPORTED)


def upload_stream_score_devices(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Warn early: score every uploaded device record with the saved decision tree as the feed
    arrives; return the label as read, the probability of a detection and the prediction."""
    out = output or new_output_dir(spark, "upload_scores")
    name = "telemetry_upload_lines"
    stored, model = saved_model(spark, base, "tree")
    score_upload_stream(spark, table_source(spark, base, name), stored, model, f"{out}/table", f"{out}/checkpoint",
                        _schema(spark, base, name))
    return spark.read.parquet(f"{out}/table").drop("batch_id")


def upload_stream_null_ratios(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Stream the upload feed through running NULL counts of the 83 typed columns; return
    the current NULL ratio of each."""
    out = output or new_output_dir(spark, "upload_null_ratios")
    name = "telemetry_upload_lines"
    upload_null_count_stream(spark, table_source(spark, base, name), f"{out}/changes", f"{out}/checkpoint",
                             _schema(spark, base, name))
    return read_null_ratios(spark, f"{out}/changes")


def text_word_count_stream(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Stream text lines through running word counts; return the current count per word."""
    out = output or new_output_dir(spark, "word_count_stream")
    word_count_stream(spark, table_source(spark, base, "text_lines"), f"{out}/changes", f"{out}/checkpoint",
                      _schema(spark, base, "text_lines"))
    return latest(spark, f"{out}/changes", ["word"], ["n"])


def listing_stream_profile(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Stream listing lines through running (field, value) counts; return the current
    missing and distinct-value profile of every field."""
    out = output or new_output_dir(spark, "listing_stream_profile")
    listing_value_stream(spark, table_source(spark, base, "listing_lines"), f"{out}/changes", f"{out}/checkpoint",
                         _schema(spark, base, "listing_lines"))
    return read_listing_profile(spark, f"{out}/changes")
