"""The corpus pipeline: from raw documents to packed token sequences.

`STAGES` lists the stages in order. Each takes (spark, docs, folder of the tables), works on all
documents that the stage before it kept, and returns documents with the same columns; the last
one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import line_runs, near_copies, packing, quality, secrets
from tabloom.llm.jobs import documents, tokenizer_file
from tabloom.session import Stages

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or lie far from ordinary ones of their kind."""
    judged = quality.judge(docs.withColumn("_text", F.col("text"))).where("kept")
    return judged.withColumnRenamed("_text", "text").select(COLUMNS)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs of 50 words or more; documents left without a word go."""
    cleaned = line_runs.remove_repeated_runs(docs)
    return _counted(cleaned.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-copies."""
    marked = near_copies.mark_near_copies(docs.withColumn("_text", F.col("text"))).where("kept")
    return marked.withColumnRenamed("_text", "text").select(COLUMNS)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return _counted(secrets.redact(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and cut them into sequences of binary lengths."""
    return packing.pack(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near-duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what a stage returns is stored for the next one."""
    stages, docs, before = Stages(spark, "pipeline"), documents(spark, sf_dir), None
    for name, stage in STAGES:
        result = stages.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before is not None:
            stages.drop(before)
        docs = before = result
    return docs
