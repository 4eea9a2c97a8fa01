"""The corpus jobs: each applies one operator to a whole table and returns a compact digest.

Every job takes the session and the folder holding the tables. Jobs that need a tokenizer file
look for it in `tokenizers`, by default the folder named by the TOKENIZER_DIR environment
variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import exact_copies, licenses, line_quality, line_runs, main_text, near_copies, packing, piece_tokens, quality, repeated_bytes, secrets
from tabloom.sources.tables import table_path


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_token_digests(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and checksums of every document's SentencePiece ids and decoded text."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    coded = piece_tokens.encode_documents(documents(spark, base).select("doc_id", "text"), model)
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of the documents packed by binary lengths, with a checksum of its ids."""
    model = tokenizer_file("word_bpe_49k.json", tokenizers)
    pieces = packing.pack(documents(spark, base).select("doc_id", "text"), model)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge(documents(spark, base).select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts and a checksum of the pattern findings, and all spans."""
    found = secrets.find_secrets(documents(spark, base).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda x: x["kind"] != "learned")
    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def exact_copies_marked(spark: SparkSession, base: str) -> DataFrame:
    """For every document the one of its exact copies that stays, with a checksum of its text."""
    docs = documents(spark, base).select(
        "doc_id", "text", F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("text_sha256"))
    return exact_copies.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies_marked(spark: SparkSession, base: str) -> DataFrame:
    """For every document the smallest id among its near-copies, on three-word shingles at 85 %."""
    docs = documents(spark, base).select("doc_id", "text")
    return near_copies.mark_near_copies(docs, words=3, percent=85).select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = main_text.extract_pages(spark.read.parquet(table_path(base, "pages")).select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_line_runs(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every document that repeat an earlier run of 50 words or more, and a checksum of the rest."""
    cleaned = line_runs.remove_repeated_runs(documents(spark, base).select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "n_lines", F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines",
        F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("kept_sha256"))


def license_matches(spark: SparkSession, base: str) -> DataFrame:
    """License notices in every document, and how much of each notice it holds."""
    return licenses.find_licenses(documents(spark, base).select("doc_id", "text"), licenses.notices(spark))


def repeated_bytes_removed(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of every document that repeat earlier ones for 100 bytes or more, and a checksum of the rest."""
    cleaned = repeated_bytes.remove_repeated_bytes(documents(spark, base).select("doc_id", "text"))
    lengths = F.transform("removed", lambda x: x["end"] - x["start"])
    return cleaned.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones; the rest,
    chosen by the checksum of the id, are held out to measure it."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    docs = documents(spark, base).select("doc_id", "text", held_out)
    labels = spark.read.parquet(table_path(base, "labels")).select("doc_id", "quality")
    field = line_quality.fit(docs.where("not held_out"), labels)
    scored = docs.select("doc_id", "held_out", line_quality.quality_score(F.col("text"), field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
