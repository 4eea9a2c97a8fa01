"""Structured Streaming jobs over folders of Parquet files: feed ingestion and running counts."""
