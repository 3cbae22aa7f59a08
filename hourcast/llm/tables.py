"""Corpus table schemas and readers. Each table is a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from hourcast.sources.tables import read_validated_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_validated_table(spark, tables_dir, name, SCHEMAS[name])


def in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in `fold` out of `of` folds. Uses CRC32 of its id so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string")) % of == fold
