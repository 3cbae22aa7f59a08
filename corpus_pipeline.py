"""Corpus pipeline from raw documents to packed training sequences: filter, deduplicate twice, mix and pack.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns. Each result is materialized to the cluster's shared storage, so losing an
executor only requires recomputing its partitions of one stage.

Null and empty texts pass through the three filters unchanged, are mixed like the rest of their source, and add no
tokens to a sequence. Long texts are evaluated in full and split only to fit a sequence. Ties are broken by the
smaller `doc_id`, and one copy of duplicate rows is kept. Extra columns pass through unchanged, regardless of name.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hourcast.llm import recipe
from hourcast.llm.frames import apply_preserving_columns, materialize
from hourcast.llm.minhash import MinHash
from hourcast.llm.mixing import mix_sources
from hourcast.llm.near_duplicates import drop_near_duplicates
from hourcast.llm.substrings import remove_repeated_passages
from hourcast.llm.tables import read_corpus_table
from hourcast.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the confirmed examples in `labels`."""
    return drop_toxic(
        docs,
        recipe.build_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 35-word passages, and drop documents that have all their words removed."""

    def remove_passages(df: DataFrame) -> DataFrame:
        cleaned_df = remove_repeated_passages(df, window=35).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
        return cleaned_df.withColumn(
            "n_chars", expr("if(n_removed = 0, n_chars, length(text))")
        )

    return apply_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], remove_passages
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words, and shuffle the documents into shards."""
    plan = recipe.plan_weighted_mix(recipe.document_word_counts(docs))

    def mix_and_sort(df: DataFrame) -> DataFrame:
        return mix_sources(df, plan).sortWithinPartitions("shard", "position")

    return apply_preserving_columns(docs, ["doc_id", "source"], mix_and_sort)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences. Returns one row per chunk."""
    return recipe.pack_tokens(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
