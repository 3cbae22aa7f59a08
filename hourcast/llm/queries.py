"""Queries that apply the corpus operators to whole tables. Each takes a Spark session and the tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    trim,
)

from hourcast.llm import recipe
from hourcast.llm.language import fit_language_model, identify_languages
from hourcast.llm.minhash import MinHash
from hourcast.llm.mixing import mix_sources
from hourcast.llm.near_duplicates import near_duplicate_groups
from hourcast.llm.search import quantize, top_k
from hourcast.llm.substrings import remove_repeated_passages
from hourcast.llm.tables import in_fold, read_corpus_table
from hourcast.llm.texts import WHITESPACE_PATTERN
from hourcast.llm.toxicity import score_toxicity
from hourcast.runtime import create_literal_df


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document. A quarter are excluded from training and flagged as `held_out`."""
    docs = read_corpus_table(spark, tables, "documents").withColumn(
        "held_out", in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all sources and return each document's sampled word count (including repeats) and shard placements."""
    doc_sizes = recipe.document_word_counts(
        read_corpus_table(spark, tables, "documents")
    )
    plan = recipe.plan_weighted_mix(doc_sizes)
    # Union the mix with the full corpus before grouping to retain documents that were not sampled.
    copies = mix_sources(doc_sizes, plan).withColumn(
        "placement", struct("shard", "position")
    )
    by_document = copies.unionByName(doc_sizes, allowMissingColumns=True).groupBy(
        "doc_id", "source", "size"
    )
    doc_stats = by_document.agg(
        (col("size") * count("placement")).alias("taken"),
        sort_array(collect_list("placement")).alias("placements"),
    )
    rows = ((source.source, source.size, source.target) for source in plan.sources)
    sources = broadcast(
        create_literal_df(spark, rows, "name string, source_size bigint, target double")
    )
    return doc_stats.join(sources, col("source").eqNullSafe(col("name"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "placements"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score the toxicity of every document. A fifth are excluded from training and flagged as `held_out`."""
    docs = read_corpus_table(spark, tables, "documents").withColumn(
        "held_out", in_fold(0, of=5)
    )
    labels = read_corpus_table(spark, tables, "labels").filter(~in_fold(0, of=5))
    model = recipe.build_toxicity_model(docs.filter("NOT held_out"), labels)
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a hash of its remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text"), 35
    )
    normalized = trim(
        regexp_replace(
            coalesce("text", lit("")), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on three-word shingles, and flag one per group to keep."""
    docs = read_corpus_table(spark, tables, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=3, threshold=0.85))


def packed_documents(
    spark: SparkSession, tables: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens and return their placements."""
    return recipe.pack_tokens(read_corpus_table(spark, tables, "documents"), vocabulary)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 20 nearest neighbours by quantised inner product for each embedding whose id is divisible by 20."""
    vectors = quantize(read_corpus_table(spark, tables, "embeddings"), scale=64)
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


QUERIES = (
    document_languages,
    toxicity_scores,
    near_duplicates,
    repeated_passages,
    source_mix,
    packed_documents,
    nearest_vectors,
)
