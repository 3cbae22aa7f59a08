"""Tests for Order MinHash fingerprints against a reference that ranks every element under every hash function."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hourcast.llm.arrays import count_below
from hourcast.llm.fingerprints import (
    CHARACTER_PATTERN,
    OrderMinHash,
    signature_similarity,
    with_fingerprints,
)
from hourcast.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_query_plan, collect_sorted_rows


def compute_similarity_to_first(
    spark, texts, config: OrderMinHash = OrderMinHash(components=256)
) -> list[float]:
    first, *others = (
        np.array(row.signature)
        for row in collect_sorted_by_id(
            with_fingerprints(make_documents_df(spark, texts), config)
        )
    )
    return [(first == other).mean() for other in others]


def test_component_hashes_lowest_ranked_kmers_in_text_order(spark):
    def compute_hashes(hash_expr: str, rows: list[tuple], schema: str) -> list[int]:
        return [
            row[0]
            for row in create_literal_df(spark, rows, schema)
            .selectExpr(hash_expr)
            .collect()
        ]

    words = split_words(" ".join(random.Random(0).choices("abcd", k=300)))
    kmers = compute_hashes(
        "xxhash64(0, a, b)",
        list(zip(words, words[1:], strict=False)),
        "a string, b string",
    )
    kmer_counts, kmer_occurrences = Counter(), []
    for kmer in kmers:
        kmer_occurrences.append((kmer >> 30 << 30, kmer_counts[kmer]))
        kmer_counts[kmer] += 1
    ranks = compute_hashes(
        "xxhash64(kmer, occurrence)", kmer_occurrences, "kmer bigint, occurrence int"
    )
    kmer_tuples = []
    for offset in range(-(2**63), 2**63, 2**60):
        min_indices = sorted(
            range(len(ranks)),
            key=[(rank - offset) % 2**64 for rank in ranks].__getitem__,
        )[:3]
        kmer_tuples.append(([kmers[idx] for idx in sorted(min_indices)],))
    [actual] = with_fingerprints(
        make_documents_df(spark, [words]), OrderMinHash(tuple_length=3, components=16)
    ).collect()
    assert actual.signature == compute_hashes(
        "hash(kmers)", kmer_tuples, "kmers array<bigint>"
    )
    assert actual.fingerprint == "".join(
        f"{component % 2**32:08x}" for component in actual.signature
    )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(1)
    words = generate_words(rng, 1000)
    similarities = compute_similarity_to_first(
        spark,
        [
            words,
            *(
                replace_random_words(rng, words, n_changes)
                for n_changes in (0, 20, 100, 300, 1000)
            ),
        ],
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_detects_reordered_and_repeated_passages_despite_same_kmer_set(spark):
    words = generate_words(random.Random(2), 2000)
    texts = [words, words[1000:] + words[:1000], words * 2]
    reordered_score, repeated_score = compute_similarity_to_first(spark, texts)
    assert reordered_score == pytest.approx(
        0.5, abs=0.12
    ) and repeated_score == pytest.approx(0.25, abs=0.12)
    assert (
        compute_similarity_to_first(spark, texts[:2], OrderMinHash(tuple_length=1))[0]
        > 0.95
    )


def test_character_tokenization_handles_text_without_spaces(spark):
    text = "".join(
        chr(0x4E00 + offset) for offset in random.Random(3).choices(range(500), k=400)
    )
    config = OrderMinHash(kmer_length=3, token=CHARACTER_PATTERN)
    assert (
        0.8
        < compute_similarity_to_first(
            spark, [text, text[:200] + "🙂🙂🙂" + text[205:]], config
        )[0]
        < 1
    )


def test_suffix_of_long_repetitive_text_affects_similarity(spark):
    prefix = ["again"] * 100_000
    assert (
        0.05
        < compute_similarity_to_first(
            spark, [prefix + ["and"] * 100_000, prefix + ["or"] * 100_000]
        )[0]
        < 0.2
    )


def test_only_null_and_blank_texts_share_a_fingerprint(spark):
    result_df = with_fingerprints(make_documents_df(spark, EDGE_CASE_TEXTS))
    fingerprints = [row.fingerprint for row in collect_sorted_by_id(result_df)]
    assert (
        len(set(fingerprints[:3])) == 1
        and len(set(fingerprints)) == len(fingerprints) - 2
    )
    assert set(
        collect_sorted_rows(
            result_df.select(
                signature_similarity(col("signature"), col("signature")).alias("same")
            )
        )
    ) == {(1.0,)}


def test_handles_duplicates_extra_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_literal_df(spark, [(None, "a b c")] * 2, "doc_id bigint, text string"),
        "signature",
    )
    assert_conflicting_columns_preserved(result_df := with_fingerprints(docs_df))
    assert result_df.count() == 2 and result_df.distinct().count() == 1
    assert with_fingerprints(docs_df.limit(0)).collect() == []


def test_query_plan_has_no_python_udf_or_shuffle(spark, sample_tables):
    plan = get_query_plan(
        with_fingerprints(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    )
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_binary_search_counts_smaller_elements(spark):
    rows = [
        ([1, 3, 3, 5, 7, 7, 7, 9, 11][:length], value)
        for length in range(10)
        for value in range(13)
    ]
    df = create_literal_df(spark, rows, "numbers array<int>, value int")
    actual = [
        row[0] for row in df.select(count_below(col("numbers"), col("value"))).collect()
    ]
    assert actual == [
        sum(number < value for number in numbers) for numbers, value in rows
    ]
