"""Tests for exact top-k search against a dense matrix multiplication reference."""

from __future__ import annotations

import numpy as np
import pytest

from hourcast.errors import SettingsError
from hourcast.llm import queries
from hourcast.llm.search import quantize, top_k
from hourcast.llm.statements import NEAREST_VECTORS_SQL
from hourcast.runtime import create_literal_df
from tests.llm.corpus import with_conflicting_columns, write_corpus_table
from tests.support import (
    assert_same_table,
    get_query_plan,
    collect_sorted_rows,
    run_duckdb_query,
)

SPARSE_VECTOR_SCHEMA = "vec_id bigint, terms array<int>, weights array<bigint>"


@pytest.mark.parametrize(
    ("k", "block_postings", "skip_own_id"),
    [(5, 10**6, True), (7, 200, True), (500, 500, False)],
)
def test_top_k_matches_full_sort_with_ties_and_negative_scores(
    spark, k, block_postings, skip_own_id
):
    rng = np.random.default_rng(0)
    dense = rng.integers(-2, 3, (300, 40)) * (rng.random((300, 40)) < 0.1)
    dense[::3] = dense[0]
    rows = [
        (vec_id, (1000 * np.flatnonzero(row)).tolist(), row[row != 0].tolist())
        for vec_id, row in enumerate(dense)
    ]
    vectors_df = create_literal_df(spark, rows, SPARSE_VECTOR_SCHEMA)
    expected = []
    for query_id in range(0, 300, 10):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(dense @ dense[query_id])
            if vec_id != query_id or not skip_own_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, skip_own_id, block_postings
    )
    assert collect_sorted_rows(result_df) == expected
    assert "Broadcast" not in get_query_plan(
        result_df
    ) and "Cartesian" not in get_query_plan(result_df)


def test_handles_invalid_rows_duplicates_extra_columns_and_empty_input(spark):
    valid_rows = [
        (1, [5, 5], [1, 2]),
        (2, [5], [-4]),
        (2, [5], [-4]),
        (2, [6], [9]),
        (3, [], []),
    ]
    invalid_rows = [
        (None, [5], [9]),
        (4, None, [9]),
        (5, [5], [None]),
        (6, [5, 6], [9]),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, valid_rows + invalid_rows, SPARSE_VECTOR_SCHEMA),
        "score",
        "rank",
        "column",
    )
    assert collect_sorted_rows(
        top_k(vectors_df.filter("vec_id = 1"), vectors_df, 9)
    ) == [(1, 1, 3, 0), (1, 2, 2, -12)]
    assert (
        top_k(vectors_df.limit(0), vectors_df, 3).collect()
        == top_k(vectors_df, vectors_df.limit(0), 3).collect()
        == []
    )


def test_large_scores_of_long_vectors_are_exact_and_overflow_raises(spark):
    terms, weight = list(range(100_000)), 3_000_001
    vectors_df = create_literal_df(
        spark,
        [(vec_id, terms, [weight] * len(terms)) for vec_id in range(2)],
        SPARSE_VECTOR_SCHEMA,
    )
    assert (
        collect_sorted_rows(top_k(vectors_df, vectors_df, 1), "score")
        == [(len(terms) * weight**2,)] * 2
    )
    overflow_df = create_literal_df(spark, [(0, [0], [2**32])], SPARSE_VECTOR_SCHEMA)
    with pytest.raises(SettingsError, match="too large"):
        top_k(overflow_df, overflow_df, 1)


@pytest.mark.parametrize("bits", [7, 15, 31])
def test_scores_are_exact_at_integer_type_boundaries(spark, bits):
    query_df = create_literal_df(
        spark, [(0, [3], [-1]), (1, [3], [1])], SPARSE_VECTOR_SCHEMA
    )
    for max_score in (2**bits - 2, 2**bits):
        vectors_df = create_literal_df(
            spark, [(2, [3], [max_score]), (3, [3], [-max_score])], SPARSE_VECTOR_SCHEMA
        )
        expected = [
            (0, 1, 3, max_score),
            (0, 2, 2, -max_score),
            (1, 1, 2, max_score),
            (1, 2, 3, -max_score),
        ]
        assert collect_sorted_rows(top_k(query_df, vectors_df, 2)) == expected


def test_sums_weights_of_duplicated_rare_term(spark):
    vectors_df = create_literal_df(
        spark,
        [(0, [0, 9, 0], [1, 1, 2]), *((vec_id, [9], [1]) for vec_id in range(1, 20))],
        SPARSE_VECTOR_SCHEMA,
    )
    assert collect_sorted_rows(
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 2, skip_own_id=False)
    ) == [(0, 1, 0, 10), (0, 2, 1, 1)]


def test_overflow_from_heavily_duplicated_term_raises(spark):
    duplicate_terms_df = create_literal_df(
        spark, [(0, [7] * 4096, [2**24] * 4096)], SPARSE_VECTOR_SCHEMA
    )
    with pytest.raises(SettingsError, match="too large"):
        top_k(duplicate_terms_df, duplicate_terms_df, 1, skip_own_id=False)


def test_quantize_rounds_down_and_drops_null_or_non_finite_vectors(spark, tmp_path):
    vectors = [
        [0.5, -0.001, 0.001],
        [],
        [1.0],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    tables_dir = write_corpus_table(spark, tmp_path, "embeddings", enumerate(vectors))
    quantized_df = quantize(
        with_conflicting_columns(
            spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "dense"
        )
    )
    assert collect_sorted_rows(quantized_df) == [
        (0, [0, 1], [32, -1]),
        (1, [], []),
        (2, [0], [64]),
    ]
    assert collect_sorted_rows(queries.nearest_vectors(spark, tables_dir)) == [
        (0, 1, 2, 2048),
        (0, 2, 1, 0),
    ]


def test_query_matches_reference_sql(spark, sample_tables):
    actual = queries.nearest_vectors(spark, sample_tables).toArrow()
    expected = run_duckdb_query(NEAREST_VECTORS_SQL, sample_tables)
    assert actual.schema.types == expected.schema.types
    assert_same_table(actual, expected)
