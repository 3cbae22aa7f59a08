"""Tests for substring deduplication against a brute-force count of sliding word windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hourcast.llm import queries, substrings
from hourcast.llm.statements import REPEATED_PASSAGES_SQL
from hourcast.llm.substrings import CountMinSketch, remove_repeated_passages
from hourcast.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, collect_sorted_rows, run_duckdb_query


def assert_matches_brute_force(
    spark, texts: list[str | None], window: int, **options
) -> None:
    doc_words = [split_words(text) for text in texts]
    doc_windows = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(passage for windows in doc_windows for passage in windows)
    result_rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window, **options)
    )
    for row, words, windows in zip(result_rows, doc_words, doc_windows, strict=True):
        duplicate_positions = {
            start + offset
            for start, passage in enumerate(windows)
            if counts[passage] > 1
            for offset in range(window)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        assert [
            pos for span in row.removed for pos in range(span.start, span.end)
        ] == sorted(duplicate_positions)


@pytest.mark.parametrize(("window", "block_bytes"), [(1, 10**6), (5, 900), (7, 10**6)])
def test_removes_exactly_the_words_in_repeated_windows(spark, window, block_bytes):
    rng = random.Random(window)
    words = ("a", "A", "é", "観測", "a-word-of-over-sixteen-bytes")
    fragments = [word + separator for word in words for separator in (" ", "\n", "\t ")]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(150)]
    assert_matches_brute_force(
        spark, [*texts, *EDGE_CASE_TEXTS], window, block_bytes=block_bytes
    )


def test_removes_frequent_passage_including_at_end_of_long_document(spark):
    rng = random.Random(0)
    passage = generate_words(rng, 40)
    doc_words = [
        generate_words(rng, 50)
        + passage[: 34 if i % 3 else 40]
        + generate_words(rng, 9)
        for i in range(300)
    ]
    doc_words += [generate_words(rng, 100_000) + passage, ["again"] * 36, ["once"] * 35]
    assert_matches_brute_force(
        spark, [" ".join(words) for words in doc_words], 35, block_bytes=50_000
    )


def test_preserves_whitespace_around_remaining_text(spark):
    texts = [
        "keep\n\nx y  z\tthis ",
        " x y z\nend",
        "start\r\nx y z \n",
        " x y z ",
        "  clean\ttext\n",
        None,
    ]
    result_rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window=3)
    )
    assert [row.text for row in result_rows] == [
        "keep\n\nthis ",
        "end",
        "start",
        "",
        "  clean\ttext\n",
        None,
    ]


def test_handles_duplicates_null_ids_extra_columns_and_empty_input(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "c d"), (None, "e f")]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string"), "N_WORDS", "shard"
    )
    assert_conflicting_columns_preserved(
        result_df := remove_repeated_passages(docs, window=2)
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_words") == [
        (None, "c d", 2),
        (None, "e f", 2),
        (1, "", 2),
        (1, "", 2),
    ]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


@pytest.mark.parametrize("width", [7, 20_000])
def test_merged_sketch_never_underestimates_and_rarely_overestimates_when_wide(width):
    rng = np.random.default_rng(0)
    sketch = CountMinSketch(width)
    true_counts = np.zeros(50_000, int)
    for _ in range(5):
        keys = rng.choice(len(true_counts), 1000, replace=False)
        counts = rng.integers(1, 3, 1000)
        sketch.merge(keys.astype(np.uint32), counts.astype(np.uint8))
        true_counts[keys] += counts
    estimates = sketch.estimate(np.arange(len(true_counts), dtype=np.uint32))
    assert (estimates >= np.minimum(true_counts, 2)).all()
    assert width == 7 or (estimates[true_counts == 1] > 1).mean() < 0.02


def test_distinct_windows_are_independent_of_row_order_on_task_retry():
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=30)) for _ in range(50)]
    first, retried = (
        substrings._DistinctWindows.of(pa.table({"text": rows}), 6)
        for rows in (texts, texts[::-1])
    )
    assert (
        first.digests.tolist() == retried.digests.tolist()
        and first.counts.tolist() == retried.counts.tolist()
    )


def test_digests_with_same_first_half_remain_distinct():
    digests = np.array([[5, 2], [5, 1], [3, 9], [5, 2]], np.uint64)
    distinct, inverse_indices = substrings._deduplicate_digests(digests)
    assert (distinct.tolist(), inverse_indices.tolist()) == (
        [[3, 9], [5, 1], [5, 2]],
        [2, 1, 0, 2],
    )


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_duckdb_query(REPEATED_PASSAGES_SQL, sample_tables)
    actual = queries.repeated_passages(spark, sample_tables).toArrow()
    assert actual.schema.types == expected.schema.types and any(
        expected["n_removed"].to_pylist()
    )
    assert_same_table(actual, expected)
