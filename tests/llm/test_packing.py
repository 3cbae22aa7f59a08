"""Tests for best-fit sequence packing with multiple bin capacities."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from hourcast.errors import SettingsError
from hourcast.llm import queries
from hourcast.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    build_padded_sequences,
    pack_documents,
    group_into_sequences,
)
from hourcast.llm.tokens import token_count, token_ids
from hourcast.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import read_input, collect_sorted_rows, to_pandas

TOKEN_COUNT_SCHEMA = "doc_id bigint, n_tokens bigint"

# The middle capacity has the lowest cost per token.
COSTS = {4: 6.0, 10: 11.0, 20: 25.0}


def brute_force_best_fit(
    lengths: list[int], costs: dict[int, float]
) -> list[list[int]]:
    capacities, bins = [], []
    for length in lengths:
        free_space = [
            (size - sum(items), i)
            for i, (size, items) in enumerate(zip(capacities, bins, strict=True))
        ]
        if candidates := [entry for entry in free_space if entry[0] >= length]:
            bins[min(candidates)[1]].append(length)
        else:
            capacities.append(
                min(
                    (size for size in costs if size >= length),
                    key=lambda size: costs[size] / size,
                )
            )
            bins.append([length])
    return bins


@pytest.fixture(scope="module")
def tokens_of():
    """Return a reference encoder that loads the same vocabulary with Hugging Face tokenizers."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_new_bins_use_cheapest_capacity_per_token_and_shrink_to_fit():
    bin_ids, offsets, capacities = pack_best_fit([14, 8, 6, 3, 2], COSTS)
    assert (bin_ids.tolist(), offsets.tolist(), capacities.tolist()) == (
        [0, 1, 0, 2, 1],
        [0, 0, 14, 0, 8],
        [20, 10, 4],
    )


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_brute_force(seed):
    lengths = sorted(random.Random(seed).choices(range(1, 21), k=200), reverse=True)
    bin_ids, _, capacities = pack_best_fit(lengths, COSTS)
    expected = brute_force_best_fit(lengths, COSTS)
    assert [
        [length for length, bin_id in zip(lengths, bin_ids) if bin_id == i]
        for i in range(len(capacities))
    ] == expected
    assert capacities.tolist() == [
        min(size for size in COSTS if size >= sum(items)) for items in expected
    ]


def test_packs_each_token_once_with_low_padding_regardless_of_partitioning(spark):
    rng = random.Random(0)
    token_counts = {
        doc_id: int(rng.lognormvariate(6, 1.2)) + 1 for doc_id in range(6000)
    } | {-1: 1_000_000, -2: 8192}
    docs = create_literal_df(spark, token_counts.items(), TOKEN_COUNT_SCHEMA)
    placements_df = pack_documents(docs, pool_size=2000)
    expected_pieces = [
        (doc_id, start, min(size - start, 8192))
        for doc_id, size in token_counts.items()
        for start in range(0, size, 8192)
    ]
    assert collect_sorted_rows(placements_df, "doc_id", "start", "length") == sorted(
        expected_pieces
    )

    sequences = group_into_sequences(placements_df).collect()
    for row in sequences:
        ends = [piece.offset + piece.length for piece in row.pieces]
        assert [piece.offset for piece in row.pieces] == [0, *ends[:-1]]
        assert (
            row.capacity
            == ends[-1] + row.padding
            == min(size for size in DEFAULT_COSTS if size >= ends[-1])
        )
    assert sum(row.padding for row in sequences) < 0.002 * sum(token_counts.values())
    assert (
        len({row.sequence_id for row in sequences}) == len(sequences)
        and len({row.capacity for row in sequences}) > 2
    )
    assert collect_sorted_rows(
        pack_documents(docs.repartition(5), pool_size=2000)
    ) == collect_sorted_rows(placements_df)


def test_heavily_duplicated_row_is_distributed_across_pools(spark):
    placements_df = pack_documents(
        spark.range(40_000).selectExpr("7L AS doc_id", "5 AS n_tokens"),
        COSTS,
        pool_size=5_000,
    )
    assert tuple(
        placements_df.selectExpr("count(*)", "count(DISTINCT copy)").first()
    ) == (40_000, 40_000)
    assert to_pandas(placements_df).eval("sequence_id % 8").value_counts().max() < 5_500


def test_handles_nulls_empty_documents_extra_columns_and_empty_input(spark):
    rows = [(1, None), (2, 0), (None, 3), (4, 25), (4, 25)]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, TOKEN_COUNT_SCHEMA),
        "length",
        "size",
        "pool",
        "copy",
    )
    expected = [
        (None, 0, 0, 3),
        (4, 0, 0, 20),
        (4, 0, 20, 5),
        (4, 1, 0, 20),
        (4, 1, 20, 5),
    ]
    assert (
        collect_sorted_rows(
            pack_documents(docs, COSTS), "doc_id", "copy", "start", "length"
        )
        == expected
    )
    assert pack_documents(docs.limit(0)).collect() == []
    with pytest.raises(SettingsError, match="must be positive"):
        pack_documents(docs, {})


def test_counts_tokens_in_edge_case_and_long_texts(spark, tokens_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> here",
        "many words, " * 50_000,
        "x" * 300_000,
        " " * 1_200_000 + "x",
    ]
    result_rows = collect_sorted_by_id(
        make_documents_df(spark, texts).withColumn("n_tokens", token_count("text"))
    )
    assert [row.n_tokens for row in result_rows] == [
        len(tokens_of(text)) for text in texts
    ]


def test_document_tokens_round_trip_through_padded_sequences(spark, tokens_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(map(str, range(count))) for count in range(1, 50, 4)),
    ]
    docs = (
        make_documents_df(spark, texts)
        .withColumn("tokens", token_ids("text"))
        .selectExpr("*", "size(tokens) AS n_tokens")
    )
    placements_df = pack_documents(docs, COSTS)
    sequences_by_id = {
        row.sequence_id: row
        for row in build_padded_sequences(placements_df, docs, pad_id=-1).collect()
    }
    restored_tokens = [[] for _ in texts]
    for piece in placements_df.orderBy("start").collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert sequence.tokens[sum(sequence.lengths) :] == [-1] * (
            piece.capacity - sum(sequence.lengths)
        )
        restored_tokens[piece.doc_id] += sequence.tokens[
            piece.offset : piece.offset + piece.length
        ]
    assert restored_tokens == list(map(tokens_of, texts))


def test_query_packs_all_tokens_in_sample_corpus(spark, sample_tables, tokens_of):
    packed_token_counts = (
        to_pandas(queries.packed_documents(spark, sample_tables))
        .groupby("doc_id")
        .length.sum()
    )
    texts = read_input(sample_tables, "documents").set_index("doc_id").text
    assert packed_token_counts.to_dict() == texts.map(tokens_of).map(len).to_dict()
