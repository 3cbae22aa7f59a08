"""Tests for source mixing: target allocation, the shard splitting tree and the mixed output."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from hourcast.errors import SettingsError
from hourcast.llm import queries, splitting
from hourcast.llm.mixing import mix_sources, plan_mix, allocate_targets
from hourcast.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    split_words,
    write_corpus_table,
)
from tests.support import read_input, collect_sorted_rows, to_pandas

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS = {"web": 1, "books": 1, "code": 1, None: 0.2}


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["web", "books", "code", None, "unlisted"], [70, 15, 3, 10, 2], k=20_000
    )
    return create_literal_df(
        spark,
        [
            (doc_id, source, int(rng.lognormvariate(4, 1)))
            for doc_id, source in enumerate(sources)
        ],
        DOC_SIZE_SCHEMA,
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    # Initially only the smallest source exceeds its cap; redistributing its excess pushes the second over too.
    targets = allocate_targets(
        np.array([1, 10, 89, 0]), np.array([1.0, 1, 1, 1]), total=100, max_epochs=3
    )
    assert targets.tolist() == [3, 30, 67, 0]
    assert allocate_targets(
        np.array([1, 2]), np.array([1.0, 1]), total=100, max_epochs=3
    ).tolist() == [3, 6]


@pytest.mark.parametrize("n_shards", [1, 7, 64])
def test_assigns_each_block_once_across_balanced_shards(n_shards):
    quotas = np.array([500, 0, 1, 37, 256])
    shards = (
        splitting.get_shard_blocks(quotas, n_shards, shard, seed=3)
        for shard in range(n_shards)
    )
    shard_blocks = [
        list(zip(sources, blocks, strict=True)) for sources, blocks in shards
    ]
    assert sorted(sum(shard_blocks, [])) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert max(map(len, shard_blocks)) - min(map(len, shard_blocks)) <= 1


def test_shard_counts_are_hypergeometric_and_blocks_are_sampled_uniformly():
    quotas = np.array([30, 70])
    counts = [splitting.split_quotas(quotas, 5, 3, seed)[1][0] for seed in range(2000)]
    assert (np.mean(counts), np.var(counts)) == pytest.approx(
        (20 * 0.3, 20 * 0.3 * 0.7 * 80 / 99), rel=0.08
    )
    block_counts = Counter(
        block
        for seed in range(2000)
        for block in zip(*splitting.get_shard_blocks(quotas, 5, 0, seed))
    )
    assert (
        len(block_counts) == 100
        and 320 < min(block_counts.values())
        and max(block_counts.values()) < 480
    )


def test_mix_meets_source_targets_with_shuffled_representative_shards(sized):
    plan = plan_mix(sized, WEIGHTS)
    mixed_pdf = to_pandas(
        mix_sources(sized, plan, shard_size=200_000, blocks_per_shard=256)
    ).fillna({"source": "null"})
    sampled_sizes = mixed_pdf.groupby("source")["size"].sum()
    sources_by_name = {source.source or "null": source for source in plan.sources}
    assert list(sources_by_name) == ["books", "code", "unlisted", "web", "null"]
    assert (
        sources_by_name["code"].target == 3 * sources_by_name["code"].size
        and sources_by_name["web"].target == sources_by_name["books"].target
    )
    assert all(
        abs(sampled_sizes.get(name, 0) - source.target) < 5
        for name, source in sources_by_name.items()
    )

    epoch_counts = mixed_pdf.groupby(["source", "doc_id"]).epoch.agg(
        ["size", "nunique"]
    )
    assert (epoch_counts["size"] == epoch_counts["nunique"]).all() and set(
        epoch_counts.loc["code", "size"]
    ) == {3}
    assert (epoch_counts["size"].groupby("source").agg(np.ptp) <= 1).all()
    for _, shard in mixed_pdf.groupby("shard"):
        sorted_shard = shard.sort_values("position")
        assert sorted_shard.position.tolist() == list(range(len(shard)))
        assert shard["size"].sum() == pytest.approx(
            sampled_sizes.sum() / mixed_pdf.shard.nunique(), rel=0.15
        )
        assert (shard.source == "web").mean() == pytest.approx(
            (mixed_pdf.source == "web").mean(), abs=0.12
        )
        assert (sorted_shard.source != sorted_shard.source.shift()).mean() > 0.5


def test_mix_depends_on_seed_but_not_on_partitioning(sized):
    def collect_mix(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            mix_sources(
                df, plan_mix(df, WEIGHTS, total=90_000, seed=seed), shard_size=20_000
            )
        )

    assert (
        collect_mix(sized, 0)
        == collect_mix(sized.repartition(7), 0)
        != collect_mix(sized, 1)
    )


def test_handles_duplicates_nulls_extra_columns_and_empty_input(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 10), (2, "a", None), (3, "empty", 0)]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, DOC_SIZE_SCHEMA),
        "shard",
        "stream",
        "cut",
        "rest",
    )
    plan = plan_mix(docs, {"a": 1, "empty": 1}, total=40)
    assert_conflicting_columns_preserved(mixed_df := mix_sources(docs, plan))
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2, 2: 2}
    assert collect_sorted_rows(mixed_df, "shard", "position") == [
        (0, position) for position in range(8)
    ]
    assert mix_sources(docs.limit(0), plan_mix(docs.limit(0), {"a": 1})).collect() == []
    with pytest.raises(SettingsError, match="not negative"):
        plan_mix(docs, {"a": -1})


def test_query_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "long " * 99_989]
    rows = [(doc_id, text, None, "Z", None) for doc_id, text in enumerate(texts)]
    rows += [
        (100 + i, "word " * 100, None, source, None)
        for i, source in enumerate(["a", "é", None] * 500)
    ]
    result_df = queries.source_mix(
        spark, write_corpus_table(spark, tmp_path, "documents", rows)
    )
    assert collect_sorted_rows(result_df, "doc_id", "size")[:9] == [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(texts)
    ]
    unit_target = (99_999 + 3 * 50_000) / 7
    targets = {
        "Z": unit_target,
        "a": 2 * unit_target,
        "é": 3 * unit_target,
        None: unit_target,
    }
    assert dict(collect_sorted_rows(result_df, "source", "target")) == pytest.approx(
        targets
    )


def test_query_meets_targets_within_tolerance_on_sample_corpus(spark, larger_tables):
    result_pdf = to_pandas(queries.source_mix(spark, larger_tables)).sort_values(
        "doc_id"
    )
    docs_pdf = read_input(larger_tables, "documents").sort_values("doc_id")
    assert result_pdf["size"].tolist() == [
        len(split_words(text)) for text in docs_pdf.text
    ]
    assert (result_pdf.taken <= 3 * result_pdf["size"]).all() and (
        result_pdf.taken == result_pdf["size"] * result_pdf.placements.map(len)
    ).all()
    source_totals = result_pdf.groupby(
        ["source", "source_size", "target"], as_index=False
    )[["size", "taken"]].sum()
    assert (
        source_totals["size"] == source_totals.source_size
    ).all() and source_totals.target.sum() == pytest.approx(result_pdf["size"].sum())
    np.testing.assert_allclose(source_totals.taken, source_totals.target, rtol=0.02)
