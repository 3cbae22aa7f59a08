"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hourcast.llm import queries
from hourcast.llm.components import connected_components
from hourcast.llm.frames import with_group_aggregates
from hourcast.llm.minhash import MinHash, ShingleSets
from hourcast.llm.near_duplicates import (
    SLICE_SHINGLES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from hourcast.llm.prefixes import find_duplicate_candidates
from hourcast.llm.statements import NEAR_DUPLICATES_SQL
from hourcast.runtime import create_literal_df, tuned
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_table,
    get_query_plan,
    collect_sorted_rows,
    run_duckdb_query,
)

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if src not in components.get(dst, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(
    texts: list[str | None], width: int, threshold_percent: int
) -> list[tuple]:
    doc_words = [split_words((text or "").translate(LOWER_ASCII)) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in doc_words
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    component_ids = reference_connected_components(
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    )
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_adversarial_corpus() -> list[str | None]:
    rng = random.Random(0)
    base = generate_words(rng, 200)
    hub = generate_words(rng, 150)
    boilerplate = generate_words(rng, 80)
    chain = [generate_words(rng, 120)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    doc_words = [
        *[base] * 60,
        *(replace_random_words(rng, base, rng.randint(1, 9)) for _ in range(150)),
        # These are near-duplicates of the hub document, but mostly not of each other.
        *(replace_random_words(rng, hub, 3) for _ in range(60)),
        hub,
        *chain,
        *(boilerplate + generate_words(rng, rng.randint(3, 40)) for _ in range(100)),
        *(generate_words(rng, rng.randint(1, 60)) for _ in range(50)),
    ]
    texts = [
        *map(" ".join, doc_words),
        *EDGE_CASE_TEXTS * 2,
        "Two Words",
        "two\n\twords",
        "Éa",
        "éa",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "slice_shingles"),
    [(3, 85, SLICE_SHINGLES), (3, 85, 4_000), (5, 80, 9_000)],
)
def test_groups_match_brute_force_clustering(spark, width, percent, slice_shingles):
    texts = make_adversarial_corpus()
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), MinHash(width, percent / 100), slice_shingles
    )
    assert collect_sorted_rows(groups_df) == cluster_by_brute_force(
        texts, width, percent
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(44)]
    long_doc = generate_words(rng, 60_000)
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; sharing 16 falls below it.
    texts = [
        words[:22],
        words[:19],
        words[22:],
        words[22:40],
        long_doc,
        replace_random_words(rng, long_doc, 9),
        long_doc + generate_words(rng, 20_000),
    ]
    groups_df = near_duplicate_groups(make_documents_df(spark, texts), MinHash(3, 0.85))
    assert [
        component_id
        for _, component_id in collect_sorted_rows(groups_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4, 4, 6]


def test_handles_duplicates_null_ids_extra_columns_and_empty_input(spark):
    rows = [
        (-5, "same"),
        (-5, "same"),
        (2, "same"),
        (None, "same"),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string"),
        "kept",
        "slice",
        "sketch",
    )
    assert collect_sorted_rows(
        near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (-5, -5, True),
        (-5, -5, True),
        (2, -5, False),
        (3, 3, True),
        (4, 4, True),
    ]
    assert_conflicting_columns_preserved(deduplicated_df := drop_near_duplicates(docs))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (None, "kept"),
        (-5, "kept"),
        (3, "kept"),
        (4, "kept"),
    ]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_texts_sharing_only_a_template_are_not_duplicate_candidates(spark):
    rng = random.Random(3)
    template = generate_words(rng, 100)
    texts = [template + generate_words(rng, 12) for _ in range(500)]
    docs = make_documents_df(spark, [*texts, [*texts[7], "more"]]).withColumn(
        "label", col("doc_id")
    )
    assert set(
        collect_sorted_rows(find_duplicate_candidates(docs, MinHash(3, 0.85)), "doc_id")
    ) == {(7,), (500,)}


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
    }
    with tuned(spark, spark_conf):
        skewed_df = spark.range(20_000).selectExpr(
            "id", "IF(id % 10 = 0, id, 1) AS key"
        )
        result_df = with_group_aggregates(skewed_df, ["key"], first=F.min("id"))
        assert all(row.first == row.key for row in result_df.collect())
        assert "skew=true" in get_query_plan(result_df)


def test_signature_agreement_approximates_jaccard_similarity():
    words = [f"w{i}" for i in range(1500)]
    texts = pa.array([" ".join(words[:1000]), " ".join(words[500:])], pa.large_string())
    agreement = [
        np.equal(*MinHash(seed=seed).signatures(ShingleSets.of(texts, 1))).mean()
        for seed in range(40)
    ]
    assert np.mean(agreement) == pytest.approx(1 / 3, abs=0.015)
    assert (1 - 0.8**6) ** MinHash().bands < 1e-5


def test_connected_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 900)),
    ]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(220)]
    edges_df = create_literal_df(
        spark,
        [*edges, *edges[:9], (7000, 7000), (7001, None)],
        "one bigint, other bigint",
    )
    expected = sorted(
        (node, component_id)
        for node, component_id in reference_connected_components(edges).items()
        if node != component_id
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_query_matches_reference_sql(spark, larger_tables):
    expected = run_duckdb_query(NEAR_DUPLICATES_SQL, larger_tables)
    actual = queries.near_duplicates(spark, larger_tables).toArrow()
    assert actual.schema.types == expected.schema.types and not all(
        expected["kept"].to_pylist()
    )
    assert_same_table(actual, expected)
