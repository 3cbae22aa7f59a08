"""Tests for each stage of the corpus pipeline, using synthetic texts and a made-up toxic word."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from hourcast.llm.frames import materialize
from hourcast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
    split_words,
    write_corpus_table,
)
from tests.support import collect_sorted_rows

CLEAN = range(300)
TOXIC = range(300, 340)
COPIES = range(340, 350)
QUOTING = range(350, 360)
ODD = range(360, 368)
ONLY_THE_PASSAGE, LONG = 368, 369


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    rng = random.Random(0)
    texts, passage = [generate_words(rng, 120) for _ in CLEAN], generate_words(rng, 60)
    texts += [[*generate_words(rng, 80), "zorgflax"] for _ in TOXIC]
    texts += [replace_random_words(rng, texts[0], doc_id % 2) for doc_id in COPIES]
    texts += [
        generate_words(rng, 70) + passage + generate_words(rng, 30) for _ in QUOTING
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        " ".join(passage),
        " ".join(generate_words(rng, 9_000)),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]

    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, 360, 2)]
    write_corpus_table(spark, corpus_dir, "labels", [(None, 1), (1, None), *labels])
    tables_dir = write_corpus_table(spark, corpus_dir, "documents", [*rows, rows[5]])
    docs = with_conflicting_columns(
        read_corpus_table(spark, tables_dir, "documents"),
        "n_words",
        "shard",
        "score",
        "n_tokens",
    )
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, tables_dir))
    return stage_outputs


def ids(docs) -> list[int]:
    return [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]


def test_removes_toxic_documents_then_near_duplicates(stages):
    assert ids(stages["toxicity"]) == [
        doc_id for doc_id in ids(stages["input"]) if doc_id not in TOXIC
    ]
    assert ids(stages["near_dedup"]) == [*CLEAN, *QUOTING, *ODD, ONLY_THE_PASSAGE, LONG]


def test_removes_shared_passage_and_leaves_clean_documents_unchanged(stages):
    before, after = (
        {row.doc_id: row for row in stages[name].collect()}
        for name in ("near_dedup", "substring_dedup")
    )
    assert sorted(
        doc_id for doc_id, row in before.items() if after.get(doc_id) != row
    ) == [*QUOTING, ONLY_THE_PASSAGE]
    assert ONLY_THE_PASSAGE not in after
    for doc_id in QUOTING:
        words = split_words(before[doc_id].text)
        assert after[doc_id].text == " ".join(words[:70] + words[130:])
        assert after[doc_id].n_chars == len(after[doc_id].text)


def test_mix_matches_source_weights_and_all_non_empty_rows_are_packed(stages):
    mixed_rows = stages["mixing"].collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(split_words(row.text))
    assert [
        6 * word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ] == pytest.approx([1, 2, 3], rel=0.02)
    assert ids(stages["packing"].filter("start = 0")) == sorted(
        row.doc_id for row in mixed_rows if row.text
    )


def test_all_stages_except_last_preserve_input_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes
        assert_conflicting_columns_preserved(stages[name])
        assert set(collect_sorted_rows(stages[name], "n_words", "shard", "score")) == {
            ("n_words", "shard", "score")
        }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus_table(spark, tmp_path, "labels", [])
    assert (
        corpus_pipeline.run(
            spark, write_corpus_table(spark, tmp_path, "documents", [])
        ).collect()
        == []
    )
