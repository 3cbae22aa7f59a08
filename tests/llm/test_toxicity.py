"""Tests for positive-unlabelled toxicity scoring. The "insults" are synthetic words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hourcast.errors import SettingsError
from hourcast.llm import queries, toxicity
from hourcast.llm.tables import in_fold, read_corpus_table
from hourcast.llm.toxicity import (
    drop_toxic,
    estimate_prior,
    fit_toxicity_model,
    score_toxicity,
)
from hourcast.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

INSULTS = ("zorgflax", "quibwedge", "grumjuck")


def generate_texts(
    seed: int, count: int, endings: tuple[str, ...] = ("", "s")
) -> list[list[str]]:
    """Generate random texts, appending two insults to every fifth one, starting with the first."""
    rng = random.Random(seed)
    insults = (rng.choice(INSULTS) + rng.choice(endings) for _ in range(count))
    return [
        generate_words(rng, rng.randint(20, 90))
        + [next(insults) for _ in range(2 * (n % 5 == 0))]
        for n in range(count)
    ]


def ids(spark, values):
    return create_literal_df(spark, zip(values), "doc_id bigint")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with only a third of the toxic documents labelled positive and the rest unlabelled."""
    docs = with_conflicting_columns(
        make_documents_df(spark, [*generate_texts(0, 1500), *EDGE_CASE_TEXTS]),
        "toxic",
        "unlabelled",
        "digest",
    )
    return fit_toxicity_model(
        docs.union(docs.limit(50)),
        ids(spark, [None, 0, 10**9, *range(0, 1500, 15)]),
        prior=0.2,
    )


def test_detects_unlabelled_toxic_documents_and_unseen_inflections_and_keeps_clean_documents(
    spark, model
):
    for corpus in (
        generate_texts(0, 1500),
        generate_texts(1, 300, endings=("ish", "ery")),
    ):
        predicted = [
            row.predicted
            for row in collect_sorted_by_id(
                score_toxicity(make_documents_df(spark, corpus), model)
            )
        ]
        assert predicted == [int(doc_id % 5 == 0) for doc_id in range(len(corpus))]
    assert collect_sorted_rows(
        drop_toxic(make_documents_df(spark, generate_texts(2, 7)), model), "doc_id"
    ) == [(1,), (2,), (3,), (4,), (6,)]


def test_bagged_fit_is_robust_to_heavily_duplicated_toxic_text(spark):
    corpus = generate_texts(5, 1500)
    docs = make_documents_df(spark, corpus + corpus[:1] * 750)
    fitted_model = fit_toxicity_model(
        docs,
        ids(spark, [*range(0, 1500, 15), *range(1500, 2250, 3)]),
        0.2,
        bag_size=400,
    )
    assert collect_sorted_rows(drop_toxic(docs, fitted_model), "doc_id") == [
        (doc_id,) for doc_id in range(1500) if doc_id % 5
    ]


@pytest.mark.parametrize(
    ("n_fillers", "id_step"),
    [(1_000_000, 1500), (1, 0)],
    ids=["large_corpus", "shared_ids"],
)
def test_many_toxic_duplicate_groups_do_not_change_model(spark, n_fillers, id_step):
    originals_df = make_documents_df(spark, generate_texts(7, 1500))
    positive_ids_df = ids(spark, range(0, 1500, 15))
    fillers_df = spark.range(-n_fillers, 0).select(
        col("id").alias("doc_id"), lit("x").alias("text")
    )
    replicated_df = originals_df.filter("doc_id % 5 = 0").crossJoin(spark.range(1, 10))
    duplicates_df = replicated_df.select(col("doc_id") + id_step * col("id"), "text")
    fitted_model = fit_toxicity_model(
        originals_df.union(fillers_df).union(duplicates_df),
        positive_ids_df,
        0.2,
        bag_size=800,
    )
    assert collect_sorted_rows(drop_toxic(originals_df, fitted_model), "doc_id") == [
        (doc_id,) for doc_id in range(1500) if doc_id % 5
    ]

    baseline_model = fit_toxicity_model(
        originals_df.union(fillers_df.limit(1)), positive_ids_df, 0.2, bag_size=800
    )
    assert np.array_equal(fitted_model.cues, baseline_model.cues) and np.array_equal(
        fitted_model.weights, baseline_model.weights
    )
    assert fitted_model.bias == baseline_model.bias


def test_prior_counts_each_audited_text_once(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a", "b", "c", "d", None, *["copied"] * 50]),
        "toxic",
        "digest",
    )
    labels = [
        (0, 0),
        (0, 0),
        (1, 0),
        (2, 0),
        (3, None),
        (4, 1),
        (None, 1),
        (99, 1),
        (5, 0),
    ]
    audited_df = create_literal_df(
        spark, labels + [(n, 1) for n in range(6, 55)], "doc_id bigint, toxic int"
    )
    assert estimate_prior(docs, audited_df) == 0.25
    assert (
        estimate_prior(docs, audited_df.limit(0))
        == estimate_prior(docs.limit(0), audited_df)
        == 0
    )


def test_word_in_every_document_is_toxic_only_at_high_term_frequency(spark):
    rng = random.Random(6)
    corpus = [
        generate_words(rng, rng.randint(20, 90)) + [INSULTS[0]] * (1 if n % 5 else 4)
        for n in range(1500)
    ]
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, corpus), ids(spark, range(0, 1500, 15)), prior=0.2
    )
    low_frequency_text = generate_words(rng, 5000) + [INSULTS[0]] * 4
    clean_df = drop_toxic(
        make_documents_df(spark, [*corpus, low_frequency_text]), fitted_model
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [
        *((doc_id,) for doc_id in range(1500) if doc_id % 5),
        (1500,),
    ]


def test_estimated_loss_on_clean_text_stays_non_negative(monkeypatch):
    monkeypatch.setattr(toxicity, "_DROPOUT", 0)
    # Each labelled positive has a unique feature, so an uncorrected risk estimator would memorise them all.
    features = toxicity._FeatureMatrix(
        np.minimum(np.arange(41), 20), np.arange(20), np.ones(20)
    )
    toxic_weights = np.repeat([0.05, 0], 20)
    unlabelled_weights = np.repeat([0, 0.05], 20)
    coefficients = toxicity._minimise_risk(
        features, 20, toxic_weights, unlabelled_weights, prior=0.3, steps=400
    )
    scores = toxicity._sigmoid(features.times(coefficients) + coefficients[-1])
    assert (unlabelled_weights - 0.3 * toxic_weights) @ scores > -0.02


def test_edge_case_texts_score_lowest_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_words(random.Random(3), 200) * 1000
    *edge_case_rows, clean_row, toxic_row = collect_sorted_by_id(
        score_toxicity(
            make_documents_df(
                spark, [*EDGE_CASE_TEXTS, long_text, [*long_text, *INSULTS]]
            ),
            model,
        )
    )
    assert (
        len({row.score for row in edge_case_rows}) == 1
        and 0 < edge_case_rows[0].score <= clean_row.score
    )
    assert (clean_row.predicted, toxic_row.predicted) == (0, 1)


def test_scoring_preserves_duplicate_rows_and_extra_columns_and_overwrites_output_columns(
    spark, model
):
    docs = with_conflicting_columns(
        make_documents_df(spark, generate_texts(4, 2)), "score", "PREDICTED"
    )
    assert_conflicting_columns_preserved(
        scored_df := score_toxicity(docs.union(docs), model)
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 0),
    ]
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id", "score") == [
        (1, "score")
    ]


def test_score_falls_back_to_prior_without_training_examples(spark, model):
    docs = make_documents_df(spark, ["one", "two"])
    for corpus, toxic_ids in ((docs, []), (make_documents_df(spark, []), [0])):
        prior_only_model = fit_toxicity_model(corpus, ids(spark, toxic_ids), prior=0.1)
        assert [
            row.score for row in score_toxicity(docs, prior_only_model).collect()
        ] == pytest.approx([0.1, 0.1])
    assert (
        drop_toxic(docs, fit_toxicity_model(docs, ids(spark, [0]), prior=0.1)).count()
        == 2
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    with pytest.raises(SettingsError, match="between 0 and 1"):
        fit_toxicity_model(docs, ids(spark, []), prior=2)


def test_ranks_held_out_documents_without_label_leakage(spark, larger_tables, tmp_path):
    labels_df = read_corpus_table(spark, larger_tables, "labels")
    scored_df = queries.toxicity_scores(spark, larger_tables)
    labelled_scores = np.array(
        collect_sorted_rows(
            scored_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "score"
        )
    )
    toxic_scores, clean_scores = (
        labelled_scores[labelled_scores[:, 0] == label, 1] for label in (1, 0)
    )
    assert np.sign(toxic_scores[:, None] - clean_scores).mean() > 0.6

    read_corpus_table(spark, larger_tables, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(in_fold(0, of=5), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
