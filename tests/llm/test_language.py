"""Tests for language identification on synthetic languages and the sample corpus."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hourcast.llm import language, queries
from hourcast.llm.language import UNDETERMINED, fit_language_model, identify_languages
from hourcast.llm.tables import in_fold, read_corpus_table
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

# The first two languages share most of their syllables, so a single word is often ambiguous.
SYLLABLES = {
    "aa": "ka lo mi ne tu ra",
    "bb": "ka lo mi ne tu shi",
    "cc": "бра ве го ду ёж",
}
LABELLED_SCHEMA = "doc_id bigint, lang string, text string"


def make_labelled_rows(seed: int, rows_per_language: int, n_words: int) -> list[tuple]:
    rng = random.Random(seed)
    labels = [lang for lang in SYLLABLES for _ in range(rows_per_language)]
    return [
        (doc_id, lang, " ".join(generate_words(rng, n_words, SYLLABLES[lang].split())))
        for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(0, 200, 40)
    edge_case_rows = [
        (900, None, "no label"),
        (None, "zz", "no id"),
        (901, "zz", None),
        (902, "zz", "42"),
        *rows[:1] * 9,
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_literal_df(spark, rows + edge_case_rows, LABELLED_SCHEMA),
            "rate",
            "priority",
        )
    )


def test_classifies_unseen_texts_with_few_rejections(spark, model):
    predictions = identify_languages(
        create_literal_df(spark, make_labelled_rows(1, 50, 30), LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert all(row.lang_pred == row.lang for row in predictions)
    assert sum(row.rejected for row in predictions) <= 3


def test_single_word_scores_are_calibrated_and_rejection_removes_most_errors(
    spark, model
):
    predictions = identify_languages(
        create_literal_df(spark, make_labelled_rows(2, 400, 1), LABELLED_SCHEMA), model
    ).collect()
    is_correct = np.array([row.lang_pred == row.lang for row in predictions])
    assert 0.7 < is_correct.mean() < 0.95
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        is_correct.mean(), abs=0.08
    )
    assert is_correct[[not row.rejected for row in predictions]].mean() > 0.96


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, model
):
    predictions = collect_sorted_by_id(
        identify_languages(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, "ελληνικά γράμματα εδώ"]), model
        )
    )
    assert [row.doc_id for row in predictions if row.lang_pred == UNDETERMINED] == [
        0,
        1,
        2,
        7,
    ]
    assert all(
        row.rejected and (row.score == 0) == (row.lang_pred == UNDETERMINED)
        for row in predictions
    )


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    words = generate_words(rng, 50_000, SYLLABLES["aa"].split()) + generate_words(
        rng, 200_000, SYLLABLES["cc"].split()
    )
    assert (
        identify_languages(make_documents_df(spark, [words]), model).first().lang_pred
        == "cc"
    )


def test_preserves_duplicate_rows_and_extra_columns_but_overwrites_score(spark, model):
    docs = with_conflicting_columns(make_documents_df(spark, ["брадуве"]), "Score")
    predictions_df = identify_languages(docs.union(docs), model)
    assert_conflicting_columns_preserved(predictions_df)
    assert [
        (lang, score > 0.5)
        for lang, score in collect_sorted_rows(predictions_df, "lang_pred", "score")
    ] == [("cc", True)] * 2


def test_handles_empty_training_and_prediction_inputs(spark, model):
    empty_model = fit_language_model(create_literal_df(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_languages(make_documents_df(spark, ["kalo"]), empty_model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [
        (UNDETERMINED, 0)
    ]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_training_sample_respects_max_rows_and_keeps_rare_language(spark):
    rows = [
        row
        for row in make_labelled_rows(4, 500, 3)
        if row[1] != "cc" or row[0] % 100 == 0
    ]
    labels, _ = language._sample_training_data(
        create_literal_df(spark, rows, LABELLED_SCHEMA), max_rows=60, seed=0
    )
    assert len(labels) == 60 and labels.count("cc") == 5


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_tables, tmp_path
):
    docs = read_corpus_table(spark, larger_tables, "documents")
    predictions_df = queries.document_languages(spark, larger_tables)
    assert (
        predictions_df.join(docs, "doc_id")
        .filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
    relabelled_df = docs.withColumn(
        "lang", when(in_fold(2, of=4), "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        queries.document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(predictions_df)
