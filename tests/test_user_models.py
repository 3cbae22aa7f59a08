"""Tests for inference with user-supplied ONNX models."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hourcast.errors import SchemaError
from hourcast.plans import datasets
from hourcast.plans.user_models import predict_with_user_model
from hourcast.settings import Settings
from tests import by_hand
from tests.onnx_files import build_matmul_model
from tests.support import (
    assert_same_rows,
    assert_same_table,
    hours_before_end,
    collect_sorted_rows,
    make_weather_panel,
    write_panel,
    write_table,
)

DAY_WEIGHTS = np.array([0.05, 0.05, 0.05, 0.1, 0.1, 0.15, 0.5])


def test_predicts_with_valid_models_and_records_rejected_models(
    spark, settings, workspace, tmp_path
):
    weighted_avg_model = build_matmul_model(np.kron(DAY_WEIGHTS[:, None], np.eye(24)))
    models = [
        ("week", 168, [], weighted_avg_model),
        ("día", 24, [], build_matmul_model(np.eye(24), history=24)),
        # Deliberately truncated model file.
        ("cut", 168, [], weighted_avg_model[:100]),
        ("snowy", 168, ["snow"], build_matmul_model(np.eye(24), "decoder", ["snow"])),
    ]
    fields = ("model_id", "name", "encoder_hours", "covariates", "content")
    write_table(
        tmp_path,
        "saved_models",
        [dict(zip(fields, (n, *row), strict=True)) for n, row in enumerate(models)],
    )
    tables = write_panel(
        tmp_path, make_weather_panel({"old": range(600), "young": range(540, 600)})
    )
    predictions_df = predict_with_user_model(spark, tables, settings)

    rows = [
        (series_id, cutoff, step + 1, future[step], history[step::24] @ DAY_WEIGHTS)
        for series_id, cutoff, history, future in by_hand.windows(
            tables, hours_before_end(tables, 168)
        )
        for step in range(24)
    ]
    expected_pdf = pd.DataFrame(
        rows, columns=["unique_id", "cutoff", "step", "y", "yhat"]
    )
    assert_same_rows(predictions_df.where("model = 'week'"), expected_pdf, 1e-5)
    window_counts_df = (
        predictions_df.where("step = 1").groupBy("model", "unique_id").count()
    )
    assert collect_sorted_rows(window_counts_df) == [
        ("día", "old", 145),
        ("día", "young", 13),
        ("week", "old", 145),
    ]
    reasons = dict(
        collect_sorted_rows(
            workspace.table("rejected_user_models").read(), "name", "reason"
        )
    )
    assert "no valid ONNX model" in reasons.pop("cut") and reasons == {
        "snowy": "The panel lacks the columns snow"
    }


def test_model_file_receives_covariates_in_declared_order(spark, odd_tables, tmp_path):
    covariate_weights = np.kron(np.eye(24), [[-2], [1]])
    (path := tmp_path / "model.onnx").write_bytes(
        build_matmul_model(covariate_weights, "decoder", ["hour", "u"])
    )
    predictions_df = predict_with_user_model(
        spark, odd_tables, Settings(model_file=str(path))
    ).drop("model")
    expected_df = datasets.future_covariates(spark, odd_tables).selectExpr(
        *predictions_df.columns[:-1], "u - 2 * hour AS yhat"
    )
    assert_same_table(predictions_df.toArrow(), expected_df.toArrow(), 1e-5)
    with pytest.raises(SchemaError, match="takes encoder"):
        predict_with_user_model(
            spark, odd_tables, Settings(model_file=str(path), encoder_hours=72)
        )
