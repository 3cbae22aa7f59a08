"""Tests for training, the run log and the end-to-end pipeline from archives to reports."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from hourcast.errors import MissingInputError, SettingsError, TrainingError
from hourcast.models import catalog, linear
from hourcast.models.forecaster import Forecaster
from hourcast.models.linear import VALIDATION_METRICS, EpochResult
from hourcast.operators import scoring
from hourcast.plans import evaluation, preparation, tracking, training
from hourcast.sources import files
from hourcast.sources.panel_store import PanelStore
from hourcast.sources.run_log import RunLog
from tests import by_hand
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    to_pandas,
    write_panel,
)


def mock_validation_losses(monkeypatch, *losses: float) -> None:
    """Patch `run_epoch` to return these validation losses and a constant training loss, raising once exhausted."""
    remaining_losses = list(losses)

    def fake_run_epoch(data, weights):
        result = EpochResult(
            10,
            5,
            9.0,
            1.0,
            remaining_losses.pop(0),
            dict.fromkeys(VALIDATION_METRICS, 1.0),
        )
        return {
            family: (params | {"epoch": params.get("epoch", -1) + 1}, result)
            for family, params in weights.items()
        }

    monkeypatch.setattr(linear, "run_epoch", fake_run_epoch)


def collect_run_statuses(runs_df) -> list[tuple]:
    return collect_sorted_rows(runs_df.selectExpr("params['model'] AS model", "status"))


def assert_evaluated_on_holdout_windows(summary_pdf: pd.DataFrame, tables: str) -> None:
    holdout_pdf = by_hand.compute_last_value_errors(tables).query("ago <= 168")
    for row in summary_pdf.itertuples():
        windows_pdf = (
            holdout_pdf.query("ago % 24 == 0")
            if row.model == "covariate_cv"
            else holdout_pdf
        )
        assert (row.n_points, row.naive_mae) == (
            24 * len(windows_pdf),
            pytest.approx(windows_pdf.error.mean()),
        )
        assert (
            "n_series" not in summary_pdf
            or row.n_series == windows_pdf.unique_id.nunique()
        )


def test_training_logs_and_saves_models_that_beat_naive_baseline(
    spark, odd_tables, settings, workspace
):
    summary_df = training.train_models(spark, odd_tables, settings)
    summary_pdf = to_pandas(summary_df).set_index("model")
    assert tuple(summary_pdf.index) == catalog.DEFAULT_MODELS
    assert (
        (summary_pdf.test_mae < 0.5 * summary_pdf.naive_mae)
        & (summary_pdf.test_mae <= summary_pdf.test_rmse)
    ).all()
    assert list(summary_pdf.index[summary_pdf.val_loss.isna()]) == ["covariate_cv"]
    assert (
        collect_sorted_rows(RunLog(workspace).read(settings.experiment), "status")
        == [("FINISHED",)] * 4
    )
    assert_evaluated_on_holdout_windows(summary_pdf.reset_index(), odd_tables)
    n_test_series = (
        by_hand.compute_last_value_errors(odd_tables)
        .query("ago <= 168")
        .unique_id.nunique()
    )
    assert workspace.table("examples").read(["basis"]).count() == 24 * n_test_series

    logs_df = tracking.read_log_folder(spark, settings.data_dir).where(
        "val_rmse >= val_mae"
    )
    last_losses = (
        to_pandas(logs_df).sort_values("epoch").groupby("family").val_loss.last()
    )
    assert last_losses.to_dict() == summary_pdf.val_loss.dropna().to_dict()

    scores_df = scoring.compute_scores(
        training.predict_with_saved_models(spark, odd_tables, settings), ["model"]
    )
    recomputed_df = scores_df.selectExpr(
        "model", "n_pairs AS n_points", "mae AS test_mae", "rmse AS test_rmse"
    )
    assert_same_table(
        recomputed_df.toArrow(), summary_df.select(*recomputed_df.columns).toArrow()
    )


def test_training_runs_to_max_epochs_while_validation_loss_improves(
    spark, sample_tables, settings, monkeypatch
):
    mock_validation_losses(monkeypatch, *(1 - epoch * 1e-9 for epoch in range(9)))
    training.train_models(
        spark, sample_tables, replace(settings, models=("basis",), epochs=7)
    )
    assert tracking.read_log_folder(spark, settings.data_dir).count() == 7


def test_model_families_share_one_pass_for_initial_fit_and_one_per_epoch(
    spark, sample_tables, settings, monkeypatch
):
    passes, sum_together = [], linear.sum_together
    monkeypatch.setattr(
        linear,
        "sum_together",
        lambda data, aggregations: passes.append(aggregations)
        or sum_together(data, aggregations),
    )
    training.train_models(spark, sample_tables, replace(settings, epochs=2))
    assert [len(aggregations) for aggregations in passes] == [4, 6, 6]
    assert len(passes[0][catalog.COVARIATE_CV][0]) == settings.shape.holdout


def test_runs_are_logged_at_start_and_save_model_and_charts_on_finish(
    spark, odd_tables, settings, workspace, caplog
):
    tracked_df = training.track_training_runs(spark, odd_tables, settings)
    final_statuses = [
        ("basis", "FINISHED"),
        ("covariate", "FINISHED"),
        ("nonesuch", "FAILED"),
    ]
    assert collect_sorted_rows(tracked_df, "model", "status") == sorted(
        [*final_statuses, *((model, "RUNNING") for model, _ in final_statuses)]
    )
    assert (
        len(set(collect_sorted_rows(tracked_df, "model", "run_id")))
        == len(set(collect_sorted_rows(tracked_df, "run_id")))
        == 3
    )
    assert set(
        collect_sorted_rows(
            tracked_df, "horizon_hours", "encoder_hours", "n_windows", "epochs"
        )
    ) == {(24, 168, 7, 5)}
    assert set(
        collect_sorted_rows(
            tracked_df.where("status != 'FINISHED'"), "n_points", "test_mae", "n_charts"
        )
    ) == {(None,) * 3}
    assert_evaluated_on_holdout_windows(
        to_pandas(tracked_df.where("status = 'FINISHED'")), odd_tables
    )
    assert "Unknown model nonesuch" in caplog.text

    runs_df = RunLog(workspace).table()
    assert collect_run_statuses(runs_df) == final_statuses
    n_test_series = (
        by_hand.compute_last_value_errors(odd_tables)
        .query("ago <= 168")
        .unique_id.nunique()
    )
    for run in runs_df.where("status = 'FINISHED'").collect():
        assert (
            Forecaster.load(run.params["model_path"]).family.name == run.params["model"]
        )
        assert (
            len(files.list_names(run.params["charts_path"]))
            == run.metrics["n_charts"]
            == n_test_series
        )


def test_killed_training_run_keeps_running_status(
    spark, sample_tables, settings, workspace, monkeypatch
):
    def raise_system_exit(*args):
        raise SystemExit

    monkeypatch.setattr(linear, "normal_equations", raise_system_exit)
    with pytest.raises(SystemExit):
        training.train_models(
            spark, sample_tables, replace(settings, models=("basis",))
        )
    assert collect_run_statuses(RunLog(workspace).table()) == [("basis", "RUNNING")]


def test_each_pipeline_stage_requires_upstream_output(spark, sample_tables, settings):
    settings = replace(settings, models=("basis",), epochs=1)
    with pytest.raises(MissingInputError, match="No panel is stored"):
        training.train_models(spark, None, settings)
    preparation.prepare_panel(spark, sample_tables, settings)
    with pytest.raises(MissingInputError, match="train it first"):
        training.predict_with_saved_models(spark, None, settings)
    [summary] = training.train_models(spark, None, settings).collect()
    with pytest.raises(MissingInputError, match="No predictions are stored"):
        evaluation.score_forecasts(spark, None, settings)
    training.predict_with_saved_models(spark, None, settings)
    scores_df = evaluation.score_forecasts(spark, None, settings)
    assert scores_df.selectExpr("sum(mae * n_pairs) / sum(n_pairs)").first()[
        0
    ] == pytest.approx(summary.test_mae)
    assert collect_sorted_rows(
        tracking.register_models(spark, None, settings), "test_mae", "serving"
    ) == [(summary.test_mae, True)]


def test_stored_predictions_are_scored_on_holdout_windows(
    spark, sample_tables, settings, workspace
):
    scores_df = training.score_stored_predictions(
        spark, sample_tables, replace(settings, epochs=1)
    )
    tables = write_panel(
        Path(settings.data_dir), to_pandas(PanelStore(workspace).read())
    )
    holdout_pdf = by_hand.compute_last_value_errors(tables).query("ago <= 168")
    for model in catalog.DEFAULT_MODELS:
        windows_pdf = (
            holdout_pdf.query("ago % 24 == 0")
            if model == "covariate_cv"
            else holdout_pdf
        )
        expected_pdf = (
            windows_pdf.groupby("unique_id")
            .error.agg(n_windows="count", naive_mae="mean")
            .reset_index()
        )
        assert_same_rows(
            scores_df.where(scores_df.model == model),
            expected_pdf.assign(n_pairs=24 * expected_pdf.n_windows),
            1e-5,
        )
    gain_by_model = (
        to_pandas(scores_df)
        .eval("gain = (naive_mae - mae) * n_pairs")
        .groupby("model")
        .gain.sum()
    )
    assert (gain_by_model > 0).all() and workspace.table(
        "scores"
    ).read().count() == scores_df.count()


def test_failed_model_is_logged_and_other_models_finish(
    spark, sample_tables, settings, workspace, monkeypatch
):
    mock_validation_losses(monkeypatch, float("nan"))
    with pytest.raises(TrainingError, match="basis is not finite"):
        training.train_models(
            spark, sample_tables, replace(settings, models=("basis", "covariate_cv"))
        )
    assert collect_run_statuses(RunLog(workspace).read(settings.experiment)) == [
        ("basis", "FAILED"),
        ("covariate_cv", "FINISHED"),
    ]


def test_unknown_model_and_missing_inputs_fail_fast(
    spark, sample_tables, settings, workspace, tmp_path
):
    with pytest.raises(SettingsError, match="Unknown model psychic"):
        training.train_models(
            spark, sample_tables, replace(settings, models=("basis", "psychic"))
        )
    with pytest.raises(MissingInputError, match="panel_hours"):
        training.train_models(spark, str(tmp_path), settings)
    with pytest.raises(MissingInputError, match="run `train` first"):
        training.evaluate(workspace)


def test_training_resumes_and_stops_after_three_epochs_without_improvement(
    spark, sample_tables, settings, monkeypatch
):
    settings = replace(settings, epochs=9)
    mock_validation_losses(monkeypatch, 3.0, 2.0, 2.5)
    with pytest.raises(IndexError):
        training.early_stopped_training(spark, sample_tables, settings)
    mock_validation_losses(monkeypatch, 2.0, 2.1, 0.1)
    epochs = collect_sorted_rows(
        training.early_stopped_training(spark, sample_tables, settings),
        "epoch",
        "val_loss",
        "is_best",
    )
    assert epochs == [
        (0, 3.0, False),
        (1, 2.0, True),
        (2, 2.5, False),
        (3, 2.0, False),
        (4, 2.1, False),
    ]
    checkpoint_dir = f"{settings.data_dir}/models/univariate_logs/version_0"
    assert [
        Forecaster.load(f"{checkpoint_dir}/{kind}.npz").weights["epoch"]
        for kind in ("best", "last")
    ] == [1, 4]


def test_training_loss_decreases_monotonically(spark, sample_tables):
    epochs_pdf = to_pandas(training.early_stopped_training(spark, sample_tables))
    windows_pdf = by_hand.compute_last_value_errors(sample_tables)
    validation_pdf = windows_pdf.query("192 <= ago <= 336")
    assert (set(epochs_pdf.n_train), set(epochs_pdf.n_validation)) == (
        {(windows_pdf.ago >= 360).sum()},
        {len(validation_pdf)},
    )
    assert epochs_pdf.naive_loss[0] == pytest.approx(validation_pdf.error.mean())
    assert epochs_pdf.train_loss.is_monotonic_decreasing
    assert (
        epochs_pdf.val_loss[epochs_pdf.is_best].item()
        == epochs_pdf.val_loss.min()
        < 0.5 * epochs_pdf.naive_loss.min()
    )


def test_full_pipeline_resumes_from_stored_outputs(
    spark, sample_tables, settings, workspace, stop_at_commit
):
    settings = replace(settings, epochs=1)
    with stop_at_commit(2):
        training.run_all(spark, sample_tables, settings)
    comparison_pdf = to_pandas(training.run_all(spark, sample_tables, settings))
    assert (
        tuple(comparison_pdf.model) == catalog.DEFAULT_MODELS
        and comparison_pdf.run_id.nunique() == 4
    )
    assert (comparison_pdf.test_mae < comparison_pdf.naive_mae).all()
    panel_pdf = to_pandas(PanelStore(workspace).read())
    assert set(comparison_pdf.panel_rows) == {len(panel_pdf)}
    assert_evaluated_on_holdout_windows(
        comparison_pdf, write_panel(Path(settings.data_dir), panel_pdf)
    )
    report_pdf = pd.read_csv(Path(settings.data_dir, "reports", "model_comparison.csv"))
    pd.testing.assert_frame_equal(report_pdf, comparison_pdf[report_pdf.columns])
    pd.testing.assert_frame_equal(
        to_pandas(training.run_all(spark, sample_tables, settings)), comparison_pdf
    )
    assert workspace.table("panel").last_commit().version == 0
