"""Tests for the global model jobs: holdout accuracy, data leakage and saved artifacts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hourcast.errors import MissingInputError, SchemaError, SettingsError
from hourcast.models import catalog, linear
from hourcast.models.training_data import TrainingData
from hourcast.plans import forecasting, preparation
from hourcast.plans.datasets import read_panel_and_timeline
from hourcast.plans.user_models import predict_with_user_model
from hourcast.settings import Settings
from tests import by_hand
from tests.support import (
    assert_same_table,
    hour,
    read_hourly_series,
    hours_before_end,
    read_input,
    to_pandas,
    make_weather_panel,
    write_panel,
    write_table,
)

KEY = ["unique_id", "cutoff", "step"]

# Series in units other than degrees, as (name, offset, scale factor per degree).
UNITS = [("large", 5000, 1000), ("small", -0.1, 0.01)]


def get_holdout_steps(tables: str, stride_hours: int = 1) -> pd.DataFrame:
    """Return the actual value and naive forecast error per step for test windows `stride_hours` apart."""
    test_cutoff = hours_before_end(tables, 168)
    rows = [
        (series_id, cutoff, step, actual, abs(actual - history[-1]))
        for series_id, cutoff, history, future in by_hand.windows(tables, test_cutoff)
        for step, actual in enumerate(future, 1)
        if not (cutoff - test_cutoff) % timedelta(hours=stride_hours)
    ]
    return pd.DataFrame(rows, columns=[*KEY, "actual", "naive_error"])


def assert_beats_naive_baseline(forecasts: pd.DataFrame, steps: pd.DataFrame) -> None:
    joined = forecasts.merge(steps, on=KEY, validate="one_to_one")
    assert len(joined) == len(forecasts) == len(steps)
    np.testing.assert_array_equal(joined.y, joined.actual)
    assert np.isfinite(joined.yhat).all()
    assert (joined.y - joined.yhat).abs().mean() < 0.5 * joined.naive_error.mean()


@pytest.mark.parametrize(
    ("job", "every"),
    [
        (forecasting.covariate_model_forecast, 1),
        (forecasting.univariate_model_forecast, 1),
        (forecasting.covariate_model_backtest, 24),
    ],
)
def test_forecasts_cover_all_holdout_windows_and_beat_naive_baseline(
    spark, tables, job, every
):
    assert_beats_naive_baseline(
        to_pandas(job(spark, tables)), get_holdout_steps(tables, every)
    )


def test_future_targets_do_not_leak_into_forecasts(spark, sample_tables, tmp_path):
    panel = read_input(sample_tables, "panel_hours")
    test_cutoff = hours_before_end(sample_tables, 168)
    panel.loc[panel.ds > test_cutoff, "y"] += 100
    first_forecasts = (
        forecasting.covariate_model_backtest(spark, tables)
        .where(f"string(cutoff) = '{test_cutoff}'")
        .drop("y")
        .toArrow()
        for tables in (sample_tables, write_panel(tmp_path, panel))
    )
    assert_same_table(*first_forecasts)


def test_saved_univariate_model_requires_only_core_columns(
    spark, sample_tables, settings, tmp_path
):
    univariate_tables = write_panel(
        tmp_path, read_input(sample_tables, "panel_hours")[["unique_id", "ds", "y"]]
    )
    expected_df = forecasting.univariate_model_forecast(
        spark, univariate_tables, settings
    )
    model_settings = Settings(
        model_file=f"{settings.data_dir}/models/univariate/version_0.npz"
    )
    assert_same_table(
        predict_with_user_model(spark, sample_tables, model_settings)
        .drop("model")
        .toArrow(),
        expected_df.toArrow(),
    )
    with pytest.raises(SettingsError, match="was fitted for"):
        predict_with_user_model(
            spark, univariate_tables, replace(model_settings, horizon_hours=12)
        )


def test_user_model_requires_model_file_and_covariate_columns(
    spark, sample_tables, settings, tmp_path
):
    model_settings = Settings(
        model_file=f"{settings.data_dir}/models/covariate/version_0.npz"
    )
    with pytest.raises(MissingInputError, match="No model is saved"):
        predict_with_user_model(spark, sample_tables, model_settings)
    forecasting.covariate_model_forecast(spark, sample_tables, settings)
    tables_without_rh = write_panel(
        tmp_path, read_input(sample_tables, "panel_hours").drop(columns="rh")
    )
    with pytest.raises(SchemaError, match="lacks the columns rh"):
        predict_with_user_model(spark, tables_without_rh, model_settings)


def test_backtest_continues_when_model_save_fails(
    spark, sample_tables, settings, tmp_path
):
    (invalid_dir := tmp_path / "a_file").touch()
    assert forecasting.covariate_model_backtest(
        spark, sample_tables, replace(settings, models_dir=str(invalid_dir))
    ).head()
    assert (
        "a_file"
        in Path(settings.data_dir, "reports", "covariate_cv_save_error.txt").read_text()
    )


def test_observed_weather_reduces_mae(spark, tables):
    metrics = to_pandas(forecasting.oracle_weather_gap(spark, tables)).set_index(
        ["variant", "step"]
    )
    baseline = (
        get_holdout_steps(tables).groupby("step").naive_error.agg(["count", "mean"])
    )
    np.testing.assert_allclose(metrics.loc["all"][["n_windows", "naive_mae"]], baseline)
    assert (
        0
        < metrics.loc["all"].mae.mean()
        < metrics.loc["calendar"].mae.mean()
        < 0.5 * baseline["mean"].mean()
    )


def test_each_series_is_forecast_from_its_last_timestamp(spark, tables):
    forecasts = to_pandas(forecasting.full_history_forecast(spark, tables)).sort_values(
        "step"
    )
    last_weeks = {
        series_id: series.y.iloc[-168:]
        for series_id, series in read_hourly_series(tables).items()
        if len(series) >= 168
    }
    assert set(forecasts.unique_id) == set(last_weeks)
    for series_id, forecast in forecasts.groupby("unique_id"):
        last_day = last_weeks[series_id].iloc[-24:]
        assert list(forecast.ds) == list(last_day.index + timedelta(days=1))
        assert (list(forecast.day_before_y), set(forecast.last_y)) == (
            list(last_day),
            {last_day.iloc[-1]},
        )
        assert forecast.yhat.between(
            last_weeks[series_id].min() - 3, last_weeks[series_id].max() + 3
        ).all()
    mean_abs_diffs = (
        forecasts[["yhat", "last_y"]].sub(forecasts.day_before_y, axis=0).abs().mean()
    )
    assert 0 < mean_abs_diffs.yhat < 0.5 * mean_abs_diffs.last_y


def test_feature_contributions_sum_to_forecast(spark, odd_tables, settings, workspace):
    contributions_df = forecasting.explain_forecasts(spark, odd_tables, settings)
    totals_df = contributions_df.selectExpr(
        *KEY, "y", "base + from_history + from_weather + from_calendar AS yhat"
    )
    forecasts_df = forecasting.covariate_model_backtest(spark, odd_tables).drop("ds")
    assert_same_table(totals_df.toArrow(), forecasts_df.toArrow(), 1e-4)
    assert contributions_df.select(
        "unique_id", "step", "base"
    ).distinct().count() == 24 * len(set(to_pandas(totals_df).unique_id))
    weather_importance_df = (
        workspace.table("input_importance").read().where("source = 'weather'")
    )
    assert (
        weather_importance_df.selectExpr("max_by(input, importance)").first()[0] == "u"
    )


def test_incremental_fit_matches_full_fit(spark, sample_tables, workspace):
    panel, timeline = read_panel_and_timeline(spark, sample_tables, Settings())
    family = catalog.CALENDAR_ONLY
    data = TrainingData.of(
        panel, timeline, timeline.last_hour, [family], workspace.models
    )
    with data.segments.cached():
        cutoff_ranges = (data.cutoffs[:-100], data.cutoffs[-100:], data.cutoffs)
        initial_sums, new_sums, full_sums = (
            linear.normal_equations(data, {family: cutoffs})[family]
            for cutoffs in cutoff_ranges
        )
    incremental_fit = linear.fit_least_squares(
        data, linear.fit_least_squares(data, initial_sums), new_sums
    )
    np.testing.assert_allclose(
        incremental_fit["coefficients"],
        linear.fit_least_squares(data, full_sums)["coefficients"],
        atol=1e-3,
    )


def test_forecasts_are_equivalent_across_units(spark, tmp_path):
    degrees = make_weather_panel({"degrees": range(900)})
    unseen = make_weather_panel({"unseen": range(700, 900)}, seed=1)
    rescaled = [
        degrees.assign(unique_id=name, y=offset + factor * degrees.y)
        for name, offset, factor in UNITS
    ]
    panel = (
        pd.concat([degrees, *rescaled, unseen], ignore_index=True)
        .rename_axis("row_id")
        .reset_index()
    )
    tables = write_table(tmp_path, "imported_panel", pa.Table.from_pandas(panel))
    forecasts = (
        to_pandas(forecasting.mixed_unit_forecast(spark, tables))
        .set_index(KEY)
        .sort_index()
    )

    y_train = degrees.y[degrees.ds <= hour(899 - 336)]
    for name, offset, factor in [*UNITS, ("degrees", 0, 1), ("unseen", 0, 1)]:
        scales = forecasts.loc[name, ["y_center", "y_scale"]].drop_duplicates()
        np.testing.assert_allclose(
            scales,
            [[offset + factor * y_train.mean(), factor * y_train.std()]],
            rtol=1e-5,
        )
    for name, offset, factor in UNITS:
        np.testing.assert_allclose(
            (forecasts.yhat[name] - offset) / factor,
            forecasts.yhat["degrees"],
            atol=1e-3,
        )


def test_imported_series_forecasts_beat_naive_baseline(spark, sample_tables):
    last_values_df = preparation.repair_panel(spark, sample_tables).selectExpr(
        "unique_id", "ds AS cutoff", "y AS last_y"
    )
    forecasts_df = forecasting.mixed_unit_forecast(spark, sample_tables).join(
        last_values_df, ["unique_id", "cutoff"]
    )
    errors = to_pandas(
        forecasts_df.selectExpr(
            "unique_id", "abs(y - yhat) AS own", "abs(y - last_y) AS naive"
        )
    )
    assert (
        errors.groupby("unique_id")
        .mean()
        .query("naive > 0")
        .eval("own / naive")
        .median()
        < 0.5
    )


def test_retraining_resumes_without_repeating_completed_days(
    spark, odd_tables, settings, stop_at_commit
):
    with stop_at_commit(4):
        forecasting.daily_retraining(spark, odd_tables, settings)
    model_dir = Path(settings.data_dir, "models", "daily")
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in sorted(model_dir.iterdir())[:3]
    }
    daily_metrics = (
        to_pandas(forecasting.daily_retraining(spark, odd_tables, settings))
        .set_index("cutoff")
        .sort_index()
    )
    assert len(list(model_dir.iterdir())) == len(daily_metrics) == 7
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}
    windows = by_hand.compute_last_value_errors(odd_tables)
    for hours_ago, day in zip(
        range(168, 0, -24), daily_metrics.itertuples(), strict=True
    ):
        assert (day.n_train, day.n_series) == (
            (windows.ago >= hours_ago + 24).sum(),
            (windows.ago == hours_ago).sum(),
        )
        assert day.naive_mae == pytest.approx(
            windows.error[windows.ago == hours_ago].mean()
        )
    assert (
        daily_metrics.mae <= daily_metrics.rmse
    ).all() and daily_metrics.mae.mean() < 0.5 * daily_metrics.naive_mae.mean()
