"""Tests for the baseline forecasters and small regression models against NumPy reference solutions."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from hourcast.errors import EmptySplitError, SettingsError
from hourcast.models import regression
from hourcast.models.baselines import BASELINES, smoothed_levels
from hourcast.plans import baselines
from hourcast.runtime import create_literal_df
from hourcast.settings import Settings
from tests import by_hand
from tests.support import assert_same_rows, hours_before_end, read_input


@pytest.mark.parametrize("name", BASELINES)
def test_constant_history_is_forecast_exactly(name):
    history = np.full((2, 168), 7.3, np.float32)
    np.testing.assert_array_equal(
        BASELINES[name](history, 30), np.full((2, 30), history[0, 0])
    )


@pytest.mark.parametrize("weight", [0.02, 0.3, 1.0])
def test_smoothed_levels_match_exponential_smoothing_recurrence(weight):
    history = np.random.default_rng(0).normal(10, 3, (4, 168))
    level = reduce(lambda acc, value: weight * value + (1 - weight) * acc, history.T)
    np.testing.assert_allclose(smoothed_levels(history, [weight])[:, 0], level)


def test_basis_forecast_matches_per_window_least_squares(spark, tables):
    x = np.arange(-167, 25)
    fourier_terms = (
        trig_fn(2 * np.pi * k * x / 24)
        for k in (1, 2, 3)
        for trig_fn in (np.sin, np.cos)
    )
    history_basis, horizon_basis = np.split(
        np.column_stack([x**0, x, x**2, *fourier_terms]), [168]
    )
    rows = []
    for unique_id, cutoff, history, actuals in by_hand.windows(
        tables, hours_before_end(tables, 168)
    ):
        coefficients = np.linalg.lstsq(history_basis, history)[0]
        steps = zip(
            range(1, 25),
            actuals,
            horizon_basis[:, :3] @ coefficients[:3],
            horizon_basis[:, 3:] @ coefficients[3:],
            horizon_basis @ coefficients,
            strict=True,
        )
        rows += ((unique_id, cutoff, *step) for step in steps)
    expected = pd.DataFrame(
        rows,
        columns=["unique_id", "cutoff", "step", "y", "trend", "seasonality", "yhat"],
    )
    assert_same_rows(baselines.basis_forecast(spark, tables), expected)


def test_station_regression_matches_per_series_ridge_solution(spark, tables):
    val_cutoff = hours_before_end(tables, 336)
    test_cutoff = hours_before_end(tables, 168)
    rows = []
    for unique_id, series in by_hand.add_lag_columns(
        read_input(tables, "panel_hours"), 24
    ).groupby("unique_id"):
        angle = 2 * np.pi * series.ds.dt.hour / 24
        x = np.column_stack(
            [
                angle**0,
                series.y_24,
                series.u - series.u_24,
                series.fh - series.fh_24,
                np.sin(angle),
                np.cos(angle),
            ]
        )
        train_mask = series.ds <= val_cutoff
        test_mask = series.ds > test_cutoff
        if train_mask.any():
            coefficients = np.linalg.lstsq(
                np.vstack([x[train_mask], np.eye(6)]),
                np.r_[series.y[train_mask], np.zeros(6)],
            )[0]
            rows.append(
                (
                    unique_id,
                    train_mask.sum(),
                    *coefficients,
                    test_mask.sum(),
                    (series.y - x @ coefficients)[test_mask].abs().mean(),
                )
            )
    result_df = baselines.station_regression(spark, tables)
    assert_same_rows(result_df, pd.DataFrame(rows, columns=result_df.columns))


def test_absolute_error_fit_matches_brute_force_optimum(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([np.ones(30), rng.normal(size=(30, 2))])
    y = x @ [1, 2, -3] + rng.standard_cauchy(30)
    planes = (
        np.linalg.solve(x[list(indices)], y[list(indices)])
        for indices in combinations(range(30), 3)
    )
    min_mae = min(np.abs(y - x @ plane).mean() for plane in planes)
    train_df = create_literal_df(
        spark, np.column_stack([x[:, 1:], y]).tolist(), "a double, b double, y double"
    )
    fit = regression.fit_absolute_error(
        train_df, {"b0": "1", "b_a": "a", "b_b": "b", "again": "a", "zero": "0"}, "y"
    )
    assert min_mae * (1 - 1e-9) <= fit.mae <= min_mae * 1.001


def test_absolute_error_fit_handles_zero_residuals_and_rejects_empty_input(spark):
    train_df = spark.range(20).selectExpr("id AS a", "3 * id + 1 AS y")
    features = {"b0": "1", "b_a": "a"}
    assert regression.fit_absolute_error(
        train_df, features, "y"
    ).coefficients == pytest.approx({"b0": 1, "b_a": 3})
    with pytest.raises(EmptySplitError):
        regression.fit_absolute_error(train_df.limit(0), features, "y")


def test_global_model_mae_is_consistent_with_coefficients(spark, tables):
    rows = by_hand.add_lag_columns(read_input(tables, "panel_hours"), 24, 48)
    rows = rows[rows.ds <= hours_before_end(tables, 336)]
    fit = baselines.fit_absolute_error_model(spark, tables).first()
    predicted = (
        fit.b0
        + fit.b_24 * rows.y_24
        + fit.b_48 * rows.y_48
        + fit.b_u * (rows.u - rows.u_24)
    )
    assert fit.n_train == len(rows)
    assert fit.train_mae == pytest.approx((rows.y - predicted).abs().mean())
    assert (
        fit.train_mae < fit.lag_mae == pytest.approx((rows.y - rows.y_24).abs().mean())
    )


def test_unknown_baseline_raises_settings_error(spark, sample_tables):
    with pytest.raises(SettingsError, match="Unknown model psychic"):
        baselines.backtest_model_list(
            spark, sample_tables, Settings(models=("naive", "psychic"))
        )
