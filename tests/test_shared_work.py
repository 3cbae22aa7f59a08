"""Tests that training and serving reuse shared computations and aggregate within tasks without changing results."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hourcast.models import answers, catalog, passes
from hourcast.models.batches import (
    Inputs,
    MaskedInputs,
    Scales,
    WindowBatch,
    calendar_scales,
)
from hourcast.models.features import DesignMatrix
from hourcast.models.forecaster import Forecaster
from hourcast.operators.intervals import compute_residual_bands
from hourcast.operators.requests import parse_requests
from hourcast.operators.scaling import Scale
from hourcast.operators.segments import Segments
from hourcast.operators.splits import Timeline
from hourcast.plans.serving import answer_requests_with_model
from hourcast.runtime import create_literal_df
from hourcast.settings import Settings, WindowShape
from tests.support import (
    hour,
    collect_sorted_rows,
    make_weather_panel,
    write_panel,
    write_table,
)

SHAPE = WindowShape(12, 4)
SCALES = Scales({"y": Scale(1.0, 2.0), "u": Scale(0.3, 1.5)} | calendar_scales())


def new_batch() -> WindowBatch:
    shape = WindowShape()
    y, u = np.random.default_rng(0).random((2, 5, shape.length), np.float32)
    return WindowBatch.of(shape, np.arange(5), {"y": y, "u": u})


@pytest.fixture
def panel(spark):
    """Return an unordered synthetic hourly panel with gaps, null values and a null series ID."""
    rng = np.random.default_rng(0)
    keys = [
        (series_id, offset)
        for series_id in ("a", "b", None)
        for offset in [*range(150), *range(200, 400)]
        if offset % 37
    ]
    rows = [
        (
            series_id,
            hour(offset),
            rng.normal() if offset != 90 or series_id == "a" else None,
        )
        for series_id, offset in keys
    ]
    shuffled_rows = [rows[i] for i in rng.permutation(len(rows))]
    return create_literal_df(
        spark, shuffled_rows, "unique_id string, ds timestamp_ntz, y float"
    )


@pytest.fixture
def segments_and_models(panel):
    timeline = Timeline.of(panel, SHAPE)
    return Segments.of(panel, timeline), {
        "latest": (timeline.everything, lambda batch: batch.past()[:, -4:]),
        "oldest": (timeline.everything[::5], lambda batch: batch.past()[:, :4]),
    }


def test_serving_does_not_materialize_test_or_validation_forecasts(
    spark, tmp_path, monkeypatch
):
    # Synthetic request.
    body = '{"h": 1, "series": [{"ds": "2021-01-20T09:00:00", "y": 4.2}]}'
    write_table(
        tmp_path,
        "api_payloads",
        [{"request_id": 1, "received_at": hour(0), "body": body}],
    )
    tables = write_panel(tmp_path, make_weather_panel({"a": range(700)}))
    dataframe_cls = type(spark.range(0))
    forecast_row_counts = []
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        result_df = map_in_arrow(df, *args)
        if "yhat" in result_df.columns:
            forecast_row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    (entry,) = (
        answer_requests_with_model(spark, tables, Settings(served_models=(), epochs=1))
        .first()
        .forecast
    )
    assert entry.lower < entry.upper
    assert forecast_row_counts == [1, 1]


def test_forecast_bands_match_residual_bands_of_materialized_forecasts(
    segments_and_models,
):
    expected = collect_sorted_rows(
        compute_residual_bands(passes.forecast_with_models(*segments_and_models))
    )
    assert len(expected) == 2 * SHAPE.horizon
    assert (
        collect_sorted_rows(passes.compute_forecast_bands(*segments_and_models))
        == expected
    )


def test_series_errors_match_aggregated_window_errors(segments_and_models):
    mae_expr = "aggregate(zip_with(y, yhat, (a, b) -> abs(a - b)), 0D, (total, error) -> total + error) / size(y)"
    grouped_windows = passes.forecast_with_models(*segments_and_models).groupBy(
        "model", "unique_id"
    )
    expected_df = grouped_windows.agg(
        count("*"),
        expr("max_by(struct(cutoff, y, yhat), cutoff)"),
        F.sum(expr(mae_expr)),
    )
    actual_rows = passes.aggregate_errors_by_series(*segments_and_models).collect()
    expected_by_series = {
        (model, series_id): aggregates
        for model, series_id, *aggregates in expected_df.collect()
    }
    assert len(actual_rows) == len(expected_by_series) == 6
    for row in actual_rows:
        n_windows, last_window, mae_sum = expected_by_series[row.model, row.unique_id]
        assert (row.n_windows, row.last_window) == (n_windows, last_window)
        assert row.mae == pytest.approx(mae_sum, rel=1e-12, nan_ok=row.unique_id != "a")


def test_covariate_is_missing_unless_it_spans_cutoff_to_end_of_any_horizon(spark):
    def make_request_body(h: int, *times: str) -> str:
        # Synthetic request with covariate values at the given times.
        future = [{"ds": f"2021-01-20T{time}", "u": 1} for time in times]
        return json.dumps(
            {
                "h": h,
                "series": [{"ds": "2021-01-20T09:00:00", "y": 4.2}],
                "future": future,
            }
        )

    cases = [
        (make_request_body(2, "09:00:00", "11:00:00"), []),
        (make_request_body(2, "09:00:01", "11:00:00"), ["u"]),
        (make_request_body(2, "09:00:00", "10:59:59"), ["u"]),
        (make_request_body(0), ["u"]),
        (make_request_body(-(2**31), "08:00:00"), []),
        (make_request_body(2**31 - 1, "08:00:00", "11:00:00"), ["u"]),
    ]
    payloads_df = create_literal_df(
        spark, enumerate(body for body, _ in cases), "request_id int, body string"
    )
    models = {"covariate": Forecaster(catalog.COVARIATE, SHAPE, SCALES, {})}
    routed_df = answers.route_requests(
        parse_requests(payloads_df, 24, covariates=["u"]), models, {}, "covariate"
    )
    assert collect_sorted_rows(routed_df, "request_id", "missing_covariates") == list(
        enumerate(missing for _, missing in cases)
    )


def test_models_reuse_cached_history_and_design_matrix_for_same_batch():
    batch = new_batch()
    covariate_inputs, cv_inputs, basis_inputs = (
        Inputs(batch, family.sees(SCALES))
        for family in (catalog.COVARIATE, catalog.COVARIATE_CV, catalog.BASIS)
    )
    assert covariate_inputs.history() is basis_inputs.history()
    assert DesignMatrix.of(
        covariate_inputs, catalog.COVARIATE.summarize
    ) is DesignMatrix.of(cv_inputs, catalog.COVARIATE_CV.summarize)


def test_design_matrix_is_independent_of_batch_cache_state():
    def generate_inputs(get_batch):
        for overrides in ({}, {"y": Scale(0.0, 3.0)}, {"u": Scale(0.0, 3.0)}):
            scales = Scales(SCALES.pooled | overrides)
            yield Inputs(get_batch(), scales)
            for mask_flags in (
                (False, False),
                (False, True),
                (True, False),
                (True, True),
            ):
                yield MaskedInputs(get_batch(), scales, *mask_flags)

    shared_batch = new_batch()
    for family in (catalog.COVARIATE, catalog.BASIS):
        for shared_inputs, fresh_inputs in zip(
            generate_inputs(lambda: shared_batch),
            generate_inputs(new_batch),
            strict=True,
        ):
            actual = DesignMatrix.of(shared_inputs, family.summarize)
            expected = DesignMatrix.of(fresh_inputs, family.summarize)
            for attr in ("anchor", "shared", "stepwise"):
                np.testing.assert_array_equal(
                    getattr(actual, attr), getattr(expected, attr)
                )
