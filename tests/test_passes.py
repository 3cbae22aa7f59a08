"""Tests that passes over a panel's windows reuse derived data and avoid materializing intermediate results."""

from __future__ import annotations

import numpy as np
import pytest

from hourcast.models.batches import (
    Inputs,
    MaskedInputs,
    Scales,
    WindowBatch,
    calendar_scales,
)
from hourcast.models.passes import sum_together, sum_over_windows
from hourcast.operators import ranking
from hourcast.operators.intervals import compute_residual_bands
from hourcast.operators.scaling import Scale
from hourcast.operators.scoring import filter_valid_pairs
from hourcast.operators.segments import Segments
from hourcast.plans.datasets import read_panel_and_timeline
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


def test_models_and_splits_share_derived_features_within_a_pass(spark, tmp_path):
    tables = write_panel(tmp_path, make_weather_panel({"a": range(700)}))
    panel, timeline = read_panel_and_timeline(spark, tables, Settings())
    segments = Segments.of(panel, timeline)

    def compute_terms(batch):
        is_cache_miss = not batch.hours.derived
        batch.hours.derived["seen",] = batch.hours["y"]
        return {"derived": np.array(is_cache_miss), "y": batch.future().sum(axis=0)}

    cutoffs_by_name = {
        "one": timeline.train,
        "other": timeline.train,
        "later": timeline.validation,
    }
    sums = sum_together(
        segments,
        {name: (cutoffs, compute_terms) for name, cutoffs in cutoffs_by_name.items()},
    )
    assert sum(result["derived"] for result in sums.values()) == 1
    for name, cutoffs in cutoffs_by_name.items():
        np.testing.assert_array_equal(
            sums[name]["y"], sum_over_windows(segments, cutoffs, compute_terms)["y"]
        )


def test_interval_calibration_forecasts_are_not_checkpointed(
    spark, tmp_path, monkeypatch
):
    # Synthetic request payload.
    body = '{"h": 1, "series": [{"ds": "2021-01-20T09:00:00", "y": 4.2}]}'
    write_table(
        tmp_path,
        "api_payloads",
        [{"request_id": 1, "received_at": hour(0), "body": body}],
    )
    tables = write_panel(tmp_path, make_weather_panel({"a": range(700)}))
    dataframe_cls = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_columns.extend(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    (entry,) = (
        answer_requests_with_model(spark, tables, Settings(served_models=(), epochs=1))
        .first()
        .forecast
    )
    assert entry.lower < entry.upper
    assert checkpointed_columns and "yhat" not in checkpointed_columns


def test_residual_bands_from_arrays_match_exploded_pair_quantiles(spark):
    rng = np.random.default_rng(0)

    def make_random_values():
        edge_cases = [None, float("nan"), float("inf"), 0.0]
        return [
            edge_cases[n] if n < len(edge_cases) else rng.normal()
            for n in rng.integers(20, size=rng.integers(5))
        ]

    rows = [
        ("ab"[n % 2], make_random_values(), make_random_values()) for n in range(2000)
    ] + [("a", None, [1.0]), ("c", [None], [1.0])]
    rows_with_cutoff = [(hour(0), *row) for row in rows]
    windows_df = create_literal_df(
        spark,
        rows_with_cutoff,
        "cutoff timestamp_ntz, model string, y array<float>, yhat array<float>",
    )
    expected_df = ranking.compute_quantiles(
        filter_valid_pairs(windows_df),
        ["model", "step"],
        "residual",
        {"low": 0.05, "high": 0.95},
    )
    assert collect_sorted_rows(
        compute_residual_bands(windows_df)
    ) == collect_sorted_rows(expected_df)
    assert compute_residual_bands(windows_df.limit(0)).isEmpty()


def test_array_quantiles_are_exact_when_all_values_share_a_bin(spark):
    df = spark.range(3000).selectExpr("0 AS key", "1 + abs(hash(id)) / 1e12 AS value")
    levels = {"middle": 0.5}

    def extract_keyed_arrays(batches):
        return (((0,), batch["value"].to_numpy()) for batch in batches)

    actual_df = ranking.compute_quantiles_from_arrays(
        df, "key int", extract_keyed_arrays, levels, sort_limit=200
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        ranking.compute_quantiles(df, ["key"], "value", levels)
    )


@pytest.mark.parametrize(
    "shape", [WindowShape(), WindowShape(72, 60), WindowShape(12, 6)]
)
@pytest.mark.parametrize("no_weather", [False, True])
@pytest.mark.parametrize("no_history", [False, True])
def test_masked_inputs_match_manually_masked_windows(shape, no_weather, no_history):
    scales = Scales({"y": Scale(1.0, 2.0), "u": Scale(0.3, 1.5)} | calendar_scales())
    cutoffs = np.arange(5)
    windows = dict(
        zip(
            scales.columns,
            np.random.default_rng(0).random((2, 5, shape.length), np.float32),
            strict=True,
        )
    )
    masked_windows = {name: values.copy() for name, values in windows.items()}
    if no_weather:
        masked_windows["u"][:] = scales.pooled["u"].center
    if no_history:
        for values in masked_windows.values():
            values[:, : shape.encoder] = values[:, [shape.encoder - 1]]
    actual = MaskedInputs(
        WindowBatch.of(shape, cutoffs, windows), scales, no_weather, no_history
    )
    expected = Inputs(WindowBatch.of(shape, cutoffs, masked_windows), scales)
    np.testing.assert_array_equal(actual.history(), expected.history())
    np.testing.assert_array_equal(actual.anomalies(), expected.anomalies())
