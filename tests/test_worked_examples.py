"""Tests that check reports on small inputs against hand-computed values and expected schemas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hourcast.operators.counters import LATENCY_BUCKET, REQUEST_COUNTER
from hourcast.plans import evaluation, monitoring, preparation, tracking
from hourcast.runtime import create_literal_df
from hourcast.streaming import service
from tests.support import (
    START,
    assert_same_table,
    hour,
    make_observation,
    write_panel,
    write_table,
)

NAN = float("nan")
ROUTE = {"method": "POST", "path": "/forecast"}


def assert_result(
    actual_df: DataFrame, schema: str, expected_rows: Sequence[tuple]
) -> None:
    assert actual_df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert_same_table(
        actual_df.toArrow(),
        create_literal_df(actual_df.sparkSession, expected_rows, schema).toArrow(),
    )


def timestamp_at_second(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def write_windows(folder, windows: Sequence[tuple]) -> str:
    """Write (model, series ID, cutoff hour, actuals, predictions) tuples as backtest windows with zero-based IDs."""
    fields = ("window_id", "model", "unique_id", "cutoff", "y", "yhat")
    rows = [
        (i, model, series_id, hour(cutoff), *values)
        for i, (model, series_id, cutoff, *values) in enumerate(windows)
    ]
    return write_table(
        folder,
        "backtest_windows",
        [dict(zip(fields, row, strict=True)) for row in rows],
    )


def test_mase_scales_errors_by_mean_absolute_change_in_window_history(spark, tmp_path):
    # Series a has absolute changes of 2 and 4, then 9 after a gap. Its MASE scale is 3 at hour 2 and 5 at hour 5.
    rows = [
        ("a", 0, 1),
        ("a", 1, 3),
        ("a", 2, -1),
        ("a", 4, 50),
        ("a", 5, 59),
        ("flat", 0, 7),
        ("flat", 1, 7),
    ]
    panel_pdf = pd.DataFrame(
        [(series_id, hour(offset), y) for series_id, offset, y in rows],
        columns=["unique_id", "ds", "y"],
    )
    write_panel(tmp_path, panel_pdf.astype({"ds": "datetime64[us]", "y": "float32"}))
    windows = [
        ("m", "a", 2, [6, 0], [3, 6]),
        ("m", "a", 5, [15, NAN], [0, 0]),
        ("m", "a", 0, [1], [2]),
        ("m", "flat", 1, [1], [2]),
    ]
    assert_result(
        evaluation.score_mase(spark, write_windows(tmp_path, windows)),
        "model string, unique_id string, n_skipped bigint, n_pairs bigint, mase double",
        [("m", "a", 1, 3, (1 + 2 + 3) / 3), ("m", "flat", 1, 0, None)],
    )


def test_intervals_use_interpolated_quantiles_of_past_residuals(spark, tmp_path):
    # For residuals -10, 0 and 20, the 5% quantile is at index 0.1 and the 95% quantile is at index 1.9.
    calibration_windows = [
        ("m", "a", cutoff, [residual], [0])
        for cutoff, residual in [(0, -10), (50, 0), (76, 20)]
    ]
    windows = [
        ("m", "a", 100, None, [5, 6, NAN]),
        ("m", "a", 77, [999], [0]),
        *calibration_windows,
    ]
    assert_result(
        evaluation.prediction_intervals(spark, write_windows(tmp_path, windows)),
        "window_id long, model string, unique_id string, step int, n_residuals long, yhat double, lower double, "
        "upper double",
        [
            (0, "m", "a", 1, 3, 5.0, 5.0 - 9, 5.0 + 18),
            (0, "m", "a", 2, 0, 6.0, None, None),
        ],
    )


def test_coverage_counts_residuals_strictly_outside_calibrated_bounds(spark, tmp_path):
    # For residuals 1 to 21, the bounds are the values at ranks 2 and 20.
    calibration_windows = [
        ("m", "a", 104, [residual], [0]) for residual in range(1, 22)
    ]
    eval_windows = [
        ("m", "b", cutoff, [residual], [0])
        for cutoff, residual in [(128, 1.5), (150, 2), (160, 20), (200, 21)]
    ]
    assert_result(
        evaluation.interval_coverage(
            spark,
            write_windows(
                tmp_path,
                [*calibration_windows, ("m", "b", 127, [99], [0]), *eval_windows],
            ),
        ),
        "model string, unique_id string, n_pairs bigint, n_below bigint, n_above bigint, coverage double",
        [("m", "b", 4, 1, 1, 0.5)],
    )


def test_models_are_ranked_on_common_forecast_points(spark, tmp_path):
    actuals = [0, 0, 0]
    windows = [
        ("tft", "a", 0, actuals, [50, 50, 50]),
        ("tft", "a", 0, actuals, [3, 4, 8]),
        ("nbeats", "a", 0, actuals, [1, 1, 10]),
        ("timexer", "a", 0, actuals, [-1, 1]),
        ("xlstmtime", "a", 0, actuals, [6, 8, NAN]),
    ]
    assert_result(
        evaluation.compare_on_common_windows(spark, write_windows(tmp_path, windows)),
        "model string, n_own bigint, own_mae double, n_common bigint, mae double, rmse double, rank int",
        [
            ("tft", 3, 5.0, 2, 3.5, 12.5**0.5, 3),
            ("nbeats", 3, 4.0, 2, 1.0, 1.0, 1),
            ("timexer", 2, 1.0, 2, 1.0, 1.0, 1),
            ("xlstmtime", 2, 7.0, 2, 7.0, 50**0.5, 4),
        ],
    )


@pytest.fixture
def logs(tmp_path) -> str:
    """Write training logs for four runs: one overfits after epoch 1, one plateaus, one diverges and one is aborted."""
    losses_by_run = {
        "overfits": [1.60, 1.0938570499, 1.15, 1.21, 1.2878526449],
        "stalls": [2.254, 2.3663, 2.3716, 2.2874, 1.0, 0.5],
        "diverges": [3.0, "nan", 1.0],
        "aborted": [],
    }
    lines_by_run = {
        path: [f"{n},{100 * n + 99},{loss}\n" for n, loss in enumerate(losses)]
        for path, losses in losses_by_run.items()
    }
    rows = [
        {"log_path": path, "content": "".join(["epoch,step,val_loss\n", *lines])}
        for path, lines in lines_by_run.items()
    ]
    return write_table(tmp_path, "training_logs", rows)


def test_reports_best_and_last_epoch(spark, logs):
    assert_result(
        tracking.best_and_last_epoch(spark, logs),
        "log_path string, n_validations bigint, best_epoch int, best_step bigint, best_val_loss double, "
        "last_epoch int, last_val_loss double",
        [
            ("overfits", 5, 1, 199, 1.0938570499, 4, 1.2878526449),
            ("stalls", 6, 5, 599, 0.5, 5, 0.5),
            ("diverges", 2, 2, 299, 1.0, 2, 1.0),
            ("aborted", 0, None, None, None, None, None),
        ],
    )


def test_early_stopping_triggers_on_exhausted_patience_or_nan_loss(spark, logs):
    assert_result(
        tracking.early_stop_epoch(spark, logs),
        "log_path string, stop_epoch int, reason string, n_saved bigint, best_val_loss double",
        [
            ("overfits", 4, "patience", 0, 1.0938570499),
            ("stalls", 3, "patience", 2, 2.254),
            ("diverges", 1, "not_finite", 1, 3.0),
        ],
    )


def test_aggregates_sparse_log_lines_into_one_row_per_epoch(spark, tmp_path):
    lines = [
        "epoch,step,train_loss_step,train_loss_epoch,val_loss,val_MAE",
        "0,49,3.0,,,",
        "0,99,2.0,,,",
        "0,120,,,1.5,1.4",
        "0,120,,,1.25,nan",
        "0,120,,2.4,,",
        "1,149,1.0,,,",
        "1,199,0.",
    ]
    tables = write_table(
        tmp_path, "training_logs", [{"log_path": "run", "content": "\n".join(lines)}]
    )
    assert_result(
        tracking.epoch_summary(spark, tables),
        "log_path string, epoch int, last_step bigint, n_step_losses bigint, mean_step_loss double, "
        "train_loss_epoch double, val_loss double, val_mae double, val_rmse double, val_mase double",
        [
            ("run", 0, 120, 2, 2.5, 2.4, 1.25, 1.4, None, None),
            ("run", 1, 149, 1, 1.0, None, None, None, None, None),
        ],
    )


def test_dashboard_p95_is_interpolated_within_histogram_bucket(spark, tmp_path):
    # 100 requests complete in 10 seconds: 90 within 0.1 s and all within 0.5 s, so p95 is halfway between those bounds.
    bucket_counts = {"0.1": (10, 100), "0.5": (20, 120), "+Inf": (20, 120)}
    samples = [
        {
            "instance": "a",
            "metric": LATENCY_BUCKET,
            "le": le,
            "ts": timestamp_at_second(offset),
            "value": value,
        }
        | ROUTE
        for le, values in bucket_counts.items()
        for offset, value in zip((5, 15), values, strict=True)
    ]
    assert_result(
        monitoring.dashboard_latency_p95(
            spark, write_table(tmp_path, "metric_samples", samples)
        ),
        "tick timestamp_ntz, total_rate double, p95 double",
        [(timestamp_at_second(15), 10.0, 0.3)],
    )


def test_counter_decrease_is_treated_as_reset(spark, tmp_path):
    scrapes = [
        ("a", 0.1, 10),
        ("a", 0.2, 20),
        ("a", 0.5, 5),
        ("a", 0.9, 15),
        ("a", 3, 18),
        ("b", 0, 7),
        ("b", 1, NAN),
    ]
    counter = {"metric": REQUEST_COUNTER, "status": "200"} | ROUTE
    samples = [
        counter | {"instance": instance, "ts": hour(offset), "value": value}
        for instance, offset, value in scrapes
    ]
    tables = write_table(tmp_path, "metric_samples", samples)
    labels = ("POST", "/forecast", "200")
    assert_result(
        monitoring.hourly_counter_increase(spark, tables),
        "method string, path string, status string, hour timestamp_ntz, increase double, n_restarts bigint, "
        "n_instances bigint",
        [(*labels, hour(0), 25.0, 1, 2), (*labels, hour(3), 3.0, 0, 1)],
    )
    assert_result(
        service.stream_counter_increase(spark, tables),
        "instance string, method string, path string, status string, n_samples bigint, increase double, "
        "n_restarts bigint, last_ts timestamp_ntz, last_value double",
        [
            ("a", *labels, 5, 28.0, 1, hour(3), 18.0),
            ("b", *labels, 1, 0.0, 0, hour(0), 7.0),
        ],
    )


def test_counter_snapshots_deduplicate_requests_and_forward_fill_idle_ticks(
    spark, tmp_path
):
    events = [
        (1, 15, "200"),
        (2, 16, "200"),
        (2, 16, "200"),
        (3, 44, "500"),
        (4, 46, None),
    ]
    rows = [
        {
            "event_id": n,
            "ts": timestamp_at_second(offset),
            "logged_at": START,
            "status": status,
        }
        | ROUTE
        for n, offset, status in events
    ]
    expected_snapshots = [
        ("200", 15, 1),
        ("200", 30, 2),
        ("200", 45, 2),
        ("200", 60, 2),
        ("500", 45, 1),
        ("500", 60, 1),
    ]
    assert_result(
        monitoring.counter_snapshots(
            spark, write_table(tmp_path, "http_requests", rows)
        ),
        "method string, path string, status string, tick timestamp_ntz, value bigint",
        [
            ("POST", "/forecast", status, timestamp_at_second(offset), value)
            for status, offset, value in expected_snapshots
        ],
    )


@pytest.fixture
def patchy_feed(tmp_path) -> str:
    """Write sparse observations for two stations.

    Station 1 spans hours 0 to 9, with temperature at hours 2 and 6 and rain at hour 4. Station 2 has no readings.
    """
    readings_by_hour = {0: {}, 2: {"t": 5}, 4: {"rh": -1}, 6: {"t": 7}, 9: {}}
    rows = [
        make_observation(offset, 1, offset, **readings)
        for offset, readings in readings_by_hour.items()
    ]
    return write_table(
        tmp_path,
        "observations",
        [*rows, make_observation(99, 1, 4, t=1), make_observation(50, 2, 0)],
    )


def test_target_gaps_group_consecutive_hours_with_missing_temperature(
    spark, patchy_feed
):
    assert_result(
        preparation.target_gaps(spark, patchy_feed),
        "stn bigint, gap_start timestamp_ntz, gap_end timestamp_ntz, n_hours bigint, n_absent bigint, kind string",
        [
            (1, hour(0), hour(1), 2, 1, "leading"),
            (1, hour(3), hour(5), 3, 2, "inner"),
            (1, hour(7), hour(9), 3, 2, "trailing"),
            (2, hour(0), hour(0), 1, 0, "whole"),
        ],
    )


def test_fill_provenance_classifies_each_hour_as_measured_or_one_fill_type(
    spark, patchy_feed
):
    assert_result(
        preparation.fill_provenance(spark, patchy_feed).where(
            "stn = 1 AND reading IN ('t', 'rh', 'u')"
        ),
        "stn bigint, reading string, n_measured bigint, n_before bigint, n_between bigint, n_after bigint, "
        "n_never bigint, longest_fill bigint",
        [
            (1, "t", 2, 2, 3, 3, 0, 3),
            (1, "rh", 1, 4, 0, 5, 0, 5),
            (1, "u", 0, 0, 0, 0, 10, 10),
        ],
    )


def test_promotes_only_strictly_better_runs_and_serves_latest_promoted(spark, tmp_path):
    logged_runs = [
        ("b", 0, 2.0),
        ("a", 0, NAN),
        ("c", 30, 2.0),
        ("d", 31, 1.5),
        ("e", 60, 1.5),
        ("f", 61, 9.0),
    ]
    base_run = {
        "experiment_id": 1,
        "status": "FINISHED",
        "params": {"station_id": "7", "model": "tft"},
    }
    rows = [
        base_run
        | {"run_id": run_id, "start_time": hour(offset), "metrics": {"test_mae": mae}}
        for run_id, offset, mae in logged_runs
    ]
    write_table(
        tmp_path,
        "experiments",
        [{"experiment_id": 1, "name": "hourly_forecasting", "created_at": START}],
    )
    assert_result(
        tracking.register_models(spark, write_table(tmp_path, "tracking_runs", rows)),
        "station_id string, model string, version int, run_id string, start_time timestamp_ntz, test_mae double, "
        "promoted boolean, serving boolean",
        [
            ("7", "tft", 1, "a", hour(0), None, False, False),
            ("7", "tft", 2, "b", hour(0), 2.0, True, False),
            ("7", "tft", 3, "c", hour(30), 2.0, False, False),
            ("7", "tft", 4, "d", hour(31), 1.5, True, True),
            ("7", "tft", 5, "e", hour(60), 1.5, False, False),
            ("7", "tft", 6, "f", hour(61), 9.0, False, False),
        ],
    )
