"""Tests for forecast serving: stored responses and responses from trained models."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pytest

from hourcast.models.answers import NO_VALUE, UNKNOWN_MODEL
from hourcast.operators.observations import WEATHER
from hourcast.operators.requests import INVALID_REQUEST_ERROR, SERIES_REQUIRED_ERROR
from hourcast.plans import serving
from hourcast.settings import Settings
from hourcast.streaming import service
from tests.support import (
    START,
    collect_sorted_rows,
    make_weather_panel,
    write_panel,
    write_table,
)

POINTS = [
    {"ds": f"2025-12-20T0{hour}:00:00", "y": y}
    for hour, y in [(2, 5.9), (0, 6.1), (1, 6.0)]
]
CLIENT_SERIES = (
    make_weather_panel({"client": range(230)}, seed=5)
    .drop(columns="unique_id")
    .astype({"ds": str})
)


def write_requests(folder: Path, payloads) -> str:
    bodies = enumerate(map(json.dumps, payloads))
    return write_table(
        folder,
        "api_payloads",
        [{"request_id": n, "received_at": START, "body": b} for n, b in bodies],
    )


def test_responses_are_stored_as_json_lines(spark, settings, tmp_path):
    payloads = [
        {"h": 2, "series": POINTS},
        {"series": []},
        {"h": 2**31, "series": POINTS},
    ]
    serving.answer_forecast_requests(
        spark, write_requests(tmp_path, payloads), settings
    )
    part_files = Path(settings.data_dir, "tables", "responses", "data").rglob(
        "part-*.json"
    )
    responses = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    forecast = [
        {"ds": "2025-12-20 03:00:00", "yhat": 5.9},
        {"ds": "2025-12-20 04:00:00", "yhat": 5.9},
    ]
    assert {response.pop("request_id"): response for response in responses} == {
        0: {"model": "naive_api_stub", "h": 2, "forecast": forecast},
        1: {"error": SERIES_REQUIRED_ERROR},
        2: {"error": INVALID_REQUEST_ERROR},
    }


def test_horizon_over_one_million_hours_is_not_truncated(spark, tmp_path):
    tables = write_requests(tmp_path, [{"h": 1_000_001, "series": POINTS}])
    assert collect_sorted_rows(
        serving.answer_forecast_requests(spark, tables).selectExpr(
            "size(forecast) AS n"
        )
    ) == [(1_000_001,)]
    streamed_df = service.stream_forecast_responses(spark, tables)
    assert (
        streamed_df.selectExpr(
            "json_array_length(get_json_object(response, '$.forecast'))"
        ).first()[0]
        == 1_000_001
    )
    steps_df = serving.forecast_request_rows(spark, tables).selectExpr(
        "step", "spark_partition_id() AS task"
    )
    n_steps, max_step, n_partitions = steps_df.selectExpr(
        "count(DISTINCT step)", "max(step)", "count(DISTINCT task)"
    ).first()
    assert n_steps == max_step == 1_000_001 and n_partitions > 1


def test_missing_series_error_takes_precedence_over_horizon_overflow(
    spark, settings, workspace, tmp_path
):
    tables = write_requests(
        tmp_path,
        [{"h": 3_000_000_000, "series": []}, {"h": -3_000_000_000, "series": POINTS}],
    )
    errors = collect_sorted_rows(
        serving.answer_forecast_requests(spark, tables), "request_id", "error"
    )
    assert errors == [(0, SERIES_REQUIRED_ERROR), (1, INVALID_REQUEST_ERROR)]
    assert serving.forecast_request_rows(spark, tables, settings).isEmpty()
    assert collect_sorted_rows(
        workspace.table("unanswered_requests").read(), "request_id", "reason"
    ) == [(0, SERIES_REQUIRED_ERROR)]


def test_rejects_trailing_text_after_json_object(spark, tmp_path):
    # Synthetic injection attempts that try to close the JSON envelope the parser wraps around each body.
    valid_body = json.dumps({"series": POINTS})
    suffixes = [
        '], "closed": true} junk',
        "]} junk",
        ',{"model": "x"}]} junk',
        f'], "bodies": [{{}}, {valid_body}',
    ]
    rows = [
        {"request_id": n, "received_at": START, "body": valid_body + suffix}
        for n, suffix in enumerate(suffixes)
    ]
    responses_df = serving.answer_forecast_requests(
        spark, write_table(tmp_path, "api_payloads", rows)
    )
    assert collect_sorted_rows(responses_df, "error") == [
        (INVALID_REQUEST_ERROR,)
    ] * len(suffixes)


def test_unanswered_requests_are_quarantined(spark, settings, workspace, tmp_path):
    payloads = [
        {"horizon_hours": 3, "series": POINTS},
        {"horizon_hours": "3", "series": POINTS},
        {},
    ]
    assert (
        serving.forecast_request_rows(
            spark, write_requests(tmp_path, payloads), settings
        ).count()
        == 3
    )
    quarantined_df = workspace.table("unanswered_requests").read()
    assert collect_sorted_rows(quarantined_df, "request_id", "reason") == [
        (1, INVALID_REQUEST_ERROR),
        (2, SERIES_REQUIRED_ERROR),
    ]


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Return responses from trained models for a series unseen in training, keyed by test case."""
    history = CLIENT_SERIES[:168].to_dict("records")
    future = CLIENT_SERIES[168:192].drop(columns="y").to_dict("records")
    cases = {
        "with_covariates": {"model": "covariate", "series": history + future},
        "future_apart": {
            "model": "tft",
            "series": history,
            "future": [{"ds": "soon", "u": 1}, *future[::-1]],
        },
        "without_covariates": {"model": "covariate", "series": history},
        "plain": {"model": "basis", "series": history},
        "long_and_unsorted": {
            "model": "basis",
            "horizon_hours": 60,
            "series": history[::-1],
        },
        "two_sparse_days": {"model": "basis", "series": history[-47::2]},
        "no_horizon": {"model": "basis", "h": 0, "series": history},
        "no_model": {"series": history},
        "unknown": {"model": "psychic", "series": history},
        "short": {"model": "tft", "series": POINTS},
        "no_value": {"model": "basis", "series": future},
        "invalid": {"model": "basis", "series": [{"y": 1}]},
    }
    folder = tmp_path_factory.mktemp("served")
    write_panel(
        folder, make_weather_panel({series_id: range(900) for series_id in "abcd"})
    )
    settings = Settings(
        served_models=("tft=covariate", "nbeats=basis"),
        default_model="nbeats",
        epochs=1,
    )
    responses_df = serving.answer_requests_with_model(
        spark, write_requests(folder, cases.values()), settings
    )
    return dict(zip(cases, responses_df.orderBy("request_id").collect(), strict=True))


def compute_forecast_mae(response) -> float:
    return np.abs(
        [entry.yhat for entry in response.forecast]
        - CLIENT_SERIES.y[168 : 168 + response.h]
    ).mean()


def test_forecasts_beat_naive_baseline_and_improve_with_covariates(answers):
    naive_mae = (CLIENT_SERIES.y[168:] - CLIENT_SERIES.y[167]).abs().mean()
    assert compute_forecast_mae(answers["with_covariates"]) < compute_forecast_mae(
        answers["plain"]
    )
    for case in (
        "plain",
        "without_covariates",
        "long_and_unsorted",
        "two_sparse_days",
        "no_model",
    ):
        assert compute_forecast_mae(answers[case]) < 0.5 * naive_mae, case


def test_intervals_cover_every_step_and_most_actual_values(answers):
    default_forecast = answers["plain"].forecast
    long_forecast = answers["long_and_unsorted"].forecast
    assert [entry.ds for entry in long_forecast] == list(CLIENT_SERIES.ds[168:228])
    assert [entry.yhat for entry in long_forecast[:24]] == pytest.approx(
        [entry.yhat for entry in default_forecast], abs=1e-4
    )
    widths = [entry.upper - entry.lower for entry in long_forecast]
    assert min(widths) > 0 and widths[23:] == sorted(widths[23:])
    assert (
        sum(
            entry.lower < y < entry.upper
            for entry, y in zip(default_forecast, CLIENT_SERIES.y[168:192], strict=True)
        )
        >= 18
    )
    assert answers["no_horizon"].forecast == []


def test_missing_covariates_are_reported_and_widen_intervals(answers):
    with_covariates = answers["with_covariates"]
    without_covariates = answers["without_covariates"]
    assert (with_covariates.model, with_covariates.missing_covariates) == (
        "covariate",
        [],
    )
    assert (without_covariates.model, without_covariates.missing_covariates) == (
        "covariate",
        list(WEATHER),
    )
    for narrow, wide in zip(
        with_covariates.forecast, without_covariates.forecast, strict=True
    ):
        assert narrow.upper - narrow.lower < wide.upper - wide.lower


def test_resolves_model_alias_and_reports_resolved_model(answers):
    assert (answers["future_apart"].requested_model, answers["future_apart"].model) == (
        "tft",
        "covariate",
    )
    assert compute_forecast_mae(answers["future_apart"]) == pytest.approx(
        compute_forecast_mae(answers["with_covariates"]), abs=1e-4
    )
    assert (answers["no_model"].requested_model, answers["no_model"].model) == (
        None,
        "basis",
    )


def test_short_history_uses_requested_model_with_wide_intervals(answers):
    response = answers["short"]
    full_history_entry = answers["without_covariates"].forecast[11]
    assert (response.model, response.history_hours, len(response.forecast)) == (
        "covariate",
        3,
        24,
    )
    assert all(
        entry.lower < entry.yhat < entry.upper and abs(entry.yhat - 6) < 1
        for entry in response.forecast
    )
    assert len({entry.yhat for entry in response.forecast}) == 24
    assert response.forecast[11].upper - response.forecast[11].lower > 2 * (
        full_history_entry.upper - full_history_entry.lower
    )


def test_replayed_requests_are_scored_against_the_panel(spark, sample_tables):
    scores_df = serving.replay_model_requests(spark, sample_tables, Settings(epochs=1))
    weighted_mean_exprs = (
        f"sum({metric} * n_pairs) / sum(n_pairs)" for metric in ("mae", "coverage")
    )
    mae, coverage = scores_df.selectExpr(*weighted_mean_exprs).first()
    assert 0 < mae < 2 and 0.75 < coverage < 0.99


def test_rejected_requests_return_error_without_forecast(answers):
    errors = {
        case: response.error
        for case, response in answers.items()
        if response.forecast is None
    }
    assert errors == {
        "unknown": UNKNOWN_MODEL,
        "no_value": NO_VALUE,
        "invalid": INVALID_REQUEST_ERROR,
    }
