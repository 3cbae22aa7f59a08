"""Tests that feeds exceeding the per-task row limit use more partitions and produce the same results."""

from __future__ import annotations

import re

import pytest

from hourcast import runtime
from hourcast.jobs import run_job
from hourcast.sources.versioned import VersionedTable
from hourcast.streaming import readings
from tests.support import (
    hour,
    make_observation,
    get_query_plan,
    collect_sorted_rows,
    write_table,
)

SMALL_ROW_COUNT = 100
NUM_TASKS = 16


@pytest.fixture
def feed(tmp_path) -> str:
    """Write 1,440 synthetic observations for 40 stations, with gaps, nulls and duplicate hours. Later hours arrive late."""
    station_hours = [
        (stn, offset)
        for stn in range(40)
        for offset in [*range(0, 60, 2), *range(0, 60, 10)]
    ]
    rows = [
        make_observation(
            -n,
            stn,
            offset,
            hour(12 * offset),
            t=n % 97 if n % 5 else None,
            u=n % 7 or None,
        )
        for n, (stn, offset) in enumerate(station_hours)
    ]
    return write_table(tmp_path, "observations", rows)


@pytest.fixture
def plan_when_large(spark, feed, monkeypatch):
    """Provide a helper that returns a job's plan at `SMALL_ROW_COUNT` rows per task, asserting its output is unchanged."""

    def get_job_plan(job: str) -> str:
        expected = collect_sorted_rows(run_job(job, spark, feed))
        monkeypatch.setattr(runtime, "ROWS_PER_TASK", SMALL_ROW_COUNT)
        result_df = run_job(job, spark, feed)
        assert expected and collect_sorted_rows(result_df) == expected
        return get_query_plan(result_df)

    return get_job_plan


def get_shuffle_partition_counts(plan: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            r"^Arguments: hashpartitioning\(.*, (\d+)\), ", plan, re.MULTILINE
        )
    ]


def test_causal_panel_partitions_scale_with_row_count(plan_when_large):
    assert get_shuffle_partition_counts(plan_when_large("prepare_panel_causal")) == [
        NUM_TASKS,
        NUM_TASKS,
    ]


def test_refresh_panel_uses_one_shuffle_and_no_sort(plan_when_large):
    plan = plan_when_large("refresh_panel")
    assert get_shuffle_partition_counts(plan) == [2 * NUM_TASKS]
    assert not re.search(r"^\(\d+\) Sort", plan, re.MULTILINE)


def test_large_micro_batch_is_repartitioned_before_deduplication(
    plan_when_large, monkeypatch
):
    plans = []

    def spy_cached(df):
        plans.append(get_query_plan(df))
        return runtime.cached(df)

    monkeypatch.setattr(readings, "cached", spy_cached)
    plan_when_large("stream_observation_upsert")
    assert get_shuffle_partition_counts(plans[-1])[0] == NUM_TASKS


def test_regularize_hourly_partitions_scale_with_row_count(plan_when_large):
    assert get_shuffle_partition_counts(plan_when_large("regularize_hourly")) == [
        NUM_TASKS,
        NUM_TASKS,
    ]


@pytest.mark.parametrize("job", ["fill_provenance", "station_coverage", "target_gaps"])
def test_station_report_partitions_scale_with_row_count(plan_when_large, job):
    assert get_shuffle_partition_counts(plan_when_large(job)) == [NUM_TASKS, NUM_TASKS]


def test_prepare_panel_uses_two_shuffles_of_raw_readings_only(
    plan_when_large, monkeypatch
):
    plans = []
    original_replace = VersionedTable.replace

    def spy_replace(table, df, mark=None):
        plans.append(get_query_plan(df))
        return original_replace(table, df, mark)

    monkeypatch.setattr(VersionedTable, "replace", spy_replace)
    plan_when_large("prepare_panel")
    assert get_shuffle_partition_counts(plans[-1]) == [NUM_TASKS, NUM_TASKS]
    shuffle_inputs = re.findall(r"Exchange\nInput .*", plans[-1])
    assert len(shuffle_inputs) == 2 and all(
        " t#" in columns and " y#" not in columns for columns in shuffle_inputs
    )


def test_naive_forecast_partitions_scale_with_row_count(plan_when_large):
    assert (
        get_shuffle_partition_counts(plan_when_large("naive_forecast"))[0] == NUM_TASKS
    )


def test_repeated_hours_uses_one_shuffle_sized_by_row_count(plan_when_large):
    assert get_shuffle_partition_counts(plan_when_large("repeated_hours")) == [
        NUM_TASKS
    ]
