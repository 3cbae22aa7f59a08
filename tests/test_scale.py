"""Tests for query plan structure and code paths that only run on large or skewed data."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from hourcast.jobs import run_job
from hourcast.models.passes import tree_sum_partitions
from hourcast.operators import ranking
from hourcast.operators.joins import join_lookup
from hourcast.operators.observations import deduplicate_observations, filter_valid_rows
from hourcast.operators.refresh import build_panel_with_provenance
from hourcast.operators.segments import Segments, estimate_num_partitions
from hourcast.operators.splits import Timeline
from hourcast.plans.datasets import read_panel_and_timeline
from hourcast.runtime import create_literal_df, tuned
from hourcast.settings import Settings, WindowShape
from hourcast.sources.tables import read_table
from tests.support import hour, get_query_plan, collect_sorted_rows, to_pandas


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_above_broadcast_threshold_uses_salted_join(spark, how):
    skewed_df = spark.range(300).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    salted_df = join_lookup(skewed_df, lookup_df, ["key"], how, broadcast_bytes=10)
    assert "Broadcast" not in get_query_plan(salted_df)
    assert "Broadcast" in get_query_plan(
        join_lookup(skewed_df, lookup_df, ["key"], how)
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_order_statistics_are_exact_for_groups_above_sort_limit(spark):
    value_expr = "CASE id % 3 WHEN 0 THEN 1.5 WHEN 1 THEN 1 + hash(id) / 1e12 ELSE hash(id) / 1e6 END"
    df = spark.range(6000).selectExpr("least(id, 2) AS key", f"{value_expr} AS value")
    rank_exprs = {"low": "1", "middle": "(n + 1) DIV 2", "high": "(19 * n + 19) DIV 20"}
    groups = {
        key: np.sort(values) for key, values in to_pandas(df).groupby("key").value
    }
    assert collect_sorted_rows(
        ranking.compute_order_statistics(
            df, ["key"], "value", rank_exprs, sort_limit=50
        )
    ) == [
        (key, len(v), v[0], v[(len(v) + 1) // 2 - 1], v[(19 * len(v) + 19) // 20 - 1])
        for key, v in groups.items()
    ]


def test_row_index_is_contiguous_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        indexed_df = ranking.with_row_index(
            spark.range(500).selectExpr("string(id) AS name"), ["name"], "position"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert "SinglePartition" not in get_query_plan(indexed_df)
    assert collect_sorted_rows(indexed_df, "position", "name") == list(
        enumerate(sorted(map(str, range(500))))
    )


def test_tree_aggregation_is_correct_after_task_retry(spark, odd_tables):
    segments = Segments.of(*read_panel_and_timeline(spark, odd_tables, Settings()))

    def count_hours_and_fail_once(batches):
        for batch in batches:
            yield {"hours": np.array(len(batch["y"].flatten()))}
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    assert tree_sum_partitions(segments, count_hours_and_fail_once, fan_in=2) == {
        "hours": segments.frame.selectExpr("sum(size(y))").first()[0]
    }


def test_segment_partition_count_scales_with_size_up_to_shuffle_partitions(spark):
    with tuned(spark, {"spark.sql.shuffle.partitions": 20_000}):
        assert [
            estimate_num_partitions(spark, n_values) for n_values in (0, 10**9, 10**13)
        ] == [4, 120, 20_000]


def test_million_hour_gap_is_windowed_across_multiple_partitions(spark):
    endpoints = [("a", hour(0), 1.0), ("a", hour(1_000_000), 2.0)]
    panel = create_literal_df(
        spark, endpoints, "unique_id string, ds timestamp_ntz, y float"
    )
    timeline = Timeline.of(panel, WindowShape())
    segments = Segments.of(panel, timeline)
    windows_df = segments.windows(timeline.everything).select(
        "cutoff", segments.at_step("y", 24).alias("y")
    )
    assert tuple(windows_df.agg(count_distinct("cutoff"), F.sum("y")).first()) == (
        999_810,
        999_811,
    )
    assert re.search(r"hashpartitioning\(_lot", get_query_plan(segments.frame))


def test_segmenting_panel_without_gaps_uses_one_shuffle(spark):
    hourly_rows = [("a", hour(offset), 1.0) for offset in range(600)]
    for rows, n_shuffles in ((hourly_rows, 1), (hourly_rows[:5] + hourly_rows[6:], 4)):
        panel = create_literal_df(
            spark, rows, "unique_id string, ds timestamp_ntz, y float"
        )
        assert (
            count_shuffles(
                get_query_plan(
                    Segments.of(
                        panel, Timeline.with_windows(panel, WindowShape())
                    ).frame
                )
            )
            == n_shuffles
        )


def test_panel_build_uses_two_shuffles_with_map_side_deduplication(
    spark, sample_tables
):
    plan = get_query_plan(
        build_panel_with_provenance(
            deduplicate_observations(
                filter_valid_rows(read_table(spark, sample_tables, "observations"))
            )
        )
    )
    assert count_shuffles(plan) == 2
    assert "partial_min_by" in plan and "received_at" not in plan
    assert not re.search("Join|Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    ("job", "scan"),
    [
        (
            "naive_backtest",
            "ReadSchema: struct<unique_id:string,ds:timestamp_ntz,y:float>",
        ),
        (
            "naive_forecast",
            "ReadSchema: struct<obs_id:bigint,stn:bigint,yyyymmdd:int,hh:int,t:int>",
        ),
        ("station_regression", "PushedFilters: .*LessThanOrEqual.ds,"),
        ("dashboard_request_rate", "PushedFilters: .*EqualTo.metric,.*GreaterThan.ts,"),
        ("latest_runs_per_station", "PushedFilters: .*EqualTo.status,FINISHED"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_tables, job, scan
):
    plan = get_query_plan(run_job(job, spark, sample_tables))
    assert re.search(scan, plan)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


def test_recent_runs_limit_is_applied_before_shuffle(spark, sample_tables):
    assert "row_number(), 200, Partial" in get_query_plan(
        run_job("compare_recent_runs", spark, sample_tables)
    )
