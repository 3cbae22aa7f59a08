"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql.functions import col

from hourcast.operators import traffic
from hourcast.plans import monitoring
from tests.support import read_input, to_pandas

RANK_ERROR = 0.005


def assert_percentiles(
    estimates_df, groups, count_col: str, percentiles: tuple[int, ...]
) -> None:
    rows = to_pandas(estimates_df).set_index(groups.keys)
    assert len(rows) == len(groups)
    for key, values in groups:
        row, sorted_values = rows.loc[key], np.sort(values)
        assert row[count_col] == len(sorted_values)
        for percentile in percentiles:
            low_rank, high_rank = (
                (percentile / 100 + error) * len(sorted_values)
                for error in (-RANK_ERROR, RANK_ERROR)
            )
            lower_bound, upper_bound = sorted_values.take(
                [math.floor(low_rank) - 1, math.ceil(high_rank)], mode="clip"
            )
            assert lower_bound <= row[f"p{percentile}"] <= upper_bound


def assert_label_counts(estimates_df, request_log) -> None:
    requests = request_log.drop_duplicates("event_id").dropna(subset="status")
    hours = requests.ts.dt.floor("h")
    labels = requests[list(traffic.LABELS)]
    rows = estimates_df.collect()
    assert {row.hour: row.n_requests for row in rows} == hours.value_counts().to_dict()
    for row in rows:
        for estimate, mask in [
            (row.active_series, hours == row.hour),
            (row.total_series, hours <= row.hour),
        ]:
            exact_count = len(labels[mask].drop_duplicates())
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def busy_log(spark):
    """Build a request log large enough to saturate the sketches. Half of the requests hit one route; the rest are probes."""
    return spark.range(120_000).selectExpr(
        "id AS event_id",
        "TIMESTAMP_NTZ '2021-01-01' + id * INTERVAL '0.1' SECOND AS ts",
        "'GET' AS method",
        "IF(id % 2 = 0, '/forecast', concat('/probe/', id % 70000)) AS path",
        "'200' AS status",
        "exp(pmod(hash(id), 100000) / 20000) AS duration",
    )


def test_latency_percentiles(spark, tables):
    request_log = (
        read_input(tables, "http_requests")
        .drop_duplicates("event_id")
        .dropna(subset="duration")
    )
    durations = (
        request_log.assign(hour=request_log.ts.dt.floor("h"))
        .groupby(["method", "path", "hour"])
        .duration
    )
    assert_percentiles(
        monitoring.latency_quantiles_approx(spark, tables),
        durations,
        "n_requests",
        (50, 95, 99),
    )


def test_latency_percentiles_for_high_traffic_route(spark):
    route_df = busy_log(spark).where(col("path") == "/forecast")
    request_log = to_pandas(route_df)
    durations = (
        request_log.assign(hour=request_log.ts.dt.floor("h"))
        .groupby(["path", "hour"])
        .duration
    )
    assert_percentiles(
        traffic.estimate_hourly_latency_quantiles(route_df),
        durations,
        "n_requests",
        (50, 95, 99),
    )


def test_label_cardinality(spark, tables):
    assert_label_counts(
        monitoring.label_cardinality_approx(spark, tables),
        read_input(tables, "http_requests"),
    )


def test_label_cardinality_with_many_distinct_paths(spark):
    assert_label_counts(
        traffic.estimate_label_cardinality(busy_log(spark)), to_pandas(busy_log(spark))
    )
