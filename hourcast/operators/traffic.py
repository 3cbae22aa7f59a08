"""Counters, rates and latency quantiles from the service's request log.

Requests are pre-aggregated into 15-second ticks, and sliding windows sum those counts. Each request is therefore
processed once instead of twenty times, and skew is limited: a hot route's row count is bounded by the tick count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hourcast.functions.clock import (
    epoch_hour,
    hour_start,
    ceil_period_index,
    period_to_timestamp,
)
from hourcast.functions.quantiles import approximate_percentiles, histogram_quantile

# Scrape interval, dashboard rate window and latency histogram bucket bounds, all in seconds.
TICK_SECONDS = 15
RANGE_SECONDS = 300
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0)
UNBOUNDED = "+Inf"

TICKS_PER_RANGE = RANGE_SECONDS // TICK_SECONDS
ROUTE = ("method", "path")
LABELS = (*ROUTE, "status")
BUCKETS = {bound: f"within_{bound * 1000:.0f}ms" for bound in LATENCY_BOUNDS}

_TICKS_PER_BLOCK = 240
_SKETCH_BITS = 14


def get_requests_with_status(log_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated requests with a non-null status. The counter excludes requests whose handler crashed."""
    return (
        log_df.filter("status IS NOT NULL")
        .select("event_id", "ts", *LABELS, *extra_cols)
        .distinct()
    )


def get_requests_with_duration(log_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated requests with a non-null duration."""
    return (
        log_df.filter("duration IS NOT NULL")
        .select("event_id", "ts", "duration", *extra_cols)
        .distinct()
    )


def bucket_count_columns() -> list[Column]:
    """Return aggregate expressions for `n_requests` and the cumulative count of each latency bucket."""
    bucket_exprs = (
        f"count_if(duration <= {bound}D) AS {name}" for bound, name in BUCKETS.items()
    )
    return [expr("count(*) AS n_requests"), *map(expr, bucket_exprs)]


def compute_sliding_sums(tick_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns over the sliding window ending at each `tick`, omitting empty windows."""
    window_end_ticks = expr(f"explode(sequence(tick, tick + {TICKS_PER_RANGE - 1}))")
    return sum_by(tick_counts.withColumn("tick", window_end_ticks), [*keys, "tick"])


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns, preserving their names."""
    return df.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in df.drop(*keys).columns)
    )


def tick_time() -> Column:
    return period_to_timestamp("tick", TICK_SECONDS)


def with_rate(counts: DataFrame) -> DataFrame:
    """Add `rate`, in requests per second, to counts that cover one rate window."""
    return counts.withColumn("rate", expr(f"n_requests / {RANGE_SECONDS}"))


def with_p95(counts: DataFrame) -> DataFrame:
    """Add `p95`, estimated from the histogram buckets. Counts are scaled by 100 for exact integer comparison."""
    bucket_exprs = (
        f"struct({bound}D AS bound, 100 * {name} AS count)"
        for bound, name in BUCKETS.items()
    )
    histogram_df = counts.selectExpr(
        "*", f"array({', '.join(bucket_exprs)}) AS buckets"
    )
    return histogram_df.withColumn(
        "p95", histogram_quantile("buckets", "95 * n_requests")
    ).drop("buckets")


def compute_request_totals(log_df: DataFrame) -> DataFrame:
    """Compute the request count and the first and last timestamps for each label set."""
    grouped = get_requests_with_status(log_df).groupBy(*LABELS)
    return grouped.agg(
        expr("count(*) AS n_requests"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
    )


def compute_latency_histogram(log_df: DataFrame) -> DataFrame:
    """Compute each route's cumulative latency histogram, with one row per bucket upper bound `le`."""
    bucket_cols = BUCKETS | {UNBOUNDED: "n_requests"}
    bucket_structs = ", ".join(
        f"struct('{le}' AS le, {name} AS n_requests)"
        for le, name in bucket_cols.items()
    )
    route_stats = (
        get_requests_with_duration(log_df, *ROUTE)
        .groupBy(*ROUTE)
        .agg(*bucket_count_columns(), expr("sum(duration) AS total_seconds"))
    )
    return route_stats.selectExpr(
        *ROUTE, f"inline(array({bucket_structs}))", "total_seconds"
    )


def compute_rate_history(log_df: DataFrame) -> DataFrame:
    """Compute each label set's request rate over the sliding window ending at each tick (inclusive)."""
    tick_counts = (
        get_requests_with_status(log_df)
        .groupBy(*LABELS, _closing_tick())
        .agg(expr("count(*) AS n_requests"))
    )
    return with_rate(compute_sliding_sums(tick_counts, LABELS)).withColumn(
        "tick", tick_time()
    )


def compute_p95_history(log_df: DataFrame) -> DataFrame:
    """Estimate p95 latency from histogram buckets over the sliding window ending at each tick (inclusive)."""
    tick_counts = (
        get_requests_with_duration(log_df)
        .groupBy(_closing_tick())
        .agg(*bucket_count_columns())
    )
    return with_p95(compute_sliding_sums(tick_counts, [])).select(
        tick_time().alias("tick"), "n_requests", "p95"
    )


def compute_counter_snapshots(log_df: DataFrame) -> DataFrame:
    """Compute each label set's cumulative request count at every tick from its first request to the end of the log.

    The running total is partitioned into blocks of ticks, each seeded with an offset row that counts all earlier
    requests. This lets separate tasks sum and write the blocks of a single label set.
    """
    last_tick = (
        log_df.select(ceil_period_index("max(ts)", TICK_SECONDS)).first()[0] or 0
    )
    size = _TICKS_PER_BLOCK
    labels_sql = ", ".join(LABELS)
    tick_counts = (
        get_requests_with_status(log_df)
        .groupBy(*LABELS, _closing_tick())
        .agg(expr("count(*) AS n"))
    )
    block_window = f"OVER (PARTITION BY {labels_sql} ORDER BY block)"
    block_offsets = (
        tick_counts.groupBy(*LABELS, expr(f"floor(tick / {size}) AS block"))
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            *LABELS,
            "block",
            f"sum(n) {block_window} AS n",
            f"lead(block, 1, {last_tick // size}) {block_window} AS upto",
        )
        .filter("block < upto")
        .selectExpr(
            *LABELS,
            f"explode(sequence((block + 1) * {size}, upto * {size}, {size})) AS tick",
            "n",
        )
    )
    tick_window = f"OVER (PARTITION BY {labels_sql}, block_end ORDER BY tick)"
    return (
        tick_counts.unionByName(block_offsets)
        .selectExpr(
            "*",
            f"least((floor(tick / {size}) + 1) * {size} - 1, {last_tick}) AS block_end",
        )
        .selectExpr(
            "*",
            f"sum(n) {tick_window} AS value",
            f"coalesce(lead(tick) {tick_window} - 1, block_end) AS until",
        )
        .filter("tick <= until")
        .selectExpr(*LABELS, "explode(sequence(tick, until)) AS tick", "value")
        .withColumn("tick", tick_time())
    )


def estimate_hourly_latency_quantiles(log_df: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per route and clock hour."""
    grouped = get_requests_with_duration(log_df, *ROUTE).groupBy(*ROUTE, _clock_hour())
    return grouped.agg(
        expr("count(*) AS n_requests"), *approximate_percentiles("duration", 50, 95, 99)
    )


def estimate_label_cardinality(log_df: DataFrame) -> DataFrame:
    """Estimate the hourly and cumulative number of distinct label sets from one HyperLogLog sketch per hour.

    The cumulative union processes only these sketches, whose number and size don't grow with request volume.
    """
    sketch_expr = (
        f"hll_sketch_agg(xxhash64({', '.join(LABELS)}), {_SKETCH_BITS}) AS sketch"
    )
    hourly_sketches = (
        get_requests_with_status(log_df)
        .groupBy(_clock_hour())
        .agg(expr("count(*) AS n_requests"), expr(sketch_expr))
    )
    return hourly_sketches.selectExpr(
        "hour",
        "n_requests",
        "hll_sketch_estimate(sketch) AS active_series",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY hour)) AS total_series",
    )


def _closing_tick() -> Column:
    return ceil_period_index("ts", TICK_SECONDS).alias("tick")


def _clock_hour() -> Column:
    return hour_start(epoch_hour("ts")).alias("hour")
