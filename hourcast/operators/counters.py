"""Increases and rates of scraped counters, which reset to zero whenever their instance restarts.

In time order, each sample contributes its delta from the previous sample, or its own value after a reset.
Samples are pre-aggregated into spans, one per series and time slot, and the increases across span boundaries
are added afterwards, so no window sorts the raw samples of more than one slot of one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnan, lit

from hourcast.functions.clock import (
    MICROS_PER_SECOND,
    epoch_hour,
    epoch_micros,
    hour_start,
    ceil_period_index,
    floor_period_index,
    period_to_timestamp,
)
from hourcast.functions.numbers import SCIENTIFIC_PATTERN, finite_or_null, parse_number
from hourcast.functions.quantiles import histogram_quantile
from hourcast.operators.traffic import (
    LABELS,
    ROUTE,
    TICK_SECONDS,
    TICKS_PER_RANGE,
    UNBOUNDED,
    tick_time,
)

# The two metrics that the service exposes, and the dashboard's time range in seconds.
REQUEST_COUNTER = "http_requests_total"
LATENCY_BUCKET = "http_request_duration_seconds_bucket"
DASHBOARD_SECONDS = 3600

COUNTER_SERIES = ("instance", *LABELS)
BUCKET_SERIES = ("instance", *ROUTE, "le")

_SPAN_SECONDS = 600


def filter_metric_samples(
    samples: DataFrame, metric: str, series_keys: Sequence[str]
) -> DataFrame:
    """Return one metric's samples, excluding the NaN staleness markers written when an instance goes away."""
    return samples.filter((col("metric") == metric) & ~isnan("value")).select(
        *series_keys, "ts", "value"
    )


def aggregate_counter_spans(
    samples: DataFrame, series_keys: Sequence[str], slot: Column
) -> DataFrame:
    """Aggregate samples into one span per series and `slot`: first and last sample, `increase` and restart count.

    Samples with the same timestamp are deduplicated, keeping the largest value.
    """
    prev_value_sql = f"lag(value) OVER (PARTITION BY {', '.join(series_keys)}, slot ORDER BY ts) AS before"
    return (
        samples.groupBy(*series_keys, "ts")
        .agg(expr("max(value) AS value"))
        .withColumn("slot", slot)
        .selectExpr("*", prev_value_sql)
        .groupBy(*series_keys, "slot")
        .agg(
            expr("count(*) AS n_samples"),
            expr(f"sum({_counter_increase_sql('before', 'value')}) AS increase"),
            expr("count_if(value < before) AS n_restarts"),
            expr("min(ts) AS first_ts"),
            expr("min_by(value, ts) AS first_value"),
            expr("max(ts) AS last_ts"),
            expr("max_by(value, ts) AS last_value"),
        )
    )


def add_boundary_increases(slots: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add to each span the increase since the previous span (`slot_before`); `own_increase` excludes it."""
    over_clause = f"OVER (PARTITION BY {', '.join(series_keys)} ORDER BY slot)"
    lagged = slots.selectExpr(
        "*",
        f"lag(last_value) {over_clause} AS before",
        f"lag(slot) {over_clause} AS slot_before",
    )
    return lagged.withColumns(
        {
            "own_increase": col("increase"),
            "increase": expr(
                f"increase + {_counter_increase_sql('before', 'first_value')}"
            ),
            "n_restarts": expr("n_restarts + IF(first_value < before, 1, 0)"),
        }
    )


def sampled_stretches(
    counter_samples: DataFrame, seconds: int = _SPAN_SECONDS
) -> DataFrame:
    """Aggregate request counter samples into spans, using time slots of length `seconds`."""
    return aggregate_counter_spans(
        counter_samples, COUNTER_SERIES, floor_period_index("ts", seconds)
    )


def joined_stretches(slots: DataFrame, seconds: int) -> DataFrame:
    """Roll spans up into longer slots. Given all spans of a slot, this matches aggregating its raw samples."""
    return _merge_counter_spans(slots, floor_period_index("first_ts", seconds))


def compute_hourly_increase(samples: DataFrame) -> DataFrame:
    """Count requests per label set and clock hour across instances, handling restarts and missed scrapes."""
    slots = add_boundary_increases(
        sampled_stretches(
            filter_metric_samples(samples, REQUEST_COUNTER, COUNTER_SERIES)
        ),
        COUNTER_SERIES,
    )
    sum_exprs = (
        expr("sum(increase) AS increase"),
        expr("sum(n_restarts) AS n_restarts"),
    )
    per_instance = slots.groupBy(
        *COUNTER_SERIES, hour_start(epoch_hour("first_ts")).alias("hour")
    ).agg(*sum_exprs)
    return per_instance.groupBy(*LABELS, "hour").agg(
        *sum_exprs, expr("count(*) AS n_instances")
    )


def compute_lifetime_totals(slots: DataFrame) -> DataFrame:
    """Return each request counter's total increase and latest sample across all its spans."""
    return _merge_counter_spans(slots, lit(0)).drop("slot", "first_ts", "first_value")


def compute_dashboard_rates(
    samples: DataFrame, metric: str, series_keys: Sequence[str]
) -> DataFrame:
    """Compute each series' per-second rate over the lookback range of every `tick` in the table's last hour.

    A tick needs at least two samples in its range; the rate is computed between the first and the last.
    """
    last_tick = (
        samples.select(floor_period_index("max(ts)", TICK_SECONDS)).first()[0] or 0
    )
    first_tick = last_tick - DASHBOARD_SECONDS // TICK_SECONDS + 1
    start, end = (
        period_to_timestamp(tick, TICK_SECONDS)
        for tick in (first_tick - TICKS_PER_RANGE, last_tick)
    )
    recent = filter_metric_samples(samples, metric, series_keys).filter(
        (col("ts") > start) & (col("ts") <= end)
    )
    slots = add_boundary_increases(
        aggregate_counter_spans(
            recent, series_keys, ceil_period_index("ts", TICK_SECONDS)
        ),
        series_keys,
    )
    ticks_sql = f"sequence(greatest(slot, {first_tick}), least(slot + {TICKS_PER_RANGE - 1}, {last_tick}))"
    # Include a slot's boundary increase only if the previous slot is also in the range.
    ranges = (
        slots.selectExpr("*", f"explode({ticks_sql}) AS tick")
        .groupBy(*series_keys, "tick")
        .agg(
            expr(
                f"sum(IF(slot_before > tick - {TICKS_PER_RANGE}, increase, own_increase)) AS increase"
            ),
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
        )
    )
    seconds = (epoch_micros("last_ts") - epoch_micros("first_ts")) / MICROS_PER_SECOND
    return ranges.filter("first_ts < last_ts").select(
        *series_keys,
        tick_time().alias("tick"),
        (col("increase") / seconds).alias("rate"),
    )


def compute_dashboard_p95(samples: DataFrame) -> DataFrame:
    """Compute the p95 latency at every tick of the last hour from the bucket rates of all instances."""
    bound = finite_or_null(parse_number(col("le"), SCIENTIFIC_PATTERN, "double"))
    bucket_rates = (
        compute_dashboard_rates(samples, LATENCY_BUCKET, BUCKET_SERIES)
        .filter(bound.isNotNull() | (col("le") == UNBOUNDED))
        .groupBy("tick", bound.alias("bound"))
        .agg(expr("sum(rate) AS count"))
    )
    histograms = bucket_rates.groupBy("tick").agg(
        expr("max(IF(bound IS NULL, count, NULL)) AS total_rate"),
        expr(
            "sort_array(collect_list(nvl2(bound, struct(bound, count), NULL))) AS buckets"
        ),
    )
    p95 = histogram_quantile("buckets", "0.95D * total_rate")
    return histograms.filter("total_rate > 0").select(
        "tick", "total_rate", p95.alias("p95")
    )


def _merge_counter_spans(slots: DataFrame, target_slot: Column) -> DataFrame:
    """Merge spans into one per request counter and `target_slot`, including the increases between them."""
    keys = (*COUNTER_SERIES, "whole")
    return (
        add_boundary_increases(slots.withColumn("whole", target_slot), keys)
        .groupBy(*keys)
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("n_samples", "increase", "n_restarts")
            ),
            expr("min(first_ts) AS first_ts"),
            expr("min_by(first_value, slot) AS first_value"),
            expr("max(last_ts) AS last_ts"),
            expr("max_by(last_value, slot) AS last_value"),
        )
        .withColumnRenamed("whole", "slot")
    )


def _counter_increase_sql(previous: str, current: str) -> str:
    return f"coalesce(IF({current} < {previous}, {current}, {current} - {previous}), 0)"
