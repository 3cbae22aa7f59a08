"""Jobs that compute service dashboard metrics from scraped counters and backfill them from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import counters, traffic
from hourcast.sources.tables import read_table


def dashboard_request_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scraped counter's five-minute request rate over the last hour, handling counter resets."""
    return counters.compute_dashboard_rates(
        _read_metric_samples(spark, tables),
        counters.REQUEST_COUNTER,
        counters.COUNTER_SERIES,
    )


def dashboard_latency_p95(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate p95 latency over the last hour from the scraped histogram buckets."""
    return counters.compute_dashboard_p95(_read_metric_samples(spark, tables))


def hourly_counter_increase(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the scraped counters into hourly request counts across all instances."""
    return counters.compute_hourly_increase(_read_metric_samples(spark, tables))


def request_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the request counter totals from the request log, by method, path and status."""
    return traffic.compute_request_totals(_read_request_log(spark, tables))


def latency_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the cumulative latency histogram from the request log, by method and path."""
    return traffic.compute_latency_histogram(_read_request_log(spark, tables))


def request_rate_history(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill each label set's five-minute request rate at 15-second intervals over the full request log."""
    return traffic.compute_rate_history(_read_request_log(spark, tables))


def latency_p95_history(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the bucket-based p95 latency at 15-second intervals over the full request log."""
    return traffic.compute_p95_history(_read_request_log(spark, tables))


def counter_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild counter values from the request log, simulating a 15-second scrape interval."""
    return traffic.compute_counter_snapshots(_read_request_log(spark, tables))


def latency_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate latency percentiles per route and hour at a finer resolution than the histogram buckets allow."""
    return traffic.estimate_hourly_latency_quantiles(_read_request_log(spark, tables))


def label_cardinality_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the label cardinality (number of distinct counter series), per hour and in total."""
    return traffic.estimate_label_cardinality(_read_request_log(spark, tables))


def _read_metric_samples(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "metric_samples")


def _read_request_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "http_requests")


JOBS = (
    dashboard_request_rate,
    dashboard_latency_p95,
    hourly_counter_increase,
    request_counts,
    latency_histogram,
    request_rate_history,
    latency_p95_history,
    counter_snapshots,
    latency_quantiles_approx,
    label_cardinality_approx,
)
