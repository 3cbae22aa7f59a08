"""Streaming jobs for the forecast service's requests, request log and scraped counters."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hourcast.functions.clock import epoch_hour, floor_period_index, period_to_timestamp
from hourcast.operators import counters, requests, traffic
from hourcast.operators.counters import COUNTER_SERIES
from hourcast.operators.traffic import LABELS, TICK_SECONDS
from hourcast.runtime import cached, repartition_if_small
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources.workspace import Workspace
from hourcast.streaming import runner

# A request is late if it was logged more than this long after it completed.
ALLOWED_LATENESS = "10 minutes"

_IS_LATE = f"logged_at > ts + INTERVAL {ALLOWED_LATENESS}"

# Granularity in hours of each counter rollup level, followed by the partition span of the top level.
_SPAN_HOURS = (1, 24, 24 * 64, 24 * 64 * 64)

Transform = Callable[[DataFrame], DataFrame]


def stream_forecast_responses(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Produce exactly one JSON response for each JSON request in the stream."""
    workspace = Workspace.open(spark, settings)
    response_table = workspace.table(
        "streamed_responses", partition_by=epoch_hour("received_at")
    )

    def append_responses(batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = runner.filter_unseen_rows(
            repartition_if_small(batch_df, "request_id", has_copies=True),
            response_table,
            "request_id",
        )
        parsed_df = requests.parse_requests(unseen_df, settings.horizon_hours)
        responses_df = requests.with_forecast(
            requests.build_last_value_responses(parsed_df).distinct()
        )
        output_df = responses_df.selectExpr(
            "request_id",
            "received_at",
            "error",
            "h",
            "last_ds + INTERVAL 1 HOUR AS start_ds",
            "yhat",
            "to_json(struct(error, model, h, forecast), map('ignoreNullFields', 'true')) AS response",
        )
        response_table.append(output_df, mark=batch_id)

    payload_stream = runner.source(workspace, tables, "api_payloads")
    return runner.run(workspace, payload_stream, append_responses, response_table).drop(
        "received_at"
    )


def stream_request_counts(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count requests per minute and label set from the live log, with a separate count for late requests."""

    def count_per_minute(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            period_to_timestamp(floor_period_index("ts", 60), 60).alias("minute"),
            *LABELS,
        )
        return grouped.agg(
            expr(f"count_if(NOT {_IS_LATE}) AS n_requests"),
            expr(f"count_if({_IS_LATE}) AS n_late"),
        )

    workspace = Workspace.open(spark, settings)
    log_stream = (
        runner.source(workspace, tables, "http_requests")
        .filter("status IS NOT NULL")
        .drop("duration")
    )
    return _upsert_counts(
        workspace, "request_counts", log_stream, count_per_minute, ["minute", *LABELS]
    )


def stream_request_rate(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the five-minute request rate per label set, excluding requests that were logged late."""

    def count_per_window(df: DataFrame) -> DataFrame:
        return _count_by_sliding_window(df, LABELS, [expr("count(*) AS n_requests")])

    workspace = Workspace.open(spark, settings)
    log_stream = runner.source(workspace, tables, "http_requests").filter(
        f"status IS NOT NULL AND NOT {_IS_LATE}"
    )
    log_stream = log_stream.select("event_id", "ts", *LABELS)
    return _upsert_counts(
        workspace,
        "request_rates",
        log_stream,
        count_per_window,
        ["window_end", *LABELS],
        traffic.with_rate,
    )


def stream_latency_p95(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latency histogram and 95th percentile per five-minute window from the live log."""

    def count_per_window(df: DataFrame) -> DataFrame:
        return _count_by_sliding_window(df, [], traffic.bucket_count_columns())

    workspace = Workspace.open(spark, settings)
    log_stream = runner.source(workspace, tables, "http_requests").filter(
        "duration IS NOT NULL"
    )
    log_stream = log_stream.select("event_id", "ts", "duration")
    windows_df = _upsert_counts(
        workspace,
        "latency_windows",
        log_stream,
        count_per_window,
        ["window_end"],
        traffic.with_p95,
    )
    return windows_df.select("window_end", "n_requests", "p95")


def stream_counter_increase(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each scraped counter's lifetime total, accounting for counter resets and out-of-order scrapes.

    A late sample can fall between any two earlier ones, so raw samples are retained in hourly partitions and rolled
    up into one segment per series per hour, day and 64 days. Each batch recomputes only the affected hours and their
    parent rollups, each from its few children. Totals are computed by combining the top-level segments in order.
    """
    workspace = Workspace.open(spark, settings)
    samples_table = workspace.table("counter_samples", partition_by=epoch_hour("ts"))
    rollup_tables = {
        (slot_hours, partition_hours): workspace.table(
            f"counter_stretches_{slot_hours}h",
            floor_period_index("first_ts", 3600 * partition_hours),
        )
        for slot_hours, partition_hours in pairwise(_SPAN_HOURS)
    }
    totals_table = workspace.table("counter_totals")

    def update_rollups(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours = samples_table.partitions_of(batch_df)
        source_table = samples_table
        samples_table.append(batch_df, mark=batch_id)
        for (slot_hours, partition_hours), rollup_table in rollup_tables.items():
            slots, partitions = (
                {hour // span for hour in affected_hours}
                for span in (slot_hours, partition_hours)
            )
            rollup_fn = (
                counters.sampled_stretches
                if source_table is samples_table
                else counters.joined_stretches
            )
            rollup_df = rollup_fn(source_table.read(slots), 3600 * slot_hours)
            if rollup_table.exists():
                rollup_df = rollup_df.unionByName(
                    rollup_table.read(partitions).filter(~col("slot").isin(slots))
                )
            rollup_table.replace_partitions(partitions, rollup_df)
            source_table = rollup_table
        totals_table.replace(counters.compute_lifetime_totals(source_table.read()))

    metric_stream = runner.source(workspace, tables, "metric_samples")
    return runner.run(
        workspace,
        counters.filter_metric_samples(
            metric_stream, counters.REQUEST_COUNTER, COUNTER_SERIES
        ),
        update_rollups,
        totals_table,
    )


def _count_by_sliding_window(
    df: DataFrame, keys: Sequence[str], counts: Sequence[Column]
) -> DataFrame:
    """Aggregate counts over sliding windows with an inclusive start and an exclusive `window_end`."""
    tick_counts_df = df.groupBy(
        *keys, (floor_period_index("ts", TICK_SECONDS) + 1).alias("tick")
    ).agg(*counts)
    return (
        traffic.compute_sliding_sums(tick_counts_df, keys)
        .select(traffic.tick_time().alias("window_end"), "*")
        .drop("tick")
    )


def _upsert_counts(
    workspace: Workspace,
    name: str,
    log_stream: DataFrame,
    count: Transform,
    keys: Sequence[str],
    derive_columns: Transform | None = None,
) -> DataFrame:
    """Aggregate each batch's new requests with `count` and add them to a table partitioned by its first key's hour.

    `derive_columns` computes the non-additive columns from the summed counts.
    """
    derive_columns = derive_columns or (lambda counts: counts)
    table = workspace.table(name, partition_by=epoch_hour(keys[0]))
    seen_table = workspace.table(f"{name}_events", partition_by=epoch_hour("ts"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            runner.filter_unseen_rows(batch_df, seen_table, "event_id").distinct()
        ) as unseen_df:
            counts = count(unseen_df)

            def merge_counts(
                existing_df: DataFrame, updates_df: DataFrame
            ) -> DataFrame:
                return derive_columns(
                    traffic.sum_by(
                        existing_df.unionByName(updates_df).select(*counts.columns),
                        keys,
                    )
                )

            table.merge(derive_columns(counts), merge_counts, mark=batch_id)
            # Record the event IDs last, so that a restart before this commit treats the same requests as unseen.
            seen_table.append(unseen_df.select("event_id", "ts"), mark=batch_id)

    return runner.run(workspace, log_stream, upsert_batch, table)


JOBS = (
    stream_forecast_responses,
    stream_request_counts,
    stream_request_rate,
    stream_latency_p95,
    stream_counter_increase,
)
