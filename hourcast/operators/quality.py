"""Data quality reports on the completeness and consistency of station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hourcast.functions.clock import epoch_hour, hour_start
from hourcast.operators.neighbours import with_neighbours
from hourcast.operators.observations import (
    PERIOD_HOURS,
    READINGS,
    repartition_by_station_day,
)


def summarize_duplicates(valid_rows: DataFrame, n_rows: int = 0) -> DataFrame:
    """Report station hours with duplicate deliveries: which one is kept, and how much the duplicates differ.

    `n_rows`, the estimated number of valid rows, determines the number of partitions.
    """
    partitioned, group_keys = repartition_by_station_day(valid_rows, n_rows)
    versions = partitioned.groupBy(*group_keys, *READINGS).agg(
        expr("count(*) AS n_rows"), expr("min(obs_id) AS obs_id")
    )
    hourly = versions.groupBy(*group_keys).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("min(obs_id) AS kept_obs_id"),
        expr("count(*) AS n_versions"),
        expr("min_by(t, obs_id) AS kept_t"),
        expr("min(t) AS min_t"),
        expr("max(t) AS max_t"),
    )
    return hourly.filter("n_rows > 1").drop("day")


def compute_station_coverage(deduplicated: DataFrame) -> DataFrame:
    """Compute each station's time span, delivery count and missing hours from deduplicated observations."""
    hourly = deduplicated.select(
        "stn", epoch_hour("ds").alias("at"), "t", "n_deliveries"
    )
    span_sql = "bigint(max(at) - min(at) + 1)"
    return (
        with_neighbours(hourly, "stn", "at", {"prev": ["at"]}, PERIOD_HOURS)
        .groupBy("stn")
        .agg(
            hour_start(F.min("at")).alias("first_ds"),
            hour_start(F.max("at")).alias("last_ds"),
            expr(f"{span_sql} AS span_hours"),
            expr("sum(n_deliveries) AS n_rows"),
            expr("count(*) AS n_hours"),
            expr(f"{span_sql} - count(*) AS missing_hours"),
            expr("count_if(t IS NULL) AS hours_without_t"),
            expr("bigint(coalesce(max(at - prev_at - 1), 0)) AS longest_gap"),
        )
    )


def find_temperature_gaps(deduplicated: DataFrame) -> DataFrame:
    """Find every maximal run of consecutive hours without a temperature within each station's time span."""
    hourly = deduplicated.select("stn", epoch_hour("ds").alias("at"), "t").selectExpr(
        "stn", "at", "nvl2(t, at, NULL) AS measured"
    )
    # A gap is keyed by the measured hours on either side. The preceding measured row is included so that
    # a gap with no delivered rows is still reported.
    gaps = (
        with_neighbours(
            hourly,
            "stn",
            "at",
            {"prev": ["measured"], "next": ["measured"]},
            PERIOD_HOURS,
        )
        .filter("measured IS NULL OR next_measured > at + 1")
        .groupBy(
            "stn",
            expr("coalesce(measured, prev_measured) AS before"),
            expr("next_measured AS after"),
        )
        .agg(
            expr("min(at) AS first_row"),
            expr("max(at) AS last_row"),
            expr("count_if(measured IS NULL) AS n_delivered"),
        )
        .selectExpr(
            "*",
            "coalesce(before + 1, first_row) AS first",
            "coalesce(after - 1, last_row) AS last",
        )
    )
    gap_kind_sql = """CASE
        WHEN before IS NULL AND after IS NULL THEN 'whole'
        WHEN before IS NULL THEN 'leading'
        WHEN after IS NULL THEN 'trailing'
        ELSE 'inner'
    END"""
    return gaps.select(
        "stn",
        hour_start("first").alias("gap_start"),
        hour_start("last").alias("gap_end"),
        expr("bigint(last - first + 1) AS n_hours"),
        expr("last - first + 1 - n_delivered AS n_absent"),
        expr(f"{gap_kind_sql} AS kind"),
    )


def summarize_fill_provenance(deduplicated: DataFrame) -> DataFrame:
    """Count the measured hours and the hours that need each kind of fill, per station and reading."""
    hourly = deduplicated.withColumn("at", epoch_hour("ds")).selectExpr(
        "stn", "at", *(f"nvl2({name}, at, NULL) AS {name}" for name in READINGS)
    )
    summaries_sql = ", ".join(
        f"struct('{name}' AS reading, count({name}) AS n_measured, min({name}) AS first, "
        f"max({name}) AS last, max({name} - prev_{name} - 1) AS longest_between)"
        for name in READINGS
    )
    station_stats = (
        with_neighbours(hourly, "stn", "at", {"prev": READINGS}, PERIOD_HOURS)
        .groupBy("stn")
        .agg(
            expr("bigint(min(at)) AS span_start"),
            expr("bigint(max(at)) AS span_end"),
            expr(f"array({summaries_sql}) AS readings"),
        )
    )
    return station_stats.selectExpr(
        "stn", "span_start", "span_end", "inline(readings)"
    ).selectExpr(
        "stn",
        "reading",
        "n_measured",
        "coalesce(first - span_start, 0) AS n_before",
        "coalesce(last - first + 1 - n_measured, 0) AS n_between",
        "coalesce(span_end - last, 0) AS n_after",
        "IF(n_measured = 0, span_end - span_start + 1, 0) AS n_never",
        "greatest(n_before, longest_between, n_after, n_never) AS longest_fill",
    )
