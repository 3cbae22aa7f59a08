"""Clean the raw observation feed: derive timestamps, deduplicate deliveries and convert units."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from hourcast.functions.clock import HOURS_PER_DAY, hour_start
from hourcast.operators.joins import broadcast_if_small
from hourcast.runtime import repartition_by_row_count, fits_one_partition
from hourcast.sources.tables import require_columns

# The feed's readings: temperature (the target); mean, latest and peak wind; humidity; pressure; radiation;
# rain. Those in `READINGS_IN_TENTHS` are delivered in tenths of their unit, and rain of -1 means a trace amount.
TARGET = "t"
WEATHER = ("fh", "ff", "fx", "u", "p", "q", "rh")
READINGS = (TARGET, *WEATHER)
READINGS_IN_TENTHS = ("t", "fh", "ff", "fx", "p", "rh")
TRACE_RAIN = -1

FIRST_YEAR, LAST_YEAR = 2001, 2030
SERIES_PREFIX = "STN_"

# Upper bound on rows per station after deduplication, regardless of how often they are redelivered.
PERIOD_HOURS = (date(LAST_YEAR + 1, 1, 1) - date(FIRST_YEAR, 1, 1)).days * HOURS_PER_DAY


def with_observation_time(df: DataFrame) -> DataFrame:
    """Derive the hour `ds` from `yyyymmdd` and `hh`. Invalid rows get a `reason`, and their `ds` is meaningless."""
    require_columns(df, ("stn", "yyyymmdd", "hh"), "The feed")
    year = "yyyymmdd DIV 10000"
    month = "yyyymmdd DIV 100 % 100"
    day = "yyyymmdd % 100"
    # Adding months and days can't fail, whereas `try_` functions catch a costly exception for every invalid date.
    date_sql = f"date_add(add_months(DATE '1970-01-01', int(({year} - 1970) * 12 + {month} - 1)), {day} - 1)"
    is_valid_date = f"{month} BETWEEN 1 AND 12 AND ({day} BETWEEN 1 AND 28 OR day({date_sql}) = {day})"
    reason_sql = f"""CASE
        WHEN stn IS NULL THEN 'no_station'
        WHEN yyyymmdd IS NULL OR yyyymmdd NOT BETWEEN 10000000 AND 99999999 OR NOT ({is_valid_date}) THEN 'bad_date'
        WHEN {year} NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR} THEN 'out_of_period'
        WHEN hh IS NULL OR hh NOT BETWEEN 1 AND 24 THEN 'bad_hour'
    END"""
    hour_index = expr(
        f"IF(hh BETWEEN 1 AND 24, unix_date({date_sql}) * {HOURS_PER_DAY} + hh - 1, NULL)"
    )
    return df.withColumns({"ds": hour_start(hour_index), "reason": expr(reason_sql)})


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that have a station and a valid observation hour, with that hour as `ds`."""
    return (
        with_observation_time(feed)
        .filter("reason IS NULL")
        .drop("reason", "yyyymmdd", "hh")
    )


def filter_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their original columns and the rejection `reason`."""
    return with_observation_time(feed).filter("reason IS NOT NULL").drop("ds")


def repartition_by_station_day(
    df: DataFrame, n_rows: int
) -> tuple[DataFrame, list[str]]:
    """Repartition about `n_rows` valid rows if needed, and return them with their station-hour grouping keys.

    Input too large for one task is partitioned by station and an added `day`, so even one station spans many tasks.
    """
    if fits_one_partition(n_rows):
        return df, ["stn", "ds"]
    return repartition_by_row_count(
        df.withColumn("day", expr("date(ds)")), n_rows, "stn", "day"
    ), ["stn", "day", "ds"]


def deduplicate_observations(df: DataFrame, n_rows: int = 0) -> DataFrame:
    """Keep the row with the smallest `obs_id` per station and hour, including its nulls, and add `n_deliveries`.

    This is an aggregation, so each hour is buffered once however many duplicates it has. Applying it to a union
    of its own outputs is the same as deduplicating all their inputs. If the estimated row count `n_rows` is too
    large for one task, rows are repartitioned first, since a task would otherwise buffer every hour of its file.
    """
    delivery_count_sql = (
        "sum(n_deliveries)" if "n_deliveries" in df.columns else "count(*)"
    )
    partitioned, group_keys = repartition_by_station_day(df, n_rows)
    deduplicated = partitioned.groupBy(*group_keys).agg(
        expr("min(obs_id) AS obs_id"),
        *(expr(f"min_by({name}, obs_id) AS {name}") for name in READINGS),
        expr(f"{delivery_count_sql} AS n_deliveries"),
    )
    return deduplicated.drop("day")


def deduplicate_and_partition_by_series(df: DataFrame, n_rows: int) -> DataFrame:
    """Deduplicate about `n_rows` observations and repartition them by series for gap filling.

    Readings are shuffled as raw integers, which compress much better than the values that `to_series` produces.
    """
    return repartition_by_row_count(
        deduplicate_observations(df, n_rows), n_rows, series_id_column()
    )


def merge_deliveries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two outputs of `deduplicate_observations`. Stored hours absent from `new` pass through unchanged."""
    new_keys = broadcast_if_small(new.select("stn", "ds"))
    matched, unmatched = (
        stored.join(new_keys, ["stn", "ds"], how) for how in ("left_semi", "left_anti")
    )
    return deduplicate_observations(matched.unionByName(new), new.count()).unionByName(
        unmatched
    )


def filter_stations(feed: DataFrame, stations: Sequence[int]) -> DataFrame:
    """Return the rows of the given stations, or all rows if `stations` is empty."""
    return feed.filter(col("stn").isin(*stations)) if stations else feed


def series_id_column() -> Column:
    """Build the `unique_id` column from the station number."""
    return expr(f"concat('{SERIES_PREFIX}', stn) AS unique_id")


def to_series_ids(stations: Sequence[int]) -> list[str]:
    return [f"{SERIES_PREFIX}{station}" for station in stations]


def to_series(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert station readings to `unique_id`, `ds`, the columns in `keep`, then `y` and weather in whole units."""
    overrides = {"rh": f"IF(rh = {TRACE_RAIN}, 0, rh)"}
    scaled_exprs = (
        f"{overrides.get(name, name)} / {get_unit_divisor(name)} AS {'y' if name == TARGET else name}"
        for name in READINGS
    )
    return df.select(series_id_column(), "ds", *keep, *map(expr, scaled_exprs))


def get_unit_divisor(reading: str) -> int:
    """Return the divisor that converts a raw reading to whole units."""
    return 10 if reading in READINGS_IN_TENTHS else 1
