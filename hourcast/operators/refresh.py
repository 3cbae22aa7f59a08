"""Incremental panel refresh, using provenance columns to merge in new observations.

In addition to the panel columns, each row has its source `obs_id`, a `measured` bitmask of the readings
present in that observation, and the raw target, which interpolation needs at full precision. All three
are null for gap-filled hours. `seen` is the cumulative bitmask of the station's readings up to that hour.
Stations that have never reported a temperature are retained with a null `y`, because their rows are needed as
soon as one arrives.

New observations do not affect rows up to a station's anchor: its last observed hour before the new data that
either has a temperature or has no earlier temperature. The exception is a reading first measured after the anchor,
which is backfilled into all earlier hours. Such a station, usually a recently added one, is fully rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

from hourcast.operators.filling import build_panel
from hourcast.operators.joins import join_lookup
from hourcast.operators.observations import (
    PERIOD_HOURS,
    READINGS,
    SERIES_PREFIX,
    TARGET,
    WEATHER,
    to_series,
    deduplicate_and_partition_by_series,
    get_unit_divisor,
    series_id_column,
)
from hourcast.runtime import repartition_by_row_count

PROVENANCE_COLUMNS = ("obs_id", "measured", TARGET, "seen")

_READING_BITS = {reading: 1 << index for index, reading in enumerate(READINGS)}


def build_panel_with_provenance(observations: DataFrame) -> DataFrame:
    """Build a gap-filled panel with provenance columns from observations deduplicated by station and hour."""
    annotated = observations.withColumns(
        {"measured": _measured_bitmask(), TARGET: col(TARGET).cast("double")}
    )
    source_cols = PROVENANCE_COLUMNS[:-1]
    return build_panel(
        to_series(annotated, keep=source_cols),
        PERIOD_HOURS,
        keep=source_cols,
        seen="seen",
    )


def summarize_new_observations(arrived: DataFrame) -> DataFrame:
    """Aggregate valid feed rows into each station's earliest hour (`first_new`) and readings bitmask (`brought`)."""
    return arrived.groupBy(series_id_column()).agg(
        expr("min(ds) AS first_new"), bit_or(_measured_bitmask()).alias("brought")
    )


def with_anchors(stations: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each station's nullable `anchor` and `first_stored` hour to the output of `summarize_new_observations`.

    `stored` is a panel with provenance columns. It may omit all rows before any hour; any anchor found is still correct.
    """
    can_anchor = f"obs_id IS NOT NULL AND ds < first_new AND ({TARGET} IS NOT NULL OR (seen & {_READING_BITS[TARGET]}) = 0)"
    candidate = f"IF({can_anchor}, ds, NULL)"
    grouped = join_lookup(stored, stations, ["unique_id"], "inner").groupBy(
        "unique_id", "brought"
    )
    anchor = f"IF(max_by(seen, {candidate}) = (bit_or(seen) | brought), max({candidate}), NULL) AS anchor"
    anchors = grouped.agg(expr(anchor), expr("min(ds) AS first_stored")).drop("brought")
    return stations.join(anchors, "unique_id", "left")


def refreshed_panel(
    stored: DataFrame, arrived: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Merge the valid feed rows `arrived` into the panel `stored`, with the same result as a full rebuild.

    `stored` must have provenance columns and include each station's rows from its anchor onward. All other rows
    pass through without a shuffle.
    """
    joined = join_lookup(
        stored, anchors.select("unique_id", "first_new", "anchor"), ["unique_id"]
    )
    existing = _reconstruct_observations(
        joined.filter("first_new IS NOT NULL AND (ds < anchor) IS NOT TRUE")
    )
    observations = existing.unionByName(arrived.select(*existing.columns))
    rebuilt = build_panel_with_provenance(
        deduplicate_and_partition_by_series(observations, observations.count())
    )
    changed = join_lookup(
        rebuilt, anchors.select("unique_id", "anchor"), ["unique_id"]
    ).filter("ds IS DISTINCT FROM anchor")
    unchanged = joined.filter("first_new IS NULL OR ds <= anchor")
    return changed.select(*stored.columns).union(unchanged.select(*stored.columns))


def align_with_stored_target(panel: DataFrame, stored: DataFrame) -> DataFrame:
    """Pair each hour's `y` in a gap-filled panel with `stored_y` from an earlier panel, or null if absent.

    A join would scatter a series across partitions. Co-located, ordered rows compress far better in the shuffle.
    """
    previous = stored.selectExpr("unique_id", "ds", "y AS stored_y")
    combined = panel.select("unique_id", "ds", "y").unionByName(
        previous, allowMissingColumns=True
    )
    grouped = repartition_by_row_count(combined, panel.count(), "unique_id").groupBy(
        "unique_id", "ds"
    )
    return grouped.agg(expr("max(y) AS y"), expr("max(stored_y) AS stored_y")).filter(
        "y IS NOT NULL"
    )


def _measured_bitmask() -> Column:
    return expr(
        " + ".join(
            f"nvl2({reading}, {bit}, 0)" for reading, bit in _READING_BITS.items()
        )
    )


def _reconstruct_observations(panel: DataFrame) -> DataFrame:
    """Recover a panel's source observations in feed units. Anchor rows also retain their forward-filled readings."""
    station = f"bigint(substring(unique_id, {len(SERIES_PREFIX) + 1})) AS stn"
    mask = "IF(ds = anchor, seen, measured)"
    weather = (
        f"IF(({mask} & {_READING_BITS[name]}) > 0, {name} * {get_unit_divisor(name)}D, NULL) AS {name}"
        for name in WEATHER
    )
    return panel.filter("obs_id IS NOT NULL").selectExpr(
        station, "ds", "obs_id", TARGET, *weather
    )
