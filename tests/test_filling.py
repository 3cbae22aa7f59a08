"""Tests for gap filling and incremental updates to the stored panel."""

from __future__ import annotations

from dataclasses import replace
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hourcast.errors import MissingInputError, SchemaError
from hourcast.operators import filling
from hourcast.operators.neighbours import BLOCK_SIZE, with_lags
from hourcast.operators.observations import (
    READINGS,
    deduplicate_observations,
    filter_valid_rows,
)
from hourcast.operators.panel import deduplicate_hourly
from hourcast.plans import preparation
from hourcast.runtime import create_literal_df
from hourcast.sources.panel_store import PanelStore
from hourcast.sources.tables import SCHEMAS
from hourcast.sources.workspace import SMALL_BUCKET_COUNT, Workspace
from tests import by_hand
from tests.support import (
    assert_same_rows,
    assert_same_table,
    hour,
    make_observation,
    collect_sorted_rows,
    write_table,
)

COMPLETE = {name: 10003 + index for index, name in enumerate(READINGS)}


def make_feed_df(spark, rows):
    schema = SCHEMAS["observations"]
    column_names = [field.split()[0] for field in schema.split(",")]
    return filter_valid_rows(
        create_literal_df(
            spark, ([row.get(name) for name in column_names] for row in rows), schema
        )
    )


def test_casts_strings_to_timestamps_and_numbers_before_filling(spark):
    rows = [
        (None, None, "x"),
        ("1", "2", None),
        ("n/a", "NaN", None),
        None,
        ("4", "5", None),
        (None, None, None),
    ]
    input_rows = [
        ("a", str(hour(offset)), *row) for offset, row in enumerate(rows) if row
    ] + [("a", "never", "9", "9", "9")]
    series_df = create_literal_df(
        spark,
        input_rows,
        "unique_id string, ds string, y string, `wind m/s` string, snow string",
    )
    assert collect_sorted_rows(
        filling.build_panel(series_df), "hour", "y", "wind m/s", "snow"
    ) == [
        (0, 1, 2, 0),
        (1, 1, 2, 0),
        (2, 2, 2, 0),
        (3, 3, 2, 0),
        (4, 4, 5, 0),
        (5, 4, 5, 0),
    ]


def test_deduplication_keeps_earliest_row_per_hour(spark):
    rows = [
        ("a", hour(0.5), 1.0, 9.0),
        ("a", hour(0.25), 2.0, None),
        *[("a", hour(2), 4.0, 3.0)] * 3,
    ]
    series_df = deduplicate_hourly(
        create_literal_df(
            spark, rows, "unique_id string, ds timestamp_ntz, y double, `a.b` double"
        )
    )
    assert collect_sorted_rows(
        filling.fill_gaps(series_df).toDF("unique_id", "ds", "y", "x"), "ds", "y", "x"
    ) == [
        (hour(0), 2, 3),
        (hour(1), 3, 3),
        (hour(2), 4, 3),
    ]


@pytest.mark.parametrize("longest", [None, 100], ids=["in_blocks", "whole"])
def test_fills_gaps_across_empty_blocks(spark, longest):
    rng = np.random.default_rng(0)
    hours = np.sort(
        rng.choice(
            [*range(BLOCK_SIZE * 3), *range(BLOCK_SIZE * 5, BLOCK_SIZE * 8)], 100, False
        )
    )
    series = pd.DataFrame(
        np.nan,
        pd.Index([hour(int(offset)) for offset in hours], name="ds"),
        ["y", "early", "late"],
    )
    for column, observed_indices in enumerate([[20, 21, 80], [1], [70, 90]]):
        series.iloc[observed_indices, column] = rng.normal(size=len(observed_indices))
    input_df = spark.createDataFrame(
        pa.Table.from_pandas(series.reset_index().assign(unique_id="a")),
        "ds timestamp_ntz, y double, early double, late double, unique_id string",
    )
    assert_same_rows(
        filling.fill_gaps(input_df, longest),
        by_hand.fill_hourly_gaps(series).reset_index(),
    )


def test_lags_cross_block_boundaries_and_are_null_for_missing_rows(spark):
    df = (
        spark.range(-BLOCK_SIZE - 50, BLOCK_SIZE + 50)
        .where("id % 7 != 0")
        .selectExpr("'a' AS key", "id")
    )
    positions = {position for (position,) in collect_sorted_rows(df, "id")}
    lagged_df = with_lags(df, "key", "id", {"before": ("id", 24)})
    assert collect_sorted_rows(lagged_df, "id", "before") == [
        (i, i - 24 if i - 24 in positions else None) for i in sorted(positions)
    ]


def test_schema_error_lists_missing_feed_columns(spark, tmp_path):
    tables = write_table(
        tmp_path, "observations", pa.table({"obs_id": [1], "stn": [1], "t": [1]})
    )
    with pytest.raises(SchemaError, match="yyyymmdd, hh, fh"):
        preparation.prepare_panel(spark, tables)


def test_merge_matches_rebuild_and_is_idempotent(spark, workspace):
    stations = [
        # An update nulls an hour's readings, which changes the filled values back to the last complete hour.
        (
            [(0, COMPLETE), (30, COMPLETE), (50, {"t": 7}), (70, {"t": 9, "u": 4})],
            [(70, {}), (77, {"t": 31})],
        ),
        # The station's first temperature reading arrives.
        ([(0, {"u": 5})], [(4, {"t": 8})]),
        # A late-arriving row predates all stored rows.
        ([(5, {"t": 1})], [(1, {"t": 2, "p": 9})]),
        # The interpolation spans an hour where only the temperature is missing.
        ([(0, COMPLETE), (30, COMPLETE | {"t": None})], [(60, {"t": 0})]),
        # The interpolation needs more than single precision.
        ([(0, {"t": 2**31 - 1})], [(2, {"t": -(2**31)})]),
        ([(0, {"t": 1})], []),
        ([], [(0, {"t": 3})]),
    ]
    initial_rows = []
    late_rows = []
    descending_ids = count(0, -1)
    for station, (existing, incoming) in enumerate(stations):
        initial_rows += [
            make_observation(next(descending_ids), station, offset, **readings)
            for offset, readings in existing
        ]
        late_rows += [
            make_observation(next(descending_ids), station, offset, **readings)
            for offset, readings in incoming
        ]
    late_rows.append(make_observation(999, 0, 50, t=-5))
    store = PanelStore(workspace)
    expected = collect_sorted_rows(
        store.rebuild(
            deduplicate_observations(make_feed_df(spark, initial_rows + late_rows))
        )
    )
    store.rebuild(deduplicate_observations(make_feed_df(spark, initial_rows)))
    for _ in range(2):
        store.merge(make_feed_df(spark, late_rows))
        assert collect_sorted_rows(store.read()) == expected


@pytest.mark.parametrize("seed", range(2))
def test_merging_random_batches_matches_rebuild(spark, settings, seed):
    rng = np.random.default_rng(seed)
    rows, batches = [], [[], [], []]
    for obs_id in rng.permutation(600).tolist():
        station, offset = int(rng.integers(60)), int(rng.integers(30)) * 20
        readings = {
            name: int(rng.integers(-1, 99))
            for name in READINGS[: station % 4]
            if rng.random() < 0.5
        }
        rows.append(make_observation(obs_id, station, offset, **readings))
        batches[
            (
                min(int(rng.integers(2)) + offset // 300, 2)
                if offset > 100 + station
                else 0
            )
        ].append(rows[-1])
    store = PanelStore(
        Workspace.open(spark, replace(settings, buckets=2, panel_partition_days=2))
    )
    expected = collect_sorted_rows(
        store.rebuild(deduplicate_observations(make_feed_df(spark, rows)))
    )
    store.rebuild(deduplicate_observations(make_feed_df(spark, batches[0])))
    for batch in batches[1:]:
        store.merge(make_feed_df(spark, batch))
    assert collect_sorted_rows(store.read()) == expected


def test_late_row_does_not_rewrite_older_partitions(spark, workspace):
    # The station never reports radiation, so none of its hours has a complete set of readings.
    history = [
        make_observation(day, 1, 24 * day, **COMPLETE | {"q": None})
        for day in range(0, 1500, 3)
    ]
    late_rows = [make_observation(9999, 1, 24 * 1490, t=7, u=3)]
    store = PanelStore(workspace)
    expected = store.rebuild(
        deduplicate_observations(make_feed_df(spark, history + late_rows))
    ).toArrow()
    files_before = set(
        store.rebuild(
            deduplicate_observations(make_feed_df(spark, history))
        ).inputFiles()
    )
    store.merge(make_feed_df(spark, late_rows))
    assert_same_table(store.read().toArrow(), expected, 0)
    assert (
        len(files_before) > 15
        and len(files_before - set(store.read().inputFiles())) == 1
    )


def test_long_gap_is_filled_across_multiple_partitions(spark):
    endpoints = [("a", hour(0), 0.0), ("a", hour(1_000_000), 1_000_000.0)]
    filled_df = filling.fill_gaps(
        create_literal_df(
            spark, endpoints, "unique_id string, ds timestamp_ntz, y double"
        )
    )
    partition_stats_df = filled_df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("n"), F.sum("y").alias("total")
    )
    n_rows, total, max_partition_rows = partition_stats_df.selectExpr(
        "sum(n)", "sum(total)", "max(n)"
    ).first()
    assert (n_rows, total) == (
        1_000_001,
        pytest.approx(1_000_001 * 500_000),
    ) and max_partition_rows < 500_000


def test_feed_jobs_apply_station_filter(spark, odd_tables, settings):
    causal_df = preparation.prepare_panel_causal(
        spark, odd_tables, replace(settings, stations=(5,))
    )
    assert set(collect_sorted_rows(causal_df, "unique_id")) == {("STN_5",)}


def test_single_station_read_and_merge_touch_only_one_file(spark, settings):
    store = PanelStore(
        Workspace.open(spark, replace(settings, buckets=SMALL_BUCKET_COUNT + 1))
    )
    with pytest.raises(MissingInputError, match="preprocess"):
        store.read()
    store.rebuild(
        deduplicate_observations(
            make_feed_df(spark, [make_observation(n, n, 0, t=10 * n) for n in range(6)])
        )
    )
    files_before = set(store.read().inputFiles())
    store = PanelStore(Workspace.open(spark, settings))
    store.merge(make_feed_df(spark, [make_observation(9, 2, 2, t=40)]))
    station_df = PanelStore(
        Workspace.open(spark, replace(settings, stations=(2,)))
    ).read()
    assert collect_sorted_rows(station_df, "ds", "y") == [
        (hour(0), 2),
        (hour(1), 3),
        (hour(2), 4),
    ]
    assert (
        len(station_df.inputFiles())
        == len(files_before - set(store.read().inputFiles()))
        == 1
    )


def test_partial_rebuild_preserves_other_stations(spark, settings):
    settings = replace(settings, buckets=2)
    for stations, temperature in [((), 10), ((1, 4), 20)]:
        store = PanelStore(Workspace.open(spark, replace(settings, stations=stations)))
        store.rebuild(
            deduplicate_observations(
                make_feed_df(
                    spark, [make_observation(n, n, 0, t=temperature) for n in range(6)]
                )
            )
        )
    stored_df = PanelStore(Workspace.open(spark, settings)).read()
    assert [y for _, y in collect_sorted_rows(stored_df, "unique_id", "y")] == [
        1,
        2,
        1,
        1,
        2,
        1,
    ]
