"""Shared test helpers for building small tables, running SQL queries and comparing results."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourcast.operators.observations import WEATHER
from hourcast.sources import files
from hourcast.sources.tables import SCHEMAS

START = datetime(2021, 1, 1)


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def make_observation(
    obs_id: int,
    station_id: int | None,
    offset: int,
    received_at: datetime = START,
    **readings,
) -> dict:
    """Build an observation record for `offset` hours after `START`."""
    time_fields = {
        "yyyymmdd": int(f"{hour(offset):%Y%m%d}"),
        "hh": hour(offset).hour + 1,
    }
    return (
        {"obs_id": obs_id, "stn": station_id, "received_at": received_at}
        | time_fields
        | readings
    )


def write_table(tables_dir: Path, name: str, rows: Iterable[Mapping] | pa.Table) -> str:
    """Append a Parquet part file to an input table in `tables_dir`. Columns missing from a row are null."""
    table_path = tables_dir / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    pq.write_table(rows, buffer := io.BytesIO())
    files.write_bytes(
        f"{table_path}/part-{len(list(table_path.iterdir()))}.parquet",
        buffer.getvalue(),
    )
    return str(tables_dir)


def make_weather_panel(
    hours_by_series: Mapping[str, Iterable[int]], seed: int = 0
) -> pd.DataFrame:
    """Generate series at the given hour offsets with daily seasonality, slow drift and humidity-correlated noise."""
    rng, series = np.random.default_rng(seed), []
    for unique_id, hours in hours_by_series.items():
        offsets = np.array(list(hours))
        values = {name: rng.normal(5, 1, len(offsets)) for name in WEATHER}
        drift = np.cumsum(rng.normal(0, 0.1, len(offsets))) + rng.uniform(-5, 15)
        values["y"] = 4 * np.sin(2 * np.pi * offsets / 24) + drift - 0.6 * values["u"]
        pdf = pd.DataFrame(values)[["y", *WEATHER]].astype("float32")
        pdf.insert(
            0, "ds", np.datetime64(START, "us") + offsets.astype("timedelta64[h]")
        )
        pdf.insert(0, "unique_id", unique_id)
        series.append(pdf)
    return pd.concat(series, ignore_index=True)


def write_panel(tables_dir: Path, panel: pd.DataFrame) -> str:
    return write_table(
        tables_dir, "panel_hours", pa.Table.from_pandas(panel, preserve_index=False)
    )


def read_input(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def read_hourly_series(tables_dir: str) -> dict[str, pd.DataFrame]:
    """Read each series in the panel at hourly frequency, forward-filling missing hours."""
    series = read_input(tables_dir, "panel_hours").groupby("unique_id")
    return {
        unique_id: pdf.set_index("ds").sort_index().asfreq("h", method="ffill")
        for unique_id, pdf in series
    }


def make_zip_archive(members: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def hours_before_end(tables_dir: str, hours: int) -> datetime:
    return read_input(tables_dir, "panel_hours").ds.max() - timedelta(hours=hours)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_duckdb_query(query: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-6
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and comparing floats within `tolerance`.

    Numeric types may differ in width, but a number never matches a string, timestamp or boolean.
    """
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def assert_same_rows(
    actual: DataFrame, expected: pd.DataFrame, tolerance: float = 1e-6
) -> None:
    """Apply `assert_same_table` to the columns of the pandas DataFrame `expected`, treating its NaNs as nulls."""
    expected_table = pa.Table.from_pandas(expected, preserve_index=False)
    assert_same_table(
        actual.select(*expected.columns).toArrow(), expected_table, tolerance
    )


def _get_type_family(data_type: pa.DataType) -> str:
    if (
        pa.types.is_integer(data_type)
        or pa.types.is_floating(data_type)
        or pa.types.is_decimal(data_type)
    ):
        return "number"
    return re.match("[a-z]+", str(data_type).removeprefix("large_"))[0]


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if len(actual) == 0:
        return
    assert _get_type_family(actual.type) == _get_type_family(
        expected.type
    ), f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(), expected.value_lengths(), err_msg=name
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
    elif pa.types.is_struct(actual.type):
        for field in actual.type:
            _assert_same_values(
                actual.field(field.name),
                expected.field(field.name),
                field.name,
                tolerance,
            )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected.cast(pa.float64()), tolerance, tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected.cast(actual.type), err_msg=name)
