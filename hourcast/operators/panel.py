"""The panel schema: `unique_id`, `ds` and the target `y`; every other column is a covariate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import NumericType, TimestampNTZType

from hourcast.functions.calendar import CALENDAR_COLUMNS, calendar_features
from hourcast.functions.clock import epoch_hour, hour_start
from hourcast.sources.tables import require_columns

CORE_COLUMNS = ("unique_id", "ds", "y")


def get_covariate_columns(panel: DataFrame) -> list[str]:
    return [name for name in panel.columns if name not in CORE_COLUMNS]


def get_weather_columns(panel: DataFrame) -> list[str]:
    """Return the measured covariates: those that can't be derived from `ds`."""
    return [
        name for name in get_covariate_columns(panel) if name not in CALENDAR_COLUMNS
    ]


def to_panel(df: DataFrame) -> DataFrame:
    """Require the core columns, put them first, and cast `ds` to a timestamp and non-numeric values to double.

    Rows with a null or unparseable `ds` are dropped; values that can't be cast become null.
    """
    require_columns(df, CORE_COLUMNS, "The panel")
    types = {field.name: field.dataType for field in df.schema}
    ds_sql = (
        "ds"
        if isinstance(types["ds"], TimestampNTZType)
        else "try_cast(ds AS TIMESTAMP_NTZ) AS ds"
    )
    value_exprs = (
        (
            f"`{name}`"
            if isinstance(types[name], NumericType)
            else f"try_cast(`{name}` AS DOUBLE) AS `{name}`"
        )
        for name in ("y", *get_covariate_columns(df))
    )
    return df.selectExpr("CAST(unique_id AS STRING)", ds_sql, *value_exprs).filter(
        "ds IS NOT NULL"
    )


def deduplicate_hourly(df: DataFrame, order: str | None = None) -> DataFrame:
    """Apply `to_panel`, drop rows with a null `unique_id`, and keep the first row per series and clock hour.

    Rows are ordered ascending by the column `order`, which is then dropped, or by timestamp if it isn't given.
    Ties are broken by the remaining columns.
    """
    panel = to_panel(df).filter("unique_id IS NOT NULL")
    sort_columns = dict.fromkeys(
        [order or "ds", "ds", "y", *get_covariate_columns(panel)]
    )
    first_row = F.min(struct(*(f"`{name}`" for name in sort_columns)))
    hourly = (
        panel.groupBy("unique_id", epoch_hour("ds"))
        .agg(first_row.alias("first"))
        .select("unique_id", "first.*")
    )
    return (hourly.drop(order) if order else hourly).withColumn(
        "ds", hour_start(epoch_hour("ds"))
    )


def with_calendar(panel: DataFrame, data_type: str = "double") -> DataFrame:
    """Add the calendar covariates, overwriting any that already exist."""
    return panel.withColumns(calendar_features("ds", data_type))
