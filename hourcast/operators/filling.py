"""Upsample series to a regular time index and fill missing values.

Inputs have at most one row per `unique_id` and `ds`. Instead of joining to a generated index, each row is
exploded into the steps up to the next row, so inserted rows are never shuffled.
`max_length` is a guaranteed upper bound on steps per series; without it, series and long gaps are split across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence

from hourcast.functions.clock import floor_period_index, period_to_timestamp
from hourcast.functions.numbers import finite_or_null
from hourcast.operators.neighbours import with_neighbours
from hourcast.operators.panel import to_panel, get_covariate_columns, with_calendar
from hourcast.operators.ranges import RANGE_BLOCK_SIZE, explode_range

HOURLY = 3600
DAILY = 24 * HOURLY

_TARGET_COLUMNS = ("y", "y_step")


def insert_missing_hours(series: DataFrame, max_length: int | None = None) -> DataFrame:
    """Insert a row of nulls for every missing hour between each series' first and last hour."""
    upsampled = _upsample(
        _with_step_index(series, HOURLY), HOURLY, {"next": ["step"]}, max_length
    )
    return upsampled.selectExpr(
        "unique_id",
        "ds",
        *map(_null_if_inserted_sql, series.drop("unique_id", "ds").columns),
    )


def fill_gaps(
    series: DataFrame,
    max_length: int | None = None,
    keep: Sequence[str] = (),
    frequency: int = HOURLY,
    seen: str | None = None,
) -> DataFrame:
    """Upsample each series to one row every `frequency` seconds from its first row to its last, and fill gaps.

    The target is interpolated linearly in time and takes the nearest known value at the ends; it stays null
    only if the series has no target at all. Covariates are forward-filled, then backfilled, then default
    to 0. The columns in `keep` aren't filled, and are null on inserted rows. `seen` names an optional bitmask
    column with a bit for the target and then for each covariate, set from its first observed value onwards.
    """
    covariates = get_covariate_columns(series.drop(*keep))
    neighbours = {
        "prev": [*_TARGET_COLUMNS, *covariates],
        "next": ["step", *_TARGET_COLUMNS],
        "first": covariates,
    }
    upsampled = _upsample(
        _with_target_step(series, frequency, covariates),
        frequency,
        neighbours,
        max_length,
    )
    left_y = "coalesce(y, prev_y)"
    left_step = "coalesce(y_step, prev_y_step)"
    interpolation_sql = f"{left_y} + (next_y - {left_y}) * (at - {left_step}) / (next_y_step - {left_step})"
    bits = (
        f"nvl2(coalesce(`{name}`, `prev_{name}`), {1 << bit}, 0)"
        for bit, name in enumerate(["y", *covariates])
    )
    return upsampled.selectExpr(
        "unique_id",
        "ds",
        f"coalesce({interpolation_sql}, {left_y}, next_y) AS y",
        *(
            f"coalesce(`{name}`, `prev_{name}`, `first_{name}`, 0) AS `{name}`"
            for name in covariates
        ),
        *map(_null_if_inserted_sql, keep),
        *([f"{' + '.join(bits)} AS {seen}"] if seen else []),
    )


def forward_fill(series: DataFrame, max_length: int | None = None) -> DataFrame:
    """Upsample each series to hourly rows and forward-fill them, starting at its first observed target.

    A covariate with no earlier value defaults to 0. `y_age` is the number of hours since the target was measured.
    """
    covariates = get_covariate_columns(series)
    neighbours = {"prev": [*_TARGET_COLUMNS, *covariates], "next": ["step"]}
    upsampled = _upsample(
        _with_target_step(series, HOURLY, covariates), HOURLY, neighbours, max_length
    )
    return upsampled.filter("coalesce(y, prev_y) IS NOT NULL").selectExpr(
        "unique_id",
        "ds",
        *(
            f"float(coalesce(`{name}`, `prev_{name}`, 0)) AS `{name}`"
            for name in ("y", *covariates)
        ),
        "int(at - coalesce(y_step, prev_y_step)) AS y_age",
    )


def build_panel(
    series: DataFrame,
    max_length: int | None = None,
    keep: Sequence[str] = (),
    seen: str | None = None,
) -> DataFrame:
    """Build the training panel: apply hourly `fill_gaps`, cast values to float and add calendar covariates."""
    filled = fill_gaps(to_panel(series), max_length, keep, seen=seen)
    value_columns = series.drop("unique_id", "ds", *keep).columns
    return with_calendar(
        filled.withColumns({name: expr(f"float(`{name}`)") for name in value_columns}),
        "float",
    )


def resample_target_daily(
    series: DataFrame, max_length: int | None = None
) -> DataFrame:
    """Compute each series' mean target per calendar day, interpolating days where `n_hours` is 0."""
    midnight = expr("CAST(CAST(ds AS DATE) AS TIMESTAMP_NTZ) AS ds")
    daily = series.groupBy("unique_id", midnight).agg(
        expr("avg(y) AS y"), expr("count(y) AS n_hours")
    )
    filled = fill_gaps(daily, max_length, keep=["n_hours"], frequency=DAILY).filter(
        "y IS NOT NULL"
    )
    return filled.selectExpr(
        "unique_id", "date(ds) AS day", "int(coalesce(n_hours, 0)) AS n_hours", "y"
    )


def _with_step_index(series: DataFrame, frequency: int) -> DataFrame:
    return series.withColumn("step", floor_period_index("ds", frequency)).drop("ds")


def _with_target_step(
    series: DataFrame, frequency: int, covariates: Sequence[str]
) -> DataFrame:
    """Index rows by `step`, replace NaN and infinities with null, and add `y_step`, the step if `y` is non-null."""
    finite_values = {
        name: finite_or_null(expr(f"double(`{name}`)")) for name in ("y", *covariates)
    }
    return (
        _with_step_index(series, frequency)
        .withColumns(finite_values)
        .withColumn("y_step", expr("nvl2(y, step, NULL)"))
    )


def _upsample(
    df: DataFrame,
    frequency: int,
    neighbours: Mapping[str, Sequence[str]],
    max_length: int | None,
) -> DataFrame:
    """Add neighbour values, then explode each row over the steps (`at`) from its own to just before the next row's."""
    df = with_neighbours(df, "unique_id", "step", neighbours, max_length)
    first = col("step")
    last = expr("coalesce(next_step - 1, step)")
    is_long_gap = lit(max_length is None) & (last - first >= RANGE_BLOCK_SIZE)
    upsampled = df.filter(~is_long_gap).withColumn("at", explode(sequence(first, last)))
    if max_length is None:
        upsampled = upsampled.unionByName(
            explode_range(df.filter(is_long_gap), first, last, "at")
        )
    return upsampled.withColumn("ds", period_to_timestamp("at", frequency))


def _null_if_inserted_sql(name: str) -> str:
    return f"IF(at = step, `{name}`, NULL) AS `{name}`"
