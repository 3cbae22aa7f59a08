"""The nine calendar covariates: hour, day of week and month, plus their sine and cosine encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Period of each cycle: hour of day (0..23), day of week (Monday = 0) and month (1..12).
PERIODS = {"hour": 24, "dow": 7, "month": 12}

CALENDAR_COLUMNS = (
    *(f"{cycle}_{trig_func}" for cycle in PERIODS for trig_func in ("sin", "cos")),
    *PERIODS,
)

_EXTRACTORS = {"hour": "hour", "dow": "weekday", "month": "month"}


def calendar_sql_expressions(timestamp: str) -> dict[str, str]:
    """Return the SQL for each calendar covariate of a timestamp expression, in `CALENDAR_COLUMNS` order."""
    expressions = {}
    for cycle, period in PERIODS.items():
        expressions[cycle] = f"{_EXTRACTORS[cycle]}({timestamp})"
        for trig_func in ("sin", "cos"):
            expressions[f"{cycle}_{trig_func}"] = (
                f"{trig_func}(2 * pi() * {expressions[cycle]} / {period})"
            )
    return {name: expressions[name] for name in CALENDAR_COLUMNS}


def calendar_features(
    timestamp: str = "ds", data_type: str = "double"
) -> dict[str, Column]:
    """Return the calendar covariates of a timestamp column, cast to `data_type`."""
    return {
        name: expr(f"CAST({sql} AS {data_type})")
        for name, sql in calendar_sql_expressions(timestamp).items()
    }
