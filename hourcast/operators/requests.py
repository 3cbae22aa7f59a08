"""JSON forecast requests and responses. All transformations are row-wise and support both batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    greatest,
    lit,
    sha2,
)

from hourcast.runtime import with_pushdown_barrier

# The service's error messages and the model name it reports for last-value forecasts.
INVALID_REQUEST_ERROR = "invalid request"
SERIES_REQUIRED_ERROR = "payload.series is required"
LAST_VALUE_MODEL = "naive_api_stub"

_MAX_INT32 = 2**31 - 1
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_requests(
    payloads: DataFrame,
    default_horizon: int,
    horizon_fields: Sequence[str] = ("h",),
    covariates: Sequence[str] = (),
    echoes_horizon: bool = True,
) -> DataFrame:
    """Parse `body` into the requested `model`, horizon `h` and `points` in input order, setting `error` if invalid.

    The body is parsed with an explicit schema: a type mismatch invalidates the request, and unknown fields
    are ignored. If `covariates` are given, points in `series` may include them, and points in `future` with a
    valid timestamp are appended.

    The horizon is the first non-null field in `horizon_fields` and must fit a 32-bit integer. If `echoes_horizon`
    is false, the response omits the horizon, so any negative value is clamped to 0, even one below that range.
    """
    covariate_cols = [f"`{name}`" for name in covariates]
    timestamp = f"IF(point.ds RLIKE r'{_TIMESTAMP_PATTERN}', try_cast(point.ds AS TIMESTAMP_NTZ), NULL)"

    def build_points_sql(points: str, target: str) -> str:
        exprs = ", ".join(
            [
                f"{timestamp} AS ds",
                f"{target} AS y",
                *(f"point.{name} AS {name}" for name in covariate_cols),
            ]
        )
        return f"transform({points}, point -> struct({exprs}))"

    future = f" || filter({build_points_sql('nvl(request.future, array())', 'double(NULL)')}, point -> point.ds IS NOT NULL)"
    horizon = coalesce(
        *(f"request.{name}" for name in horizon_fields), lit(default_horizon)
    )
    fields = {
        "model": col("request.model"),
        "h": horizon if echoes_horizon else greatest(horizon, lit(0)),
        "points": F.expr(
            build_points_sql("request.series", "point.y")
            + (future if covariates else "")
        ),
    }
    fits_int32 = f"h BETWEEN {-_MAX_INT32 - 1} AND {_MAX_INT32}"
    error = f"""CASE
        WHEN request IS NULL THEN '{INVALID_REQUEST_ERROR}'
        WHEN request.series IS NULL OR size(request.series) = 0 THEN '{SERIES_REQUIRED_ERROR}'
        WHEN exists(points, point -> point.ds IS NULL) OR NOT {fits_int32} THEN '{INVALID_REQUEST_ERROR}'
    END"""
    parsed = _parse_json_bodies(
        payloads, _build_request_schema(horizon_fields, covariate_cols)
    )
    validated = with_pushdown_barrier(
        with_pushdown_barrier(parsed, fields), {"error": F.expr(error)}
    )
    return validated.withColumn("h", F.expr(f"int(IF({fits_int32}, h, NULL))")).drop(
        "request"
    )


def build_last_value_responses(requests: DataFrame) -> DataFrame:
    """Replace `points` with the latest timestamp (`last_ds`) and the latest non-null value or 0 (`yhat`).

    Timestamp ties go to the later point in the list. If `error` is set, both columns and `h` are null.
    """
    sortable = "transform(points, (point, place) -> nvl2(point.y, struct(point.ds, place, point.y AS y), NULL))"
    fields = {
        "h": "h",
        "last_ds": "array_max(points.ds)",
        "yhat": f"coalesce(array_max({sortable}).y, 0)",
    }
    response_cols = {
        name: F.expr(f"IF(error IS NULL, {expr}, NULL)")
        for name, expr in fields.items()
    }
    return requests.withColumns(response_cols).drop("model", "points")


def with_forecast(responses: DataFrame) -> DataFrame:
    """Add the `model` name and a `forecast` array of `h` structs, each with `ds` as a string and `yhat`."""
    entry = "struct(string(last_ds + step * INTERVAL 1 HOUR) AS ds, yhat AS yhat)"
    return responses.selectExpr(
        "*",
        f"IF(error IS NULL, '{LAST_VALUE_MODEL}', NULL) AS model",
        f"transform(IF(h < 1, array(), sequence(1, h)), step -> {entry}) AS forecast",
    )


def _build_request_schema(
    horizon_fields: Sequence[str], covariates: Sequence[str]
) -> str:
    horizon_ddl = ", ".join(f"{name} bigint" for name in horizon_fields)
    covariate_ddl = "".join(f", {name} double" for name in covariates)
    future_ddl = (
        f", future array<struct<ds string{covariate_ddl}>>" if covariates else ""
    )
    return f"struct<model string, {horizon_ddl}, series array<struct<ds string, y double{covariate_ddl}>>{future_ddl}>"


def _parse_json_bodies(payloads: DataFrame, request_schema: str) -> DataFrame:
    """Parse `body` into `request`, which is null unless the body is exactly one JSON object matching the schema."""
    # Spark's parser stops after the first value, so wrap the body in an envelope to detect trailing text. The body
    # sits between two sentinels holding its hash. It can't contain its own hash, so it can't forge either sentinel.
    hashed = with_pushdown_barrier(payloads, {"seal": sha2("body", 256)})
    sentinel = format_string('{"model": "%s"}', "seal")
    envelope = concat(
        lit('{"bodies": ['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    schema = f"bodies array<{request_schema}>, unreadable string"
    sentinels_match = "size(parsed.bodies) = 3 AND parsed.bodies[0].model = seal AND parsed.bodies[2].model = seal"
    is_valid = f"parsed.unreadable IS NULL AND {sentinels_match}"
    parsed = with_pushdown_barrier(
        hashed, {"parsed": from_json(envelope, schema, _STRICT_JSON_OPTIONS)}
    )
    request = F.expr(f"IF({is_valid}, parsed.bodies[1], NULL)")
    return parsed.withColumn("request", request).drop("body", "seal", "parsed")
