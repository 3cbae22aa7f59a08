"""Batch inference jobs over the forecast service's stored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hourcast.models import answers
from hourcast.models.experiment import saved_models
from hourcast.models.forecaster import build_model_segments
from hourcast.models.passes import compute_forecast_bands
from hourcast.operators import requests
from hourcast.operators.naive import explode_horizon
from hourcast.operators.panel import get_weather_columns
from hourcast.operators.scoring import mae, rmse
from hourcast.plans.datasets import read_panel_and_timeline
from hourcast.plans.inputs import read_panel
from hourcast.runtime import checkpoint, repartition_if_small
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources.tables import read_table
from hourcast.sources.workspace import Workspace

# Clients have been told to send `horizon_hours`, although the service itself reads only `h`.
ALL_HORIZON_FIELDS = ("h", "horizon_hours")

_RESPONSE_COLUMNS = (
    "error",
    "requested_model",
    "model",
    "missing_covariates",
    "history_hours",
    "h",
    "forecast",
)


def answer_forecast_requests(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a last-value forecast or an error response for each request, and store the responses as JSON Lines."""
    parsed_df = requests.parse_requests(
        _read_payloads(spark, tables, "api_payloads"), settings.horizon_hours
    )
    # Large tables are deduplicated after building the responses, when rows no longer include the request bodies.
    responses_df = requests.with_forecast(
        requests.build_last_value_responses(parsed_df).distinct()
    )
    table = Workspace.open(spark, settings).table("responses", file_format="json")
    return table.replace(
        responses_df.select("request_id", "error", "model", "h", "forecast")
    )


def forecast_request_rows(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one forecast row per request and step, also accepting `horizon_hours`, and quarantine failed requests."""
    payloads = _read_payloads(spark, tables, "api_payloads")
    parsed_df = requests.parse_requests(
        payloads, settings.horizon_hours, ALL_HORIZON_FIELDS, echoes_horizon=False
    )
    responses_df = checkpoint(requests.build_last_value_responses(parsed_df).distinct())
    failed_df = responses_df.filter("error IS NOT NULL").selectExpr(
        "request_id", "received_at", "error AS reason"
    )
    Workspace.open(spark, settings).table("unanswered_requests").replace(failed_df)
    return explode_horizon(responses_df, "last_ds", "h").select(
        "request_id", "step", "ds", "yhat"
    )


def answer_requests_with_model(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Serve each request with the requested saved model, add 90% prediction intervals, and store the responses.

    `settings.served_models` maps each requested name to a model, and the `model` column reports the one used.
    Served models that have not been saved yet are first trained on the panel. The intervals are calibrated on each
    model's errors on the panel's validation windows.
    """
    responses_df = _build_model_responses(
        spark, tables, settings, _read_payloads(spark, tables, "api_payloads")
    )
    table = Workspace.open(spark, settings).table("model_responses", file_format="json")
    return table.replace(responses_df.select("request_id", *_RESPONSE_COLUMNS))


def replay_model_requests(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay recorded requests and score the forecasts and prediction intervals against the panel's actuals.

    Results are grouped by model, by whether the request had all covariates, and by whether it had a full history.
    """
    responses_df = _build_model_responses(
        spark,
        tables,
        settings,
        _read_payloads(spark, tables, "model_requests", "unique_id"),
    )
    table = Workspace.open(spark, settings).table("replayed_responses")
    steps_df = table.replace(
        responses_df.select("request_id", "unique_id", *_RESPONSE_COLUMNS)
    ).selectExpr(
        "model",
        "size(missing_covariates) = 0 AS all_covariates",
        f"history_hours >= {settings.encoder_hours} AS full_history",
        "unique_id",
        "posexplode(forecast) AS (place, entry)",
    )
    forecasts_df = steps_df.selectExpr("*", "entry.*").withColumn(
        "ds", col("ds").cast("timestamp_ntz")
    )
    return (
        forecasts_df.join(
            read_panel(spark, tables, settings).select("unique_id", "ds", "y"),
            ["unique_id", "ds"],
            "left",
        )
        .groupBy("model", "all_covariates", "full_history")
        .agg(
            expr("count_if(place = 0) AS n_requests"),
            expr("count(y) AS n_pairs"),
            mae(),
            rmse(),
            expr("avg(int(y BETWEEN lower AND upper)) AS coverage"),
        )
    )


def _build_model_responses(
    spark: SparkSession, tables: str, settings: Settings, payloads: DataFrame
) -> DataFrame:
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    aliases = settings.model_aliases
    default_model = aliases.get(settings.default_model, settings.default_model)
    models = saved_models(
        Workspace.open(spark, settings),
        panel,
        [*aliases.values(), *settings.models, default_model],
    )
    forecast_specs = {
        variant: (timeline.validation, predict)
        for variant, predict in answers.build_predictor_variants(models).items()
    }
    bands = compute_forecast_bands(
        build_model_segments(models.values(), panel, timeline, timeline.val_cut),
        forecast_specs,
    )
    parsed_df = requests.parse_requests(
        payloads.distinct(),
        settings.horizon_hours,
        ALL_HORIZON_FIELDS,
        get_weather_columns(panel),
    )
    predictions_df = answers.predict_requests(
        answers.route_requests(parsed_df, models, aliases, default_model), models
    )
    return answers.with_bounds(predictions_df, bands)


def _read_payloads(
    spark: SparkSession, tables: str, name: str, *further: str
) -> DataFrame:
    payloads = read_table(spark, tables, name).select(
        "request_id", "received_at", "body", *further
    )
    return repartition_if_small(payloads, "request_id", has_copies=True)


JOBS = (
    answer_forecast_requests,
    forecast_request_rows,
    answer_requests_with_model,
    replay_model_requests,
)
