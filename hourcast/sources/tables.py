"""Schemas and readers for the input tables, each a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourcast.errors import MissingInputError, SchemaError

SCHEMAS = {
    "download_settings": "station_id bigint, periods string",
    "station_archives": "file_name string, modified_at timestamp_ntz, content binary",
    "observations": (
        "obs_id bigint, stn bigint, yyyymmdd int, hh int, "
        "t int, fh int, ff int, fx int, u int, p int, q int, rh int, received_at timestamp_ntz"
    ),
    "panel_hours": "unique_id string, ds timestamp_ntz, y float",
    "imported_panel": "row_id bigint, unique_id string, ds timestamp_ntz, y double",
    "saved_models": "model_id bigint, name string, encoder_hours int, covariates array<string>, content binary",
    "backtest_windows": (
        "window_id bigint, model string, unique_id string, cutoff timestamp_ntz, "
        "y array<float>, yhat array<float>"
    ),
    "experiments": "experiment_id bigint, name string, created_at timestamp_ntz",
    "tracking_runs": (
        "run_id string, experiment_id bigint, status string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, params map<string,string>, metrics map<string,double>"
    ),
    "training_logs": "log_path string, content string",
    "api_payloads": "request_id bigint, received_at timestamp_ntz, body string",
    "model_requests": "request_id bigint, received_at timestamp_ntz, unique_id string, body string",
    "http_requests": (
        "event_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, "
        "method string, path string, status string, duration double"
    ),
    "metric_samples": (
        "instance string, ts timestamp_ntz, metric string, "
        "method string, path string, status string, le string, value double"
    ),
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise a `SchemaError` listing all required columns that are missing from `df`, if any."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{description} lacks the columns {', '.join(missing_columns)}"
        )


def read_table(spark: SparkSession, tables_dir: str | None, name: str) -> DataFrame:
    """Read an input table and check that it has its declared columns. Extra columns, such as covariates, are kept."""
    return read_validated_table(
        spark, _require_table(tables_dir, name), name, SCHEMAS[name]
    )


def read_validated_table(
    spark: SparkSession, tables_dir: str, name: str, schema: str
) -> DataFrame:
    """Read any table in `tables_dir`, checking that it exists and has the columns named in `schema`."""
    path = f"{tables_dir}/{name}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"The table {name} is missing at {path}") from error
        raise
    require_columns(df, StructType.fromDDL(schema).names, f"The table {name}")
    return df


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming source rejects a single-file path, but accepts a glob that matches a file or a folder.
    return reader.parquet(f"{_require_table(tables_dir, name)}/{{{name}}}.parquet")


def _require_table(tables_dir: str | None, name: str) -> str:
    if tables_dir is None:
        raise MissingInputError(
            f"The job reads the input table {name}; give the folder of the tables"
        )
    return tables_dir
