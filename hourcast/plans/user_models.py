"""Batch inference with user-supplied, externally trained models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourcast.errors import SchemaError
from hourcast.models.external import OnnxForecaster
from hourcast.models.forecaster import Forecaster
from hourcast.models.passes import forecast_with_models, explode_steps
from hourcast.operators.segments import Segments
from hourcast.operators.splits import Timeline
from hourcast.plans.datasets import read_panel_and_timeline
from hourcast.runtime import create_literal_df, qualify_path
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources import folders
from hourcast.sources.tables import read_table, require_columns
from hourcast.sources.workspace import Workspace


def predict_with_user_model(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict all test windows with externally trained models, passing each only the inputs it expects.

    Uses `settings.model_file` if set, otherwise every model in the `saved_models` table. Models from that table
    that are corrupt or incompatible with the panel are recorded, with the reason, in `rejected_user_models`.
    """
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    if not settings.model_file:
        return _predict_with_table(
            Workspace.open(spark, settings), tables, panel, timeline
        )
    model_path = qualify_path(spark, settings.model_file)
    model_name = model_path.rpartition("/")[2]
    if model_path.endswith(".npz"):
        windows_df = Forecaster.load(model_path).forecast(
            panel, timeline, timeline.test
        )
        return explode_steps(windows_df.select(lit(model_name).alias("model"), "*"))
    model = OnnxForecaster.open(model_path, timeline.shape)
    require_columns(panel, model.columns, "The panel")
    return _predict(panel, timeline, {model_name: model})


def _predict_with_table(
    workspace: Workspace, tables: str | None, panel: DataFrame, timeline: Timeline
) -> DataFrame:
    """Copy the `saved_models` files to the models folder on executors, then predict in one pass per encoder length."""
    models_df = read_table(workspace.spark, tables, "saved_models")
    import_dir = f"{workspace.models}/imported"
    folders.write_files(
        models_df.selectExpr("model_id || '.onnx' AS name", "content"),
        import_dir,
        workspace.drafts,
    )
    models_by_shape = defaultdict(dict, {timeline.shape: {}})
    rejected_rows = []
    seen_names = set()
    for row in models_df.drop("content").orderBy("model_id").collect():
        shape = replace(timeline.shape, encoder=row.encoder_hours)
        try:
            model = OnnxForecaster.open(
                f"{import_dir}/{row.model_id}.onnx", shape, row.covariates
            )
            require_columns(panel, model.columns, "The panel")
        except SchemaError as error:
            rejected_rows.append((row.model_id, row.name, str(error)))
        else:
            models_by_shape[shape][
                f"{row.name} #{row.model_id}" if row.name in seen_names else row.name
            ] = model
            seen_names.add(row.name)
    rejected_df = create_literal_df(
        workspace.spark, rejected_rows, "model_id bigint, name string, reason string"
    )
    workspace.table("rejected_user_models").replace(rejected_df.coalesce(1))
    prediction_dfs = (
        _predict(panel, replace(timeline, shape=shape), models)
        for shape, models in models_by_shape.items()
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def _predict(
    panel: DataFrame, timeline: Timeline, models: Mapping[str, OnnxForecaster]
) -> DataFrame:
    columns = list(
        dict.fromkeys(
            ["y", *(name for model in models.values() for name in model.columns)]
        )
    )
    segments = Segments.of(panel, timeline, columns, since=timeline.test_cut)
    return explode_steps(
        forecast_with_models(
            segments,
            {name: (timeline.test, model.predict) for name, model in models.items()},
        )
    )


JOBS = (predict_with_user_model,)
