"""Jobs that prepare training data from the hourly panel: splits, windows, scalers and encoded series IDs."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, transform

from hourcast.functions.calendar import CALENDAR_COLUMNS, calendar_sql_expressions
from hourcast.functions.clock import epoch_hour, hour_start
from hourcast.operators import scaling, splits
from hourcast.operators.panel import get_weather_columns, with_calendar
from hourcast.operators.segments import Segments
from hourcast.operators.splits import Timeline, filter_through_hour
from hourcast.plans.inputs import read_panel
from hourcast.runtime import checkpoint, with_pushdown_barrier
from hourcast.settings import DEFAULTS, Settings, WindowShape
from hourcast.sources.workspace import Workspace

SHORT_SHAPE = WindowShape(encoder=72, horizon=24, folds=3)


def read_panel_and_timeline(
    spark: SparkSession, tables: str | None, settings: Settings
) -> tuple[DataFrame, Timeline]:
    """Read the input panel and compute its time range and split boundaries."""
    panel = read_panel(spark, tables, settings)
    return panel, Timeline.of(panel, settings.shape)


def split_cutoffs(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report split sizes and boundaries (in hours from the panel start) for the configured shape and `SHORT_SHAPE`."""
    panel = read_panel(spark, tables, settings)

    def summarize_splits(shape: WindowShape) -> DataFrame:
        timeline = Timeline.of(panel, shape)
        boundaries = {
            "max_idx": timeline.last_hour,
            "val_cut": timeline.val_cut,
            "test_cut": timeline.test_cut,
        }
        return splits.compute_split_sizes(
            splits.compute_series_spans(panel), timeline
        ).selectExpr(
            f"{shape.encoder} AS encoder",
            f"{shape.horizon} AS h",
            f"{shape.folds} AS n",
            *(
                f"bigint({hour - timeline.first_hour}) AS {name}"
                for name, hour in boundaries.items()
            ),
            "*",
        )

    return reduce(
        DataFrame.unionByName,
        map(summarize_splits, dict.fromkeys([settings.shape, SHORT_SHAPE])),
    )


def station_split_cutoffs(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute split boundaries for each series independently and flag series too short for all three splits."""
    count_cols = splits.window_count_columns(settings.shape, "val_cut", "test_cut")
    spans = splits.with_split_boundaries(
        splits.compute_series_spans(read_panel(spark, tables, settings)), settings.shape
    )
    return spans.withColumns(count_cols).selectExpr(
        "unique_id",
        "last_hour - first_hour AS max_idx",
        "val_cut - first_hour AS val_cut",
        "test_cut - first_hour AS test_cut",
        *count_cols,
        f"least({', '.join(count_cols)}) > 0 AS usable",
    )


def validate_panel(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the panel before training, reporting missing hours, constant targets and split sizes per series."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    quality_aggs = (
        F.expr("count(*) AS n_rows"),
        F.expr("min(y) = max(y) AS constant_y"),
    )
    spans = checkpoint(splits.compute_series_spans(panel, *quality_aggs))
    splits.require_windows(spans, timeline)
    count_cols = splits.window_count_columns(
        timeline.shape, timeline.val_cut, timeline.test_cut
    )
    return spans.withColumns(count_cols).selectExpr(
        "unique_id",
        "n_rows",
        "last_hour - first_hour + 1 - n_rows AS missing_hours",
        "constant_y",
        *count_cols,
    )


def temporal_split(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add an hourly time index to the panel and write it partitioned by split (train, validation, test)."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    table = Workspace.open(spark, settings).table(
        "panel_splits", col("split"), rebalance=False
    )
    return table.replace(splits.with_split(panel, timeline)).select(
        "unique_id", "ds", "time_idx", "split", "y"
    )


def target_windows(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write sliding windows of the target, without covariates, partitioned by split."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    segments = Segments.of(panel, timeline)
    windows = segments.windows(timeline.everything).select(
        "unique_id",
        "cutoff",
        splits.window_split_column(timeline).alias("split"),
        segments.past("y").alias("encoder_y"),
        segments.future("y").alias("decoder_y"),
    )
    table = Workspace.open(spark, settings).table(
        "target_windows", col("split"), rebalance=False
    )
    return table.replace(windows.filter("split IS NOT NULL"))


def covariate_windows(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a covariate model's encoder inputs, decoder inputs and static features for each backtest window."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    shape = timeline.shape
    weather_cols = get_weather_columns(panel)
    segments = Segments.of(
        panel, timeline, ["y", *weather_cols], since=timeline.backtest.start
    )
    scales = scaling.fit_target_scales(
        filter_through_hour(panel, timeline.last_hour - 2 * shape.holdout)
    )
    # Build each hour's feature vector once per segment to avoid recomputing it for every overlapping window.
    calendar_exprs = calendar_sql_expressions("start_ds + i * INTERVAL 1 HOUR").values()
    features_sql = ", ".join(
        f"double({expr})"
        for expr in (
            *(f"`{name}`[i]" for name in weather_cols),
            *calendar_exprs,
            "target",
        )
    )
    input_cols = {
        "inputs": F.expr(f"transform(y, (target, i) -> array({features_sql}))")
    }
    enriched_df = segments.frame.join(scales, "unique_id", "left").withColumn(
        "start_ds", hour_start("start")
    )
    feature_segments = replace(
        segments, frame=with_pushdown_barrier(enriched_df, input_cols)
    )
    decoder_covariates = transform(
        feature_segments.future("inputs"), lambda vec: F.slice(vec, 1, size(vec) - 1)
    )
    return feature_segments.windows(timeline.backtest).select(
        "unique_id",
        "cutoff",
        feature_segments.past("inputs").alias("encoder"),
        decoder_covariates.alias("decoder"),
        lit(shape.encoder).alias("encoder_length"),
        "y_center",
        "y_scale",
    )


def future_covariates(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per test window and forecast step, with covariates and the actual value, for regression."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    weather_cols = get_weather_columns(panel)
    panel_with_source_hour = panel.withColumn("stored_at", epoch_hour("ds"))
    segments = Segments.of(
        panel_with_source_hour,
        timeline,
        ["y", "stored_at", *weather_cols],
        since=timeline.test_cut,
    )
    steps = segments.steps(timeline.test).select(
        "unique_id",
        "cutoff",
        "step",
        "ds",
        F.expr(f"step / {timeline.shape.encoder} AS relative_idx"),
        (segments.at_step("stored_at") != F.expr("cutoff_hour + step")).alias("filled"),
        segments.at_step("y").alias("y"),
        segments.at_step("y", 0).alias("last_y"),
        *(segments.at_step(name).alias(name) for name in weather_cols),
    )
    return with_calendar(steps, "float")


def target_scaler_fit(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each series' target center and scale on the training period and write them."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    scales = scaling.fit_target_scales(filter_through_hour(panel, timeline.val_cut))
    return Workspace.open(spark, settings).table("target_scales").replace(scales)


def normalize_target(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardize the whole panel's target with training statistics, using their medians for unseen series."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    scales = checkpoint(
        scaling.fit_target_scales(filter_through_hour(panel, timeline.val_cut))
    )
    normalized_df = scaling.normalize(
        scaling.with_target_scales(panel.select("unique_id", "ds", "y"), scales)
    )
    return normalized_df.select(
        "unique_id", "ds", "seen", "y_center", "y_scale", "y_norm"
    )


def covariate_scaler_fit(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each covariate's mean and scale on the training period, pooled across all series, and write them."""
    scales = _fit_covariate_scales(*read_panel_and_timeline(spark, tables, settings))
    return Workspace.open(spark, settings).table("covariate_scales").replace(scales)


def scale_covariates(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardize the whole panel's covariates with training statistics."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    scales = scaling.collect_scales(_fit_covariate_scales(panel, timeline))
    return scaling.standardize(with_calendar(panel), scales).select(
        "unique_id", "ds", *scales
    )


def series_codes(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode the series IDs seen in training as consecutive integers and write the mapping."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    spans = splits.compute_series_spans(panel, F.expr("count(*) AS n_rows"))
    series = spans.selectExpr(
        "unique_id", "n_rows", f"first_hour <= {timeline.val_cut} AS known"
    )
    codes = scaling.encode_series_ids(series).select("unique_id", "code", "n_rows")
    return Workspace.open(spark, settings).table("series_codes").replace(codes)


def _fit_covariate_scales(panel: DataFrame, timeline: Timeline) -> DataFrame:
    train_df = with_calendar(filter_through_hour(panel, timeline.val_cut))
    return scaling.fit_pooled_scales(
        train_df, [*get_weather_columns(panel), *CALENDAR_COLUMNS]
    )


JOBS = (
    split_cutoffs,
    station_split_cutoffs,
    validate_panel,
    temporal_split,
    target_windows,
    covariate_windows,
    future_covariates,
    target_scaler_fit,
    normalize_target,
    covariate_scaler_fit,
    scale_covariates,
    series_codes,
)
