"""Training data for the forecasters: a panel's segments and the scales fitted on its training period."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hourcast.errors import TrainingError
from hourcast.models.batches import Scales, calendar_scales
from hourcast.models.catalog import ModelFamily
from hourcast.operators import scaling
from hourcast.operators.panel import get_weather_columns
from hourcast.operators.segments import Segments
from hourcast.operators.splits import Timeline, filter_through_hour


@dataclass(frozen=True)
class TrainingData:
    """A panel's segments, the training window cutoffs, and the scales fitted on the same period."""

    segments: Segments
    cutoffs: range
    scales: Scales

    @classmethod
    def of(
        cls,
        panel: DataFrame,
        timeline: Timeline,
        end_hour: int,
        families: Collection[ModelFamily],
        output_dir: str,
    ) -> TrainingData:
        """Build training data up to and including `end_hour`. Columns that no family uses are never read.

        All scales come from a single aggregation. Target scales are written under `output_dir`, one row per series.
        """
        weather_columns = (
            get_weather_columns(panel)
            if any(family.sees_weather for family in families)
            else []
        )
        fitted_df = scaling.fit_target_scales(
            filter_through_hour(panel, end_hour), moments_of=weather_columns
        )
        fitted_df.write.parquet(
            path := f"{output_dir}/series_scales/{uuid.uuid4().hex}"
        )
        scales_df = panel.sparkSession.read.schema(fitted_df.schema).parquet(path)

        pooled_scales = {
            "y": scaling.compute_median_scale(scales_df)
        } | scaling.pool_moments(scales_df, weather_columns)
        if pooled_scales["y"].center is None:
            raise timeline.empty_split_error("train")
        invalid_columns = [
            name
            for name, scale in pooled_scales.items()
            if not np.isfinite(np.float64(scale.center))
        ]
        if invalid_columns:
            raise TrainingError(
                f"Fill the panel first: values of {', '.join(invalid_columns)} are missing or infinite"
            )
        scales = Scales(pooled_scales | calendar_scales(), path)
        segments = with_series_scales(
            Segments.of(panel, timeline, scales.columns), scales
        )
        return cls(segments, timeline.ending_by(end_hour), scales)

    @property
    def timeline(self) -> Timeline:
        return self.segments.timeline


def with_series_scales(segments: Segments, scales: Scales) -> Segments:
    """Join the per-series centre and scale onto the segments. No-op if already joined or if there are none."""
    if scales.series is None or scales.label in segments.frame.columns:
        return segments
    scales_df = read_series_scales(segments.frame.sparkSession, scales)
    return segments.labelled(
        scales_df.selectExpr(
            "unique_id", f"struct(y_center, y_scale) AS {scales.label}"
        )
    )


def read_series_scales(spark: SparkSession, scales: Scales) -> DataFrame:
    return spark.read.schema(
        "unique_id string, y_center double, y_scale double"
    ).parquet(scales.series)
