"""An as-of join that handles heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lit, percentile_approx

from hourcast.llm.arrays import count_below
from hourcast.runtime import checkpoint

TIME_SLICES = 256


def asof_lookup(
    probes: DataFrame, events: DataFrame, time_slices: int = TIME_SLICES
) -> DataFrame:
    """For each distinct (`key`, `time`) in `probes`, return the `value` of the key's latest strictly earlier event.

    Times are integers, and ties between events are broken by the largest value. The value is null if no event
    matches, and rows with a null key or time are ignored. Both inputs are read more than once.

    The time range is split by quantile into `time_slices` slices, and each key's slices are sorted independently.
    Values are carried forward across slice boundaries using one summary row per earlier slice.
    """
    combined_df = probes.select("key", "time", lit(True).alias("asked")).unionByName(
        events.select("key", "time", "value"), allowMissingColumns=True
    )
    timeline_df = checkpoint(
        combined_df.filter("key IS NOT NULL AND time IS NOT NULL")
        .groupBy("key", "time")
        .agg(F.max("asked").alias("asked"), F.max("value").alias("value"))
    )
    quantiles = [i / time_slices for i in range(time_slices)]
    boundaries = timeline_df.agg(percentile_approx("time", quantiles)).first()[0] or [0]
    sliced_df = timeline_df.withColumn(
        "slice", count_below(lit(boundaries).cast("array<bigint>"), col("time"))
    )

    def get_previous_value(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("value", ignorenulls=True).over(window)

    summary_df = sliced_df.groupBy("key", "slice").agg(
        expr("max_by(value, nvl2(value, time, NULL)) AS value")
    )
    carry_forward_df = summary_df.select(
        "key", "slice", get_previous_value("slice", "key").alias("carried")
    )
    value = coalesce(get_previous_value("time", "key", "slice"), "carried")
    joined_df = sliced_df.join(carry_forward_df, ["key", "slice"]).withColumn(
        "value", value
    )
    return joined_df.filter("asked").select("key", "time", "value")
