"""Explode integer ranges of any length into one row per value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hourcast.runtime import get_shuffle_partitions

RANGE_BLOCK_SIZE = 16_384


def explode_range(
    df: DataFrame, first: Column, last: Column, output_column: str
) -> DataFrame:
    """Explode each row over `first` to `last` inclusive, adding the value as the bigint `output_column`.

    Rows with an empty or null range are dropped. Ranges are split into blocks that are shuffled before being
    exploded, so a very long range is distributed across tasks and never materialized as a single array.
    """
    ranges = df.withColumns(
        {"_first": first.cast("bigint"), "_last": last.cast("bigint")}
    ).filter("_first <= _last")
    blocks = ranges.selectExpr(
        "*", f"explode(sequence(_first, _last, {RANGE_BLOCK_SIZE})) AS _start"
    )
    partitioned = blocks.selectExpr("*", "xxhash64(*) AS _lot").repartition(
        get_shuffle_partitions(df.sparkSession), "_lot"
    )
    range_values = expr(
        f"explode(sequence(_start, least(_start + {RANGE_BLOCK_SIZE - 1}, _last)))"
    )
    return partitioned.withColumn(output_column, range_values).drop(
        "_first", "_last", "_start", "_lot"
    )
