"""Exact ranks and quantiles for datasets too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    row_number,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourcast.operators.joins import join_lookup
from hourcast.runtime import checkpoint, create_literal_df, ship_package

# Groups with more rows than this are cheaper to compact than to shuffle and sort.
SORT_LIMIT = 30_000

_INITIAL_RESOLUTION = 64.0
_REFINEMENT_FACTOR = 1024.0

# Dropping this many low-order bits from a double leaves 64 bins per power of two.
_DROPPED_BITS = 46

# Converts a task's record batches into (group key, array of finite doubles) pairs.
ArrayReader = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[tuple, np.ndarray]]]


def with_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a consecutive zero-based row index ordered by `order_by`, which must uniquely identify each row.

    Each range partition is numbered independently, then offset by the row count of the preceding partitions.
    Range boundaries are sampled, so the partitions are checkpointed before being counted.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sizes = dict(sorted(partitioned.groupBy("_range").count().collect()))
    offsets = zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
    offsets_df = broadcast(
        create_literal_df(df.sparkSession, offsets, "_range int, _start bigint")
    )
    row_index = (
        col("_start")
        + row_number().over(Window.partitionBy("_range").orderBy(*order_by))
        - 1
    )
    return (
        partitioned.join(offsets_df, "_range")
        .withColumn(index_col, row_index)
        .drop("_range", "_start")
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, str],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return the value count `n` and the values at the named `ranks` for each group of non-null `keys`.

    Each rank is a one-based SQL expression in `n`. While any group exceeds `sort_limit` rows, the values are
    compacted with a histogram: values in bins containing a target rank are retained, and each run of other bins
    is merged into one weighted row. This preserves the target values and shrinks a group about 100x per pass.
    """
    values = df.selectExpr(
        *keys, f"double({value_col}) AS value", "1L AS weight"
    ).where("value IS NOT NULL")
    return _select_values_at_ranks(values, keys, ranks, sort_limit, _INITIAL_RESOLUTION)


def compute_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return `n` and exact quantiles per group, linearly interpolated at the zero-based rank `level * (n - 1)`."""
    ranks, quantile_exprs = _build_interpolation_sql(levels)
    return compute_order_statistics(df, keys, value_col, ranks).selectExpr(
        *keys, "n", *quantile_exprs
    )


def compute_quantiles_from_arrays(
    df: DataFrame,
    key_schema: str,
    reader: ArrayReader,
    levels: Mapping[str, float],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Like `compute_quantiles`, for arrays that `reader` extracts from `df`. Suits a few very large groups.

    The first compaction runs on the arrays, so only the few retained values are converted to rows. One pass builds
    the histogram and a second extracts the values in the target bins; `df` must be identical in both passes.
    """
    schema = StructType.fromDDL(f"{key_schema}, value double, weight bigint")
    keys, arrow_schema, (ranks, quantile_exprs) = (
        schema.names[:-2],
        to_arrow_schema(schema),
        _build_interpolation_sql(levels),
    )

    def count_values(transform: Callable[[tuple, np.ndarray], np.ndarray]) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, values in reader(batches):
                unique_values, weights = np.unique(
                    transform(group, values), return_counts=True
                )
                if len(unique_values):
                    key_arrays = (pa.repeat(key, len(unique_values)) for key in group)
                    yield pa.record_batch(
                        [*key_arrays, unique_values, weights], schema=arrow_schema
                    )

        return (
            df.mapInArrow(count_partition, schema)
            .groupBy(*keys, "value")
            .agg(expr("sum(weight) AS weight"))
        )

    ship_package(df.sparkSession)
    bins = _flag_target_bins(
        count_values(lambda _, values: _compute_bin_midpoints(values)),
        keys,
        list(ranks.values()),
    )
    target_bins = bins.where("holds_place").groupBy(*keys).agg(collect_list("value"))
    targets = {tuple(group): midpoints for *group, midpoints in target_bins.collect()}
    candidates = count_values(
        lambda group, values: values[
            np.isin(_compute_bin_midpoints(values), targets.get(group, []))
        ]
    )
    compacted = checkpoint(candidates.unionByName(_merge_non_target_bins(bins, keys)))
    order_stats = _select_values_at_ranks(
        compacted, keys, ranks, sort_limit, _INITIAL_RESOLUTION * _REFINEMENT_FACTOR
    )
    return order_stats.selectExpr(*keys, "n", *quantile_exprs)


def _build_interpolation_sql(
    levels: Mapping[str, float],
) -> tuple[dict[str, str], list[str]]:
    """Build SQL for each quantile's floor and ceiling ranks, and for interpolating between their values."""
    indices = {name: f"{level!r}D * (n - 1)" for name, level in levels.items()}
    ranks = {
        f"{name}_{bound}": f"{bound}({indices[name]}) + 1"
        for name in levels
        for bound in ("floor", "ceil")
    }
    exprs = (
        f"{name}_floor + ({name}_ceil - {name}_floor) * ({indices[name]} % 1) AS {name}"
        for name in levels
    )
    return ranks, list(exprs)


def _select_values_at_ranks(
    values: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    sort_limit: int,
    resolution: float,
) -> DataFrame:
    while not values.groupBy(*keys).count().where(col("count") > sort_limit).isEmpty():
        values = checkpoint(
            _compact_values(values, keys, list(ranks.values()), resolution)
        )
        resolution *= _REFINEMENT_FACTOR
    agg_exprs = (
        expr(f"min(IF(through >= {rank}, value, NULL)) AS {name}")
        for name, rank in ranks.items()
    )
    return _with_cumulative_weight(values, keys).groupBy(*keys, "n").agg(*agg_exprs)


def _compute_bin_midpoints(values: np.ndarray) -> np.ndarray:
    """Map each value to the midpoint of its logarithmic bin, preserving sort order across bins."""
    bins = (np.abs(values) + 1).view(np.int64) >> _DROPPED_BITS
    return np.copysign(
        ((2 * bins + 1) << (_DROPPED_BITS - 1)).view(np.float64) - 1, values
    )


def _with_cumulative_weight(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return values.selectExpr(
        "*",
        f"sum(weight) OVER ({window_prefix} CURRENT ROW) AS through",
        f"sum(weight) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n",
    )


def _compact_values(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[str], resolution: float
) -> DataFrame:
    # Logarithmic binning preserves sort order and keeps the bin count small for any value range.
    binned = values.withColumn(
        "bin", expr(f"rint(signum(value) * log1p(abs(value)) * {resolution!r}D)")
    )
    agg_exprs = (expr("min(value) AS value"), expr("sum(weight) AS weight"))
    bins = _flag_target_bins(binned.groupBy(*keys, "bin").agg(*agg_exprs), keys, ranks)
    candidates = join_lookup(
        binned, bins.where("holds_place").select(*keys, "bin"), [*keys, "bin"], "inner"
    )
    return (
        candidates.groupBy(*keys, "value")
        .agg(agg_exprs[1])
        .unionByName(_merge_non_target_bins(bins, keys))
    )


def _flag_target_bins(
    bins: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Flag weighted bins containing a target rank (`holds_place`) and index the intervals between ranks (`stretch`)."""
    target_ranks = f"array({', '.join(ranks)})"
    return checkpoint(
        _with_cumulative_weight(bins, keys).selectExpr(
            "*",
            f"exists({target_ranks}, place -> place > through - weight AND place <= through) AS holds_place",
            f"size(filter({target_ranks}, place -> place <= through)) AS stretch",
        )
    )


def _merge_non_target_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_target_bins = bins.where("NOT holds_place").groupBy(*keys, "stretch")
    return non_target_bins.agg(
        expr("min(value) AS value"), expr("sum(weight) AS weight")
    ).drop("stretch")
