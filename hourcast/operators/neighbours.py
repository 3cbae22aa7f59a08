"""Lag and lead lookups within a series, with a bound on the number of rows that any one task sorts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from hourcast.runtime import ROWS_PER_TASK

# Just under the 4096 rows of a window partition that Spark keeps in its fast in-memory buffer.
BLOCK_SIZE = 3800

# For each kind of neighbour: its window expression, and the aggregate that summarizes a block.
_NEIGHBOUR_SQL_TEMPLATES = {
    "prev": "last(`{column}`, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    "next": "lead(`{column}`) IGNORE NULLS OVER ({window})",
    "first": "first(`{column}`, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
}
_BLOCK_AGGREGATES = {"prev": "max_by", "next": "min_by", "first": "min_by"}


def with_neighbours(
    df: DataFrame,
    key: str,
    position: str,
    neighbours: Mapping[str, Sequence[str]],
    max_length: int | None = None,
) -> DataFrame:
    """Add the previous, next or first non-null values of columns within each series.

    A series that may be too long for one task is split into blocks of positions, which are sorted independently.
    Values outside a block come from one summary row per block, so the result is exact across gaps of any length.

    Args:
        key: The column that identifies the series.
        position: An integer column that orders the rows and is unique within a series.
        neighbours: The columns to look up, each added as `<kind>_<column>`. The kinds are `prev`, the last value
            before the row; `next`, the first value after it; and `first`, the first value of the series.
        max_length: A guaranteed upper bound on rows per series, if known.
    """
    lookups = [
        (f"{kind}_{column}", kind, column)
        for kind, columns in neighbours.items()
        for column in columns
    ]

    def find_neighbour(
        kind: str, column: str, partition_by: str, order_by: str
    ) -> Column:
        return expr(
            _NEIGHBOUR_SQL_TEMPLATES[kind].format(
                column=column, window=f"PARTITION BY {partition_by} ORDER BY {order_by}"
            )
        )

    if max_length is not None and max_length <= ROWS_PER_TASK:
        return df.withColumns(
            {
                name: find_neighbour(kind, column, key, position)
                for name, kind, column in lookups
            }
        )

    blocked = df.selectExpr("*", f"floor({position} / {BLOCK_SIZE}) AS _block")
    summary_exprs = (
        expr(
            f"{_BLOCK_AGGREGATES[kind]}(`{column}`, nvl2(`{column}`, {position}, NULL)) AS `{name}`"
        )
        for name, kind, column in lookups
    )
    block_neighbours = (
        blocked.groupBy(key, "_block")
        .agg(*summary_exprs)
        .withColumns(
            {
                name: find_neighbour(kind, name, key, "_block")
                for name, kind, _ in lookups
            }
        )
    )
    neighbour_exprs = {
        name: coalesce(
            find_neighbour(kind, column, f"{key}, _block", position), f"`{name}`"
        )
        for name, kind, column in lookups
        if kind != "first"
    }
    return (
        blocked.join(block_neighbours, [key, "_block"])
        .withColumns(neighbour_exprs)
        .drop("_block")
    )


def with_lags(
    df: DataFrame, key: str, position: str, lags: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """For each `name: (column, offset)`, add the column's value exactly `offset` positions earlier.

    The value is null if the series has no row at that position. Blocks are sorted independently; the last rows
    of each block are replicated into the next, so only one shuffle is needed.
    """
    max_lag = max(offset for _, offset in lags.values())
    block_size = max(BLOCK_SIZE, max_lag)
    block_index_sql = f"floor({position} / {block_size})"
    block_window = f"PARTITION BY {key}, _block ORDER BY {position}"
    lag_exprs = (
        f"first({column}) OVER ({block_window} RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING) {name}"
        for name, (column, offset) in lags.items()
    )
    return (
        df.selectExpr(
            "*",
            f"explode(sequence({block_index_sql}, floor(({position} + {max_lag}) / {block_size}))) AS _block",
        )
        .selectExpr("*", *lag_exprs)
        .filter(f"_block = {block_index_sql}")
        .drop("_block")
    )
