"""Sliding windows built with a single shuffle of the panel, regardless of overlap.

Windowing duplicates each hour `encoder + horizon` times, so windows are never shuffled. Instead, the panel is
split into segments: bounded-length chunks of one series, stored as arrays and overlapping just enough for
every window to fall in exactly one. Spark or NumPy then slices the windows from these arrays within the task
that holds the segment. A long series has many segments, which distributes it across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hourcast.functions.clock import epoch_hour, hour_start, add_hours
from hourcast.operators.joins import join_lookup
from hourcast.operators.ranges import explode_range
from hourcast.operators.splits import Timeline
from hourcast.runtime import (
    cached,
    checkpoint,
    get_default_parallelism,
    get_shuffle_partitions,
)

# A segment spans this many window-length blocks plus one block of overlap, so a fifth of the rows are shuffled twice.
BLOCKS_PER_SEGMENT = 5

# Approximate target size of the hourly values in one task, in bytes.
TASK_BYTES = 32 << 20


@dataclass(frozen=True)
class Segments:
    """A segmented panel with `unique_id`, `start` (an epoch hour) and an array of consecutive hourly values per column."""

    frame: DataFrame
    timeline: Timeline
    columns: tuple[str, ...]
    n_tasks: int

    @classmethod
    def of(
        cls,
        panel: DataFrame,
        timeline: Timeline,
        columns: Sequence[str] = ("y",),
        since: int | None = None,
    ) -> Segments:
        """Build segments covering all windows with a cutoff at or after `since`. Older rows are not shuffled.

        Missing hours within a series are forward-filled, with no limit on gap length.
        """
        shape = timeline.shape
        origin = timeline.first_hour if since is None else since - shape.encoder + 1
        block_size = shape.length - 1
        stride = BLOCKS_PER_SEGMENT * block_size
        value_cols = [f"`{name}`" for name in columns]
        projection = ("unique_id", (epoch_hour("ds") - origin).alias("at"), *value_cols)
        df = panel.filter(col("ds") >= hour_start(origin)).select(*projection)
        if not timeline.gap_free:
            df = df.unionByName(
                _fill_cross_block_gaps(
                    panel.select(*projection), value_cols, block_size
                )
            )
        segment_expr = f"explode(sequence(greatest(at - {block_size}, 0) DIV {stride}, at DIV {stride})) AS segment"
        n_tasks = estimate_num_partitions(
            panel.sparkSession, timeline.n_rows * len(columns)
        )
        partitioned = df.selectExpr("*", segment_expr).repartition(
            n_tasks, "unique_id", "segment"
        )
        return cls(
            _collect_segment_arrays(partitioned, value_cols, origin),
            timeline,
            tuple(columns),
            n_tasks,
        )

    @contextmanager
    def cached(self) -> Iterator[Segments]:
        """Cache the segments on the executors for reuse across passes."""
        with cached(self.frame):
            yield self

    def checkpointed(self) -> Segments:
        """Checkpoint the segments so that every pass reads identical batches."""
        return replace(self, frame=checkpoint(self.frame))

    def labelled(self, lookup_df: DataFrame) -> Segments:
        """Join a materialized lookup table that has at most one row per `unique_id`."""
        return replace(self, frame=join_lookup(self.frame, lookup_df, ["unique_id"]))

    def since(self, cutoff: int) -> Segments:
        """Filter to segments containing a window whose cutoff is at or after `cutoff`."""
        last_cutoff = expr(
            f"start + size(`{self.columns[0]}`) - {self.timeline.shape.horizon + 1}"
        )
        return replace(self, frame=self.frame.filter(last_cutoff >= cutoff))

    def latest(self) -> Segments:
        """Return one window per series with enough history, with its last hour as the cutoff and a null horizon."""
        shape = self.timeline.shape
        length = f"size(`{self.columns[0]}`)"
        padded_tails = (
            f"concat(slice(`{c}`, {-shape.encoder}, {shape.encoder}), array_repeat(NULL, {shape.horizon})) `{c}`"
            for c in self.columns
        )
        window = f"struct(start + {length} - {shape.encoder} AS start, {', '.join(padded_tails)})"
        latest_df = (
            self.frame.filter(f"{length} >= {shape.encoder}")
            .groupBy("unique_id")
            .agg(expr(f"max_by({window}, start + {length}) AS latest"))
        )
        return replace(self, frame=latest_df.select("unique_id", "latest.*"))

    def windows(self, cutoffs: range) -> DataFrame:
        """Return one row per window at the given `cutoffs`, with its segment, `cutoff`, `cutoff_hour` and `now`.

        `now` is the cutoff's index in the arrays. Select `past`, `future` or `at_step` from the result.
        """
        shape = self.timeline.shape
        earliest = f"greatest(start + {shape.encoder - 1}, {cutoffs.start})"
        first = f"{earliest} + pmod({cutoffs.start} - {earliest}, {cutoffs.step})"
        last = f"least(start + size(`{self.columns[0]}`) - {shape.horizon + 1}, {cutoffs.stop - 1})"
        cutoff_hours = (
            f"IF({first} <= {last}, sequence({first}, {last}, {cutoffs.step}), NULL)"
        )
        return self.frame.selectExpr(
            "*", f"explode({cutoff_hours}) AS cutoff_hour"
        ).withColumns(
            {"cutoff": hour_start("cutoff_hour"), "now": expr("cutoff_hour - start")}
        )

    def steps(self, cutoffs: range) -> DataFrame:
        """Like `windows`, but with one row per forecast `step` and its timestamp `ds`."""
        step_expr = f"explode(sequence(1, {self.timeline.shape.horizon})) AS step"
        return (
            self.windows(cutoffs)
            .selectExpr("*", step_expr)
            .withColumn("ds", add_hours("cutoff", "step"))
        )

    def past(self, column: str) -> Column:
        """Return the window's values up to and including its cutoff, oldest first."""
        encoder = self.timeline.shape.encoder
        return expr(f"slice(`{column}`, now + 2 - {encoder}, {encoder})")

    def future(self, column: str) -> Column:
        """Return the window's values after its cutoff."""
        return expr(f"slice(`{column}`, now + 2, {self.timeline.shape.horizon})")

    @staticmethod
    def at_step(column: str, step: int | str = "step") -> Column:
        """Return the value `step` hours after the window's cutoff; step 0 is the cutoff itself."""
        return expr(f"`{column}`[now + {step}]")


def estimate_num_partitions(spark: SparkSession, n_values: int) -> int:
    """Estimate the partition count for `n_values` hourly values: at least one per core, capped at shuffle partitions.

    The work scales with the number of windows rather than the small shuffle size, so AQE coalescing can't size it.
    Tasks process their segments in chunks, so memory use does not grow with the number of segments.
    """
    return min(
        max(math.ceil(4 * n_values / TASK_BYTES), get_default_parallelism(spark)),
        get_shuffle_partitions(spark),
    )


def _collect_segment_arrays(
    df: DataFrame, value_cols: Sequence[str], origin: int
) -> DataFrame:
    """Aggregate to one row of arrays per series and `segment`, forward-filling missing hours."""
    sorted_rows = expr(
        f"sort_array(collect_list(struct(at, {', '.join(value_cols)}))) AS stored"
    )
    is_gap_free = "element_at(stored, -1).at - stored[0].at < size(stored)"
    filled = "flatten(transform(stored, (row, i) -> array_repeat(row, coalesce(get(stored, i + 1).at - row.at, 1))))"
    return (
        df.groupBy("unique_id", "segment")
        .agg(sorted_rows)
        .selectExpr("unique_id", f"IF({is_gap_free}, stored, {filled}) AS hours")
        .selectExpr(
            "unique_id",
            f"hours[0].at + {origin} AS start",
            *(f"hours.{column}" for column in value_cols),
        )
    )


def _fill_cross_block_gaps(
    df: DataFrame, value_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Generate forward-filled rows for gaps crossing a block boundary, so each segment can be filled independently.

    Gaps are derived from one summary row per series and block. All rows before the origin count as one block.
    """
    block_bounds = df.groupBy(
        "unique_id", expr(f"greatest(floor(at / {block_size}), -1) AS block")
    ).agg(
        expr("min(at) AS first_at"),
        expr("greatest(max(at) + 1, 0) AS gap_start"),
        *(expr(f"max_by({column}, at) AS {column}") for column in value_cols),
    )
    gaps = block_bounds.selectExpr(
        "*",
        "lead(first_at) OVER (PARTITION BY unique_id ORDER BY block) - 1 AS gap_end",
    )
    gap_hours = explode_range(gaps, col("gap_start"), col("gap_end"), "at")
    return gap_hours.selectExpr("unique_id", "int(at) AS at", *value_cols)
