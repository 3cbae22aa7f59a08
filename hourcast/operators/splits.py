"""Train, validation and test split boundaries, and the sliding windows in each split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hourcast.errors import EmptySplitError
from hourcast.functions.clock import epoch_hour, hour_as_datetime, hour_start
from hourcast.runtime import checkpoint
from hourcast.settings import WindowShape

SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class Timeline:
    """A panel's time range and split boundaries, in epoch hours. All series share the same boundaries.

    The range properties contain window cutoffs. A window belongs to the split that contains its entire forecast
    horizon; its history may overlap an earlier split. `gap_free` is true if all series are known to have no gaps.
    """

    shape: WindowShape
    n_rows: int
    first_hour: int
    last_hour: int
    val_cut: int
    test_cut: int
    gap_free: bool = False

    @classmethod
    def of(cls, panel: DataFrame, shape: WindowShape) -> Timeline:
        """Build a timeline from a single scan of `ds`. An empty panel yields a timeline with no windows."""
        stats_df = panel.agg(F.expr("count(*) AS n_rows"), *_span()).fillna(0)
        return cls(shape, **with_split_boundaries(stats_df, shape).first().asDict())

    @classmethod
    def with_windows(cls, panel: DataFrame, shape: WindowShape) -> Timeline:
        """Build a timeline like `of` and raise if any split has no windows, using one per-series aggregation."""
        spans = checkpoint(compute_series_spans(panel, F.expr("count(*) AS n_rows")))
        stats_df = spans.selectExpr(
            "sum(n_rows) AS n_rows",
            "min(first_hour) AS first_hour",
            "max(last_hour) AS last_hour",
            "every(n_rows > last_hour - first_hour) AS gap_free",
        )
        timeline = cls(
            shape, **with_split_boundaries(stats_df.fillna(0), shape).first().asDict()
        )
        require_windows(spans, timeline)
        return timeline

    @property
    def train(self) -> range:
        return self.ending_by(self.val_cut)

    @property
    def validation(self) -> range:
        return range(self.val_cut, self.test_cut - self.shape.horizon + 1)

    @property
    def test(self) -> range:
        return range(self.test_cut, self.last_hour - self.shape.horizon + 1)

    @property
    def backtest(self) -> range:
        """Cutoffs of consecutive, non-overlapping forecasts that end at the panel's last hour."""
        return range(
            self.last_hour - self.shape.holdout, self.last_hour, self.shape.horizon
        )

    @property
    def everything(self) -> range:
        return self.ending_by(self.last_hour)

    def ending_by(self, hour: int) -> range:
        """Return the cutoffs of all windows that end at or before `hour`."""
        return range(
            self.first_hour + self.shape.encoder - 1, hour - self.shape.horizon + 1
        )

    def empty_split_error(self, *splits: str) -> EmptySplitError:
        if not self.n_rows:
            return EmptySplitError("The panel has no rows")
        return EmptySplitError(
            f"No series has a {' or '.join(splits)} window: encoder={self.shape.encoder}, "
            f"horizon={self.shape.horizon}, n_windows={self.shape.folds}, "
            f"first hour {hour_as_datetime(self.first_hour)}, val_cut={hour_as_datetime(self.val_cut)}, "
            f"test_cut={hour_as_datetime(self.test_cut)}, last hour {hour_as_datetime(self.last_hour)}"
        )


def with_split_boundaries(spans: DataFrame, shape: WindowShape) -> DataFrame:
    """Add `val_cut` (the last training hour) and `test_cut` (the last validation hour) to each time span.

    Validation and test each cover `shape.holdout` hours. For short spans, one window is reserved for training
    and one horizon for validation, but test falls back to the final horizon even if that leaves them too short.
    """
    val_cut = f"greatest(last_hour - {2 * shape.holdout}, first_hour + {shape.length})"
    candidate_cut = (
        f"greatest(last_hour - {shape.holdout}, {val_cut} + {shape.horizon})"
    )
    test_cut = (
        f"IF({candidate_cut} < last_hour, {candidate_cut}, last_hour - {shape.horizon})"
    )
    return spans.selectExpr("*", f"{val_cut} AS val_cut", f"{test_cut} AS test_cut")


def compute_series_spans(panel: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `first_hour`, `last_hour` and any extra aggregates for each series."""
    return panel.groupBy("unique_id").agg(*_span(), *extra_aggs)


def window_count_columns(
    shape: WindowShape, val_cut: int | str, test_cut: int | str
) -> dict[str, Column]:
    """Return an `n_<split>` expression per split that counts a span's windows without materializing them.

    `val_cut` and `test_cut` are either epoch hours or the names of epoch-hour columns.
    """
    first_cutoff = f"first_hour + {shape.encoder - 1}"
    bounds = {
        "train": (first_cutoff, val_cut),
        "validation": (val_cut, test_cut),
        "test": (test_cut, "last_hour"),
    }
    return {
        f"n_{split}": F.expr(
            f"greatest(least({end}, last_hour) - {shape.horizon} - greatest({start}, {first_cutoff}) + 1, 0)"
        )
        for split, (start, end) in bounds.items()
    }


def compute_split_sizes(spans: DataFrame, timeline: Timeline) -> DataFrame:
    """Return a single row with the number of windows in each split, summed over all series."""
    count_cols = window_count_columns(
        timeline.shape, timeline.val_cut, timeline.test_cut
    )
    return spans.withColumns(count_cols).selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols)
    )


def require_windows(spans: DataFrame, timeline: Timeline) -> None:
    """Raise `EmptySplitError` with the settings and boundaries if a split has no windows in any series."""
    split_sizes = compute_split_sizes(spans, timeline).first()
    empty_splits = [split for split in SPLITS if not split_sizes[f"n_{split}"]]
    if empty_splits:
        raise timeline.empty_split_error(*empty_splits)


def filter_through_hour(panel: DataFrame, hour: int) -> DataFrame:
    """Return rows up to and including an epoch hour, using a filter that supports predicate pushdown."""
    return panel.filter(col("ds") <= hour_start(hour))


def with_split(panel: DataFrame, timeline: Timeline) -> DataFrame:
    """Add `time_idx` (hours since the start of the whole panel) and the `split` label to each row."""
    hour = epoch_hour("ds")
    split = (
        when(hour <= timeline.val_cut, "train")
        .when(hour <= timeline.test_cut, "validation")
        .otherwise("test")
    )
    return panel.withColumns(
        {"time_idx": (hour - timeline.first_hour).cast("bigint"), "split": split}
    )


def window_split_column(timeline: Timeline, cutoff_col: str = "cutoff_hour") -> Column:
    """Return a window's split label based on its cutoff, or null if its horizon crosses a split boundary."""
    split_ranges = zip(
        SPLITS, (timeline.train, timeline.validation, timeline.test), strict=True
    )
    cases = (
        f"WHEN {cutoff_col} BETWEEN {r.start} AND {r.stop - 1} THEN '{split}'"
        for split, r in split_ranges
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _span() -> list[Column]:
    bound_exprs = {"first_hour": "min(ds)", "last_hour": "max(ds)"}
    return [
        epoch_hour(expr).cast("bigint").alias(name)
        for name, expr in bound_exprs.items()
    ]
