"""Bounded-memory quantile estimation from mergeable sketches and histogram buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def approximate_percentiles(value: str, *percentiles: int) -> list[Column]:
    """Return `p<percentile>` aggregates of a SQL expression, all computed from one sketch per group."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketch = f"percentile_approx({value}, array({quantiles}), {SKETCH_ACCURACY})"
    return [
        expr(f"{sketch}[{index}] AS p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def histogram_quantile(buckets: str, rank: str) -> Column:
    """Estimate the value at `rank` from `buckets`, an array of (`bound`, cumulative `count`) in ascending order.

    Interpolates linearly between the first bound whose count reaches the rank and the previous bound (0 for the
    first bucket). Returns the last bound if no count reaches the rank.
    """
    index = f"int(array_position(transform({buckets}, bucket -> bucket.count >= {rank}), true)) - 1"
    upper = f"get({buckets}, {index})"
    lower = f"get({buckets}, {index} - 1)"
    lo_bound = f"coalesce({lower}.bound, 0)"
    lo_count = f"coalesce({lower}.count, 0)"
    estimate = f"{lo_bound} + ({upper}.bound - {lo_bound}) * ({rank} - {lo_count}) / ({upper}.count - {lo_count})"
    return expr(f"coalesce({estimate}, try_element_at({buckets}, -1).bound)")
