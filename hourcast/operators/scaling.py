"""Standardize the target and covariates using statistics from the training period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from hourcast.operators.joins import join_lookup
from hourcast.operators.ranking import compute_quantiles, with_row_index

# A pooled standard deviation below this is rounding noise in a constant column, so the scale falls back to 1.
MIN_SCALE = 1e-9


class Scale(NamedTuple):
    """Standardization parameters for a column. Both are None if there were no rows to fit on."""

    center: float | None
    scale: float | None


def fit_target_scales(train_df: DataFrame, moments_of: Sequence[str] = ()) -> DataFrame:
    """Compute each series' `n_rows`, mean (`y_center`) and sample standard deviation (`y_scale`, 1 if constant).

    The same pass computes the count, mean and variance of each column in `moments_of`, for use by `pool_moments`.
    """
    moments_template = (
        "struct(count({0}) AS n, avg({0}) AS mean, var_pop({0}) AS variance) AS {0}"
    )
    return train_df.groupBy("unique_id").agg(
        expr("count(*) AS n_rows"),
        expr("avg(y) AS y_center"),
        expr("IF(min(y) = max(y), 1, stddev_samp(y)) AS y_scale"),
        *(expr(moments_template.format(f"`{name}`")) for name in moments_of),
    )


def pool_moments(series_moments: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute the same scales as `fit_pooled_scales` from per-series moments, avoiding another scan of the data."""

    def build_pooled_scale(name: str) -> Column:
        n, mean, variance = (
            col(f"`{name}`.{moment}") for moment in ("n", "mean", "variance")
        )
        center = try_divide(F.sum(n * mean), F.sum(n))
        between_var = when(
            F.min(mean) < F.max(mean),
            try_divide(F.sum(n * mean * mean), F.sum(n)) - center * center,
        )
        stddev = sqrt(
            try_divide(F.sum(n * variance), F.sum(n)) + greatest(between_var, lit(0))
        )
        return struct(center, when(stddev < MIN_SCALE, 1).otherwise(stddev))

    scales = (
        series_moments.select(*map(build_pooled_scale, columns)).first()
        if columns
        else ()
    )
    return {name: Scale(*scale) for name, scale in zip(columns, scales, strict=True)}


def compute_median_scale(target_scales: DataFrame) -> Scale:
    """Return the median center and scale across series. Both are None if there are no series."""
    unpivoted = target_scales.unpivot([], ["y_center", "y_scale"], "statistic", "value")
    medians = dict(
        compute_quantiles(unpivoted, ["statistic"], "value", {"median": 0.5})
        .drop("n")
        .collect()
    )
    return Scale(medians.get("y_center"), medians.get("y_scale"))


def with_target_scales(df: DataFrame, target_scales: DataFrame) -> DataFrame:
    """Add `y_center` and `y_scale`, falling back to the medians for series not `seen` in training."""
    median_scale = compute_median_scale(target_scales)
    return join_lookup(df, target_scales.drop("n_rows"), ["unique_id"]).withColumns(
        {
            "seen": expr("y_scale IS NOT NULL"),
            "y_center": coalesce("y_center", lit(median_scale.center)),
            "y_scale": coalesce("y_scale", lit(median_scale.scale)),
        }
    )


def normalize(df: DataFrame, column: str = "y") -> DataFrame:
    """Add `<column>_norm`. Requires the `y_center` and `y_scale` columns."""
    return df.withColumn(f"{column}_norm", expr(f"({column} - y_center) / y_scale"))


def denormalize(df: DataFrame, column: str = "y") -> DataFrame:
    """Invert `normalize`, restoring `column` from `<column>_norm`."""
    return df.withColumn(column, expr(f"{column}_norm * y_scale + y_center"))


def fit_pooled_scales(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `mean` and population standard deviation (`scale`) per `covariate` in one pass over all series."""
    moments = ", ".join(
        f"struct('{name}' AS covariate, avg(`{name}`) AS mean, stddev_pop(`{name}`) AS deviation)"
        for name in columns
    )
    return (
        train_df.selectExpr("count(*) AS n_rows", f"array({moments}) AS moments")
        .selectExpr("n_rows", "inline(moments)")
        .selectExpr(
            "covariate",
            "n_rows",
            "mean",
            f"IF(deviation < {MIN_SCALE}, 1, deviation) AS scale",
        )
    )


def collect_scales(pooled_scales: DataFrame) -> dict[str, Scale]:
    """Collect the output of `fit_pooled_scales` (one row per covariate) into a dictionary."""
    return {
        row.covariate: Scale(row.mean, row.scale) for row in pooled_scales.collect()
    }


def standardize(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace each column in `scales` with `(value - center) / scale`."""
    return df.withColumns(
        {name: (df[name] - center) / scale for name, (center, scale) in scales.items()}
    )


def encode_series_ids(series: DataFrame) -> DataFrame:
    """Assign each `known` series a consecutive zero-based `code` in `unique_id` order. Unknown series get null."""
    indexed = with_row_index(
        series.withColumn("unknown", expr("NOT known")),
        ["unknown", "unique_id"],
        "code",
    )
    return indexed.withColumn("code", expr("IF(known, int(code), NULL)")).drop(
        "known", "unknown"
    )
