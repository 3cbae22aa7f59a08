"""Small linear regressions on tabular data. Spark aggregates the normal equations; NumPy only solves them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hourcast.errors import EmptySplitError, TrainingError
from hourcast.runtime import ship_package

# The absolute-error fit stops once its loss is provably within this relative tolerance of the optimum.
TOLERANCE = 5e-4
MAX_PASSES = 200


def fit_ridge_per_group(
    train_df: DataFrame,
    key: str,
    features: Mapping[str, str],
    target: str,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression per `key`, returning `n_train` and the coefficients for each group.

    `features` maps each coefficient name to the SQL expression for its feature.
    """
    names, n_features = list(features), len(features)
    input_exprs = [
        f"double({sql}) AS x{i}" for i, sql in enumerate([*features.values(), target])
    ]
    sums_df = (
        train_df.selectExpr(key, *input_exprs)
        .groupBy(key)
        .agg(
            expr("count(*) AS n_train"),
            expr(f"{_gram_matrix_sql(n_features + 1)} AS sums"),
        )
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = _build_symmetric_matrices(
                batch["sums"].flatten().to_numpy(), n_features + 1
            )
            gram = products[:, :n_features, :n_features]
            moments = products[:, :n_features, n_features:]
            coefficients = np.linalg.solve(
                gram + penalty * np.eye(n_features), moments
            )[:, :, 0]
            yield pa.record_batch(
                [batch[key], batch["n_train"], *coefficients.T],
                [key, "n_train", *names],
            )

    ship_package(train_df.sparkSession)
    fields = [
        sums_df.select(key, "n_train").schema.toDDL(),
        *(f"{name} double" for name in names),
    ]
    return sums_df.mapInArrow(solve, ", ".join(fields))


def predict_linear(features: Mapping[str, str]) -> Column:
    """Build the prediction column for rows that contain both the inputs and the coefficients of `features`."""
    return expr(
        " + ".join(f"{coefficient} * ({sql})" for coefficient, sql in features.items())
    )


@dataclass(frozen=True)
class AbsoluteErrorFit:
    n_train: int
    coefficients: dict[str, float]
    mae: float
    passes: int


def fit_absolute_error(
    train_df: DataFrame, features: Mapping[str, str], target: str
) -> AbsoluteErrorFit:
    """Fit a linear model that minimises the mean absolute error to within `TOLERANCE`. Cache `train_df` first.

    Newton's method minimises the smoothed loss `sqrt(r^2 + s^2)` of the residuals `r`, with one aggregation per
    iteration, while the smoothing `s` decreases. At a stationary point, duality makes the mean of
    `r^2 / sqrt(r^2 + s^2)` a lower bound on any model's MAE, so the duality gap is the stopping criterion.
    """
    input_exprs = [f"double({sql}) AS x{i}" for i, sql in enumerate(features.values())]
    design_df = train_df.selectExpr(*input_exprs, f"double({target}) AS y")
    n_features = len(features)
    sums = (
        design_df.selectExpr("*", f"y AS x{n_features}")
        .selectExpr("count(*)", _gram_matrix_sql(n_features + 1))
        .first()
    )
    n_train = sums[0]
    if not n_train:
        raise EmptySplitError(
            "No training row has all the earlier rows that the model needs"
        )
    products = _build_symmetric_matrices(np.array(sums[1]), n_features + 1)[0] / n_train
    coefficients = _solve_least_norm(
        products[:n_features, :n_features], products[:n_features, n_features]
    )
    mse = max(
        products[n_features, n_features]
        - coefficients @ products[:n_features, n_features],
        0.0,
    )
    abs_tolerance = 1e-9 * np.sqrt(products[n_features, n_features]) + 1e-100
    state = _compute_newton_state(
        design_df, coefficients, max(0.05 * np.sqrt(mse), abs_tolerance)
    )
    step_size = 1.0
    for n_passes in range(2, MAX_PASSES):
        if state.decrement > 0.1 * max(TOLERANCE * state.mae, state.gap, abs_tolerance):
            trial = _compute_newton_state(
                design_df, state.coefficients + step_size * state.step, state.smoothing
            )
            state, step_size = (
                (trial, min(1.0, 4 * step_size))
                if trial.loss < state.loss
                else (state, step_size / 8)
            )
        elif state.gap > max(TOLERANCE * state.mae, abs_tolerance):
            state = _compute_newton_state(
                design_df, state.coefficients, state.smoothing / 5
            )
        else:
            coefficients_by_name = dict(
                zip(features, map(float, state.coefficients), strict=True)
            )
            return AbsoluteErrorFit(n_train, coefficients_by_name, state.mae, n_passes)
    raise TrainingError(
        f"The absolute-error fit did not converge in {MAX_PASSES} passes"
    )


@dataclass(frozen=True)
class _NewtonState:
    """Optimizer state at `coefficients`: the smoothed loss, the Newton step and its predicted loss reduction."""

    coefficients: np.ndarray
    smoothing: float
    loss: float
    mae: float
    gap: float
    step: np.ndarray
    decrement: float


def _compute_newton_state(
    design_df: DataFrame, coefficients: np.ndarray, smoothing: float
) -> _NewtonState:
    n_features = len(coefficients)
    prediction_sql = " + ".join(
        f"{float(value)!r}D * x{i}" for i, value in enumerate(coefficients)
    )
    smoothing_squared = f"{float(smoothing) ** 2!r}D"
    sums = (
        design_df.selectExpr("*", f"y - ({prediction_sql}) AS r")
        .selectExpr("*", f"sqrt(r * r + {smoothing_squared}) AS smooth")
        .selectExpr(
            "*",
            "r / smooth AS slope",
            f"{smoothing_squared} / smooth / smooth / smooth AS curvature",
        )
        .selectExpr(
            "count(*) AS n",
            "avg(smooth) AS loss",
            "avg(abs(r)) AS mae",
            "avg(abs(r) - slope * r) AS gap",
            f"array({', '.join(f'sum(slope * x{i})' for i in range(n_features))}) AS descent",
            f"{_gram_matrix_sql(n_features, 'curvature')} AS hessian",
        )
        .first()
    )
    step = _solve_least_norm(
        _build_symmetric_matrices(np.array(sums.hessian), n_features)[0], sums.descent
    )
    return _NewtonState(
        coefficients,
        smoothing,
        sums.loss,
        sums.mae,
        sums.gap,
        step,
        step @ sums.descent / sums.n,
    )


def _gram_matrix_sql(size: int, weight: str = "1") -> str:
    """Build the SQL aggregate for the upper triangle of the weighted Gram matrix of columns `x0`, `x1`, ..."""
    pairs = zip(*np.triu_indices(size), strict=True)
    return f"array({', '.join(f'sum({weight} * x{i} * x{j})' for i, j in pairs)})"


def _build_symmetric_matrices(upper_triangles: np.ndarray, size: int) -> np.ndarray:
    """Reconstruct symmetric matrices from their flattened, concatenated upper triangles."""
    rows, columns = np.triu_indices(size)
    entries = upper_triangles.reshape(-1, len(rows))
    matrices = np.empty((len(entries), size, size))
    matrices[:, rows, columns] = matrices[:, columns, rows] = entries
    return matrices


def _solve_least_norm(matrix: np.ndarray, rhs: Sequence[float]) -> np.ndarray:
    """Solve possibly singular normal equations, rescaled so that feature units don't affect the numerical rank."""
    norms = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1))
    return (
        np.linalg.lstsq(matrix / np.outer(norms, norms), rhs / norms, rcond=1e-13)[0]
        / norms
    )
