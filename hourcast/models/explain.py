"""Feature attribution for linear forecasters. The model is additive, so the decomposition is exact."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hourcast.models.batches import Arrays, Inputs, WindowBatch
from hourcast.models.features import DesignMatrix, FeatureKey
from hourcast.models.forecaster import Forecaster
from hourcast.models.passes import map_windows, explode_steps, sum_over_windows
from hourcast.operators.segments import Segments
from hourcast.runtime import create_literal_df

# Maps each feature source to the output column that holds its total contribution.
_COMPONENT_COLUMNS = {
    "base": "base",
    "history": "from_history",
    "weather": "from_weather",
    "calendar": "from_calendar",
}


def decompose_forecast(
    model: Forecaster, segments: Segments, cutoffs: range
) -> DataFrame:
    """Return `y`, `yhat` and its additive components per window and step. A series' windows share the same `base`."""

    def compute_components(batch: WindowBatch) -> Arrays:
        actual = batch.future()
        components = {
            column: np.zeros(actual.shape) for column in _COMPONENT_COLUMNS.values()
        }
        components["base"] += Inputs(batch, model.scales).target_scale().center
        for (source, _), contribution in _feature_contributions(model, batch).items():
            components[_COMPONENT_COLUMNS[source]] += contribution
        return {"y": actual} | components

    columns = list(_COMPONENT_COLUMNS.values())
    steps_df = explode_steps(
        map_windows(segments, cutoffs, compute_components, vectors=["y", *columns])
    )
    return steps_df.selectExpr(
        "unique_id", "cutoff", "step", "y", f"{' + '.join(columns)} AS yhat", *columns
    )


def input_importance(
    model: Forecaster, segments: Segments, cutoffs: range
) -> DataFrame:
    """Return each `input` with its `source` and `importance`, the mean absolute contribution in the target's units."""

    def sum_contributions(batch: WindowBatch) -> Arrays:
        terms = _feature_contributions(model, batch).items()
        return {
            "/".join(key): np.array([np.abs(term).sum(), term.size])
            for key, term in terms
            if key[0] != "base"
        }

    sums = sum_over_windows(segments, cutoffs, sum_contributions)
    rows = [(*key.split("/", 1), total / count) for key, (total, count) in sums.items()]
    return create_literal_df(
        segments.frame.sparkSession,
        rows,
        "source string, input string, importance double",
    )


def _feature_contributions(
    model: Forecaster, batch: WindowBatch
) -> dict[FeatureKey, np.ndarray]:
    inputs = Inputs(batch, model.scales)
    terms = DesignMatrix.of(inputs, model.family.summarize).terms(
        model.weights["coefficients"]
    )
    return {key: term * inputs.target_scale().scale for key, term in terms.items()}
