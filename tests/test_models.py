"""The trainable families' arithmetic, which needs no session."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from hourcast.errors import MissingInputError
from hourcast.functions.calendar import CALENDAR_COLUMNS
from hourcast.models import catalog
from hourcast.models.batches import (
    SEGMENTS_PER_CHUNK,
    Inputs,
    Scales,
    WindowBatch,
    iter_windows,
)
from hourcast.models.features import DesignMatrix
from hourcast.models.forecaster import Forecaster, ModelRegistry
from hourcast.models.linear import error_terms
from hourcast.operators.scaling import Scale
from hourcast.settings import WindowShape

SHAPES = [WindowShape(), WindowShape(30, 50), WindowShape(5, 1)]


def make_random_windows(shape: WindowShape, count: int = 3) -> dict[str, np.ndarray]:
    random = np.random.default_rng(0)
    return {
        name: random.normal(size=(count, shape.length)).astype(np.float32)
        for name in ("y", "u")
    }


def make_window_batch(
    shape: WindowShape, windows: dict[str, np.ndarray]
) -> WindowBatch:
    return WindowBatch.of(shape, np.full(len(windows["y"]), 440_000), windows)


def make_scales(family) -> Scales:
    return family.sees(
        Scales(dict.fromkeys(["y", "u", *CALENDAR_COLUMNS], Scale(0.5, 2.0)))
    )


def make_random_model(family, shape: WindowShape) -> Forecaster:
    inputs = Inputs(
        make_window_batch(shape, make_random_windows(shape)), make_scales(family)
    )
    size = (shape.horizon, len(DesignMatrix.of(inputs, family.summarize).keys))
    return Forecaster(
        family,
        shape,
        inputs.scales,
        {"coefficients": np.random.default_rng(1).normal(size=size)},
    )


@pytest.mark.parametrize("shape", SHAPES, ids=str)
@pytest.mark.parametrize("name", catalog.FAMILIES)
def test_a_forecast_depends_neither_on_the_future_target_nor_on_other_windows(
    name, shape
):
    model = make_random_model(catalog.FAMILIES[name], shape)
    windows = make_random_windows(shape)
    alone = {column: values[1:2].copy() for column, values in windows.items()}
    alone["y"][:, shape.encoder :] = np.nan
    forecasts = model.predict(make_window_batch(shape, windows))
    assert forecasts.shape == (3, shape.horizon) and np.isfinite(forecasts).all()
    np.testing.assert_allclose(
        model.predict(make_window_batch(shape, alone)), forecasts[1:2], atol=1e-4
    )


def test_each_wanted_window_of_many_segments_comes_once():
    lengths = {
        start: 1 + start % 23 for start in range(0, 300 * SEGMENTS_PER_CHUNK, 100)
    }
    rows = [
        {"unique_id": str(start), "start": start, "y": [*range(start, start + n)]}
        for start, n in lengths.items()
    ]
    cutoffs, found = range(1, 10**6, 3), []
    for batch in iter_windows(
        [pa.RecordBatch.from_pylist(rows)], WindowShape(5, 3), cutoffs, size=50
    ):
        np.testing.assert_array_equal(
            batch.whole("y"), batch.cutoff[:, None] + np.arange(-4, 4)
        )
        found += zip(batch.unique_id.to_pylist(), batch.cutoff, strict=True)
    assert found == [
        (row["unique_id"], at) for row in rows for at in row["y"][4:-3] if at in cutoffs
    ]


def test_a_designs_sums_equal_those_of_its_full_feature_matrix():
    shape, family = WindowShape(), catalog.COVARIATE
    design = DesignMatrix.of(
        Inputs(
            make_window_batch(shape, make_random_windows(shape, 9)), make_scales(family)
        ),
        family.summarize,
    )
    terms = design.terms(np.ones((shape.horizon, len(design.keys))))
    features = np.stack([terms[key] for key in design.keys])
    values = np.random.default_rng(2).normal(size=design.anchor.shape)
    np.testing.assert_allclose(
        design.gram(), np.einsum("fws,gws->sfg", features, features), atol=1e-3
    )
    np.testing.assert_allclose(
        design.project(values), np.einsum("fws,ws->sf", features, values), atol=1e-4
    )
    np.testing.assert_allclose(
        design.forecast(np.ones((24, len(features)))), sum(terms.values()), atol=1e-4
    )


def test_a_cloudburst_eight_deviations_out_reaches_the_model_unchanged():
    shape = WindowShape()
    windows = {"y": np.zeros((1, shape.length)), "rh": np.zeros((1, shape.length))}
    windows["rh"][0, shape.encoder + 5] = 4.0
    inputs = Inputs(
        make_window_batch(shape, windows),
        Scales({"y": Scale(0.0, 1.0), "rh": Scale(0.0, 0.5)}),
    )
    design = DesignMatrix.of(inputs, catalog.COVARIATE.summarize)
    assert (
        design.terms(np.ones((shape.horizon, len(design.keys))))["weather", "rh"][0, 5]
        == 8
    )


def test_a_series_is_standardised_by_its_own_scale_or_else_by_the_typical_one():
    scales = Scales({"y": Scale(1.0, 2.0)}, series="scales/abc")
    known = {
        "unique_id": "known",
        "start": 0,
        "y": [10.0, 30, 50],
        scales.label: {"center": 10.0, "scale": 20.0},
    }
    segments = pa.RecordBatch.from_pylist(
        [known, {"unique_id": "new", "start": 0, "y": [1.0, 7, 5]}]
    )
    [batch] = iter_windows([segments], WindowShape(2, 1), range(9))
    inputs = Inputs(batch, scales)
    assert (inputs.history().tolist(), inputs.outcome().tolist()) == (
        [[0, 1], [0, 3]],
        [[2], [2]],
    )
    assert inputs.in_units(inputs.outcome()).tolist() == [[50], [5]]


def test_validation_metrics_skip_only_the_terms_that_divide_by_zero():
    batch = make_window_batch(
        WindowShape(2, 2), {"y": np.array([[1.0, 3, 4, 0], [5, 5, 5, 5]])}
    )
    terms = error_terms(batch, np.array([[2.0, 1], [5, 5]]))
    assert {name: terms[name].tolist() for name in terms} == {
        "n_validation": 2,
        "naive_loss": [4, 4],
        "val_mae": [3, 4],
        "val_rmse": [5, 4],
        "val_mape": [0.5, 3],
        "val_smape": [pytest.approx(8 / 3), 4],
        "val_mase": [1.5, 2],
    }


@pytest.mark.parametrize("name", ["covariate", "recurrent"])
def test_the_registry_returns_the_newest_model_as_it_was_saved(tmp_path, name):
    registry = ModelRegistry(str(tmp_path))
    shape = WindowShape()
    with pytest.raises(MissingInputError, match="train it first"):
        registry.load(name)
    model = make_random_model(catalog.FAMILIES[name], shape)
    batch = make_window_batch(shape, make_random_windows(shape))
    registry.save(name, make_random_model(catalog.BASIS, shape), version=9)
    assert registry.save(name, model) == 10
    np.testing.assert_array_equal(
        registry.load(name).predict(batch), model.predict(batch)
    )
