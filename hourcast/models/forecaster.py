"""Fitted forecasters and a versioned, file-based model registry."""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from hourcast.errors import MissingInputError, SettingsError
from hourcast.models import linear
from hourcast.models.batches import Arrays, Inputs, Scales, WindowBatch
from hourcast.models.catalog import FAMILIES, ModelFamily
from hourcast.models.features import DesignMatrix
from hourcast.models.passes import (
    forecast_windows,
    serialize_arrays,
    deserialize_arrays,
)
from hourcast.models.training_data import TrainingData, with_series_scales
from hourcast.operators.scaling import Scale
from hourcast.operators.segments import Segments
from hourcast.operators.splits import Timeline
from hourcast.settings import WindowShape
from hourcast.sources import files
from hourcast.sources.tables import require_columns

_DESCRIPTION_FILE = "description.json"


@dataclass(frozen=True)
class Forecaster:
    """A fitted model, holding the family, weights and input scales needed for prediction."""

    family: ModelFamily
    shape: WindowShape
    scales: Scales
    weights: Arrays
    notes: dict = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        family: ModelFamily,
        data: TrainingData,
        weights: Arrays,
        notes: dict | None = None,
    ) -> Forecaster:
        return cls(
            family, data.timeline.shape, family.sees(data.scales), weights, notes or {}
        )

    @classmethod
    def fit(cls, data: TrainingData, *families: ModelFamily) -> list[Forecaster]:
        """Fit all families by least squares in a single pass."""
        equations = linear.normal_equations(data, dict.fromkeys(families, data.cutoffs))
        return [
            cls.of(family, data, linear.fit_least_squares(data, equations[family]))
            for family in families
        ]

    @classmethod
    def load(cls, path: str) -> Forecaster:
        if not files.exists(path):
            raise MissingInputError(f"No model is saved at {path}")
        weights = deserialize_arrays(files.read_bytes(path))
        metadata = json.loads(weights.pop(_DESCRIPTION_FILE).item())
        scales = Scales(
            {name: Scale(*scale) for name, scale in metadata["pooled"].items()},
            metadata["series"],
        )
        return cls(
            FAMILIES[metadata["family"]],
            WindowShape(**metadata["shape"]),
            scales,
            weights,
            metadata["notes"],
        )

    def save(self, path: str) -> None:
        """Write a single pickle-free NumPy archive, so that loading a model never executes code."""
        metadata = {
            "family": self.family.name,
            "shape": asdict(self.shape),
            "notes": self.notes,
        } | asdict(self.scales)
        files.write_bytes(
            path,
            serialize_arrays(
                self.weights | {_DESCRIPTION_FILE: np.array(json.dumps(metadata))}
            ),
        )

    def predict(self, batch: WindowBatch) -> np.ndarray:
        """Return forecasts in each series' original units, with shape (window, step)."""
        return self.predict_from(Inputs(batch, self.scales))

    def predict_from(self, inputs: Inputs) -> np.ndarray:
        return inputs.in_units(
            DesignMatrix.of(inputs, self.family.summarize).forecast(
                self.weights["coefficients"]
            )
        )

    def forecast(
        self, panel: DataFrame, timeline: Timeline, cutoffs: range
    ) -> DataFrame:
        """Forecast every window in the panel whose cutoff is in `cutoffs`; see `forecast_windows`."""
        return forecast_windows(
            build_model_segments([self], panel, timeline, cutoffs.start),
            cutoffs,
            self.predict,
        )


def build_model_segments(
    models: Collection[Forecaster], panel: DataFrame, timeline: Timeline, since: int
) -> Segments:
    """Build segments from cutoff `since` onward, with the columns the models require.

    Raises an error if a model was fitted for a different window shape or the panel lacks a required column.
    """
    for model in models:
        if (timeline.shape.encoder, timeline.shape.horizon) != (
            model.shape.encoder,
            model.shape.horizon,
        ):
            raise SettingsError(
                f"The model {model.family.name} was fitted for {model.shape}, not {timeline.shape}"
            )
        require_columns(
            panel, model.scales.columns, f"The panel for the model {model.family.name}"
        )
    columns = list(
        dict.fromkeys(name for model in models for name in model.scales.columns)
    )
    return with_model_scales(models, Segments.of(panel, timeline, columns, since))


def with_model_scales(models: Collection[Forecaster], segments: Segments) -> Segments:
    """Join the per-series centre and scale that each model was trained with onto the segments."""
    return reduce(with_series_scales, (model.scales for model in models), segments)


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of forecasters stored at `<root>/<name>/version_<n>.npz`. The highest version is current."""

    root: str

    def versions(self, name: str) -> list[int]:
        return list_versions(f"{self.root}/{name}")

    def save(self, name: str, model: Forecaster, version: int | None = None) -> int:
        """Save the model as `version` (the next version by default) and return the version number."""
        if version is None:
            version = max(self.versions(name), default=-1) + 1
        model.save(self.path(name, version))
        return version

    def load(self, name: str, version: int | None = None) -> Forecaster:
        if version is None and not self.versions(name):
            raise MissingInputError(
                f"No model named {name} is saved in {self.root}; train it first"
            )
        return Forecaster.load(
            self.path(name, self.versions(name)[-1] if version is None else version)
        )

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version_{version}.npz"


def list_versions(directory: str) -> list[int]:
    """Return the version numbers of the `version_<n>` entries in `directory`, in ascending order."""
    matches = (
        re.match(r"version_([0-9]+)", name) for name in files.list_names(directory)
    )
    return sorted(int(match[1]) for match in matches if match)
