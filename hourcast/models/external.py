"""Inference for externally trained models exported to ONNX. Requires the `onnx` extra on all executors.

All tensors are float32 in the panel's units, in chronological order. For a model with k covariates, the `encoder`
input has shape (window, history hour, k + 1): the covariates followed by the target. The `decoder` input has shape
(window, horizon hour, k) and is omitted if there are no covariates. The first output is (window, horizon hour).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np

from hourcast.errors import MissingInputError, SchemaError
from hourcast.functions.calendar import CALENDAR_COLUMNS
from hourcast.functions.text import split_list
from hourcast.models.batches import WindowBatch
from hourcast.settings import WindowShape
from hourcast.sources import files

if TYPE_CHECKING:
    from onnxruntime import InferenceSession


@dataclass(frozen=True)
class OnnxForecaster:
    """A reference to an ONNX model. The model is not serialised with tasks; each worker loads and caches it once."""

    path: str
    digest: str
    covariates: tuple[str, ...]

    @classmethod
    def open(
        cls, path: str, shape: WindowShape, covariates: Sequence[str] | None = None
    ) -> OnnxForecaster:
        """Load the model, failing fast if it is corrupt or incompatible with the window shape.

        `covariates` lists the columns the model expects, in order. It defaults to the `covariates` metadata entry.
        """
        if not files.exists(path):
            raise MissingInputError(f"No model is saved at {path}")
        digest = hashlib.sha256(files.read_bytes(path)).hexdigest()
        session = _load_session(path, digest)
        if covariates is None:
            covariates = split_list(
                session.get_modelmeta().custom_metadata_map.get("covariates", "")
            )
        provided = {
            "encoder": [shape.encoder, len(covariates) + 1],
            "decoder": [shape.horizon, len(covariates)],
        }
        for spec in session.get_inputs():
            if not _is_shape_compatible(spec.shape[1:], provided.get(spec.name, ())):
                raise SchemaError(
                    f"The model takes {spec.name} {spec.shape[1:]} per window; on offer are {provided}"
                )
        if not _is_shape_compatible(
            output_shape := session.get_outputs()[0].shape[1:], [shape.horizon]
        ):
            raise SchemaError(
                f"The model gives {output_shape} values per window, not {shape.horizon}"
            )
        return cls(path, digest, tuple(covariates))

    @property
    def columns(self) -> list[str]:
        """The panel columns that the model reads."""
        return [
            "y",
            *(name for name in self.covariates if name not in CALENDAR_COLUMNS),
        ]

    def predict(self, batch: WindowBatch) -> np.ndarray:
        session = _load_session(self.path, self.digest)
        columns = {
            "encoder": map(batch.past, (*self.covariates, "y")),
            "decoder": map(batch.future, self.covariates),
        }
        inputs = {
            spec.name: np.stack([*columns[spec.name]], 2, dtype=np.float32)
            for spec in session.get_inputs()
        }
        return session.run(None, inputs)[0]


def _is_shape_compatible(
    declared: Sequence[int | str | None], provided: Sequence[int]
) -> bool:
    dims = zip(declared, provided, strict=False)
    return len(declared) == len(provided) and all(
        a == b for a, b in dims if isinstance(a, int)
    )


@lru_cache(maxsize=16)
def _load_session(path: str, digest: str) -> InferenceSession:
    """Load an inference session. `digest` is part of the cache key so workers don't reuse a stale model at `path`."""
    import onnxruntime
    from onnxruntime.capi.onnxruntime_pybind11_state import (
        Fail,
        InvalidArgument,
        InvalidGraph,
        InvalidProtobuf,
    )

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    try:
        return onnxruntime.InferenceSession(
            files.read_bytes(path), options, providers=["CPUExecutionProvider"]
        )
    except (Fail, InvalidArgument, InvalidGraph, InvalidProtobuf) as error:
        raise SchemaError(f"The file is no valid ONNX model: {error}") from error
