"""The training loop, with validation, early stopping, checkpointing and metrics logging."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from hourcast.errors import TrainingError
from hourcast.models import linear
from hourcast.models.batches import Arrays
from hourcast.models.catalog import ModelFamily
from hourcast.models.forecaster import Forecaster, list_versions
from hourcast.models.linear import VALIDATION_METRICS, EpochResult
from hourcast.models.training_data import TrainingData
from hourcast.operators.epochs import EARLY_STOPPING_PATIENCE
from hourcast.sources import files


@dataclass
class Training:
    """A training run for one model family. After each epoch, `folder` holds `best.npz`, `last.npz` and `metrics.csv`.

    Attributes:
        inputs: The `fingerprint` of the training data.
        last: The model from the latest epoch. Its notes contain the full epoch history.
        error: The error message, if the run failed.
    """

    family: ModelFamily
    folder: str
    inputs: str
    last: Forecaster | None = None
    error: str | None = None

    @classmethod
    def open(
        cls,
        family: ModelFamily,
        data_fingerprint: str,
        models_dir: str,
        max_epochs: int,
    ) -> Training:
        """Resume the latest `<models_dir>/<name>_logs/version_<n>`, or start a new version.

        A run is resumed only if its checkpoint matches `data_fingerprint` and has at most `max_epochs` epochs.
        """
        logs_dir = f"{models_dir}/{family.name}_logs"
        latest_version = max(list_versions(logs_dir), default=-1)
        if files.exists(
            checkpoint_path := f"{logs_dir}/version_{latest_version}/last.npz"
        ):
            last_model = Forecaster.load(checkpoint_path)
            if (
                last_model.notes["inputs"] == data_fingerprint
                and len(last_model.notes["epochs"]) <= max_epochs
            ):
                return cls(
                    family,
                    f"{logs_dir}/version_{latest_version}",
                    data_fingerprint,
                    last_model,
                )
        return cls(family, f"{logs_dir}/version_{latest_version + 1}", data_fingerprint)

    @property
    def epochs(self) -> list[EpochResult]:
        return (
            [EpochResult(**fields) for fields in self.last.notes["epochs"]]
            if self.last
            else []
        )

    @property
    def best_epoch(self) -> int:
        """The index of the first epoch with the lowest validation loss."""
        losses = [epoch.val_loss for epoch in self.epochs]
        return losses.index(min(losses))

    def goes_on(self, max_epochs: int) -> bool:
        stop_early = (
            self.last is not None
            and len(self.epochs) - 1 - self.best_epoch >= EARLY_STOPPING_PATIENCE
        )
        return self.error is None and len(self.epochs) < max_epochs and not stop_early

    def record(
        self, data: TrainingData, weights: Arrays, epoch_result: EpochResult
    ) -> None:
        if not math.isfinite(epoch_result.val_loss):
            self.error = f"The validation loss of {self.family.name} is not finite in epoch {len(self.epochs)}"
            return
        notes = {
            "inputs": self.inputs,
            "epochs": [asdict(epoch) for epoch in (*self.epochs, epoch_result)],
        }
        self.last = Forecaster.of(self.family, data, weights, notes)
        if self.best_epoch == len(self.epochs) - 1:
            self.last.save(f"{self.folder}/best.npz")
        files.write_text(f"{self.folder}/metrics.csv", _format_metrics_csv(self.epochs))
        # Save this checkpoint last, so that an epoch interrupted before all its files are written is rerun.
        self.last.save(f"{self.folder}/last.npz")

    def require_success(self) -> None:
        if self.error:
            raise TrainingError(self.error)

    def best_model(self) -> Forecaster:
        self.require_success()
        return Forecaster.load(f"{self.folder}/best.npz")


def fingerprint(data: TrainingData) -> str:
    """Hash the training data's values, columns, cutoffs and window shape."""
    columns_sql = ", ".join(f"`{name}`" for name in data.segments.columns)
    content_hash = data.segments.frame.selectExpr(
        f"bit_xor(xxhash64(unique_id, start, {columns_sql}))"
    ).first()[0]
    hash_inputs = (
        content_hash,
        data.segments.columns,
        data.cutoffs,
        data.timeline.shape,
    )
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]


def train(
    runs: Sequence[Training],
    data: TrainingData,
    equations: Mapping[ModelFamily, Arrays],
    max_epochs: int,
) -> None:
    """Train all runs together, sharing one pass per epoch.

    A run stops after `max_epochs`, or after `EARLY_STOPPING_PATIENCE` consecutive epochs without improvement.
    A run without a checkpoint is initialized from the least-squares solution of its family's normal `equations`.
    """
    while active_runs := [run for run in runs if run.goes_on(max_epochs)]:
        weights = {
            run.family: (
                run.last.weights
                if run.last
                else linear.fit_least_squares(data, equations[run.family])
            )
            for run in active_runs
        }
        results = linear.run_epoch(data, weights)
        for run in active_runs:
            run.record(data, *results[run.family])


def _format_metrics_csv(epochs: Sequence[EpochResult]) -> str:
    """Format epoch metrics as the CSV the training-log reports expect; `step` is the cumulative window count."""
    rows = [("epoch", "step", "train_loss_epoch", "val_loss", *VALIDATION_METRICS)]
    for index, epoch in enumerate(epochs):
        metrics = (epoch.val_metrics[name] for name in VALIDATION_METRICS)
        rows.append(
            (
                index,
                (index + 1) * epoch.n_train,
                epoch.train_loss,
                epoch.val_loss,
                *metrics,
            )
        )
    return "".join(",".join(map(str, row)) + "\n" for row in rows)
