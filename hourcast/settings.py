"""User-configurable settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from hourcast.errors import SettingsError


@dataclass(frozen=True)
class WindowShape:
    """Window dimensions: `encoder` hours of history up to and including the cutoff, then `horizon` hours to forecast.

    The validation and test sets each hold out `folds` horizons.
    """

    encoder: int = 168
    horizon: int = 24
    folds: int = 7

    def __post_init__(self) -> None:
        if min(self.encoder, self.horizon, self.folds) < 1:
            raise SettingsError(
                f"History length, horizon and backtest windows must be positive: {self}"
            )

    @property
    def length(self) -> int:
        return self.encoder + self.horizon

    @property
    def holdout(self) -> int:
        return self.horizon * self.folds


@dataclass(frozen=True)
class Settings:
    """Job configuration: folders, window shape and training budget.

    Attributes:
        data_dir: Output folder. If unset, each job uses a new folder under `spark.checkpoint.dir`.
        models_dir: Folder for models and their metrics logs; defaults to `models` under `data_dir`.
        stations: Stations whose archives and panel rows are processed; empty means all.
        received_since: Observations received from this time onward are treated as new by a panel refresh.
        models: Forecasters to run; empty means the job's defaults.
        model_file: A pretrained model: an ONNX file, or a `.npz` saved by this library.
        encoder_hours: Hours of history used as model input.
        horizon_hours: Forecast horizon in hours.
        n_windows: Number of horizons held out for each of the validation and test sets.
        epochs: Maximum number of training epochs.
        served_models: Aliases that requests may use, each given as `name=model`, where `model` is a saved model.
        default_model: Model used for requests that don't specify one.
        experiment: The experiment under which runs are logged and compared.
        buckets: Number of hash buckets for tables keyed by series. Aim for a few gigabytes each.
        panel_partition_days: Days per partition of the stored panel; a refresh rewrites whole partitions.
        days_per_partition: Days per partition of the streamed station hours; reduce as the station count grows.
        files_per_batch: Maximum number of new files per micro-batch; if unset, all available files.
        trigger_seconds: Streaming trigger interval; if unset, the stream stops once it has caught up.
    """

    data_dir: str | None = None
    models_dir: str | None = None
    stations: tuple[int, ...] = ()
    received_since: datetime = datetime(2021, 1, 18)
    models: tuple[str, ...] = ()
    model_file: str | None = None
    encoder_hours: int = 168
    horizon_hours: int = 24
    n_windows: int = 7
    epochs: int = 5
    served_models: tuple[str, ...] = (
        "tft=covariate",
        "nbeats=basis",
        "timexer=covariate_cv",
        "xlstmtime=recurrent",
    )
    default_model: str = "basis"
    experiment: str = "hourly_forecasting"
    buckets: int = 8
    panel_partition_days: int = 91
    days_per_partition: int = 7
    files_per_batch: int | None = None
    trigger_seconds: int | None = None

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if isinstance(value, int) and value < 1:
                raise SettingsError(f"{name} must be at least 1, not {value}")
        if malformed := [
            entry for entry in self.served_models if entry.count("=") != 1
        ]:
            raise SettingsError(
                f"Give each served model as name=model, not as {', '.join(malformed)}"
            )

    @property
    def model_aliases(self) -> dict[str, str]:
        return dict(entry.split("=") for entry in self.served_models)

    @property
    def shape(self) -> WindowShape:
        return WindowShape(self.encoder_hours, self.horizon_hours, self.n_windows)


DEFAULTS = Settings()
