"""Slice segments into batches of NumPy windows inside a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided

from hourcast.functions.calendar import CALENDAR_COLUMNS, PERIODS
from hourcast.functions.clock import HOURS_PER_DAY
from hourcast.operators.scaling import Scale
from hourcast.settings import WindowShape

Arrays = dict[str, np.ndarray]
Shared = TypeVar("Shared")

# Small enough for a batch's arrays to fit in the CPU cache.
WINDOWS_PER_BATCH = 1024

# Limits the size of a task's hourly arrays, regardless of Spark's Arrow batch size.
SEGMENTS_PER_CHUNK = 128

_EPOCH_WEEKDAY = 3


@dataclass(frozen=True)
class Scales:
    """Standardisation parameters for a model's inputs.

    Attributes:
        pooled: Scale of each input column across all series. For `y`, this is the scale of a typical series.
        series: Path to a table with the per-series centre and scale of `y`, which override the pooled values.
    """

    pooled: Mapping[str, Scale]
    series: str | None = None

    @property
    def weather(self) -> list[str]:
        return [
            name for name in self.pooled if name != "y" and name not in CALENDAR_COLUMNS
        ]

    @property
    def calendar(self) -> list[str]:
        return [name for name in self.pooled if name in CALENDAR_COLUMNS]

    @property
    def columns(self) -> list[str]:
        """The panel columns that the model reads."""
        return ["y", *self.weather]

    @property
    def label(self) -> str:
        """The name of the segment column that holds the per-series scale."""
        return f"scale_{(self.series or '').rpartition('/')[2]}"


class _Hours(dict):
    """Hourly values of concatenated segments, keyed by column. Calendar columns are computed lazily.

    Windows overlap, so per-hour results are computed once and cached in `derived`.
    `series_scales` maps each scale label to the centre and scale of each hour's series, or NaN if unavailable.
    """

    def __init__(
        self,
        columns: Arrays,
        epoch_hours: np.ndarray,
        series_scales: Mapping[str, Scale],
    ) -> None:
        super().__init__(columns)
        self.epoch_hours = epoch_hours
        self.series_scales = series_scales
        self.derived: dict[tuple, np.ndarray] = {}

    def __missing__(self, name: str) -> np.ndarray:
        cycle, _, trig_name = name.partition("_")
        if name not in CALENDAR_COLUMNS:
            raise KeyError(name)
        if self._span:
            lookup, indices = self._span
            values = lookup[name].take(indices)
        elif trig_name:
            values = getattr(np, trig_name)(2 * np.pi * self[cycle] / PERIODS[cycle])
        elif cycle == "hour":
            values = self.epoch_hours % HOURS_PER_DAY
        elif cycle == "dow":
            values = (self.epoch_hours // HOURS_PER_DAY + _EPOCH_WEEKDAY) % 7
        else:
            values = (
                self.epoch_hours.astype("datetime64[h]")
                .astype("datetime64[M]")
                .astype(int)
                % 12
                + 1
            )
        self[name] = values.astype(np.float32, copy=False)
        return self[name]

    @cached_property
    def _span(self) -> tuple[_Hours, np.ndarray] | None:
        """A lookup table with one entry per hour in the time range, and each row's index into it.

        None unless the table is smaller than the data, as happens when hours repeat across series.
        """
        hours = self.epoch_hours
        if not len(hours) or np.ptp(hours) + 1 >= len(hours):
            return None
        return (
            _Hours({}, np.arange(hours.min(), hours.max() + 1), {}),
            hours - hours.min(),
        )


@dataclass(frozen=True)
class WindowBatch:
    """A batch of windows. Slicing methods return a new array with one row per window."""

    shape: WindowShape
    hours: _Hours
    now: np.ndarray
    unique_id: pa.Array | None = None

    @classmethod
    def of(
        cls, shape: WindowShape, cutoffs: np.ndarray, windows: Arrays
    ) -> WindowBatch:
        """Build a batch from full windows, given as one (window, hour) array per column, and cutoffs in epoch hours."""
        epoch_hours = cutoffs[:, None] + np.arange(1 - shape.encoder, shape.horizon + 1)
        hours = _Hours(
            {name: values.ravel() for name, values in windows.items()},
            epoch_hours.ravel(),
            {},
        )
        return cls(
            shape, hours, np.arange(len(cutoffs)) * shape.length + shape.encoder - 1
        )

    def __len__(self) -> int:
        return len(self.now)

    @property
    def cutoff(self) -> np.ndarray:
        return self.hours.epoch_hours[self.now]

    def past(self, column: str = "y") -> np.ndarray:
        """Return the values up to and including the cutoff, oldest first."""
        return self.between(self.hours[column], 1 - self.shape.encoder, 0)

    def future(self, column: str = "y") -> np.ndarray:
        """Return the values after the cutoff."""
        return self.between(self.hours[column], 1, self.shape.horizon)

    def whole(self, column: str) -> np.ndarray:
        """Return the values of the full window, past and future."""
        return self.between(
            self.hours[column], 1 - self.shape.encoder, self.shape.horizon
        )

    def last(self) -> np.ndarray:
        """Return the target at the cutoff, with shape (window, 1)."""
        return self.between(self.hours["y"], 0, 0)

    def between(self, hourly: np.ndarray, first: int, last: int) -> np.ndarray:
        """Slice a (..., hour) array into (window, ..., hour), from `first` through `last` hours after each cutoff."""
        shape = (hourly.shape[-1] - last + first, *hourly.shape[:-1], last - first + 1)
        return as_strided(hourly, shape, (hourly.strides[-1], *hourly.strides))[
            self.now + first
        ]

    def shared(self, key: tuple, compute: Callable[[], Shared]) -> Shared:
        """Memoise `compute` under `key`. All models using this batch share the result and must not mutate it."""
        if key not in self._derived:
            self._derived[key] = compute()
        return self._derived[key]

    @cached_property
    def _derived(self) -> dict:
        return {}


@dataclass(frozen=True)
class Inputs:
    """A standardised view of a batch, limited to the columns in `scales`. The target is scaled per series."""

    batch: WindowBatch
    scales: Scales

    @property
    def history_key(self) -> tuple:
        """The cache key shared by inputs of a batch that have the same `history`."""
        return self.scales.series, self.scales.pooled["y"]

    @property
    def key(self) -> tuple:
        """The cache key shared by identical inputs of a batch."""
        return *self.history_key, *self.scales.pooled.items()

    def history(self) -> np.ndarray:
        """Return the standardised target up to and including the cutoff."""
        return self._target_between(1 - self.batch.shape.encoder, 0)

    def outcome(self) -> np.ndarray:
        """Return the standardised target after the cutoff. Use only in training, to avoid target leakage."""
        return self._target_between(1, self.batch.shape.horizon)

    def target_scale(self) -> Scale:
        """Return the centre and scale of each window's target, both with shape (window, 1)."""
        hourly = self._once(self._hourly_scale, "y")
        return self.batch.shared(
            ("scale", *self.history_key),
            lambda: Scale(*hourly[:, self.batch.now, None]),
        )

    def in_units(self, forecast: np.ndarray) -> np.ndarray:
        """Convert a standardised forecast back to the original units of each window's series."""
        center, scale = self.target_scale()
        return forecast * scale + center

    def anomalies(self) -> np.ndarray:
        """Return weather anomalies followed by calendar covariates, from the cutoff onwards.

        An anomaly is the value minus its same-hour mean over previous days. The shape is (window, covariate, hour).
        """
        return self.batch.between(
            self._once(self._hourly_anomalies), 0, self.batch.shape.horizon
        )

    def _target_between(self, first: int, last: int) -> np.ndarray:
        key = (first, last, *self.history_key)
        return self.batch.shared(
            key,
            lambda: self.batch.between(
                self._once(self._hourly_target, "y"), first, last
            ),
        )

    def _once(self, compute: Callable[[], np.ndarray], *columns: str) -> np.ndarray:
        """Memoise hourly values across models that have the same scales for `columns` (all columns by default)."""
        pooled = (
            (name, self.scales.pooled[name]) for name in columns or self.scales.pooled
        )
        cache = self.batch.hours.derived
        key = (compute.__name__, self.scales.series, *pooled)
        if key not in cache:
            cache[key] = compute()
        return cache[key]

    def _hourly_scale(self) -> np.ndarray:
        hours = self.batch.hours
        pooled = np.array(self.scales.pooled["y"])[:, None]
        per_series = np.array(hours.series_scales.get(self.scales.label, np.nan))
        return np.broadcast_to(
            np.where(np.isnan(per_series), pooled, per_series),
            (2, len(hours.epoch_hours)),
        )

    def _hourly_target(self) -> np.ndarray:
        return _standardize(
            self.batch.hours["y"], Scale(*self._once(self._hourly_scale, "y"))
        )

    def _hourly_covariates(self) -> np.ndarray:
        hours = self.batch.hours
        names = self.scales.weather + self.scales.calendar
        values = np.empty((len(names), len(hours.epoch_hours)), np.float32)
        for row, name in enumerate(names):
            values[row] = _standardize(hours[name], self.scales.pooled[name])
        return values

    def _hourly_anomalies(self) -> np.ndarray:
        values = self._hourly_covariates()
        lags = self._lags()
        weather = values[: len(self.scales.weather)]
        mean_terms = weather / max(len(lags), 1)
        for lag in lags:
            weather[:, lag:] -= mean_terms[:, :-lag]
        return values

    def _lags(self) -> range:
        return range(HOURS_PER_DAY, self.batch.shape.encoder, HOURS_PER_DAY)


@dataclass(frozen=True)
class MaskedInputs(Inputs):
    """`Inputs` that simulate missing data by zeroing weather anomalies or backfilling history from the cutoff."""

    no_weather: bool
    no_history: bool

    @property
    def history_key(self) -> tuple:
        return *super().history_key, self.no_history

    @property
    def key(self) -> tuple:
        return *super().key, self.no_weather

    def history(self) -> np.ndarray:
        if not self.no_history:
            return super().history()
        latest = np.broadcast_to(
            self._target_between(0, 0), (len(self.batch), self.batch.shape.encoder)
        )
        return self.batch.shared(("history", *self.history_key), latest.copy)

    def anomalies(self) -> np.ndarray:
        values = super().anomalies()
        n_weather = len(self.scales.weather)
        horizon = self.batch.shape.horizon
        if self.no_weather:
            values[:, :n_weather] = 0
        elif self.no_history:
            # Put the window axis last so that each subtraction runs over long contiguous rows.
            hour_idx = self.batch.now + np.arange(horizon + 1)[:, None]
            weather = self._once(self._hourly_covariates)[:n_weather].take(
                hour_idx, axis=1
            )
            mean_terms = weather / max(len(self._lags()), 1)
            for lag in self._lags():
                weather[:, :lag] -= mean_terms[:, :1]
                weather[:, lag:] -= mean_terms[:, :-lag]
            values[:, :n_weather] = weather.transpose(2, 0, 1)
        return values


def calendar_scales() -> dict[str, Scale]:
    """Compute calendar covariate scales over a full year, so that months unseen in training are not outliers."""
    year = _Hours({}, np.arange(365 * HOURS_PER_DAY), {})
    return {
        name: Scale(float(year[name].mean()), float(year[name].std()))
        for name in CALENDAR_COLUMNS
    }


def iter_windows(
    segment_batches: Iterable[pa.RecordBatch],
    shape: WindowShape,
    cutoffs: range,
    size: int = WINDOWS_PER_BATCH,
) -> Iterator[WindowBatch]:
    """Yield the segments' windows whose cutoff is in `cutoffs`, in batches of at most `size`."""
    return (
        batch
        for _, batch in iter_windows_by_range(segment_batches, shape, [cutoffs], size)
    )


def iter_windows_by_range(
    segment_batches: Iterable[pa.RecordBatch],
    shape: WindowShape,
    cutoff_ranges: Collection[range],
    size: int = WINDOWS_PER_BATCH,
) -> Iterator[tuple[range, WindowBatch]]:
    """Yield (cutoffs, batch) pairs for several cutoff ranges, sharing the hourly arrays and their derived values."""
    chunks = (
        b.slice(i, SEGMENTS_PER_CHUNK)
        for b in segment_batches
        for i in range(0, len(b), SEGMENTS_PER_CHUNK)
    )
    for segments in chunks:
        columns = [
            field.name for field in segments.schema if pa.types.is_list(field.type)
        ]
        lengths = segments[columns[0]].value_lengths().to_numpy()
        segment_idx = np.repeat(np.arange(len(lengths)), lengths)
        offsets = (
            np.arange(len(segment_idx)) - (np.cumsum(lengths) - lengths)[segment_idx]
        )
        epoch_hours = segments["start"].to_numpy()[segment_idx] + offsets
        has_full_window = (offsets >= shape.encoder - 1) & (
            offsets + shape.horizon < lengths[segment_idx]
        )
        scales = {
            field.name: Scale(
                *(
                    _to_numpy(child)[segment_idx]
                    for child in segments[field.name].flatten()
                )
            )
            for field in segments.schema
            if pa.types.is_struct(field.type)
        }
        hours = _Hours(
            {name: _to_numpy(segments[name].flatten()) for name in columns},
            epoch_hours,
            scales,
        )
        for cutoffs in cutoff_ranges:
            matches = np.flatnonzero(
                has_full_window
                & (epoch_hours >= cutoffs.start)
                & (epoch_hours < cutoffs.stop)
            )
            if cutoffs.step > 1:
                matches = matches[
                    (epoch_hours[matches] - cutoffs.start) % cutoffs.step == 0
                ]
            for start in range(0, len(matches), size):
                cutoff_idx = matches[start : start + size]
                yield cutoffs, WindowBatch(
                    shape,
                    hours,
                    cutoff_idx,
                    segments["unique_id"].take(segment_idx[cutoff_idx]),
                )


def _to_numpy(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def _standardize(values: np.ndarray, scale: Scale) -> np.ndarray:
    return ((values - scale.center) / scale.scale).astype(np.float32, copy=False)
