"""Simple, unoptimized reference implementations for verifying Spark jobs that can't be expressed in SQL."""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from fnmatch import fnmatchcase

import numpy as np
import pandas as pd

from hourcast.operators.observations import READINGS
from tests.support import read_hourly_series, hours_before_end, read_input


def read_archive_lines(tables: str) -> pd.DataFrame:
    """Return the accepted lines from all readable archives with a valid file name."""
    rows = []
    for file in read_input(tables, "station_archives").itertuples():
        rows += (
            {"file_name": file.file_name} | row
            for row in _read_archive(file.file_name, file.content)[1]
            if row
        )
    return pd.DataFrame(rows)


def archive_audit(tables: str) -> pd.DataFrame:
    """Return each file's status and its accepted and rejected line counts."""
    rows = []
    for file in read_input(tables, "station_archives").itertuples():
        status, lines = _read_archive(file.file_name, file.content)
        rows.append(
            (file.file_name, status, len(lines) - lines.count(None), lines.count(None))
        )
    return pd.DataFrame(
        rows, columns=["file_name", "status", "n_accepted", "n_rejected"]
    )


def fill_hourly_gaps(series: pd.DataFrame) -> pd.DataFrame:
    """Resample a time-indexed series hourly, interpolating `y` and forward- then back-filling other columns."""
    hourly_df = series.sort_index().asfreq("h").astype(float)
    observed_idx = np.flatnonzero(hourly_df.y.notna())
    return (
        hourly_df.ffill()
        .bfill()
        .fillna(0)
        .assign(
            y=np.interp(
                range(len(hourly_df)), observed_idx, hourly_df.y.iloc[observed_idx]
            )
        )
    )


def windows(
    tables: str, first_cutoff: datetime
) -> Iterator[tuple[str, datetime, np.ndarray, np.ndarray]]:
    """Yield the series ID, cutoff, history and future values of each default-size window from `first_cutoff` on."""
    for unique_id, series in read_hourly_series(tables).items():
        y = series.y.to_numpy(float)
        for cutoff_idx in range(167, len(y) - 24):
            if series.index[cutoff_idx] >= first_cutoff:
                yield unique_id, series.index[cutoff_idx], y[
                    cutoff_idx - 167 : cutoff_idx + 1
                ], y[cutoff_idx + 1 : cutoff_idx + 25]


def compute_last_value_errors(tables: str) -> pd.DataFrame:
    """Return each window's series ID, hours from cutoff to panel end (`ago`) and naive forecast MAE (`error`)."""
    panel_end = hours_before_end(tables, 0)
    rows = [
        (
            unique_id,
            (panel_end - cutoff) // timedelta(hours=1),
            np.abs(future - history[-1]).mean(),
        )
        for unique_id, cutoff, history, future in windows(tables, pd.Timestamp.min)
    ]
    return pd.DataFrame(rows, columns=["unique_id", "ago", "error"])


def add_lag_columns(panel: pd.DataFrame, *lags: int) -> pd.DataFrame:
    """Add `<column>_<lag>` columns for each lag in hours, keeping only rows that have a match at every lag."""
    result_df = panel = panel.astype(dict.fromkeys(["y", "u", "fh"], float))
    for lag in lags:
        lagged_df = panel.assign(ds=panel.ds + timedelta(hours=lag))
        result_df = result_df.merge(
            lagged_df, on=["unique_id", "ds"], suffixes=("", f"_{lag}")
        )
    return result_df


def _read_archive(file_name: str, content: bytes) -> tuple[str, list[dict | None]]:
    """Return an archive's status and parsed lines, with None for each rejected line."""
    if not fnmatchcase(file_name, "hourly_*_*.zip"):
        return "ignored", []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = {
                member: archive.read(member).decode("latin-1")
                for member in archive.namelist()
            }
    except (zipfile.BadZipFile, zlib.error):
        return "unreadable", []
    status, lines = "no_header", []
    for member, text in members.items():
        header = None
        for line_no, line in enumerate(re.split("\r?\n", text), 1):
            if header and not re.match(" *(#|$)", line):
                row = _parse_line(header, line)
                lines.append(row and {"member": member, "line_no": line_no} | row)
            elif not header and (stripped_line := re.sub("[# ]", "", line)).startswith(
                "STN,YYYYMMDD,"
            ):
                status = "empty"
                header = stripped_line.lower().split(",")
    return "ok" if any(lines) else status, lines


def _parse_line(header: list[str], line: str) -> dict | None:
    fields = [field.strip(" ") for field in line.split(",")]
    record = dict(zip(header, fields, strict=False))
    if (
        len(fields) == len(header)
        and record["stn"].isdigit()
        and (ds := _parse_hour(record["yyyymmdd"], record["hh"]))
    ):
        return {"stn": int(record["stn"]), "ds": ds} | {
            name: _parse_number(record.get(name, "")) for name in READINGS
        }
    return None


def _parse_hour(day: str, hour_ending: str) -> datetime | None:
    try:
        ds = datetime(int(day[:4]), int(day[4:6]), int(day[6:]), int(hour_ending) - 1)
    except ValueError:
        return None
    return ds if len(day) == 8 and 2001 <= ds.year <= 2030 else None


def _parse_number(text: str) -> float:
    return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text) else np.nan
