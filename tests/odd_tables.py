"""Small input tables covering edge cases. All data, including the corrupt files, is synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa

from hourcast.operators.counters import LATENCY_BUCKET, REQUEST_COUNTER
from hourcast.operators.observations import READINGS
from hourcast.operators.runs import COMPARED_MODELS
from tests.support import (
    START,
    hour,
    make_observation,
    make_weather_panel,
    write_panel,
    write_table,
    make_zip_archive,
)

NAN, INF = float("nan"), float("inf")

# An hour skipped by daylight saving time in the test session's time zone, and its offset in hours from `START`.
DST_GAP_HOUR = datetime(2021, 3, 14, 2)
DST_GAP_OFFSET = (DST_GAP_HOUR - START) // timedelta(hours=1)
PANEL_END = DST_GAP_OFFSET + 100

FILES_PER_TABLE = 2

HEADER = "# STN,YYYYMMDD,   HH,   FH,   FF,   FX,    T,    U,    P,    Q,   RH"


def write_edge_case_tables(tables_dir: Path) -> str:
    """Write all tables, shuffling rows across several files so that streaming reads see them out of order."""
    rng = random.Random(7)
    generators = (
        download_settings,
        station_archives,
        observations,
        backtest_windows,
        experiments,
        tracking_runs,
        training_logs,
        api_payloads,
        http_requests,
        metric_samples,
    )
    for generate_rows in generators:
        rows = list(generate_rows())
        rng.shuffle(rows)
        for file_index in range(FILES_PER_TABLE):
            write_table(
                tables_dir, generate_rows.__name__, rows[file_index::FILES_PER_TABLE]
            )
    write_table(tables_dir, "imported_panel", imported_panel())
    return write_panel(tables_dir, panel_hours())


def download_settings() -> Iterator[dict]:
    station_periods = [
        (1, " 2011-2020, 2021-2030 ,,"),
        (1, "2011-2020"),
        (2, "2021-2030;x,cut"),
        (3, "empty"),
    ]
    for station_id, periods in [
        *station_periods,
        (4, None),
        (5, " , "),
        (6, "a b+c%[1]"),
        (7, "../up"),
    ]:
        yield {"station_id": station_id, "periods": periods}


def station_archives() -> Iterator[dict]:
    lines = [
        "Température in 0.1 °C\x85; STN,YYYYMMDD, is no header here",
        HEADER,
        "",
        "    1,20201231,   23,   10,   20,   30,     ,   80,10100,    0,   -1",
        "    1,20201231,   24,  n/a,  1 2,  1e3,  -15,   +5,101.5,   .5,    3",
        "    1,20201231,   24,   11,   21,   31,   99,   81,10110,    1,    4",
        "  # a remark",
        HEADER.lstrip("#"),
        "    1,20210230,    1,   10,   20,   30,   40,   80,10100,    0,    0",
        "    1,20001231,    1,   10,   20,   30,   40,   80,10100,    0,    0",
        "    1,20210101,   25,   10,   20,   30,   40,   80,10100,    0,    0",
        "   -1,20210101,    1,   10,   20,   30,   40,   80,10100,    0,    0",
        "    1,20210101,    2,   10",
        "    1,20210101,    3,   10,   20,   30,   40,   80,10100,    0,    0,    0",
        "  001,20210101,   05,     ,     ,     ,   25,     ,     ,     ,     ",
    ]
    reordered_csv = (
        "STN,YYYYMMDD,T,DD,HH,U\n1,20210101,77,270,5,60\n1,20210101,,270,8,61\n"
    )
    valid_zip = make_zip_archive({"a.txt": "\r\n".join(lines)})
    archives = {
        "hourly_1_2011-2020.zip": valid_zip,
        "hourly_1_2021-2030.zip": make_zip_archive(
            {
                "b.txt": reordered_csv,
                "B.txt": reordered_csv.replace(",61", ",62"),
                "c": "x",
            }
        ),
        "hourly_2_cut.zip": valid_zip[:-30],
        "hourly_2_damaged.zip": valid_zip[:60] + bytes(8) + valid_zip[68:],
        "hourly_2_page.zip": b"<html>Not found</html>",
        "hourly_3_empty.zip": b"",
        "hourly_3_remarks.zip": make_zip_archive({"a.txt": "nothing here\n"}),
        "hourly_3_header.zip": make_zip_archive({"a.txt": HEADER}),
        "hourly_4_dry.zip": make_zip_archive(
            {"a.txt": "STN,YYYYMMDD,HH,U\n4,20210101,1,50\n"}
        ),
        "hourly_6_a b+c%[1].zip": make_zip_archive(
            {"a.txt": "STN,YYYYMMDD,HH,T\n6,20210314,3,50\n"}
        ),
        "hourly_7_../up.zip": make_zip_archive(
            {"a.txt": "STN,YYYYMMDD,HH,T\n7,20200229,24,1\n"}
        ),
        "old/hourly_1_x.zip": valid_zip,
        "hourly_1_2011-2020.zip.tmp": valid_zip,
        "Hourly_1_x.zip": valid_zip,
        "hourly_1.zip": valid_zip,
    }
    for name, content in archives.items():
        yield {"file_name": name, "modified_at": START, "content": content}


def observations() -> Iterator[dict]:
    rng = random.Random(1)
    obs_ids = iter(rng.sample(range(-1000, 1000), 2000))
    early, late = hour(0), hour(5000)

    def make_record(
        station_id: int | None, offset: int, received_at: datetime = early, **overrides
    ) -> dict:
        readings = {
            name: rng.choice([None, -1, *range(0, 11000, 733)]) for name in READINGS
        }
        return (
            make_observation(next(obs_ids), station_id, offset, received_at=received_at)
            | readings
            | overrides
        )

    yield from (
        make_record(1, offset)
        for offset in rng.choices(range(DST_GAP_OFFSET - 90, DST_GAP_OFFSET + 9), k=120)
    )
    yield from (
        make_record(1, offset, late)
        for offset in rng.choices(range(DST_GAP_OFFSET - 9, DST_GAP_OFFSET + 40), k=60)
    )
    yield from (
        make_record(1, DST_GAP_OFFSET, rng.choice([early, late])) for _ in range(100)
    )
    yield from (make_record(2, offset, t=None) for offset in (0, 1, 5))
    yield from (make_record(3, offset, t=None, q=None) for offset in (0, 2, 30))
    yield make_record(3, 80, late, t=5, q=7)
    yield from (
        make_record(-4, offset, t=t)
        for offset, t in [(0, None), (1, 10), (900, 300), (902, None)]
    )
    yield make_record(5, 0, t=0)
    yield make_record(6, 0, late, t=1)
    yield make_record(None, 0, yyyymmdd=None)
    for day in (
        None,
        0,
        -20210101,
        2021011,
        20210229,
        20211301,
        20210100,
        20001231,
        20310101,
        2**31 - 1,
    ):
        yield make_record(1, 0, yyyymmdd=day, hh=99)
    for day in (
        -(2**31),
        19000229,
        20000229,
        20210229,
        20210431,
        20210199,
        20210001,
        99991231,
    ):
        yield make_record(1, 0, yyyymmdd=day, hh=1)
    yield from (
        make_record(1, 0, hh=invalid_hour) for invalid_hour in (None, -(2**31), 0, 25)
    )


def panel_hours() -> pd.DataFrame:
    end = PANEL_END + 1
    panel = make_weather_panel(
        {
            "STN_9": [
                offset for offset in range(end) if offset % 191 and offset % 50 != 7
            ],
            "STN_10": [*range(30), *range(1300, end - 400), *range(end - 100, end)],
            "stn_9 ": range(end - 300, end),
            "STN_é": range(end - 700, end - 60),
            "STN_ended": range(400, 700),
            "STN_flat": range(end - 560, end),
            "STN_week": range(end - 168, end),
            "STN_single": [500],
        }
    )
    panel.loc[panel.unique_id == "STN_flat", "y"] = 7.25
    return panel


def imported_panel() -> pa.Table:
    """Build the hourly panel with duplicate hours, unaligned timestamps, non-finite values and null keys."""
    panel = panel_hours().astype({name: "float64" for name in ("y", *READINGS[1:])})
    duplicates = panel[::7].assign(
        y=99.0, ds=lambda pdf: pdf.ds + timedelta(minutes=59)
    )
    null_key_rows = [
        panel[:1].assign(unique_id=None),
        panel[1:2].assign(ds=lambda pdf: pdf.ds.where(pdf.y > INF)),
    ]
    rows = pd.concat(
        [panel, duplicates, *null_key_rows, panel[:3].assign(unique_id="a=b/c", y=NAN)],
        ignore_index=True,
    )
    rows.loc[::11, "y"], rows.loc[::13, "u"], rows.loc[::17, "p"] = INF, NAN, -INF
    rows.insert(0, "row_id", random.Random(6).sample(range(len(rows)), len(rows)))
    return pa.Table.from_pandas(rows, preserve_index=False)


def backtest_windows() -> Iterator[dict]:
    rng = random.Random(2)

    def generate_values() -> list[float | None] | None:
        values = [
            rng.choice([None, NAN, INF, 0.0, *(rng.gauss(5, 3) for _ in range(16))])
            for _ in range(5)
        ]
        return rng.choice([None, [], values[:2], *[values] * 12])

    for window_id in range(400):
        yield {
            "window_id": window_id,
            "model": rng.choice([*COMPARED_MODELS * 3, "TFT", "<a&b>"]),
            "unique_id": rng.choice(
                ["STN_9", "STN_10", "STN_flat", "STN_é", "../unknown"]
            ),
            "cutoff": hour(PANEL_END - rng.choice([24, 47, 48, 96, 102, 120, 168])),
            "y": generate_values(),
            "yhat": generate_values(),
        }
    yield {
        "window_id": 400,
        "model": "silent",
        "unique_id": "STN_9",
        "cutoff": hour(PANEL_END - 24),
    }
    yield {
        "window_id": 401,
        "model": "new",
        "unique_id": "STN_9",
        "cutoff": hour(PANEL_END - 24),
        "yhat": [1.0],
    }


def experiments() -> Iterator[dict]:
    for experiment_id, name in enumerate(
        ["Hourly_Forecasting", "hourly_forecasting", "unused"]
    ):
        yield {"experiment_id": experiment_id, "name": name, "created_at": START}


def tracking_runs() -> Iterator[dict]:
    rng = random.Random(3)
    for run_index in range(500):
        params = {
            "model": rng.choice(["tft", "nbeats", "timexer", "TFT", " tft", "", None]),
            "station_id": rng.choice(["1", "2", "", "a/b", "é", None]),
            "epochs": rng.choice(
                ["5", "007", "5\n", " 5", "-5", "5.0", "٥", "1234567890"]
            ),
        }
        metrics = {
            name: rng.choice([NAN, INF, None, 1.5, rng.uniform(0, 2000)])
            for name in ("test_mae", "val_loss")
        }
        start_offset = rng.randrange(DST_GAP_OFFSET - 20, DST_GAP_OFFSET + 1)
        yield {
            "run_id": f"run{run_index}",
            "experiment_id": rng.choice([0, 9, *[1] * 8]),
            "status": rng.choice(["FAILED", "finished", *["FINISHED"] * 8]),
            "start_time": hour(start_offset),
            "end_time": rng.choice([None, hour(start_offset + 1.2345)]),
            "params": params if run_index % 20 else {},
            "metrics": metrics if run_index % 15 else {},
        }
    old_run = {
        "experiment_id": 1,
        "status": "FINISHED",
        "start_time": START,
        "metrics": {"test_rmse": 2.0},
    }
    yield old_run | {
        "run_id": "stale",
        "params": {"model": "xlstmtime", "station_id": "1"},
    }
    yield old_run | {
        "run_id": "backtest/tft/STN_9",
        "params": {"station_id": "no_known_model"},
    }


def training_logs() -> Iterator[dict]:
    def make_metrics_csv(*val_losses: float | str) -> str:
        lines = (
            f"{n},{10 * n},0.{n + 1},\n{n},{10 * n + 9},,{loss}\n"
            for n, loss in enumerate(val_losses)
        )
        return "epoch,step,train_loss_step,val_loss\n" + "".join(lines)

    contents = [
        "",
        "epoch,step",
        "epoch,step,train_loss_step\n0,49,1.5\n0,99,1.",
        "val_MASE,step,Val_Loss,epoch\r\n5.1,9,2.5e-1,0\r\nval_MASE,step,Val_Loss,epoch\r\nx,9,0.5,0\r\n1,2,3\r\n",
        make_metrics_csv(2.254, 2.3663, 2.3716, 2.2874, 1.0, 0.5),
        make_metrics_csv(1.6, 1.1, 1.1, 1.3, 1.0, 1.0),
        make_metrics_csv(2.0, "nan", 1.0),
        make_metrics_csv("inf"),
        make_metrics_csv(3.0, 2.0) + "-1,5,,0.1\n1.0,5,,0.1\n\n",
    ]
    for version, content in enumerate(contents):
        yield {
            "log_path": f"models/tft_logs/version_{version}/metrics.csv",
            "content": content,
        }
    for path in (
        "models/a_b_logs/version_007/metrics.csv",
        "_tmp/old run:1/metrics [2].csv",
        "../metrics.csv",
    ):
        yield {"log_path": path, "content": make_metrics_csv(1.0)}


def api_payloads() -> Iterator[dict]:
    point = {"ds": "2021-03-14T01:00:00", "y": 4.2}
    payloads = [
        {"series": [point], "model": 7, "note": "観測"},
        {
            "h": 2,
            "horizon_hours": 5,
            "series": [{"ds": "2021-03-14 02:30:15"}, point, point | {"y": -1}],
        },
        {"h": None, "horizon_hours": 3, "series": [point | {"y": None}]},
        {"horizon_hours": "soon", "series": [point]},
        *(
            {"h": h, "series": [point]}
            for h in (0, -3, "6", 6.5, True, [6], 3_000_000_000, -3_000_000_000)
        ),
        {"h": 3_000_000_000, "series": []},
        *({"series": series} for series in (None, [], [None], [3], "text", point)),
        *({"series": [point, point | {"y": y}]} for y in ("4.2", "NaN", True, [1], {})),
        *(
            {"series": [point | {"ds": ds}]}
            for ds in (None, 5, "2021-02-30T00:00:00", "2021-03-14", "2021-3-14 1:0:0")
        ),
        {"series": [point | {"ds": "2021-03-14T01:00:00Z"}]},
        {"h": "6"},
        {},
        [{"series": [point]}],
        "text",
        None,
    ]
    valid_body = json.dumps({"series": [point]})
    bodies = [
        *map(json.dumps, payloads),
        None,
        "",
        valid_body[:-3],
        f"{valid_body} x",
        f"{valid_body},{valid_body}",
        valid_body.replace('"', "'"),
    ]
    bodies += [
        valid_body + suffix
        for suffix in ('], "closed": true} junk', "]} junk", ',{"model": ""}]}', "]")
    ]
    bodies.append(f'{valid_body}], "bodies": [{{}}, {valid_body}')
    for request_id, body in enumerate(bodies):
        yield from [
            {
                "request_id": request_id,
                "received_at": hour(request_id % 3),
                "body": body,
            }
        ] * 2


def http_requests() -> Iterator[dict]:
    rng = random.Random(4)
    for event_id in range(300):
        ts = DST_GAP_HOUR + timedelta(
            seconds=rng.choice([-3600, 0, 9000]) + 7.5 * rng.randrange(-40, 40)
        )
        row = {
            "event_id": event_id,
            "ts": ts,
            "logged_at": ts
            + timedelta(seconds=rng.choice([0, 1, 600, 600.000001, 7200])),
            "method": rng.choice(["GET", "POST"]),
            "path": rng.choice(
                [*["/forecast"] * 30, "/Forecast", "/forecast/", "/観測", ""]
            ),
            "status": rng.choice([*["200"] * 8, "500", None]),
            "duration": rng.choice(
                [
                    None,
                    0.0,
                    0.005,
                    0.1,
                    0.1000001,
                    10.0,
                    61.0,
                    *[rng.expovariate(5)] * 20,
                ]
            ),
        }
        yield from [row] * rng.choice([1, 1, 3])


def metric_samples() -> Iterator[dict]:
    rng = random.Random(5)
    bucket_fractions = {
        "0.1": 0.4,
        "1": 0.4,
        "1.0": 0.5,
        "5.0": 0.97,
        "+Inf": 1.0,
        "many": 0.5,
        None: 0.5,
    }
    for instance, first_minute in [("a", -100), ("b", -20), ("brief", 4)]:
        total = 0
        ts = DST_GAP_HOUR + timedelta(minutes=first_minute)
        while ts < DST_GAP_HOUR + timedelta(minutes=5):
            total = rng.randrange(20) + (total if rng.random() < 0.9 else 0)
            scrape = {
                "instance": instance,
                "ts": ts,
                "method": "POST",
                "path": "/forecast",
            }
            for status in ("200", None):
                sample = {
                    "metric": REQUEST_COUNTER,
                    "status": status,
                    "value": rng.choice([NAN, *[total] * 9]),
                }
                yield from [scrape | sample] * rng.choice([0, 1, 1, 2])
            for le, fraction in rng.sample(list(bucket_fractions.items()), 6):
                yield scrape | {
                    "metric": LATENCY_BUCKET,
                    "le": le,
                    "value": total * fraction,
                }
            ts += timedelta(seconds=rng.choice([15, 15, 30, 45, 60, 400, 14.25, 15.75]))
