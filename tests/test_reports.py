"""Tests for comparison reports, example charts and backtest run logging."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import lit

from hourcast.errors import MissingInputError
from hourcast.plans import evaluation, tracking
from hourcast.runtime import create_literal_df
from hourcast.sources import plots
from hourcast.sources.run_log import RunLog
from tests.support import START, hour, collect_sorted_rows, write_table


def test_rerun_overwrites_both_comparison_reports(spark, settings, tmp_path):
    write_table(
        tmp_path,
        "experiments",
        [{"experiment_id": 1, "name": settings.experiment, "created_at": START}],
    )
    for run_id, start_hour, test_mae in [("old", 0, 9.0), ("new", 1, 1.25)]:
        run = {
            "run_id": run_id,
            "experiment_id": 1,
            "status": "FINISHED",
            "start_time": hour(start_hour),
        }
        run |= {
            "params": {"model": "nbeats"},
            "metrics": {"test_mae": test_mae, "val_loss": float("nan")},
        }
        tables = write_table(tmp_path, "tracking_runs", [run])
        tracking.compare_models(
            spark, tables, replace(settings, models=("tft", "nbeats"))
        )
    reports = {
        path.name: path.read_text().splitlines()
        for path in Path(settings.data_dir, "reports").iterdir()
    }
    assert reports == {
        "model_comparison.csv": [
            "model,run_id,test_mae,test_rmse,val_loss",
            "tft,,,,",
            "nbeats,new,1.25,,",
        ],
        "MODEL_COMPARISON.md": [
            "# Model comparison (latest runs)",
            "",
            "| model | run_id | test_mae | test_rmse | val_loss |",
            "|---|---|---|---|---|",
            "| tft |  |  |  |  |",
            "| nbeats | new | 1.250000 |  |  |",
        ],
    }


def test_unknown_experiment_raises(spark, odd_tables, settings):
    with pytest.raises(
        MissingInputError, match="no experiment named 'HOURLY_FORECASTING'"
    ):
        tracking.compare_models(
            spark, odd_tables, replace(settings, experiment="HOURLY_FORECASTING")
        )


def test_writes_one_report_file_per_station(spark, odd_tables, settings):
    reports = [
        row.report
        for row in tracking.station_markdown_reports(
            spark, odd_tables, settings
        ).collect()
    ]
    report_dir = Path(settings.data_dir, "reports", "stations")
    assert sorted(
        path.read_text(encoding="utf-8") for path in report_dir.iterdir()
    ) == sorted(reports)
    assert (
        "| xlstmtime | stale |  | 2.000000 |  |"
        in (report_dir / "station_1.md").read_text()
    )


def test_backtest_logging_is_idempotent(spark, odd_tables, settings, workspace):
    settings = replace(settings, experiment="fresh")
    first_ids, second_ids = (
        collect_sorted_rows(
            tracking.log_backtest_runs(spark, odd_tables, settings), "run_id"
        )
        for _ in range(2)
    )
    assert first_ids == second_ids
    assert collect_sorted_rows(
        RunLog(workspace).experiments.read().filter("name = 'fresh'"), "experiment_id"
    ) == [(10,)]


def test_chart_lines_share_axes_and_break_at_missing_values(spark):
    window = (START, [0.0, None, 2.0], [4.0, 3.0, float("nan"), 1.0, 1.0])
    windows_df = create_literal_df(
        spark, [window], "cutoff timestamp_ntz, y array<float>, yhat array<float>"
    )
    chart = ElementTree.fromstring(
        plots.with_chart(windows_df, lit("a < b & c")).first().svg
    )
    assert chart.find(".//*[@id='y']").get("d") == "M0.0,240.0M280.0,120.0"
    assert (
        chart.find(".//*[@id='yhat']").get("d")
        == "M0.0,0.0L140.0,60.0M420.0,180.0L560.0,180.0"
    )
    assert {"a < b & c", "4.0", "0.0", str(hour(1)), str(hour(5))} <= set(
        chart.itertext()
    )


def test_writes_well_formed_svg_for_each_example_window(spark, odd_tables, settings):
    charts_df = evaluation.example_plots(spark, odd_tables, settings)
    assert set(collect_sorted_rows(charts_df, "window_id")) == set(
        collect_sorted_rows(evaluation.example_window(spark, odd_tables), "window_id")
    )
    for chart in charts_df.collect():
        svg_root = ElementTree.parse(
            Path(settings.data_dir, "reports", "plots", chart.name)
        ).getroot()
        assert f"{chart.model} on {chart.unique_id}" in svg_root.itertext()
