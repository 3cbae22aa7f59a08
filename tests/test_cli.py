"""Tests for the command-line interface."""

from __future__ import annotations

import pandas as pd
import pytest

from hourcast import jobs
from hourcast.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_commands_run_end_to_end_with_shared_data_dir(
    sample_tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("HOURCAST_DATA_DIR", str(tmp_path / "data"))
    quick_run_args = [
        "--encoder-hours",
        "72",
        "--horizon-hours",
        "12",
        "--n-windows",
        "3",
        "--epochs",
        "1",
    ]
    assert main(["stage", "--tables", sample_tables]) == 0
    assert main(["preprocess"]) == 0
    assert main(["train", "--models", " basis,,", *quick_run_args]) == 0
    assert (
        main(["predict", "--models", "basis", *quick_run_args])
        == main(["score"])
        == main(["job", "error_by_step"])
        == 0
    )
    assert main(["evaluate", "--output", str(tmp_path / "compared")]) == 0
    comparison = pd.read_parquet(tmp_path / "compared")
    assert list(comparison.model[comparison.test_mae > 0]) == ["basis"]
    assert main(["show", "panel", "--output", str(tmp_path / "panel")]) == 0
    assert pd.read_parquet(tmp_path / "panel").notna().all(axis=None)
    capsys.readouterr()
    assert main(["tidy"]) == 0
    assert str(tmp_path) not in capsys.readouterr().out


def test_runs_job_by_name(odd_tables, capsys):
    assert main(["job", "request_counts", "--tables", odd_tables]) == 0
    assert "/forecast" in capsys.readouterr().out


def test_lists_all_jobs_with_summaries(capsys):
    assert main(["jobs"]) == 0
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(jobs.all_jobs())
    assert all(summary.endswith(".") for summary in summaries.values())


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["preprocess"], "No file in"),
        (["train"], "run `preprocess` first"),
        (["train", "--models", "psychic"], "Unknown model psychic"),
        (["train", "--epochs", "0"], "epochs must be at least 1"),
        (["evaluate"], "run `train` first"),
        (["show", "nothing"], "No table 'nothing' is stored"),
        (["score"], "run `predict` first"),
        (["job", "target_gaps"], "give the folder of the tables"),
        (
            ["job", "request_counts", "--tables", ".", "--stations", "1"],
            "can't be limited to stations",
        ),
        (["job", "nothing", "--tables", "."], "no job named 'nothing'"),
    ],
)
def test_usage_errors_are_reported_on_stderr(tmp_path, capsys, arguments, message):
    assert main([*arguments, "--data-dir", str(tmp_path)]) == 1
    assert message in capsys.readouterr().err
