"""Tests for the corpus query CLI."""

from __future__ import annotations

import pytest

from hourcast.llm.__main__ import main


def test_runs_query_by_name_and_reports_missing_table(
    spark, sample_tables, tmp_path, capsys
):
    assert (
        main(
            [
                "repeated_passages",
                "--tables",
                sample_tables,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).filter("n_removed > 0").count() > 0
    )
    assert main(["nearest_vectors", "--tables", str(tmp_path)]) == 1
    assert "embeddings is missing" in capsys.readouterr().err


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "85%" in capsys.readouterr().out
