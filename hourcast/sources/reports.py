"""Write model comparison reports in Markdown and CSV."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    format_string,
    lit,
    transform,
    when,
)

from hourcast.functions.numbers import finite_or_null
from hourcast.operators.runs import METRICS, finished, lineup
from hourcast.runtime import create_literal_df
from hourcast.sources import files

# Report title, columns and file names.
TITLE = "# Model comparison (latest runs)"
COLUMNS = ("model", "run_id", *METRICS)
CSV_NAME = "model_comparison.csv"
MARKDOWN_NAME = "MODEL_COMPARISON.md"


def render_markdown_report() -> Column:
    """Render the `lineup` column as a titled Markdown table; null and non-finite values become empty cells."""

    def format_row(entry: Column) -> Column:
        metric_values = (finite_or_null(entry[name]) for name in METRICS)
        formatted_metrics = (
            when(value.isNotNull(), format_string("%.6f", value))
            for value in metric_values
        )
        cells = array_join(
            array(entry["model"], entry["run_id"], *formatted_metrics), " | ", ""
        )
        return format_string("| %s |", cells)

    header = f"{TITLE}\n\n| {' | '.join(COLUMNS)} |\n{'|---' * len(COLUMNS)}|"
    return concat_ws("\n", lit(header), transform("lineup", format_row))


def write_comparison(
    runs_df: DataFrame,
    models: Sequence[str],
    folder: str,
    extra_metrics: Sequence[str] = (),
) -> DataFrame:
    """Compare the models' latest finished runs, overwrite both reports in `folder`, and return the comparison."""
    metrics = (*extra_metrics, *METRICS)
    comparison = (
        lineup(finished(runs_df, metrics), [], models)
        .withColumn("report", render_markdown_report())
        .first()
    )
    csv_buffer = io.StringIO()
    writer = csv.DictWriter(
        csv_buffer, COLUMNS, extrasaction="ignore", lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(entry.asDict() for entry in comparison.lineup)
    files.write_text(f"{folder}/{CSV_NAME}", csv_buffer.getvalue())
    files.write_text(f"{folder}/{MARKDOWN_NAME}", comparison.report + "\n")
    column_types = {
        "position": "int",
        "model": "string",
        "run_id": "string",
    } | dict.fromkeys(metrics, "double")
    rows = [[entry[name] for name in column_types] for entry in comparison.lineup]
    return create_literal_df(
        runs_df.sparkSession, rows, ", ".join(map(" ".join, column_types.items()))
    )
