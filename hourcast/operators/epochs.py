"""Parse and summarize training metrics logs: sparse CSV files whose columns vary between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nullif, regexp_extract, split

from hourcast.functions.numbers import (
    DIGITS_PATTERN,
    SCIENTIFIC_PATTERN,
    finite_or_null,
    parse_number,
)
from hourcast.runtime import with_pushdown_barrier

# Training stops after this many consecutive validations without improvement.
EARLY_STOPPING_PATIENCE = 3

LOGGED_METRICS = (
    "train_loss_step",
    "train_loss_epoch",
    "val_loss",
    "val_mae",
    "val_rmse",
    "val_mape",
    "val_smape",
    "val_mase",
)
LINE_SCHEMA = (
    "log_path string, line_no int, family string, version bigint, epoch int, step bigint, "
    + ", ".join(f"{name} double" for name in LOGGED_METRICS)
)

_LOG_PATH_PATTERN = r"\Amodels/([^/]+)_logs/version_([0-9]+)/metrics\.csv\z"


def parse_logs(logs: DataFrame) -> DataFrame:
    """Parse the valid lines of log files (`log_path`, `content`) into `LINE_SCHEMA`, plus `validated`.

    Columns are matched case-insensitively by header name. A line is valid if it ends in a line feed, has as
    many fields as the header, and has integers for epoch and step. Unparseable or non-finite metrics become
    null; `validated` indicates whether the raw `val_loss` field was non-empty.
    """
    fields = ("epoch", "step", *LOGGED_METRICS)

    def extract_path_group(group: int) -> Column:
        return nullif(regexp_extract("log_path", _LOG_PATH_PATTERN, group), lit(""))

    index_exprs = (
        f"int(array_position(names, '{name}')) - 1 AS {name}_at" for name in fields
    )
    lines = (
        logs.withColumns(
            {
                "family": extract_path_group(1),
                "version": extract_path_group(2).try_cast("bigint"),
            }
        )
        .selectExpr("*", r"split(replace(content, '\r\n', '\n'), '\n') AS lines")
        .selectExpr(
            "*", "size(lines) AS n_lines", "split(lower(lines[0]), ',') AS names"
        )
        .selectExpr("*", "size(names) AS n_fields", *index_exprs)
        .selectExpr("*", "posexplode(lines) AS (index, line)")
        .filter("index BETWEEN 1 AND n_lines - 2")
    )
    complete_lines = with_pushdown_barrier(
        lines, {"fields": split("line", ",")}
    ).filter("size(fields) = n_fields")
    raw_values = {name: expr(f"get(fields, {name}_at)") for name in fields}
    return complete_lines.select(
        "log_path",
        expr("index + 1 AS line_no"),
        "family",
        "version",
        parse_number(raw_values["epoch"], DIGITS_PATTERN, "int").alias("epoch"),
        parse_number(raw_values["step"], DIGITS_PATTERN, "bigint").alias("step"),
        *(
            finite_or_null(
                parse_number(raw_values[name], SCIENTIFIC_PATTERN, "double")
            ).alias(name)
            for name in LOGGED_METRICS
        ),
        (raw_values["val_loss"] != "").alias("validated"),
    ).dropna(subset=["epoch", "step"])


def summarize_epochs(lines: DataFrame) -> DataFrame:
    """Return one row per run and epoch with the mean step loss and the last logged epoch-level metrics."""
    epoch_metrics = ("train_loss_epoch", "val_loss", "val_mae", "val_rmse", "val_mase")
    return lines.groupBy("log_path", "epoch").agg(
        expr("max(step) AS last_step"),
        expr("count(train_loss_step) AS n_step_losses"),
        expr("avg(train_loss_step) AS mean_step_loss"),
        *(
            expr(f"max_by({name}, nvl2({name}, line_no, NULL)) AS {name}")
            for name in epoch_metrics
        ),
    )


def get_best_and_last_validations(lines: DataFrame, log_paths: DataFrame) -> DataFrame:
    """Return the lowest-loss validation (earliest on ties) and the last validation for each of `log_paths`."""
    best_order = "nvl2(val_loss, struct(val_loss, line_no), NULL)"
    last_order = "line_no"
    return (
        lines.filter("val_loss IS NOT NULL")
        .unionByName(log_paths, allowMissingColumns=True)
        .groupBy("log_path")
        .agg(
            expr("count(val_loss) AS n_validations"),
            expr(f"min_by(epoch, {best_order}) AS best_epoch"),
            expr(f"min_by(step, {best_order}) AS best_step"),
            expr("min(val_loss) AS best_val_loss"),
            expr(f"max_by(epoch, {last_order}) AS last_epoch"),
            expr(f"max_by(val_loss, {last_order}) AS last_val_loss"),
        )
    )


def replay_early_stopping(
    lines: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Simulate early stopping for each run with a validation: the stop epoch, reason and validations saved.

    A run stops at a non-finite loss, or after `patience` consecutive validations without improvement.
    """
    run_window = "PARTITION BY log_path ORDER BY line_no"
    running_min_template = f"min(val_loss) OVER ({run_window} ROWS BETWEEN UNBOUNDED PRECEDING AND {{}} PRECEDING)"
    # The running minimum is unchanged over the last `patience` losses if and only if none of them improved.
    reason_sql = f"""CASE
        WHEN val_loss IS NULL THEN 'not_finite'
        WHEN {running_min_template.format(0)} = {running_min_template.format(patience)} THEN 'patience'
    END"""
    validations = lines.filter("validated").selectExpr(
        "log_path",
        "epoch",
        f"row_number() OVER ({run_window}) AS number",
        f"{running_min_template.format(0)} AS lowest",
        f"{reason_sql} AS reason",
    )
    stop_number_sql = "nvl2(reason, number, NULL)"
    return validations.groupBy("log_path").agg(
        expr(f"min_by(epoch, {stop_number_sql}) AS stop_epoch"),
        expr(f"min_by(reason, {stop_number_sql}) AS reason"),
        expr(f"coalesce(count(*) - min({stop_number_sql}), 0) AS n_saved"),
        expr(
            f"IF(count(reason) > 0, min_by(lowest, {stop_number_sql}), min(lowest)) AS best_val_loss"
        ),
    )
