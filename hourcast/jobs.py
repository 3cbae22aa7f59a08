"""Job registry used by the CLI and schedulers to look up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourcast.errors import SettingsError
from hourcast.plans import (
    baselines,
    datasets,
    evaluation,
    forecasting,
    ingestion,
    monitoring,
    preparation,
    serving,
    tracking,
    training,
    user_models,
)
from hourcast.settings import DEFAULTS, Settings
from hourcast.streaming import readings, results, service

Job = Callable[..., DataFrame]

_MODULES = (
    ingestion,
    preparation,
    datasets,
    baselines,
    training,
    forecasting,
    user_models,
    evaluation,
    tracking,
    serving,
    monitoring,
    readings,
    service,
    results,
)

# Jobs whose input can't be filtered by station.
_JOBS_WITHOUT_STATIONS = {
    ingestion.archive_audit,
    preparation.repair_panel,
    forecasting.mixed_unit_forecast,
    serving.answer_forecast_requests,
    serving.forecast_request_rows,
    *(
        job
        for module in (tracking, monitoring, service, results)
        for job in module.JOBS
    ),
}


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in pipeline order."""
    return {job.__name__: job for module in _MODULES for job in module.JOBS}


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def run_job(
    name: str, spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the named job on the input tables, passing `settings` if the job accepts them.

    If `tables` is None, jobs that use the panel, predictions or run log read them from `settings.data_dir`.
    """
    job = all_jobs().get(name)
    if job is None:
        raise SettingsError(
            f"There is no job named {name!r}; `hourcast jobs` lists them"
        )
    if settings.stations and job in _JOBS_WITHOUT_STATIONS:
        raise SettingsError(f"The job {name} can't be limited to stations")
    accepts_settings = "settings" in inspect.signature(job).parameters
    return job(spark, tables, settings) if accepts_settings else job(spark, tables)
