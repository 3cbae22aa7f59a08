"""Storage for the run log and its experiments."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hourcast.errors import MissingInputError
from hourcast.operators.runs import FAILED, FINISHED, RUNNING, get_latest_run_states
from hourcast.runtime import create_literal_df
from hourcast.sources.tables import SCHEMAS
from hourcast.sources.workspace import Workspace


@dataclass(frozen=True)
class Run:
    """One row of the run log."""

    run_id: str
    experiment_id: int
    status: str
    start_time: datetime
    end_time: datetime | None
    params: dict[str, str]
    metrics: dict[str, float]

    def finished(self, metrics: Mapping[str, float]) -> Run:
        float_metrics = {name: float(value) for name, value in metrics.items()}
        return replace(
            self, status=FINISHED, end_time=_utc_now(), metrics=float_metrics
        )

    def failed(self, error: str) -> Run:
        return replace(
            self,
            status=FAILED,
            end_time=_utc_now(),
            params=self.params | {"error": error},
        )


class RunLog:
    """The workspace's `tracking_runs` and `experiments` tables, with the schemas of the matching input tables.

    The log is append-only: a row is added when a run starts and another when it ends.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.spark = workspace.spark
        self.runs = workspace.table("tracking_runs")
        self.experiments = workspace.table("experiments")

    def open_experiment(self, name: str) -> int:
        """Return the experiment's ID, creating the experiment with an unused ID if it doesn't exist."""
        if (
            self.experiments.exists()
            and (existing_id := find_experiment_id(self.experiments.read(), name))
            is not None
        ):
            return existing_id
        existing_dfs = [
            table.read() for table in (self.experiments, self.runs) if table.exists()
        ]
        new_id = 1 + max(
            (df.agg(F.max("experiment_id")).first()[0] or 0 for df in existing_dfs),
            default=0,
        )
        self.experiments.append(
            create_literal_df(
                self.spark, [(new_id, name, _utc_now())], SCHEMAS["experiments"]
            )
        )
        return new_id

    def start(self, experiment: str, param_sets: Iterable[dict[str, str]]) -> list[Run]:
        """Log and return a new run with status `RUNNING` for each parameter set."""
        experiment_id = self.open_experiment(experiment)
        new_runs = [
            Run(uuid.uuid4().hex, experiment_id, RUNNING, _utc_now(), None, params, {})
            for params in param_sets
        ]
        self.add(new_runs)
        return new_runs

    def add(self, runs: Iterable[Run]) -> None:
        self.runs.append(
            create_literal_df(
                self.spark, map(astuple, runs), SCHEMAS["tracking_runs"]
            ).coalesce(1)
        )

    def has_runs(self, experiment: str) -> bool:
        tables_exist = self.experiments.exists() and self.runs.exists()
        return (
            tables_exist
            and find_experiment_id(self.experiments.read(), experiment) is not None
        )

    def table(self) -> DataFrame:
        """Return the latest state of each run."""
        return get_latest_run_states(self.runs.read())

    def history(self, experiment: str) -> DataFrame:
        """Return the status history of the experiment's runs; raise if the experiment or run log doesn't exist."""
        if not (self.experiments.exists() and self.runs.exists()):
            raise MissingInputError(
                f"The experiment {experiment!r} has no runs yet; run `train` first"
            )
        return filter_runs_by_experiment(
            self.runs.read(), self.experiments.read(), experiment
        )

    def read(self, experiment: str) -> DataFrame:
        """Return the latest state of each run in the experiment."""
        return get_latest_run_states(self.history(experiment))


def find_experiment_id(experiments_df: DataFrame, name: str) -> int | None:
    row = experiments_df.filter(col("name") == name).first()
    return None if row is None else row.experiment_id


def filter_runs_by_experiment(
    runs_df: DataFrame, experiments_df: DataFrame, name: str
) -> DataFrame:
    """Return the runs of the named experiment, using a filter that is pushed down to the scan."""
    experiment_id = find_experiment_id(experiments_df, name)
    if experiment_id is None:
        raise MissingInputError(f"There is no experiment named {name!r}")
    return runs_df.filter(col("experiment_id") == experiment_id)


def _utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the log."""
    return datetime.now(UTC).replace(tzinfo=None)
