"""Fixtures shared by all tests. TEST_DATA_DIR must point to the directory containing the sample tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hourcast.runtime import session_builder
from hourcast.settings import Settings
from hourcast.sources import files
from hourcast.sources.workspace import Workspace
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session with task retries and a DST-observing time zone, which must not affect any result."""
    session = (
        session_builder()
        .master("local[4,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_tables"))


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case input tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(tmp_path: Path) -> Settings:
    return Settings(data_dir=str(tmp_path / "data"))


@pytest.fixture
def workspace(spark: SparkSession, settings: Settings) -> Workspace:
    return Workspace.open(spark, settings)


@pytest.fixture
def stop_at_commit() -> Callable[[int], AbstractContextManager[None]]:
    """Provide a context manager that fails a job just before its n-th table commit, after the files are written."""

    @contextmanager
    def inject_commit_failure(commit_number: int) -> Iterator[None]:
        commit_counter = count(1)
        original_write_text = files.write_text

        def write_or_fail(path: str, text: str) -> None:
            if "/commits/" in path and next(commit_counter) == commit_number:
                raise OSError("stopped by the test")
            original_write_text(path, text)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "write_text", write_or_fail)
            yield

    return inject_commit_failure
