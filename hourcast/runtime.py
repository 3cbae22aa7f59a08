"""Spark session setup, shared storage, and partitioning and caching utilities used by all jobs."""

from __future__ import annotations

import io
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourcast.errors import SettingsError
from hourcast.sources import files

# Approximate upper limit on the rows that one task sorts or holds in memory.
ROWS_PER_TASK = 500_000

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_package_lock = threading.Lock()


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended options. Job results do not depend on them."""
    return (
        SparkSession.builder.appName("hourcast")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", 1000)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that Spark and Python code resolve it to the same files."""
    if files.has_scheme(path):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        if not _is_local(spark):
            raise SettingsError(
                f"Each machine has its own {path!r}; give a scheme, or file: for a shared mount"
            )
        return f"file:{Path(path).absolute()}"
    if not path.startswith("/"):
        raise SettingsError(f"Give an absolute path on {default_fs}, not {path!r}")
    return default_fs.rstrip("/") + path.rstrip("/")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`, or a temporary one in local mode."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _is_local(spark):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hourcast-"))
    return context.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/hourcast-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder, so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of a `with` block; lost partitions are recomputed."""
    # Otherwise a cached DataFrame and every table derived from it keep all shuffle partitions, however small.
    with tuned(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def tuned(spark: SparkSession, options: Mapping[str, int | bool]) -> Iterator[None]:
    """Temporarily override session options. Intended for options that affect performance but not results."""
    original_options = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.set(name, value)


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        get_default_parallelism(spark),
    )


def repartition_if_small(
    table: DataFrame, key: str, has_copies: bool = False
) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work; a large one has enough splits.

    Partitioning by `key` lets a later grouping that includes the key avoid another shuffle. It also sends all
    duplicates of a row to one core, so a small table is deduplicated as well if `has_copies` is set.
    """
    n_partitions = get_default_parallelism(table.sparkSession)
    if table.rdd.getNumPartitions() >= n_partitions:
        return table
    repartitioned_df = table.repartition(n_partitions, key)
    return repartitioned_df.distinct() if has_copies else repartitioned_df


def fits_one_partition(n_rows: int) -> bool:
    return n_rows <= ROWS_PER_TASK


def repartition_by_row_count(
    rows: DataFrame, n_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition an estimated `n_rows` rows by `keys`, targeting at most `ROWS_PER_TASK` rows per partition.

    A later grouping or window that includes the keys reuses this partitioning. Its own shuffle would use the session's
    fixed number of partitions, each of which grows with the input. Input that fits one partition is returned unchanged.
    """
    if fits_one_partition(n_rows):
        return rows
    min_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK), get_default_parallelism(rows.sparkSession)
    )
    # Round up to a power of two, so that each task's series map to few storage buckets and it writes few files.
    return rows.repartition(1 << (min_partitions - 1).bit_length(), *keys)


def with_pushdown_barrier(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so that later filters don't recompute them.

    Catalyst inlines a column's whole expression into each filter that it pushes down, but it can't push a
    filter past the generator that produces the column.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so that reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark)}.zip"
        files.write_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)
