"""Read and write folders of files as DataFrames with `name` and `content` columns.

A name is the file's path relative to the folder. Characters that Hadoop can't list or treats as hidden, and
anything that could allow path traversal, are percent-encoded on write and decoded on read.

Spark's file sources skip zero-byte files, so writing one also writes a marker file of the same name to a
sibling folder. This lets Spark handle all file listing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    try_url_decode,
)

from hourcast.errors import MissingInputError
from hourcast.runtime import (
    get_default_parallelism,
    create_literal_df,
    qualify_path,
    ship_package,
    tuned,
)
from hourcast.sources import files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UNSAFE_NAME_PATTERN = re.compile(r"[%:\\*?\[\]{}\x00-\x1f]|(?<![^/])[._/]|[_/]\Z")


def write_files(
    files_df: DataFrame, folder: str, staging_folder: str, flat: bool = False
) -> int:
    """Write each row's `content` to its `name` under `folder` from the executors, and return the file count.

    Each file is written to `staging_folder` and then renamed, so `folder` never contains a partial file and task
    retries are idempotent. Files whose content is unchanged are not rewritten. If `flat` is set, slashes in
    names are encoded instead of creating subfolders.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                encoded_name = _encode_file_name(name.as_py(), flat)
                content_bytes = content.as_py()
                if not content_bytes:
                    _write_if_changed(
                        f"{_get_empty_marker_folder(folder)}/{encoded_name}",
                        b"empty",
                        staging_folder,
                    )
                _write_if_changed(
                    f"{folder}/{encoded_name}", content_bytes, staging_folder
                )
            yield pa.record_batch({"n_files": [batch.num_rows]})

    ship_package(files_df.sparkSession)
    files.make_folder(folder)
    counts_df = files_df.selectExpr("name", "CAST(content AS BINARY)").mapInArrow(
        write_batches, "n_files bigint"
    )
    return counts_df.selectExpr("coalesce(sum(n_files), 0)").first()[0]


def small_file_read_options(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for small files; by default Spark starts a task per folder and per 32 files."""
    options = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_default_parallelism(
            spark
        ),
        "spark.sql.files.openCostInBytes": 64 << 10,
    }
    return tuned(spark, options)


def read_files(spark: SparkSession, folder: str, patterns: Sequence[str]) -> DataFrame:
    """Recursively read the files under `folder` whose base name matches one of the glob `patterns`.

    The `length` and `modified` columns are available without opening a file. Raises `MissingInputError` if none match.
    """
    files_df = _scan_files(spark, qualify_path(spark, folder), patterns)
    if files_df.select("name").isEmpty():
        raise MissingInputError(f"No file in {folder} matches {' or '.join(patterns)}")
    return files_df


def has_unexpected_files(expected_df: DataFrame, folder: str) -> bool:
    """Return whether `folder` contains a file that is not in the `name` column of `expected_df`."""
    if not files.exists(folder):
        return False
    with small_file_read_options(expected_df.sparkSession):
        return (
            not _scan_files(expected_df.sparkSession, folder, ["*"])
            .select("name")
            .join(expected_df, "name", "left_anti")
            .isEmpty()
        )


def stream_files(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str],
    files_per_batch: int | None,
) -> DataFrame:
    """Stream the files that `read_files` would read, emitting each once regardless of its age."""
    folder = qualify_path(spark, folder)
    options = _build_glob_options(patterns) | {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch

    def load_stream(path: str) -> DataFrame:
        files.make_folder(path)
        return _decode_file_names(
            spark.readStream.load(path, "binaryFile", _BINARY_FILE_SCHEMA, **options),
            path,
        )

    return load_stream(folder).union(
        _markers_to_empty_files(load_stream(_get_empty_marker_folder(folder)))
    )


def _scan_files(spark: SparkSession, folder: str, patterns: Sequence[str]) -> DataFrame:
    def load(path: str) -> DataFrame:
        return _decode_file_names(
            spark.read.load(path, "binaryFile", **_build_glob_options(patterns)), path
        )

    files_df = (
        load(folder)
        if files.exists(folder)
        else _decode_file_names(
            create_literal_df(spark, [], _BINARY_FILE_SCHEMA), folder
        )
    )
    if not files.exists(_get_empty_marker_folder(folder)):
        return files_df
    # Ignore stale markers: an empty file may since have been overwritten with content.
    return files_df.union(
        _markers_to_empty_files(load(_get_empty_marker_folder(folder))).join(
            files_df.select("name"), "name", "left_anti"
        )
    )


def _write_if_changed(path: str, content: bytes, staging_folder: str) -> None:
    if not files.exists(path) or files.read_bytes(path) != content:
        files.write_bytes(path, content, staging_folder)


def _get_empty_marker_folder(folder: str) -> str:
    return f"{folder}.empty"


def _markers_to_empty_files(markers_df: DataFrame) -> DataFrame:
    return markers_df.withColumns({"content": lit(b""), "length": lit(0)})


def _build_glob_options(patterns: Sequence[str]) -> dict:
    return {
        "pathGlobFilter": "{" + ",".join(patterns) + "}",
        "recursiveFileLookup": True,
    }


def _encode_file_name(name: str, flat: bool) -> str:
    encoded_name = _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
    return encoded_name.replace("/", "%2F") if flat else encoded_name


def _decode_file_names(files_df: DataFrame, folder: str) -> DataFrame:
    depth = len([segment for segment in folder.split("/") if segment])
    encoded_name = regexp_replace("path", f"^([^/]+/+){{{depth}}}", "")
    decoded_name = try_url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    modified = col("modificationTime").alias("modified")
    return files_df.select(
        coalesce(decoded_name, encoded_name).alias("name"),
        "content",
        "length",
        modified,
    )
