"""Read WARC files (ISO 28500) into raw records, and parse the records into typed captures."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from hourcast.llm.arrays import let
from hourcast.runtime import with_pushdown_barrier, ship_package

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_RECORDS_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("record", pa.binary()),
        ("error", pa.string()),
    ]
)
_BATCH_BYTES = 8 << 20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per `record`, with its file `path` and uncompressed `offset`.

    A task holds one compressed file at a time. A truncated or corrupt file yields the records before the failure,
    followed by one row with a null record and the `error` message.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for row in _iter_records(content.as_buffer()):
                    rows.append(row | {"path": file_path})
                    buffered_bytes += len(row.get("record", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    ship_package(spark)
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(
        split_archives, "path string, offset bigint, record binary, error string"
    )


def parse_captures(records: DataFrame) -> DataFrame:
    """Parse each `record` into `record_id`, `warc_type`, `url`, `date`, `profile` and a `truncated` flag.

    Also extracts the `status`, `headers` and `payload` of the enclosed HTTP response. `headers` lists each `name`
    and `value` in order, and `payload` is the raw body. A record is truncated if the crawler flagged it as such or
    it is shorter than its declared length. Fields that can't be read from a null or malformed record are null.
    """
    record = col("record").cast("binary")
    with_header = with_pushdown_barrier(
        records.select(record.alias("record")), {"head": _extract_header_block(record)}
    )
    block = substr("record", octet_length("head") + len(_BLANK_LINE) + 1)
    parsed = with_pushdown_barrier(
        with_header,
        {
            "fields": _parse_header_fields(col("head")),
            "http": _extract_header_block(block),
        },
    )

    def get_field(name: str) -> Column:
        return get_header(col("fields"), name)

    content_length = get_field("Content-Length").try_cast("int")
    status = regexp_extract(
        col("http").cast("string"), r"^HTTP/[\d.]+ +(\d{3})\b", 1
    ).try_cast("int")
    payload = substr(
        substr(block, lit(1), content_length),
        octet_length("http") + len(_BLANK_LINE) + 1,
    )
    is_incomplete = coalesce(octet_length(block) < content_length, lit(True))
    return parsed.select(
        btrim(get_field("WARC-Record-ID"), lit("<>")).alias("record_id"),
        lower(get_field("WARC-Type")).alias("warc_type"),
        btrim(get_field("WARC-Target-URI"), lit("<>")).alias("url"),
        when(
            get_field("WARC-Date").endswith("Z"),
            get_field("WARC-Date").try_cast("timestamp"),
        ).alias("date"),
        get_field("WARC-Profile").alias("profile"),
        (get_field("WARC-Truncated").isNotNull() | is_incomplete).alias("truncated"),
        status.alias("status"),
        when(status.isNotNull(), _parse_header_fields(col("http"))).alias("headers"),
        when(status.isNotNull(), payload).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null if there is none."""
    return get(
        F.filter(headers, lambda entry: lower(entry["name"]) == name.lower()), 0
    )["value"]


def _extract_header_block(message: Column) -> Column:
    """Return the bytes before the first blank line. The casts are zero-copy and lossless, even for invalid UTF-8."""
    return substring_index(message.cast("string"), _BLANK_LINE.decode(), 1).cast(
        "binary"
    )


def _parse_header_fields(header_block: Column) -> Column:
    """Unfold continuation lines and parse each `name: value` line into a struct."""

    def parse_line(line: Column) -> Column:
        return let(
            split(line, ":", 2),
            lambda parts: struct(
                parts[0].alias("name"), btrim(parts[1], lit(" \t")).alias("value")
            ),
        )

    unfolded = regexp_replace(
        make_valid_utf8(header_block.cast("string")), r"\r\n[ \t]+", " "
    )
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\s:]+:[^\r\n]*)")), parse_line
    )


def _iter_records(content: pa.Buffer) -> Iterator[dict]:
    stream = pa.BufferReader(content)
    stream = (
        gzip.GzipFile(fileobj=stream)
        if content[:2].to_pybytes() == b"\x1f\x8b"
        else io.BufferedReader(stream)
    )
    offset = 0
    try:
        while first_line := stream.readline():
            if first_line.strip():
                yield {"offset": offset, "record": _read_record(first_line, stream)}
            offset = stream.tell()
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"offset": offset, "error": str(error)}


def _read_record(first_line: bytes, stream: io.BufferedIOBase) -> bytes:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("No WARC record starts here")
    lines = [first_line]
    while lines[-1].rstrip(b"\r\n"):
        lines.append(stream.readline())
    header_block = b"".join(lines)
    length_match = _CONTENT_LENGTH_PATTERN.search(header_block)
    if length_match is None:
        raise ValueError("The record has no Content-Length")
    block = stream.read(int(length_match[1]))
    if len(block) < int(length_match[1]):
        raise ValueError("The file ends inside a record")
    return header_block + block
