"""Helpers for comma-separated lists and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    regexp_replace,
    sha2,
    split,
    transform,
    when,
)

# Matches the characters removed by Python's `str.strip`, so `split_list` and `split_list_column` agree.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def split_list(text: str) -> list[str]:
    """Split a comma-separated string, trimming whitespace and dropping empty items."""
    return list(filter(None, map(str.strip, text.split(","))))


def split_list_column(text: Column | str) -> Column:
    """Split a comma-separated string column using the same rules as `split_list`."""
    trim_pattern = rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z"
    return array_remove(
        transform(
            split(text, ","), lambda item: regexp_replace(item, trim_pattern, "")
        ),
        "",
    )


def file_stem(key: Column) -> Column:
    """Return the key as a file stem if it is short and filename-safe, otherwise its SHA-256 hash."""
    return when(key.rlike(r"\A\p{Alnum}[\w-]{0,62}\z"), key).otherwise(sha2(key, 256))
