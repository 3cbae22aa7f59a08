"""Strict numeric parsing, with missing values always represented as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, when

# Accepted numeric formats. A plain cast would also accept strings such as '1d', '0x1p3' and 'inf'.
DIGITS_PATTERN = r"[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
SCIENTIFIC_PATTERN = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null unless it fully matches `pattern` and fits the type."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None))
