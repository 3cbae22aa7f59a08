"""Array helpers that Spark doesn't provide, composed from its built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)
