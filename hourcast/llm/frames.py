"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hourcast.errors import SettingsError
from hourcast.llm.texts import Words, chunks
from hourcast.runtime import new_scratch_path, ship_package


def require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def map_texts(
    text: Column | str,
    func: Callable[[pa.LargeStringArray], pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF.

    `func` receives a chunk of texts and returns one value per text. Nulls are passed as empty strings.
    """

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts)])

    ship_package(SparkSession.active())
    return arrow_udf(map_batch, return_type)(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def word_count(text: Column | str) -> Column:
    """Return the number of words in each text, or 0 for null."""
    return map_texts(text, lambda chunk: pa.array(Words.of(chunk).counts), "bigint")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def sample_ids(
    df: DataFrame, limit: int, seed: int, rate: Column | None = None
) -> DataFrame:
    """Return a deterministic sample of at most `limit` distinct `doc_id` values, with a broadcast hint.

    `rate` is the per-row sampling probability, uniform by default. Rows are filtered before the shuffle, so
    only about twice the limit are ever sorted.
    """
    ids = df.filter(col("doc_id").isNotNull())
    priority = uniform(seed, "doc_id") / (
        lit(limit / max(ids.count(), 1)) if rate is None else rate
    )
    candidates = (
        ids.filter(priority < 2)
        .groupBy("doc_id")
        .agg(F.min(priority).alias("priority"))
    )
    return broadcast(
        candidates.orderBy("priority", "doc_id").limit(limit).select("doc_id")
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Aggregate to one row per group, for joining back to a DataFrame whose join keys may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle. The keys are therefore returned
    as aggregates, which forces Spark to reshuffle this small side instead of reusing its partitioning.
    """
    grouped = df.groupBy(*(col(key).alias(f"_{key}") for key in keys))
    aggregates = {key: F.min(key) for key in keys} | values
    return grouped.agg(
        *(value.alias(name) for name, value in aggregates.items())
    ).select(*aggregates)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group to one task. Keys must be non-null."""
    return df.join(aggregate_for_skew_join(df, keys, **values), list(keys))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory as Parquet and read it back.

    Unlike a checkpoint, this also resets Spark's size estimates, which grow without bound in iterative joins.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_preserving_columns(
    df: DataFrame, input_cols: Sequence[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transformation that reads and may modify `input_cols`, and return exactly the columns of `df`.

    The remaining columns are packed into a struct, so columns added by the transformation cannot overwrite them.
    """
    other_cols = [name for name in df.columns if name.lower() not in input_cols]
    packed = (
        [
            struct(*(struct("*")[name].alias(name) for name in other_cols)).alias(
                "_others"
            )
        ]
        if other_cols
        else []
    )
    output_cols = (
        (col("_others")[name] if name in other_cols else col(name)).alias(name)
        for name in df.columns
    )
    return func(df.select(*input_cols, *packed)).select(*output_cols)
