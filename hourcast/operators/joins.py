"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

BROADCAST_THRESHOLD_BYTES = 64 << 20
NUM_SALT_BUCKETS = 64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left or inner join `df` with `lookup`, which is read twice and so should be stored or checkpointed.

    The lookup is broadcast if its estimated size is at most `broadcast_bytes`. Otherwise the join is salted:
    each key's rows are spread over `NUM_SALT_BUCKETS` buckets, and the lookup is replicated for each bucket.
    """
    if _estimate_size_bytes(lookup) <= broadcast_bytes:
        return df.join(broadcast(lookup), list(join_keys), how)
    # Derive the salt from the row's content so that a retried task sends each row to the same partition.
    salted = df.withColumn("_salt", expr(f"int(pmod(xxhash64(*), {NUM_SALT_BUCKETS}))"))
    replicated_lookup = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return salted.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's estimated size is within the threshold. For joins without key skew."""
    return (
        broadcast(lookup)
        if _estimate_size_bytes(lookup) <= BROADCAST_THRESHOLD_BYTES
        else lookup
    )


def _estimate_size_bytes(lookup: DataFrame) -> int:
    return lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
