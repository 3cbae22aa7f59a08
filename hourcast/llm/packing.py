"""Best-fit packing of documents into variable-length training sequences.

Implements best-fit decreasing for bins of variable size and cost (Crainic et al., 2011). Pieces are processed
longest first, and each is assigned to the open sequence with the tightest fit. If none fits, a new sequence is
opened at the capacity with the lowest cost per token that can hold the piece. Finally, each sequence is downsized to
the cheapest capacity that holds its contents. Pieces are hash-partitioned into bounded pools, packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
)

from hourcast.llm.frames import require
from hourcast.operators.ranges import explode_range
from hourcast.runtime import checkpoint, ship_package

_PIECES_SCHEMA = "doc_id bigint, copy bigint, start bigint, length int"
_PLACEMENT_SCHEMA = f"sequence_id bigint, capacity int, offset int, {_PIECES_SCHEMA}"


def training_costs(
    capacities: Iterable[int], overhead: int = 128, attention_span: int = 32_768
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each capacity.

    The cost is the token count (including padding), plus a fixed `overhead` that favours long sequences, plus a
    quadratic attention term that favours short ones. That term equals the token count at length `attention_span`.
    """
    return {
        capacity: overhead + capacity + capacity**2 / attention_span
        for capacity in capacities
    }


DEFAULT_COSTS = training_costs((512, 1_024, 2_048, 4_096, 8_192))


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    length_col: str = "n_tokens",
    pool_size: int = 10_000,
) -> DataFrame:
    """Pack all document tokens into sequences and return one row per placed piece.

    A piece covers `length` tokens of `doc_id` beginning at `start`. It is placed at `offset` in sequence
    `sequence_id`, which holds `capacity` tokens. Only documents longer than the largest capacity are split, into
    pieces of that length plus a remainder. Documents with a null or zero length are skipped. Duplicate rows are all
    packed and numbered from 0 in `copy`; a null id is treated like any other. Ties are broken by id, so the result
    is deterministic on any cluster. Other columns are ignored, and empty input returns no rows.

    Args:
        costs: Mapping from each allowed sequence length to its cost.
        length_col: Name of the column holding each document's token count.
        pool_size: Approximate number of pieces packed together. Each pool leaves a few sequences partially filled.
    """
    require(
        bool(costs) and min(*costs, *costs.values(), pool_size) > 0,
        "Capacities, costs and pools must be positive",
    )
    ship_package(docs.sparkSession)
    max_capacity, costs = max(costs), dict(costs)
    sizes = docs.select(
        col("doc_id").cast("bigint"), col(length_col).cast("bigint")
    ).toDF("doc_id", "size")
    doc_counts = checkpoint(
        sizes.groupBy("doc_id", "size").agg(count("*").alias("copies"))
    ).filter("size > 0")
    doc_counts = doc_counts.selectExpr(
        "*", f"(size + {max_capacity - 1}) div {max_capacity} AS cuts"
    )
    n_pools = math.ceil(
        (doc_counts.agg(expr("sum(copies * cuts)")).first()[0] or 1) / pool_size
    )

    pieces = explode_range(
        doc_counts, lit(0), expr("copies * cuts - 1"), "number"
    ).selectExpr(
        "doc_id",
        "number div cuts AS copy",
        f"number % cuts * {max_capacity} AS start",
        f"int(least(size - number % cuts * {max_capacity}, {max_capacity})) AS length",
        f"pmod(xxhash64(doc_id, size, number), {n_pools}) AS pool",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("copy", "doc_id", "start")),
            ]
        )
        bins, offsets, capacities = pack_best_fit(pool["length"].to_pylist(), costs)
        placements = {
            "sequence_id": bins * n_pools + pool["pool"].to_numpy(),
            "capacity": capacities[bins].astype(np.int32),
            "offset": offsets.astype(np.int32),
        }
        return pa.table(
            placements
            | {name: pool[name] for name in ("doc_id", "copy", "start", "length")}
        )

    return pieces.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA)


def group_into_sequences(placements: DataFrame) -> DataFrame:
    """Group `pack_documents` output into one row per sequence, with `capacity`, `padding` and ordered `pieces`."""
    return placements.groupBy("sequence_id", "capacity").agg(
        (col("capacity") - F.sum("length")).alias("padding"),
        sort_array(
            collect_list(struct("offset", "doc_id", "copy", "start", "length"))
        ).alias("pieces"),
    )


def build_padded_sequences(
    placements: DataFrame, tokenized: DataFrame, pad_id: int
) -> DataFrame:
    """Build training sequences with `tokens` padded to capacity and the `lengths` of their pieces.

    `tokenized` must have one row per `doc_id`, with its `tokens`. The lengths define the attention boundaries.
    """
    pieces = placements.join(
        tokenized.selectExpr("doc_id AS owner", "tokens"), expr("doc_id <=> owner")
    )
    piece = expr(
        "struct(offset, length, slice(tokens, int(start) + 1, length) AS tokens)"
    )
    sequences = pieces.groupBy("sequence_id", "capacity").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    padding = array_repeat(
        lit(pad_id), col("capacity") - size(flatten("pieces.tokens"))
    )
    tokens = concat(flatten("pieces.tokens"), padding).alias("tokens")
    return sequences.select(
        "sequence_id", tokens, col("pieces.length").alias("lengths")
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces in the given order. Return each piece's bin and offset, and each bin's final capacity."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bins, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(
                capacity for capacity in by_unit_cost if capacity >= length
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    final_capacities = [
        next(capacity for capacity in by_cost if capacity >= load) for load in bin_loads
    ]
    return (
        np.array(bins, np.int64),
        np.array(offsets, np.int64),
        np.array(final_capacities, np.int64),
    )
