"""Mix sources by target weight into shuffled shards that each approximate the overall source distribution.

Each source is a stream of documents in a seeded order, repeated for as many epochs as needed and truncated at
its target size. The stream is split into roughly equal blocks, which gives the source an exact block quota.
A splitting tree assigns the blocks to shards, and each shard is shuffled independently.

Only sizes are aggregated by source. Texts are partitioned by block and shard, so a dominant source causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    struct,
)

from hourcast.llm.frames import require, materialize, uniform
from hourcast.llm.splitting import MAX_BLOCKS, get_shard_blocks
from hourcast.runtime import get_default_parallelism, create_literal_df, ship_package

# Limit the number of sources because the table of sources is broadcast.
MAX_SOURCES = 100_000

_CUTOFF_SCHEMA = "stream int, cut double, late_fits array<double>"


@dataclass(frozen=True)
class SourcePlan:
    """The sampling plan for one source.

    Attributes:
        source: The source name; null is treated as a regular source.
        n_documents: The number of documents in the source.
        size: The total size of those documents.
        target: The size to sample, including repeats.
        epochs: The number of full passes over the source.
        cut: The cutoff for the final partial epoch. Documents whose sort key (`place`, from 0 to 1) is below it
            are sampled one extra time.
        late_fits: Sort keys of documents past the cutoff that fit the remaining budget and are also sampled
            one extra time.
    """

    source: str | None
    n_documents: int
    size: int
    target: float
    epochs: int
    cut: float = 0.0
    late_fits: tuple[float, ...] = ()


@dataclass(frozen=True)
class MixPlan:
    """The per-source plans, sorted by name with null last, and the seed for all sampling and shuffling."""

    sources: tuple[SourcePlan, ...]
    seed: int


def source_sizes(docs: DataFrame) -> dict[str | None, tuple[int, int]]:
    """Return the total `size` and document count per `source`, sorted by name in code point order, null last."""
    by_source = docs.groupBy(col("source").cast("string")).agg(
        F.sum(greatest("size", lit(0))), F.count("*")
    )
    rows = by_source.limit(MAX_SOURCES + 1).collect()
    require(len(rows) <= MAX_SOURCES, f"A mix takes at most {MAX_SOURCES} sources")
    return {
        name: (size, count)
        for name, size, count in sorted(rows, key=lambda row: (row[0] is None, row[0]))
    }


def allocate_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_epochs: float
) -> np.ndarray:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    limits = max_epochs * sizes.astype(np.float64)
    is_active = weights > 0
    targets = np.zeros(len(sizes))
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        over_limit = targets > limits
        if not over_limit.any():
            break
        targets[over_limit], is_active = limits[over_limit], is_active & ~over_limit
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan how many times to sample each document from `doc_id`, `source` and an integer `size`, such as word count.

    Documents are never split, so a source misses its target by at most half a document, and usually by much less.
    A null or negative size counts as 0. Rows with the same `doc_id`, including null, are sampled together.
    `docs` is scanned three times, so checkpoint it if the sizes are expensive to compute.

    Args:
        weights: The relative weight of each source. Unlisted sources are excluded.
        total: The target size of the mix. Defaults to the total size of all documents.
        max_epochs: The maximum number of times a document is sampled.
    """
    require(
        all(0 <= weight < math.inf for weight in weights.values()),
        "Weights must be finite and not negative",
    )
    require(
        max_epochs >= 1 and (total or 0) >= 0 and seed >= 0,
        "Epochs must be positive, total and seed not negative",
    )
    ship_package(docs.sparkSession)
    stats = source_sizes(docs)
    sizes, counts = np.array(list(stats.values()), np.int64).reshape(-1, 2).T
    source_weights = np.array([weights.get(name, 0) for name in stats], np.float64)
    targets = allocate_targets(
        sizes, source_weights, sizes.sum() if total is None else total, max_epochs
    )
    epochs, remainders = np.divmod(targets, np.maximum(sizes, 1))

    n_cells = (math.ceil(math.sqrt(count) / 16) for count in counts)
    streams = zip(range(len(stats)), stats, remainders.tolist(), n_cells, strict=True)
    budgets = create_literal_df(
        docs.sparkSession, streams, "stream int, name string, rest double, n_cells int"
    )
    cutoffs = {
        row.stream: (row.cut, tuple(row.late_fits))
        for row in _compute_epoch_cutoffs(docs, budgets, seed).collect()
    }
    plans = zip(
        stats,
        counts.tolist(),
        sizes.tolist(),
        targets.tolist(),
        epochs.astype(int).tolist(),
        strict=True,
    )
    return MixPlan(
        tuple(SourcePlan(*plan, *cutoffs.get(i, ())) for i, plan in enumerate(plans)),
        seed,
    )


def mix_sources(
    docs: DataFrame,
    plan: MixPlan,
    shard_size: int | None = None,
    blocks_per_shard: int = 64,
) -> DataFrame:
    """Return one row per sampled copy of a document, with its zero-based `epoch`, `shard` and `position` in the shard.

    The result depends only on the rows and the arguments, so it is reproducible on any cluster. Null and empty
    texts are sampled like any other, and duplicate rows are not deduplicated. A source of size 0 or an empty input
    yields no rows. Documents are never truncated, and all their other columns are preserved.

    Args:
        shard_size: The approximate shard size, in the plan's units. Each shard is sorted by one task. Defaults to
            one million or, to limit the shard count of large mixes, 50 times the square root of the mix size.
        blocks_per_shard: Higher values bring each shard's source distribution closer to that of the mix.
    """
    if shard_size is None:
        shard_size = max(
            1_000_000,
            50 * math.isqrt(round(sum(source.target for source in plan.sources))),
        )
    require(
        shard_size >= 1 and blocks_per_shard >= 1, "Shards and blocks can't be empty"
    )
    # Split sources of mostly empty documents by row count, so that no block holds too many rows.
    effective_sizes = (max(source.size, source.n_documents) for source in plan.sources)
    blocks_per_epoch = [
        math.ceil(size * blocks_per_shard / shard_size) for size in effective_sizes
    ]
    quotas = [
        _source_quota(source, n_blocks)
        for source, n_blocks in zip(plan.sources, blocks_per_epoch, strict=True)
    ]
    require(sum(quotas) < MAX_BLOCKS, "The mix has too many blocks; use larger shards")
    n_shards = max(math.ceil(sum(quotas) / blocks_per_shard), 1)

    rows = (
        (
            i,
            source.source,
            source.epochs,
            source.cut,
            source.late_fits,
            blocks_per_epoch[i],
            quotas[i],
        )
        for i, source in enumerate(plan.sources)
    )
    schema = "stream int, name string, epochs int, cut double, late_fits array<double>, per_epoch long, quota long"
    streams = broadcast(create_literal_df(docs.sparkSession, rows, schema))
    keyed_docs = docs.select(
        struct("*").alias("doc"), "source", uniform(plan.seed, "doc_id").alias("place")
    )
    n_copies = expr("epochs + int(place < cut OR array_contains(late_fits, place))")
    copies = (
        keyed_docs.join(streams, col("source").cast("string").eqNullSafe(col("name")))
        .filter(n_copies > 0)
        .withColumn("epoch", explode(sequence(lit(0), n_copies - 1)))
        .selectExpr(
            "doc",
            "epoch",
            "stream",
            "least(floor((epoch + place) * per_epoch), quota - 1) AS block",
        )
    )

    sharded = copies.join(
        _assign_blocks_to_shards(
            docs.sparkSession, np.array(quotas, np.int64), n_shards, plan.seed
        ),
        ["stream", "block"],
    )
    shard_window = Window.partitionBy("shard").orderBy(
        uniform(plan.seed, "doc.doc_id", "epoch"), "stream", "epoch"
    )
    numbered = sharded.select(
        "doc", "epoch", "shard", (row_number().over(shard_window) - 1).alias("position")
    )
    added_cols = ["epoch", "shard", "position"]
    return numbered.withColumn("doc", col("doc").dropFields(*added_cols)).select(
        "doc.*", *added_cols
    )


def _source_quota(source: SourcePlan, blocks_per_epoch: int) -> int:
    return source.epochs * blocks_per_epoch + max(
        math.ceil(source.cut * blocks_per_epoch), bool(source.late_fits)
    )


def _compute_epoch_cutoffs(docs: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Compute the cutoff of each source's final partial epoch.

    The sort key range is split into bins (`cell`), whose number scales with the square root of the document count.
    Cumulative bin sizes identify the bin that contains the cutoff, and only that bin is sorted.
    """
    keyed_docs = docs.select(
        "source",
        uniform(seed, "doc_id").alias("place"),
        greatest("size", lit(0)).alias("size"),
    )
    binned = keyed_docs.join(
        broadcast(budgets), col("source").cast("string").eqNullSafe(col("name"))
    ).selectExpr("stream", "rest", "floor(place * n_cells) AS cell", "place", "size")
    running_total = F.sum("size").over(Window.partitionBy("stream").orderBy("cell"))
    cell_sizes = binned.groupBy("stream", "rest", "cell").agg(
        F.sum("size").alias("size")
    )
    gaps = cell_sizes.withColumn(
        "gap", col("rest") - (running_total - col("size"))
    ).filter("gap > 0 AND gap <= size")
    boundary_docs = binned.join(
        broadcast(gaps.select("stream", "cell", "gap")), ["stream", "cell"]
    )
    sizes_by_key = boundary_docs.groupBy("stream", "gap", "place").agg(
        F.sum("size").alias("size")
    )
    return sizes_by_key.groupBy("stream").applyInArrow(_fill_gap, _CUTOFF_SCHEMA)


def _fill_gap(cell: pa.Table) -> pa.Table:
    """Select documents from the bin to best fill the remaining budget (`gap`), in sort order where possible."""
    cell = cell.sort_by("place")
    sort_keys = cell["place"].to_numpy()
    sizes = cell["size"].to_numpy()
    budget = cell["gap"][0].as_py()
    selected = _first_fit(sizes, budget)
    if not selected.all():
        # If only large documents remain, including one and dropping smaller ones may get closer to the budget.
        alternative = _first_fit(
            sizes, budget, forced=np.flatnonzero(~selected)[sizes[~selected].argmin()]
        )
        selected = min(
            selected, alternative, key=lambda mask: abs(sizes[mask].sum() - budget)
        )
    cutoff = (
        np.nextafter(sort_keys[-1], 1)
        if selected.all()
        else sort_keys[selected.argmin()]
    )
    extra_keys = pa.array(
        [sort_keys[selected & (sort_keys > cutoff) & (sizes > 0)]],
        pa.list_(pa.float64()),
    )
    return pa.table(
        {"stream": cell["stream"][:1], "cut": [cutoff], "late_fits": extra_keys}
    )


def _first_fit(
    sizes: np.ndarray, budget: float, forced: int | None = None
) -> np.ndarray:
    selected = np.arange(len(sizes)) == forced
    budget -= sizes[selected].sum()
    for i, size in enumerate(sizes.tolist()):
        if size <= budget and i != forced:
            selected[i], budget = True, budget - size
    return selected


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Map each (`stream`, `block`) to a `shard`. The result is materialized so Spark knows whether to broadcast it."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                streams, blocks = get_shard_blocks(quotas, n_shards, shard, seed)
                shards = np.full(len(blocks), shard, np.int32)
                yield pa.record_batch(
                    {
                        "stream": streams.astype(np.int32),
                        "block": blocks,
                        "shard": shards,
                    }
                )

    ship_package(spark)
    shards = spark.range(
        n_shards, numPartitions=min(n_shards, get_default_parallelism(spark))
    )
    return materialize(
        shards.mapInArrow(assign_blocks, "stream int, block bigint, shard int")
    )
