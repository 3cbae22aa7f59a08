"""Assign blocks from multiple sources to shards using a tree of multivariate hypergeometric draws.

The root holds every source's block quota. Each node splits its shard range in two and samples the left child's
blocks without replacement. Quotas and shard sizes are therefore exact, and each shard is a uniform sample of all
blocks. Draws are seeded per node, so any task can compute a shard's blocks independently by traversing to its leaf.
"""

from __future__ import annotations

import numpy as np

from hourcast.llm.texts import concat_ranges, mix64

# Exclusive upper bound on the population size supported by NumPy's hypergeometric sampler.
MAX_BLOCKS = 10**9


def get_shard_blocks(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and index of each block assigned to `shard`. Every block belongs to exactly one shard."""
    offsets, counts = split_quotas(quotas, n_shards, shard, seed)
    sources = np.repeat(np.arange(len(quotas)), counts)
    keys = mix64(mix64(sources.astype(np.uint64) + 1) + np.uint64(seed))
    return sources, permute_ranks(concat_ranges(offsets, counts), quotas[sources], keys)


def split_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks assigned to earlier shards and the number assigned to `shard`."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    counts = quotas
    start, end = 0, n_shards
    while end - start > 1:
        mid = (start + end) // 2
        left_size = total * mid // n_shards - total * start // n_shards
        left_counts = np.random.default_rng(
            [seed, start, end]
        ).multivariate_hypergeometric(counts, left_size)
        if shard < mid:
            end, counts = mid, left_counts
        else:
            start = mid
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def permute_ranks(ranks: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each rank through the permutation of `range(size)` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = ranks.astype(np.uint64)
    pending = np.arange(len(ranks))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(4):
            left, right = right, left ^ (
                mix64(keys[pending] + 4 * right + round_index) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
