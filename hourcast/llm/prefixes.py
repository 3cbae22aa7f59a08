"""Exact prefix and positional filtering for large clusters of similar texts (Xiao et al., 2008).

Under a global shingle order, two sets have no overlap before their first common shingle, so both suffixes must be
long enough to meet the threshold. This only holds within a short prefix of each set. Frequent shingles sort last,
so texts that only share a template have distinct prefixes and are pruned without a pairwise comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from hourcast.llm.frames import map_texts, sample_ids
from hourcast.llm.minhash import MinHash, ShingleSets
from hourcast.llm.texts import (
    to_list_array,
    list_sums,
    counts_to_offsets,
    concat_ranges,
)
from hourcast.runtime import checkpoint

# Limits on the documents sampled and the shingles ranked for the ordering. Any ordering finds the same duplicate pairs.
ORDERING_SAMPLE_SIZE = 4_000
MAX_ORDERED_SHINGLES = 500_000

_PREFIX_SCHEMA = "array<struct<bucket:bigint,size:bigint,reach:bigint>>"


def find_duplicate_candidates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `bucket`, `doc_id`, `label` and shingle set `size` for documents that may have a near duplicate.

    Any two near duplicates with different labels share a bucket. `docs` must have `doc_id`, `text` and `label`
    columns, and is scanned more than once.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _count_common_shingles(docs, minhash)
    )
    prefix = map_texts(
        "text",
        lambda chunk: _compute_prefixes(chunk, minhash, *broadcast_counts.value),
        _PREFIX_SCHEMA,
    )
    entries = checkpoint(
        docs.select("doc_id", "label", prefix.alias("prefix"))
    ).selectExpr("*", "inline(prefix)")
    by_size = entries.groupBy(
        col("bucket").alias("their_bucket"), col("size").alias("their_size")
    )
    bucket_stats = by_size.agg(
        *map(
            expr,
            ["max(reach) AS their_reach", "min(label) AS least", "max(label) AS most"],
        )
    )
    is_compatible = expr(
        "bucket = their_bucket AND their_size <= reach AND size <= their_reach"
    )
    join_condition = is_compatible & expr("label != least OR label != most")
    return (
        entries.drop("prefix")
        .join(bucket_stats, join_condition, "left_semi")
        .drop("reach")
    )


def _count_common_shingles(
    docs: DataFrame, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles that occur in multiple sampled documents, and their document frequencies."""

    def extract_shingles(chunk: pa.LargeStringArray) -> pa.ListArray:
        sets = ShingleSets.of(chunk, minhash.shingle_words)
        return to_list_array(sets.values.view(np.int64), sets.offsets)

    sample = docs.join(
        sample_ids(docs, ORDERING_SAMPLE_SIZE, minhash.seed), "doc_id", "left_semi"
    )
    grouped = sample.select(
        explode(map_texts("text", extract_shingles, "array<bigint>")).alias("shingle")
    ).groupBy("shingle")
    common = (
        grouped.count()
        .filter("count > 1")
        .orderBy(desc("count"), "shingle")
        .limit(MAX_ORDERED_SHINGLES)
        .toArrow()
    )
    hashes = common["shingle"].to_numpy().view(np.uint64)
    return np.sort(hashes), common["count"].to_numpy()[np.argsort(hashes)]


def _compute_prefixes(
    chunk: pa.LargeStringArray, minhash: MinHash, common: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Return each set's prefix shingles, with its `size` and `reach` (largest matchable set size at that position)."""
    sets = ShingleSets.of(chunk, minhash.shingle_words)
    indices = np.searchsorted(common, sets.values)
    frequencies = np.append(counts, 0)[indices] * (
        np.append(common, np.uint64(0))[indices] == sets.values
    )
    # Each set is already sorted and the sort is stable, so frequency ties are broken by shingle value.
    ordered = sets.values[
        np.lexsort([frequencies, np.repeat(np.arange(len(chunk)), sets.sizes)])
    ]
    sizes = np.repeat(sets.sizes, sets.sizes)
    suffix_lengths = sizes - concat_ranges(0, sets.sizes)
    max_match_sizes = minhash.largest_partner(suffix_lengths, sizes)
    in_prefix = max_match_sizes >= suffix_lengths
    columns = [
        ordered[in_prefix].view(np.int64),
        sizes[in_prefix],
        max_match_sizes[in_prefix],
    ]
    entries = pa.StructArray.from_arrays(columns, ["bucket", "size", "reach"])
    return to_list_array(entries, counts_to_offsets(list_sums(in_prefix, sets.offsets)))
