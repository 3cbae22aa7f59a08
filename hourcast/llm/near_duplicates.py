"""Near-duplicate detection: MinHash banding, signature verification, exact confirmation, connected components.

Candidate pairs are never materialized. Documents that share an LSH bucket are partitioned into slices of bounded
size, with likely matches co-located. Each task compares a tile (one slice or a pair of slices) and emits at most
one edge per document. Two phases cover every pair that shares a bucket:

1. Documents are compared within each slice. A few members of a cluster that spans several slices are replicated
   to a second slice, which is enough to connect even a very large cluster of near duplicates at linear cost.
2. Buckets that still span several slices and components are resolved exactly. An exact prefix filter prunes
   nearly all texts that only resemble such a cluster or share its template. Each remaining text is compared
   only against slices that contain a candidate match from another component.

Only these last comparisons can grow superlinearly, when very many texts fall just below the similarity threshold.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from hourcast.llm.components import connected_components
from hourcast.llm.frames import (
    aggregate_for_skew_join,
    map_texts,
    require,
    materialize,
    with_group_aggregates,
)
from hourcast.llm.minhash import MinHash, ShingleSets, merge_duplicate_labels
from hourcast.llm.prefixes import find_duplicate_candidates
from hourcast.llm.texts import to_list_array, chunks
from hourcast.runtime import checkpoint, get_shuffle_partitions

SLICE_SHINGLES = 400_000

_SKETCH_SCHEMA = (
    "struct<n_shingles:bigint,set_high:bigint,set_low:bigint,buckets:array<bigint>>"
)
# Each document counts as at least this many shingles, which bounds the number of documents per slice.
_MIN_WEIGHT = 200
_CROSS_SLICE_ODDS = 8


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), slice_shingles: int = SLICE_SHINGLES
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Two documents match if the Jaccard similarity of their full shingle sets is at least the threshold.
    `component_id` is the smallest `doc_id` in the connected component, and `kept` is true for that document.

    A null text or one with no words has no shingles and no matches. Rows with the same `doc_id` are one document,
    which can match on any of their texts. A row with a null `doc_id` matches nothing, has a null component and is
    kept. Other columns are ignored, and empty input gives empty output.

    Args:
        slice_shingles: The maximum number of shingles per slice; a task holds two slices. Does not affect the result.
    """
    require(slice_shingles >= 1, "A slice must hold at least one shingle")
    sketch = map_texts(
        "text", partial(_compute_sketches, minhash=minhash), _SKETCH_SCHEMA
    )
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string")).toDF(
        "doc_id", "text"
    )
    sketches = checkpoint(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    by_digest = checkpoint(
        with_group_aggregates(
            valid_sketches, ["set_high", "set_low"], original=F.min("doc_id")
        )
    )
    collisions = _find_bucket_collisions(by_digest.filter("doc_id = original"))
    doc_groups = materialize(
        collisions.groupBy("doc_id").agg(
            F.min("anchor").alias("home"), F.max("weight").alias("weight")
        )
    )
    slices = _assign_slices(doc_groups, _choose_slice_size(doc_groups, slice_shingles))
    # The id tables grow with the corpus, so use join hints to prevent Spark from broadcasting them.
    candidates = checkpoint(texts.join(slices.hint("shuffle_hash"), "doc_id"))

    replicas = candidates.select(
        "doc_id", "text", explode(array_distinct(array("slice", "visited"))).alias("at")
    )
    initial_tiles = replicas.selectExpr(
        "at AS low", "at AS high", "at AS slice", "doc_id AS label", "text"
    )
    components = connected_components(
        by_digest.select("doc_id", "original").union(
            _find_duplicate_edges(initial_tiles, minhash)
        )
    )

    unresolved = materialize(_find_unresolved_documents(collisions, slices, components))
    if not unresolved.isEmpty():
        unresolved_docs = checkpoint(
            candidates.select("doc_id", "text").join(
                unresolved.hint("shuffle_hash"), "doc_id"
            )
        )
        tiles = _assign_remaining_tiles(
            materialize(find_duplicate_candidates(unresolved_docs, minhash)),
            slice_shingles,
        ).join(unresolved_docs, "doc_id")
        components = connected_components(
            components.union(_find_duplicate_edges(tiles, minhash))
        )

    return sketches.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each cluster found by `near_duplicate_groups`.

    Rows are also deduplicated on `doc_id` and `text`. Texts with no words are never near duplicates.
    """
    duplicates = (
        near_duplicate_groups(docs, minhash)
        .filter(~col("kept"))
        .select("doc_id")
        .hint("shuffle_hash")
    )
    return docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    ).dropDuplicates(["doc_id", "text"])


def _compute_sketches(chunk: pa.LargeStringArray, minhash: MinHash) -> pa.StructArray:
    sets = ShingleSets.of(chunk, minhash.shingle_words)
    buckets = minhash.buckets(minhash.signatures(sets))
    columns = [
        sets.sizes,
        *sets.digests(),
        to_list_array(buckets.ravel(), np.arange(len(chunk) + 1) * minhash.bands),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_shingles", "set_high", "set_low", "buckets"]
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared bucket, with the bucket's smallest `doc_id` as `anchor`."""
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    members = sketches.select("doc_id", weight, explode("buckets").alias("bucket"))
    buckets = aggregate_for_skew_join(
        members, ["bucket"], anchor=F.min("doc_id"), last=F.max("doc_id")
    )
    return materialize(
        members.join(buckets.filter("anchor < last").drop("last"), "bucket")
    )


def _total_weight(docs: DataFrame) -> int:
    return docs.agg(F.sum("weight")).first()[0] or 0


def _choose_slice_size(docs: DataFrame, max_size: int) -> float:
    """Return the size that gives one slice per shuffle partition, clamped between `max_size / 32` and `max_size`."""
    return min(
        max(
            _total_weight(docs) / get_shuffle_partitions(docs.sparkSession),
            max_size / 32,
        ),
        max_size,
    )


def _assign_slices(doc_groups: DataFrame, slice_shingles: float) -> DataFrame:
    """Assign each document a primary `slice` and a replica slice (`visited`) by its group key (`home`) and `weight`.

    Small groups share slices and are never split. Large groups are salted across as many dedicated slices as needed.
    """
    with_totals = materialize(
        with_group_aggregates(doc_groups, ["home"], total=F.sum("weight"))
    )
    is_small = col("total") < slice_shingles / 4
    n_shared_slices = max(
        math.ceil(_total_weight(with_totals.filter(is_small)) / slice_shingles), 1
    )

    def hash_to_slice(seed: int) -> Column:
        salt = pmod(xxhash64("doc_id", lit(seed)), ceil(col("total") / slice_shingles))
        return when(is_small, pmod(xxhash64("home"), lit(n_shared_slices))).otherwise(
            xxhash64("home", salt)
        )

    is_replicated = pmod(xxhash64("doc_id"), lit(_CROSS_SLICE_ODDS)) == 0
    replica_slice = when(is_replicated, hash_to_slice(2)).otherwise(hash_to_slice(1))
    return with_totals.select(
        "doc_id", hash_to_slice(1).alias("slice"), replica_slice.alias("visited")
    )


def _find_unresolved_documents(
    collisions: DataFrame, slices: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the documents in buckets that span several slices and components, with their component as `label`."""
    joined = slices.join(components, col("doc_id") == col("node"), "left")
    members = collisions.join(
        joined.select(
            "doc_id", "slice", coalesce("component", "doc_id").alias("label")
        ),
        "doc_id",
    )
    is_unresolved = (F.min("slice") < F.max("slice")) & (
        F.min("label") < F.max("label")
    )
    buckets = aggregate_for_skew_join(
        members, ["bucket"], is_open=is_unresolved
    ).filter("is_open")
    return members.join(buckets, "bucket").select("doc_id", "label").distinct()


def _assign_remaining_tiles(candidates: DataFrame, slice_shingles: int) -> DataFrame:
    """Assign each document to the tiles in which it shares a bucket with a document from another component.

    Large components get dedicated slices to avoid comparing their members with each other again.
    """
    collisions = materialize(
        with_group_aggregates(candidates, ["bucket"], anchor=F.min("doc_id"))
    )
    weight = greatest(F.max("size"), lit(_MIN_WEIGHT)).alias("weight")
    docs = materialize(
        collisions.groupBy("doc_id", "label").agg(
            F.min("anchor").alias("anchor"), weight
        )
    )
    slice_shingles = _choose_slice_size(docs, slice_shingles)
    is_large = col("total") >= slice_shingles / 4
    group_key = when(is_large, xxhash64("label")).otherwise(col("anchor")).alias("home")
    doc_groups = with_group_aggregates(docs, ["label"], total=F.sum("weight")).select(
        "doc_id", group_key, "weight"
    )
    members = collisions.join(
        _assign_slices(doc_groups, slice_shingles), "doc_id"
    ).select("bucket", "slice", "doc_id", "label")
    label_ranges = members.groupBy("bucket", col("slice").alias("other")).agg(
        F.min("label").alias("least"), F.max("label").alias("most")
    )
    comparisons = members.join(label_ranges, "bucket").filter(
        "label != least OR label != most"
    )
    tile_key = least("slice", "other").alias("low"), greatest("slice", "other").alias(
        "high"
    )
    return comparisons.select(*tile_key, "slice", "doc_id").distinct()


def _find_duplicate_edges(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the edges (label pairs) that connect near duplicates within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = [
            ShingleSets.of(chunk, minhash.shingle_words)
            for chunk in chunks(tile["text"])
        ]
        old_labels = tile["label"].to_numpy()
        new_labels = merge_duplicate_labels(
            sets, old_labels, tile["slice"].to_numpy(), minhash
        )
        merged_labels, first_indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {
                "label": merged_labels,
                "joins": new_labels[old_labels != new_labels][first_indices],
            }
        )

    members = tiles.select("low", "high", "slice", "label", "text")
    return materialize(
        members.groupBy("low", "high").applyInArrow(
            find_tile_edges, "label bigint, joins bigint"
        )
    )
