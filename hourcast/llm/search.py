"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are each hash-partitioned into bounded blocks, and every block pair is processed separately,
so neither side is broadcast. For each pair, an inverted index is built over the candidates. Each query accumulates
the weighted postings of its terms into a dense score array, and a partial sort selects the top k. Results are then
merged across blocks. Every candidate is scored, including those that share no terms with the query.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    col,
    concat,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from hourcast.llm.frames import require
from hourcast.llm.texts import to_list_array, from_list_array, counts_to_offsets
from hourcast.runtime import (
    checkpoint,
    get_default_parallelism,
    ship_package,
    get_shuffle_partitions,
)

_TOP_K_SCHEMA = "query_id bigint, vec_id array<bigint>, score array<bigint>"
# Terms in at least this fraction of a block's rows use dense postings, since adding zeros is faster than indexing.
_COMMON_TERM_FRACTION = 1 / 4

# Maps each term to its distinct row indices within a block and their weights.
_Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Convert each dense `embedding` to a sparse vector: `vec_id`, `terms` and their non-zero `weights`.

    Term `i` has the weight `floor(scale * embedding[i])`. Vectors may differ in length, and an empty vector has no
    terms. Null vectors and vectors with a null, infinite or NaN component are dropped.
    """
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    dense = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    indices = transform("dense", lambda weight, term: when(weight != 0, term))
    return (
        embeddings.filter(is_finite)
        .select("vec_id", dense.alias("dense"))
        .select(
            "vec_id",
            array_compact(indices).alias("terms"),
            array_remove("dense", 0).alias("weights"),
        )
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_postings: int = 1_000_000,
) -> DataFrame:
    """Return up to `k` highest inner products per query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and integer arrays `terms` and `weights`. Ties go to the smaller `vec_id`. Weights
    of duplicate terms are summed. Rows with null values or mismatched array lengths are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest terms and weights. Weights large enough to overflow
    a 64-bit score are rejected, since the result would not be exact. A vector may have any number of terms,
    including zero. Other columns are ignored, and the result is empty if either input is.

    Args:
        skip_own_id: Whether to exclude the candidate with the same id as the query.
        block_postings: Target number of postings per block; a task holds two blocks. Does not affect the result.
    """
    require(k >= 1 and block_postings >= 1, "k and the block size must be positive")
    ship_package(queries.sparkSession)
    queries = checkpoint(_clean_vectors(queries))
    candidates = checkpoint(_clean_vectors(candidates))
    (query_postings, query_norm), (postings, norm) = _compute_vector_stats(
        queries
    ), _compute_vector_stats(candidates)
    require(
        query_norm * norm < 2.0**62, "The weights are too large for exact 64-bit scores"
    )
    # The product of the norms bounds every weight, score and partial score, so a dtype that holds it cannot overflow.
    score_dtype = np.min_scalar_type(-math.ceil(query_norm * norm) - 2)
    n_columns = max(math.ceil(postings / block_postings), 1)
    n_rows = math.ceil(
        max(
            query_postings / block_postings,
            2 * get_default_parallelism(queries.sparkSession) / n_columns,
        )
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block, candidate_block.sort_by("vec_id"), k, skip_own_id, score_dtype
        )

    # Block pairs are small but compute-heavy, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = max(
        4 * get_default_parallelism(queries.sparkSession),
        get_shuffle_partitions(queries.sparkSession),
    )
    rows = queries.select(
        "*",
        _assign_block(n_rows).alias("row"),
        _explode_blocks(n_columns).alias("column"),
    )
    columns = candidates.select(
        "*",
        _explode_blocks(n_rows).alias("row"),
        _assign_block(n_columns).alias("column"),
    )
    rows, columns = (
        df.repartition(min(n_partitions, n_rows * n_columns), "row", "column")
        for df in (rows, columns)
    )
    block_hits = (
        rows.groupBy("row", "column")
        .cogroup(columns.groupBy("row", "column"))
        .applyInArrow(search, _TOP_K_SCHEMA)
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    hits = block_hits.select("query_id", inline(arrays_zip("vec_id", "score")))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    terms, weights = (
        col(name).cast("array<bigint>").alias(name) for name in ("terms", "weights")
    )
    is_valid = (size(terms) == size(weights)) & ~exists(concat(terms, weights), isnull)
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    by_id = vectors.filter(vec_id.isNotNull() & is_valid).groupBy(vec_id)
    return by_id.agg(F.min(struct(terms, weights)).alias("vector")).select(
        "vec_id", "vector.*"
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, float]:
    """Return the posting count (plus one per vector) and an upper bound, at least 1, on the Euclidean norms."""
    squared_norm = aggregate(
        "weights", lit(0.0), lambda acc, weight: acc + weight.cast("double") * weight
    )
    # The square of a sum of n weights is at most n times the sum of their squares.
    max_occurrences = size("terms") - size(array_distinct("terms")) + 1
    postings, max_squared_norm = vectors.agg(
        F.sum(size("terms") + 1), F.max(squared_norm * max_occurrences)
    ).first()
    return postings or 0, math.sqrt(max_squared_norm or 1)


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _search_block(
    queries: pa.Table, block: pa.Table, k: int, skip_own_id: bool, score_dtype: np.dtype
) -> pa.Table:
    ids = block["vec_id"].to_numpy()
    postings = _build_inverted_index(block, score_dtype)
    (terms, offsets), (weights, _) = from_list_array(queries["terms"]), from_list_array(
        queries["weights"]
    )
    hit_ids, hit_scores = [ids[:0]], [ids[:0]]
    for query_id, (start, end) in zip(
        queries["vec_id"].to_pylist(), pairwise(offsets), strict=True
    ):
        scores = np.zeros(len(ids), score_dtype)
        for term, weight in zip(
            terms[start:end].tolist(),
            weights[start:end].astype(score_dtype),
            strict=True,
        ):
            if term in postings:
                row_indices, candidate_weights = postings[term]
                scores[row_indices] += weight * candidate_weights
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = (
            top_indices[ids[top_indices] != query_id] if skip_own_id else top_indices
        )[:k]
        hit_ids.append(ids[top_indices])
        hit_scores.append(scores[top_indices])
    hit_offsets = counts_to_offsets([len(hits) for hits in hit_ids[1:]])
    list_arrays = (
        to_list_array(np.concatenate(arrays), hit_offsets)
        for arrays in (hit_ids, hit_scores)
    )
    return pa.table([queries["vec_id"], *list_arrays], ["query_id", "vec_id", "score"])


def _build_inverted_index(block: pa.Table, score_dtype: np.dtype) -> _Postings:
    (terms, offsets), (weights, _) = from_list_array(block["terms"]), from_list_array(
        block["weights"]
    )
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    row_indices = np.repeat(np.arange(len(block)), np.diff(offsets))[order]
    group_starts = np.flatnonzero(
        np.diff(terms, prepend=0) | np.diff(row_indices, prepend=-1)
    )
    row_indices = row_indices[group_starts]
    weights = np.add.reduceat(weights[order], group_starts).astype(score_dtype)
    unique_terms, counts = np.unique(terms[group_starts], return_counts=True)

    postings: _Postings = {}
    for term, (start, end) in zip(
        unique_terms.tolist(), pairwise(counts_to_offsets(counts)), strict=True
    ):
        if end - start < _COMMON_TERM_FRACTION * len(block):
            postings[term] = row_indices[start:end], weights[start:end]
        else:
            dense_weights = np.zeros(len(block), score_dtype)
            dense_weights[row_indices[start:end]] = weights[start:end]
            postings[term] = slice(None), dense_weights
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, highest first, breaking ties by lowest index."""
    candidates = np.arange(len(scores))
    if len(scores) > k:
        threshold = np.partition(scores, -k)[-k]
        candidates = np.concatenate(
            [
                np.flatnonzero(scores > threshold),
                np.flatnonzero(scores == threshold)[:k],
            ]
        )
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
