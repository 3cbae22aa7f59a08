"""Exact substring deduplication, with a count-min sketch as a prefilter.

Documents are shuffled once into blocks of bounded size, and each block is processed in three passes:

1. Sketch the block's sliding word windows. The sketches of all blocks are merged and queried for windows with an
   estimated count of at least two. A count-min sketch never underestimates, so there are no false negatives.
2. Group only those candidate windows by their 128-bit digests to eliminate the sketch's false positives.
3. Remove the words covered by the confirmed duplicate windows.

A sketch is only selective if its width exceeds the number of windows, which makes it too large to broadcast.
Instead it is sharded by hash, and the shards are merged and queried in separate tasks. A block touches few counters
per shard, so it sends a sparse sketch of 32-bit keys with counts and receives one bit per key in response.
Windows are deduplicated within each block before the shuffle, so a very frequent passage doesn't cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hourcast.llm.frames import require
from hourcast.llm.texts import (
    Words,
    to_list_array,
    chunks,
    list_sums,
    counts_to_offsets,
    concat_ranges,
    mix64,
    window_hashes,
)
from hourcast.runtime import get_default_parallelism, ship_package

_LOOKUP_REQUEST_SCHEMA = "block int, shard int, keys binary, counts binary"
_LOOKUP_RESPONSE_SCHEMA = (
    "block int, shard int, exact boolean, size int, repeated binary"
)
_CLEANED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a window of `window` words that occurs more than once in the corpus.

    All occurrences are removed, and duplicates are detected on the original input. Each row is returned with its
    cleaned `text` (remaining whitespace is preserved), its original word count `n_words`, and its removed word count
    `n_removed`. `removed` lists the removed spans as zero-based word indices, from `start` to `end` (exclusive).

    Null, empty and short texts are returned unchanged. Duplicate rows match each other, so both lose their words.
    `doc_id` is only used for partitioning and may be null or non-unique, but rows with the same id and text go to
    the same task. Texts are never split, regardless of length. All other columns are preserved, and empty input
    produces empty output.

    Args:
        block_bytes: Bytes of text that a task processes at a time, using about 15 times as much memory. It doesn't
            affect the result. Every block writes to every shard, so to avoid tiny shuffle messages the default
            scales with the square root of the corpus size: 8 MB up to 175 GB, and 200 MB at 100 TB.
    """
    require(
        window >= 1 and (block_bytes is None or block_bytes >= 1),
        "Window and block size must be positive",
    )
    ship_package(docs.sparkSession)
    text = col("text").cast("string")
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length(text), lit(0)) + 64)).first()[0] or 0
    )
    block_bytes = block_bytes or max(8 << 20, 20 * math.isqrt(total_bytes))
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), get_default_parallelism(docs.sparkSession)
    )
    block = pmod(xxhash64("doc_id", text), lit(n_blocks)).cast("int").alias("block")
    other_cols = struct("*").dropFields("text").alias("others")

    def build_sketch(rows: pa.Table) -> pa.Table:
        windows = _DistinctWindows.of(rows, window)
        return _build_lookup_requests(
            rows,
            windows.digests,
            windows.digests[:, 0].astype(np.uint32),
            windows.counts,
            n_blocks,
        )

    def select_candidates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _DistinctWindows.of(rows, window)
        is_candidate = _decode_repeat_flags(responses, exact=False)
        digests = windows.digests[is_candidate]
        return _build_lookup_requests(
            rows, digests, digests, windows.counts[is_candidate], n_blocks
        )

    def clean_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        is_repeated = _decode_repeat_flags(responses, exact=False)
        is_repeated[np.flatnonzero(is_repeated)] = _decode_repeat_flags(
            responses, exact=True
        )
        cleaned = _remove_repeated_windows(
            rows["text"], is_repeated[_DistinctWindows.of(rows, window).numbers], window
        )
        return cleaned.append_column("others", rows["others"])

    # All three passes use the same projection and grouping key, so Spark shuffles the texts only once.
    pass1, pass2, pass3 = (
        docs.select(block, text, other_cols).groupBy("block") for _ in range(3)
    )
    estimated = (
        pass1.applyInArrow(build_sketch, _LOOKUP_REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_estimate_repeats, _LOOKUP_RESPONSE_SCHEMA)
    )
    candidates = pass2.cogroup(estimated.groupBy("block")).applyInArrow(
        select_candidates, _LOOKUP_REQUEST_SCHEMA
    )
    confirmed = candidates.groupBy("shard").applyInArrow(
        _find_exact_repeats, _LOOKUP_RESPONSE_SCHEMA
    )
    schema = StructType.fromDDL(_CLEANED_SCHEMA).add(
        docs.select(other_cols).schema["others"]
    )
    cleaned = pass3.cogroup(
        estimated.unionByName(confirmed).groupBy("block")
    ).applyInArrow(clean_block, schema)

    added_cols = ["n_words", "n_removed", "removed"]
    input_cols = (name for name in docs.columns if name.lower() not in added_cols)
    columns = (
        (col("text") if name.lower() == "text" else col("others")[name]).alias(name)
        for name in input_cols
    )
    return cleaned.select(*columns, *added_cols)


class CountMinSketch:
    """Count-min sketch whose counters saturate at 2. A key's estimate is the minimum of its counters, one per row."""

    def __init__(self, width: int, depth: int = 3) -> None:
        self.counters = np.zeros((depth, width), np.uint8)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in a sparse sketch. When its keys collide on a counter, adding the largest count is sufficient."""
        for row, columns in zip(self.counters, self._columns(keys), strict=True):
            np.maximum.at(row, columns, np.minimum(row[columns] + counts, 2))

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.take_along_axis(self.counters, self._columns(keys), axis=1).min(
            axis=0
        )

    def _columns(self, keys: np.ndarray) -> np.ndarray:
        depth, width = self.counters.shape
        row_seeds = np.arange(1, depth + 1, dtype=np.uint64)[:, None] << 32
        return _range_partition(mix64(row_seeds | keys), width)


@dataclass(frozen=True)
class _DistinctWindows:
    """A block's distinct windows, sorted by digest so the order is deterministic across passes and task retries.

    Attributes:
        digests: Two 64-bit hashes per distinct window.
        counts: Occurrences of each distinct window in the block, capped at 2.
        numbers: Inverse index mapping each window in the block's texts to its distinct window.
    """

    digests: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, window: int) -> _DistinctWindows:
        digests = np.concatenate(
            [_window_digests(Words.of(chunk), window) for chunk in chunks(rows["text"])]
        )
        distinct, inverse = _deduplicate_digests(digests)
        return cls(
            distinct, np.minimum(np.bincount(inverse), 2).astype(np.uint8), inverse
        )


def _window_starts(words: Words, window: int) -> np.ndarray:
    return concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))


def _window_digests(words: Words, window: int) -> np.ndarray:
    starts = _window_starts(words, window)
    return np.column_stack(
        [window_hashes(hashes, window)[starts] for hashes in words.hashes(1, 2)]
    )


def _deduplicate_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct digests in ascending order and the inverse index, like `np.unique`."""
    order = np.argsort(digests[:, 0])
    sorted_digests = digests.take(order, axis=0)
    differs = sorted_digests[1:] != sorted_digests[:-1]
    if (differs[:, 1] > differs[:, 0]).any():
        # Two digests collide on their first 64 bits, the fast path's only sort key, so fall back to a full sort.
        return np.unique(digests, axis=0, return_inverse=True)
    is_first = np.concatenate([[True], differs[:, 0]])[: len(order)]
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_digests.compress(is_first, axis=0), inverse


def _range_partition(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign each 64-bit hash to one of `n_partitions` equal-width ranges."""
    return ((hashes >> 32) * np.uint64(n_partitions) >> 32).view(np.int64)


def _build_lookup_requests(
    rows: pa.Table,
    digests: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
) -> pa.Table:
    """Build one request row per shard with the keys and counts that belong to it. `digests` must be sorted."""
    shard_ids = _range_partition(digests[:, 0], n_shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    parts = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    return pa.table(
        {
            "block": pa.repeat(rows["block"][0], len(parts)),
            "shard": shard_ids[starts].astype(np.int32),
            "keys": pa.array([keys[part].tobytes() for part in parts], pa.binary()),
            "counts": pa.array(
                [np.packbits(counts[part] - 1).tobytes() for part in parts], pa.binary()
            ),
        }
    )


def _decode_lookup_requests(
    questions: pa.Table, key_type: np.dtype
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    keys = [np.frombuffer(value.as_buffer(), key_type) for value in questions["keys"]]
    return keys, [
        _unpack_bits(value, len(key)) + 1
        for value, key in zip(questions["counts"], keys, strict=True)
    ]


def _estimate_repeats(questions: pa.Table) -> pa.Table:
    keys, counts = _decode_lookup_requests(questions, np.dtype(np.uint32))
    # This width gives a false positive rate of about 1% for windows that occur only once.
    sketch = CountMinSketch(width=4 * sum(map(len, keys)))
    for sparse_sketch in zip(keys, counts, strict=True):
        sketch.merge(*sparse_sketch)
    return _build_lookup_responses(
        questions, [sketch.estimate(request) > 1 for request in keys], exact=False
    )


def _find_exact_repeats(questions: pa.Table) -> pa.Table:
    digests, counts = _decode_lookup_requests(questions, np.dtype((np.uint64, 2)))
    _, inverse = _deduplicate_digests(np.concatenate(digests))
    is_repeated = (np.bincount(inverse, np.concatenate(counts)) > 1)[inverse]
    return _build_lookup_responses(
        questions,
        np.split(is_repeated, np.cumsum([len(request) for request in digests[:-1]])),
        exact=True,
    )


def _build_lookup_responses(
    questions: pa.Table, repeat_flags: list[np.ndarray], exact: bool
) -> pa.Table:
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "exact": pa.repeat(exact, len(repeat_flags)),
            "size": pa.array(map(len, repeat_flags), pa.int32()),
            "repeated": pa.array(
                [np.packbits(flags).tobytes() for flags in repeat_flags], pa.binary()
            ),
        }
    )


def _decode_repeat_flags(responses: pa.Table, exact: bool) -> np.ndarray:
    """Return a repeat flag for each window that a block looked up in the sketch pass or the exact pass."""
    responses = responses.filter(pc.equal(responses["exact"], exact)).sort_by("shard")
    flags = map(_unpack_bits, responses["repeated"], responses["size"].to_pylist())
    return np.concatenate([np.zeros(0, np.uint8), *flags]).astype(bool)


def _unpack_bits(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed.as_buffer(), np.uint8), count=count)


def _remove_repeated_windows(
    texts: pa.ChunkedArray, is_repeated: np.ndarray, window: int
) -> pa.Table:
    """Remove the words covered by the windows flagged in `is_repeated`."""
    parts = []
    for chunk in chunks(texts):
        words = Words.of(chunk)
        starts = _window_starts(words, window)
        flags, is_repeated = np.split(is_repeated, [len(starts)])
        parts.append(_remove_windows(words, starts[flags], window))
    cleaned = pa.concat_tables(parts)
    return cleaned.set_column(
        0, "text", pc.if_else(pc.is_null(texts), texts, cleaned["text"])
    )


def _remove_windows(words: Words, starts: np.ndarray, window: int) -> pa.Table:
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    is_span_start = (np.diff(starts, prepend=0) > window) | (
        np.diff(text_idx, prepend=-1) > 0
    )
    first = starts[is_span_start]
    end = starts[np.roll(is_span_start, -1)] + window
    text_idx = text_idx[is_span_start]
    span_offsets = counts_to_offsets(np.bincount(text_idx, minlength=len(words.counts)))

    # Remove each span with its trailing whitespace, and also its leading whitespace if the span ends the text.
    at_start = first == words.offsets[text_idx]
    at_end = end == words.offsets[text_idx + 1]
    byte_starts = np.select(
        [at_start, at_end],
        [words.borders[text_idx], words.ends[first - 1]],
        words.starts[first],
    )
    byte_ends = np.where(
        at_end, words.borders[text_idx + 1], words.starts.take(end, mode="clip")
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    cleaned_data = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    offsets = (
        words.borders - counts_to_offsets(byte_ends - byte_starts)[span_offsets]
    ).astype(np.int32)

    spans = pa.StructArray.from_arrays(
        [first - words.offsets[text_idx], end - words.offsets[text_idx]],
        ["start", "end"],
    )
    return pa.table(
        {
            "text": pa.StringArray.from_buffers(
                len(words.counts), pa.py_buffer(offsets), pa.py_buffer(cleaned_data)
            ),
            "n_words": words.counts,
            "n_removed": list_sums(end - first, span_offsets),
            "removed": to_list_array(spans, span_offsets),
        }
    )
