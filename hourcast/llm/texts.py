"""Vectorized word splitting and hashing over Arrow batches, without creating a Python object per word.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return). Null texts
are treated as empty strings throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Chunks of this size keep NumPy's temporary arrays in the CPU cache.
CHUNK_BYTES = 1 << 18
CHUNK_TEXTS = 1 << 10

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.LargeStringArray]:
    """Yield whole texts in order, in chunks of at most `CHUNK_TEXTS` texts and `CHUNK_BYTES` after the first text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    cumulative_bytes = np.cumsum(
        np.maximum(pc.binary_length(texts).to_numpy(), CHUNK_BYTES // CHUNK_TEXTS)
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts[start:end]


def as_strings(chunk: pa.LargeStringArray) -> list[str]:
    """Decode a chunk to Python strings. Invalid UTF-8, which Spark allows in strings, is replaced with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in chunk.cast(pa.large_binary()).to_pylist()
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: the start of each list, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for each `i`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list in `values`, as delimited by `offsets`. Empty lists sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty])
    sums = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of an Arrow list array."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), counts_to_offsets(
        lengths
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive `hashes` by repeatedly doubling the covered span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        span += step
    return hashes


@dataclass(frozen=True)
class Words:
    """Word boundaries for a chunk of texts.

    Attributes:
        data: Concatenated UTF-8 bytes of the texts.
        borders: Byte offset of each text in `data`, followed by the total length.
        starts: Start offset of each word in `data`.
        ends: End offset (exclusive) of each word in `data`.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, chunk: pa.LargeStringArray) -> Words:
        _, offsets_buffer, data_buffer = chunk.buffers()
        text_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(chunk) + 1, 8 * chunk.offset
        )
        data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        is_boundary = in_word[:-1] != in_word[1:]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, *seeds: int) -> list[np.ndarray]:
        """Return a 64-bit hash of every word for each seed, summing position-keyed hashes of its 8-byte blocks."""
        n_blocks = (self.ends - self.starts + 7) >> 3
        remaining = np.repeat(self.ends - self.starts, n_blocks) - 8 * concat_ranges(
            0, n_blocks
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        strided_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        blocks = (
            strided_view[np.repeat(self.ends, n_blocks) - remaining]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        positions = np.arange(remaining.max(initial=0) + 1, dtype=np.uint64)
        last_idx = np.cumsum(n_blocks) - 1
        keys = (mix64((positions + (seed << 32)) * _HASH_MULTIPLIER) for seed in seeds)
        return [
            np.diff(
                np.cumsum(mix64(blocks ^ key[remaining]))[last_idx],
                prepend=np.uint64(0),
            )
            for key in keys
        ]
