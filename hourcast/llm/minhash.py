"""Shingle sets, MinHash signatures, and near-duplicate matching within a single task."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourcast.llm.frames import require
from hourcast.llm.texts import (
    Words,
    list_sums,
    counts_to_offsets,
    concat_ranges,
    mix64,
    window_hashes,
)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text in a batch. The hashes of text `i` start at `offsets[i]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, chunk: pa.LargeStringArray, width: int) -> ShingleSets:
        """Build shingles of `width` words after ASCII lowercasing. A text with fewer words is a single shingle."""
        words = Words.of(pc.ascii_lower(chunk))
        padded_offsets = counts_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes(1)[0]
        shingles = window_hashes(padded, width)
        counts = np.where(words.counts > 0, np.diff(padded_offsets) - width + 1, 0)
        values = shingles[concat_ranges(padded_offsets[:-1], counts)]
        offsets = counts_to_offsets(counts)
        for text_shingles in np.split(values, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = np.diff(values, prepend=np.uint64(0)) != 0
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return cls(
            values[is_first_occurrence],
            counts_to_offsets(list_sums(is_first_occurrence, offsets)),
        )

    @classmethod
    def joined(cls, batches: Iterable[ShingleSets]) -> ShingleSets:
        values, sizes = zip(
            *((batch.values, batch.sizes) for batch in batches), strict=True
        )
        return cls(np.concatenate(values), counts_to_offsets(np.concatenate(sizes)))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[np.ndarray]:
        """Return two 64-bit hashes of each set."""
        return [
            list_sums(values, self.offsets).view(np.int64)
            for values in (self.values, mix64(self.values))
        ]

    def shared(self) -> ShingleSets:
        """Drop shingles that occur in only one set and encode the rest as consecutive ids from 0."""
        _, inverse, counts = np.unique(
            self.values, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        return ShingleSets(
            (np.cumsum(counts > 1) - 1)[inverse[is_shared]],
            counts_to_offsets(list_sums(is_shared, self.offsets)),
        )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature computation for near-duplicate detection.

    Attributes:
        shingle_words: The number of words per shingle.
        threshold: The minimum Jaccard similarity between the shingle sets of two near duplicates.
        band_rows: The number of MinHash values per band. More rows give fewer false positives but need more bands.
        miss_rate: The maximum false negative rate for a pair exactly at the threshold. It determines the number of
            bands and how many MinHash values must match; the rate falls steeply for more similar pairs.
        seed: The seed for the hash functions.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 2e-5
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            min(self.shingle_words, self.band_rows) >= 1,
            "Shingles and bands can't be empty",
        )
        require(
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1,
            "The threshold and miss rate are fractions",
        )

    @cached_property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate / 2, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values.

        A pair at the threshold falls below this with probability at most half the miss rate.
        """
        n, p = self.bands * self.band_rows, self._ratio
        pmf = (float(math.comb(n, k) * p**k * (1 - p) ** (n - k)) for k in range(n + 1))
        return next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > self.miss_rate / 2
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature per set: its minimum under each universal multiply-shift hash function."""
        non_empty = np.flatnonzero(sets.sizes)
        starts = sets.offsets[non_empty]
        hashed = np.empty_like(sets.values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(sets.values, mult, hashed), starts)
            for mult in self._multipliers
        ]
        signatures = np.zeros((len(sets.sizes), len(min_hashes)), np.uint32)
        signatures[non_empty] = np.column_stack(min_hashes) >> 32
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per signature, hashing each band's index and MinHash values."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)

    def reaches_threshold(
        self, intersection: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            intersection * self._ratio.denominator
            >= (summed_sizes - intersection) * self._ratio.numerator
        )

    def largest_partner(self, intersection: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the largest set size that meets the threshold against a set of `size`, given their intersection."""
        return (
            intersection * self._ratio.denominator // self._ratio.numerator
            + intersection
            - size
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        indices = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
        return mix64(mix64(indices) + np.uint64(self.seed)) | 1


def merge_duplicate_labels(
    batches: list[ShingleSets],
    labels: np.ndarray,
    slice_ids: np.ndarray,
    minhash: MinHash,
) -> np.ndarray:
    """Merge the labels of near-duplicate sets and return the smallest label in each set's connected component.

    A pair matches if it shares an LSH bucket, has enough equal MinHash values, and its exact Jaccard similarity
    meets the threshold. Pairs already in the same component are skipped, so a duplicate cluster costs one
    comparison per member. If `slice_ids` contains two slices, only cross-slice pairs are compared.
    """
    signatures = np.concatenate([minhash.signatures(batch) for batch in batches])
    sets = ShingleSets.joined(batches)
    band_keys = np.ascontiguousarray(minhash.buckets(signatures).T)
    shared = sets.shared()
    labels = labels.copy()
    in_first_slice = slice_ids == slice_ids[0]
    pending = in_first_slice.copy() if in_first_slice.all() else ~in_first_slice
    in_query_set = np.zeros(len(shared.values), bool)

    for query in np.flatnonzero(in_first_slice):
        pending[query] = False
        candidates = np.flatnonzero(
            pending
            & (labels != labels[query])
            & (band_keys == band_keys[:, [query]]).any(axis=0)
        )
        max_overlap = np.minimum(shared.sizes[candidates], shared.sizes[query])
        candidates = candidates[
            minhash.reaches_threshold(
                max_overlap, sets.sizes[candidates] + sets.sizes[query]
            )
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[query]).sum(axis=1)
            >= minhash.least_agreement
        ]

        query_shingles = shared.values[
            shared.offsets[query] : shared.offsets[query + 1]
        ]
        in_query_set[query_shingles] = True
        batch_size = 8
        while len(candidates):
            to_verify = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            hits = in_query_set[
                shared.values[
                    concat_ranges(shared.offsets[to_verify], shared.sizes[to_verify])
                ]
            ]
            overlap = list_sums(hits, counts_to_offsets(shared.sizes[to_verify]))
            matches = to_verify[
                minhash.reaches_threshold(
                    overlap, sets.sizes[to_verify] + sets.sizes[query]
                )
            ]
            if len(matches):
                merged_labels = labels[[query, *matches]]
                labels[np.isin(labels, merged_labels, kind="sort")] = (
                    merged_labels.min()
                )
                candidates = candidates[labels[candidates] != labels[query]]
        in_query_set[query_shingles] = False
    return labels
