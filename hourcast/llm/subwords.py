"""Hashed character n-gram (subword) features for the text classifiers."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from hourcast.llm.texts import CHUNK_TEXTS, as_strings, counts_to_offsets

# The bucket id and the text's row index within its chunk are packed into one 32-bit key.
MAX_BITS = 32 - (CHUNK_TEXTS - 1).bit_length()

_OTHER, _MARK, _LETTER = range(3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SubwordCounts:
    """Sparse (CSR) count matrix with one row per text. Row `i` starts at `offsets[i]` in `buckets` and `counts`."""

    offsets: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def count_subwords(
    chunk: pa.LargeStringArray, sizes: range, bits: int
) -> SubwordCounts:
    """Count the n-grams of the given `sizes` in each full text of a chunk, hashed into `2 ** bits` buckets.

    Words are lowercased runs of letters and combining marks, padded with a boundary marker at both ends. A text
    with no letters has no n-grams.
    """
    lowered = [text.lower() for text in as_strings(chunk)]
    codes = np.frombuffer(" ".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32)
    char_classes = _character_classes()[codes]
    in_word = char_classes != _OTHER
    codes = codes * in_word + np.uint32(1)
    lengths = np.array([len(text) + 1 for text in lowered], np.int64)
    row_prefixes = np.arange(len(lowered), dtype=np.uint32) << bits
    prefix_per_char = np.repeat(row_prefixes, lengths)
    has_letter = (
        np.maximum.reduceat(char_classes, counts_to_offsets(lengths)[:-1]) == _LETTER
    )
    is_valid_ngram = (in_word[:-1] | in_word[1:]) & np.repeat(has_letter, lengths)

    keys, hashes = [], codes * _HASH_MULTIPLIER
    for size in range(2, sizes.stop):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + codes[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in sizes:
            keys.append(
                (prefix_per_char[: len(hashes)] | hashes >> (32 - bits))[is_valid_ngram]
            )
        is_valid_ngram = is_valid_ngram[:-1] & in_word[size - 1 : -1]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.append(np.searchsorted(keys, row_prefixes), len(keys))
    return SubwordCounts(
        offsets, (keys & ((1 << bits) - 1)).astype(np.int32), counts.astype(np.float32)
    )


@cache
def _character_classes() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in ((_MARK, r"\p{M}+"), (_LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
