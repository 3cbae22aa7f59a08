"""Tests for the vectorized word and subword kernels against pure Python references."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm.subwords import MAX_BITS, count_subwords
from hourcast.llm.texts import CHUNK_BYTES, CHUNK_TEXTS, Words, chunks, window_hashes
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB\0é観🙂1 \n\t\x0b\x1f ́", max_size=40), max_size=8
)
DETERMINISTIC_SETTINGS = settings(database=None, derandomize=True, deadline=None)


def get_single_chunk(texts: list[str | None]) -> pa.LargeStringArray:
    [chunk] = chunks(pa.array(["sliced away", *texts], pa.string())[1:])
    return chunk


@DETERMINISTIC_SETTINGS
@given(TEXTS_STRATEGY)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.of(get_single_chunk(texts))
    expected = [split_words(text) for text in texts]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert [actual[start:end] for start, end in pairwise(words.offsets)] == expected
    for hashes in words.hashes(1, 2):
        assert (
            len(set(zip(actual, hashes, strict=True)))
            == len(set(actual))
            == len(set(hashes))
        )


@DETERMINISTIC_SETTINGS
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 9))
def test_window_hashes_are_consistent_and_collision_free(letters, width):
    windows = [
        tuple(letters[start : start + width])
        for start in range(len(letters) - width + 1)
    ]
    hashes = window_hashes(
        Words.of(get_single_chunk([" ".join(letters)])).hashes(1)[0], width
    )
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS_STRATEGY)
def test_counts_subwords_within_lowercased_words(texts):
    subwords = count_subwords(get_single_chunk(texts), range(2, 5), MAX_BITS)
    for text, (start, end) in zip(texts, pairwise(subwords.offsets), strict=True):
        words = (
            regex.findall(r"[\p{L}\p{M}]+", text.lower())
            if regex.search(r"\p{L}", text or "")
            else []
        )
        ngrams = (
            f"<{word}>"[i : i + n]
            for word in words
            for n in range(2, 5)
            for i in range(len(word) + 3 - n)
        )
        assert sorted(subwords.counts[start:end]) == sorted(Counter(ngrams).values())


def test_chunks_respect_size_limits_without_splitting_texts():
    texts = [""] * (3 * CHUNK_TEXTS) + ["long " * CHUNK_BYTES] + ["word " * 999] * 300
    text_chunks = list(chunks(pa.chunked_array([texts[:5], texts[5:]])))
    assert [text for chunk in text_chunks for text in chunk.to_pylist()] == texts
    assert max(map(len, text_chunks)) <= CHUNK_TEXTS
    assert (
        np.max([len("".join(chunk[1:].to_pylist())) for chunk in text_chunks])
        <= CHUNK_BYTES
    )
