"""Text tokenization with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column

from hourcast.errors import MissingInputError
from hourcast.llm.frames import map_texts
from hourcast.llm.texts import as_strings
from hourcast.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# The tokenizer overflows its stack on a very long whitespace run followed by more text. Pre-tokenization already
# splits before the run's last character, so a long text can be split there without changing its tokens.
_LONG_TEXT_CHARS = 200_000
_LONG_WHITESPACE_END_PATTERN = regex.compile(
    r"(?=\p{White_Space}\P{White_Space})(?<=\p{White_Space}{1000})"
)


def token_ids(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the token ids of the full text, or an empty array for null. Special tokens are encoded as plain text.

    Args:
        vocabulary: Path to a merge ranks file in tiktoken format. Defaults to `DEFAULT_VOCABULARY` in the directory
            set by the TOKENIZER_DIR environment variable. It is shipped to the executors, so they need no local copy.
    """
    ranks = _read_ranks(vocabulary)
    return map_texts(
        text,
        lambda chunk: pa.array(_encode(ranks, chunk), pa.list_(pa.int32())),
        "array<int>",
    )


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the number of `token_ids` without transferring the ids back to Spark."""
    ranks = _read_ranks(vocabulary)
    return map_texts(
        text,
        lambda chunk: pa.array(map(len, _encode(ranks, chunk)), pa.int64()),
        "bigint",
    )


def _read_ranks(vocabulary: str | None) -> bytes:
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"Name a vocabulary, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
        )
    return files.read_bytes(
        vocabulary or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )


def _encode(ranks: bytes, chunk: pa.LargeStringArray) -> Iterator[list[int]]:
    encode = _build_encoding(ranks).encode_ordinary
    for text in as_strings(chunk):
        parts = (
            _LONG_WHITESPACE_END_PATTERN.split(text)
            if len(text) > _LONG_TEXT_CHARS
            else [text]
        )
        yield list(chain.from_iterable(map(encode, parts)))


@lru_cache(maxsize=2)
def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )
