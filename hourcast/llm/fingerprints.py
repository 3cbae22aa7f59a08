"""Order MinHash (Marçais et al., 2019): locality-sensitive text fingerprints for edit distance.

Each k-mer is tagged with its occurrence number, so the second "a b" is a different element from the first.
Each signature component selects the few smallest elements under one hash function, sorts them by position in the
text, and hashes that tuple. Unlike plain MinHash, the signature changes when passages are reordered or repeated.

The hash functions are rotations of a single hash ring, so all components share one sort. Everything is a per-row
expression composed of Spark built-in functions, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hourcast.llm.arrays import count_below, let
from hourcast.llm.frames import require
from hourcast.llm.texts import WORD_PATTERN

CHARACTER_PATTERN = "(?s)."

# Each element is packed into one integer: the hash in the high bits and the text position in the low bits.
_POSITION_MASK = (1 << 30) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Configuration for Order MinHash fingerprints.

    Attributes:
        kmer_length: Number of tokens per k-mer.
        tuple_length: Number of k-mers per component. If 1, k-mer order is ignored.
        components: Number of tuples per signature.
        token: Token regex: `WORD_PATTERN`, or `CHARACTER_PATTERN` for scripts written without spaces.
        seed: Seed for the hash functions.
    """

    kmer_length: int = 2
    tuple_length: int = 2
    components: int = 64
    token: str = WORD_PATTERN
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            min(self.kmer_length, self.tuple_length, self.components) >= 1,
            f"Sizes must be positive: {self}",
        )

    def signature(self, text: Column) -> Column:
        """Compute the signature of the full text as an array of `components` integers.

        A text with fewer than `kmer_length` tokens yields one shorter k-mer, so null, empty and blank texts all have
        the same signature. If a text has fewer than `tuple_length` k-mers, they are reused.
        """
        tokens = regexp_extract_all(
            coalesce(text.cast("string"), lit("")), lit(self.token), 0
        )
        return let(
            let(tokens, self._kmers),
            lambda kmers: let(
                _build_hash_ring(kmers), lambda ring: self._tuples(kmers, ring)
            ),
        )

    def _kmers(self, tokens: Column) -> Column:
        def hash_kmer(start: Column) -> Column:
            return xxhash64(
                lit(self.seed),
                *(get(tokens, start + offset) for offset in range(self.kmer_length)),
            )

        return transform(
            sequence(lit(0), greatest(size(tokens) - self.kmer_length, lit(0))),
            hash_kmer,
        )

    def _tuples(self, kmers: Column, ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            min_elements = (
                get(ring, (start + offset) % size(ring))
                for offset in range(self.tuple_length)
            )
            positions = sort_array(array(*map(_unpack_position, min_elements)))
            return F.hash(transform(positions, lambda place: get(kmers, place)))

        origins = (
            i * (1 << 64) // self.components - (1 << 63) for i in range(self.components)
        )
        rotations = array(*(lit(origin).cast("bigint") for origin in origins))
        return transform(
            transform(rotations, lambda origin: count_below(ring, origin)), hash_tuple
        )


def with_fingerprints(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a `signature` column and its hex encoding, `fingerprint`. Identical texts get identical values.

    Null text is treated as empty, and long texts are not truncated. All rows, including duplicates, and all other
    columns are preserved, so empty input produces empty output.
    """
    signatures_df = docs.withColumn("signature", config.signature(col("text")))
    return signatures_df.withColumn("fingerprint", signature_to_hex(col("signature")))


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a string with eight lowercase hex digits per component."""
    hex_components = transform(
        signature, lambda component: F.right(lpad(F.hex(component), 16, "0"), lit(8))
    )
    return lower(array_join(hex_components, ""))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signature components: 1 for identical texts, near 0 for unrelated ones."""
    return size(array_remove(zip_with(left, right, lambda x, y: x == y), False)) / size(
        left
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Return the text's packed elements, sorted by the hash of (k-mer, occurrence number)."""

    def hash_occurrences(sorted_elements: Column) -> Column:
        def rehash(element: Column, index: Column) -> Column:
            kmer = element.bitwiseAND(~_POSITION_MASK)
            is_repeat = get(sorted_elements, index - 1) >= kmer
            occurrence = when(
                is_repeat, index - count_below(sorted_elements, kmer)
            ).otherwise(0)
            return _pack_element(
                xxhash64(kmer, occurrence), element.bitwiseAND(_POSITION_MASK)
            )

        return transform(sorted_elements, rehash)

    return sort_array(
        let(sort_array(transform(kmers, _pack_element)), hash_occurrences)
    )


def _pack_element(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(place)


def _unpack_position(element: Column) -> Column:
    return element.bitwiseAND(_POSITION_MASK).cast("int")
