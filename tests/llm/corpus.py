"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourcast.llm.tables import SCHEMAS
from hourcast.runtime import create_literal_df

SYLLABLES = ("ba", "ke", "li", "mo", "nu", "pra", "sti", "tor")

# Covers null, empty and whitespace-only text, a non-breaking space, a NUL character, and wide and caseless characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a b c",
    "nul\0 nul",
    "İß 観測 🙂",
    "123 !?",
]

# Column names that operators use internally or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "others",
    "label",
    "row",
    "doc",
    "place",
    "name",
    "key",
    "value",
    "count",
    "a.b",
    "it`s",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_changes: int
) -> list[str]:
    """Return a copy of `words` with new words at `n_changes` random positions."""
    replacements = dict(
        zip(
            rng.sample(range(len(words)), n_changes),
            generate_words(rng, n_changes, "vwxyz"),
            strict=True,
        )
    )
    return [replacements.get(idx, word) for idx, word in enumerate(words)]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Build a multi-partition DataFrame from texts or word lists, with a sequential `doc_id` starting at 0."""
    rows = enumerate(
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with potentially conflicting names, each containing its own name as a literal."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in dict.fromkeys([*CONFLICTING_COLUMN_NAMES, *extra_names])
        ),
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert {
        row[name] == name for row in df.collect() for name in CONFLICTING_COLUMN_NAMES
    } == {True}


def collect_sorted_by_id(df: DataFrame) -> list:
    return df.orderBy("doc_id").collect()


def write_corpus_table(
    spark: SparkSession, folder: Path, name: str, rows: Iterable[Sequence]
) -> str:
    create_literal_df(spark, rows, SCHEMAS[name]).write.parquet(
        f"{folder}/{name}.parquet"
    )
    return str(folder)
