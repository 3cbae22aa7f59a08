"""Round-trip audit of formatted chat examples, to verify that no turns are lost and masks cover only replies."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hourcast.llm.chat import parse_turns, unescape
from hourcast.runtime import with_pushdown_barrier, ship_package

_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_examples bigint"
)


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Return one audit row per conversation by parsing the formatted text from `expand_prefix_targets`.

    `n_turns` and `turns_sha256` describe the final example; the digest covers each turn's role and text, each
    followed by a newline. `loss_chars` and `loss_sha256` describe the unescaped text of all loss masks, in order.
    `formatted_chars` is the total number of code points across the conversation's `n_examples` examples.

    When run directly after the expansion, short conversations need no extra shuffle. Digests must be computed
    sequentially, so a long conversation's turns and replies are streamed through a single task, one batch at a time.
    Its context-only rows, whose count grows quadratically with its length, are pre-aggregated map-side.
    """
    ship_package(examples_df.sparkSession)
    parsed_df = with_pushdown_barrier(
        examples_df,
        {"turns": parse_turns(when(col("is_final"), col("text")).otherwise(""))},
    )
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    decoded_df = parsed_df.select(
        col("conv_id").cast("bigint"),
        "example",
        "part",
        "is_long",
        size("turns").alias("n_turns"),
        array_join(turn_texts, "").alias("turns"),
        unescape(expr("substr(text, loss_start + 1, loss_end - loss_start)")).alias(
            "loss"
        ),
        length("text").alias("n_chars"),
    )
    long_df = (
        _collapse_context_rows(decoded_df.filter("is_long"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
    )
    return _digest_short_conversations(decoded_df.filter("NOT is_long")).unionByName(
        long_df.mapInArrow(_digest_long, _AUDIT_SCHEMA)
    )


def _digest_short_conversations(decoded_df: DataFrame) -> DataFrame:
    loss_text = array_join(
        sort_array(collect_list(struct("example", "loss")))["loss"], ""
    )
    return decoded_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        sha2(F.max("turns"), 256).alias("turns_sha256"),
        length(loss_text).alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def _collapse_context_rows(decoded_df: DataFrame) -> DataFrame:
    """Add a `place` sort key to rows with text to hash, and aggregate the rest into one row per conversation."""
    sort_key = when(expr("turns != '' OR loss != ''"), struct("example", "part")).alias(
        "place"
    )
    return decoded_df.groupBy("conv_id", sort_key, "turns", "loss").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_chars").alias("n_chars"),
        count_if(col("part") == 0).alias("n_examples"),
    )


def _digest_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    audits = (
        _digest_conversation(conv_id, conv_rows)
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(audits, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)


def _digest_conversation(conv_id: int, rows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_examples = 0
    for row in rows:
        turns_hash.update(row["turns"].encode())
        loss_hash.update(row["loss"].encode())
        n_turns += row["n_turns"]
        loss_chars += len(row["loss"])
        formatted_chars += row["n_chars"]
        n_examples += row["n_examples"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_examples": n_examples,
    }
