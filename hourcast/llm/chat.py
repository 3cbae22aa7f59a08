"""Chat formatting by prefix-target expansion: one training example per assistant turn.

An example is the conversation up to and including a reply, and only that reply contributes to the loss. Turns are
rendered as `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Roles and texts are reversibly
escaped by inserting a backslash between each `<` and a following `|`, which prevents marker injection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from hourcast.llm.frames import require
from hourcast.operators.joins import join_lookup
from hourcast.operators.ranking import with_row_index
from hourcast.runtime import checkpoint

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT = "assistant"

_TURN_SUFFIX = f"{TURN_END}\n"
_MAX_TURN_INDEX = (1 << 63) - 1


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def render_turn(role: Column, text: Column) -> Column:
    return concat(_render_turn_header(role), escape(text), lit(_TURN_SUFFIX))


def parse_turns(formatted: Column) -> Column:
    """Parse concatenated `render_turn` output into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substr(
            turn, length(role) + 2, length(turn) - length(role) - 1 - len(_TURN_SUFFIX)
        )
        role = replace(replace(role, lit("%0A"), lit("\n")), lit("%25"), lit("%"))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def expand_prefix_targets(
    turns_df: DataFrame,
    train_end_marker: bool = True,
    keep_unanswered: bool = False,
    part_turns: int = 128,
) -> DataFrame:
    """Expand (`conv_id`, `turn`, `role`, `text`) rows into one training example per assistant turn.

    The output columns are `conv_id`; `example`, the zero-based index of the example's last turn; `part`; `n_parts`;
    `text`; `loss_start` (inclusive) and `loss_end` (exclusive), the loss mask as zero-based code point offsets;
    `is_final`, whether the example covers the whole conversation; and `is_long`, whether the conversation has more
    than `part_turns` turns.

    An example with at most `part_turns` turns is a single row with `part` 0. Longer examples are split into
    `n_parts` rows of at most that many turns: their texts concatenate in `part` order, and the last row holds the
    mask. Long conversations are therefore never collected into a single task or truncated.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows count as separate turns. A null
    role or text is treated as an empty string. Rows with a null `conv_id` are dropped.

    Args:
        train_end_marker: Whether the mask includes the reply's end marker, so that the model learns to stop.
        keep_unanswered: Whether to emit an extra example, with all turns and an empty mask, for conversations
            that don't end with a reply, so that every turn can be recovered from the output.
    """
    require(part_turns >= 1, "A part must hold at least one turn")
    sort_key = coalesce(col("turn").cast("bigint"), lit(_MAX_TURN_INDEX))
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turn = struct(sort_key.alias("order"), role, text).alias("turn")
    valid_df = turns_df.filter(col("conv_id").isNotNull()).select("conv_id", turn)
    long_counts_df = checkpoint(
        valid_df.groupBy("conv_id").count().filter(col("count") > part_turns)
    )
    joined_df = join_lookup(valid_df, long_counts_df, ["conv_id"])

    rendered = transform(sort_array(collect_list("turn")), _render_turn_struct).alias(
        "turns"
    )
    short_df = (
        joined_df.filter("count IS NULL")
        .groupBy("conv_id")
        .agg(rendered)
        .selectExpr("*", "0 part", "true is_last")
    )
    long_df = (
        _assign_parts(joined_df.filter("count IS NOT NULL"), part_turns)
        .groupBy("conv_id", "part", "is_last")
        .agg(rendered)
    )
    short_ends_df, long_ends_df = (
        _explode_example_ends(df, part_turns, keep_unanswered)
        for df in (short_df, long_df)
    )
    short_examples_df = _build_target_rows(short_ends_df, train_end_marker)
    long_examples_df = _build_target_rows(long_ends_df, train_end_marker).unionByName(
        _build_context_rows(long_ends_df, long_df)
    )
    return short_examples_df.withColumn("is_long", lit(False)).union(
        long_examples_df.withColumn("is_long", lit(True))
    )


def _render_turn_header(role: Column) -> Column:
    """Render the start marker and role, percent-encoding newlines in the role to keep it on one line."""
    encoded_role = replace(
        replace(escape(role), lit("%"), lit("%25")), lit("\n"), lit("%0A")
    )
    return concat(lit(TURN_START), encoded_role, lit("\n"))


def _render_turn_struct(turn: Column) -> Column:
    return struct(
        render_turn(turn["role"], turn["text"]).alias("text"),
        (turn["role"] == ASSISTANT).alias("is_reply"),
    )


def _assign_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a `part` and flag the last part with `is_last`. Requires the conversation's turn `count`."""
    indexed_df = with_row_index(turns_df, ["conv_id", "turn"], "position")
    offsets_df = checkpoint(
        indexed_df.groupBy("conv_id").agg(F.min("position").alias("first"))
    )
    part_sql = f"(position - first) div {part_turns}"
    return join_lookup(indexed_df, offsets_df, ["conv_id"]).selectExpr(
        "conv_id",
        "turn",
        f"{part_sql} AS part",
        f"{part_sql} = (count - 1) div {part_turns} AS is_last",
    )


def _explode_example_ends(
    parts_df: DataFrame, part_turns: int, keep_unanswered: bool
) -> DataFrame:
    """Explode each part into one row per turn that ends an example, with that turn's `index` in `turns`."""

    def get_end_index(turn: Column, index: Column) -> Column:
        is_last_turn = col("is_last") & (index == size("turns") - 1)
        return when(turn["is_reply"] | (is_last_turn & lit(keep_unanswered)), index)

    return parts_df.select(
        "*", explode(array_compact(transform("turns", get_end_index))).alias("index")
    ).selectExpr(
        "*",
        f"part * {part_turns} + index AS example",
        "part + 1 AS n_parts",
        "is_last AND index = size(turns) - 1 AS is_final",
    )


def _build_target_rows(ends_df: DataFrame, train_end_marker: bool) -> DataFrame:
    """Build the last row of each example, containing its part's turns through the reply and the loss mask."""
    text_df = ends_df.selectExpr(
        "*",
        "turns[index] AS last",
        "array_join(slice(turns.text, 1, index + 1), '') AS text",
    )
    start = length("text") - length("last.text") + len(f"{TURN_START}{ASSISTANT}\n")
    end = length("text") - len("\n" if train_end_marker else _TURN_SUFFIX)
    start, end = (
        when(col("last.is_reply"), offset).otherwise(0) for offset in (start, end)
    )
    mask_cols = start.alias("loss_start"), end.alias("loss_end")
    return text_df.select(
        "conv_id", "example", "part", "n_parts", "text", *mask_cols, "is_final"
    )


def _build_context_rows(ends_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Build the context-only rows that precede the target row in multi-part examples."""
    preceding_part = expr("explode(sequence(0, part - 1)) AS part")
    exploded_df = ends_df.filter("part > 0").select(
        "conv_id", "example", "n_parts", "is_final", preceding_part
    )
    context_df = parts_df.filter("NOT is_last").selectExpr(
        "conv_id", "part", "array_join(turns.text, '') AS text"
    )
    return exploded_df.join(context_df, ["conv_id", "part"]).withColumns(
        {"loss_start": lit(0), "loss_end": lit(0)}
    )
