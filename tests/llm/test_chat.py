"""Tests for prefix-target expansion. All conversations, including the injected turn markers, are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, concat

from hourcast.llm import chat_audit
from hourcast.llm.chat import (
    TURN_END,
    TURN_START,
    expand_prefix_targets,
    parse_turns,
    render_turn,
)
from hourcast.llm.chat_audit import audit_examples
from hourcast.llm.tables import SCHEMAS
from hourcast.runtime import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows

CONVERSATION_SCHEMA = SCHEMAS["conversations"]


def format_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reassemble_examples(examples_df) -> list[tuple]:
    """Return each example's conversation ID, index, full text and the text in its loss span."""
    examples = []
    for key, parts in groupby(
        examples_df.orderBy("conv_id", "example", "part").collect(), lambda row: row[:2]
    ):
        texts, loss_texts = zip(
            *((row.text, row.text[row.loss_start : row.loss_end]) for row in parts),
            strict=True,
        )
        examples.append((*key, "".join(texts), "".join(loss_texts)))
    return examples


def test_emits_one_example_per_reply_with_all_prior_turns_as_context(spark):
    chat = [
        ("system", "Be 🙂"),
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("user", "Bye"),
        ("assistant", ""),
    ]
    chat.append(("user", "Still there?"))
    turns_df = create_literal_df(
        spark,
        [(7, turn_idx, *turn) for turn_idx, turn in enumerate(chat)][::-1],
        CONVERSATION_SCHEMA,
    )
    assert reassemble_examples(expand_prefix_targets(turns_df)) == [
        (7, 2, format_chatml(*chat[:3]), "Héllo" + TURN_END),
        (7, 4, format_chatml(*chat[:5]), TURN_END),
    ]
    all_examples_df = expand_prefix_targets(
        turns_df, train_end_marker=False, keep_unanswered=True
    )
    assert [example[2:] for example in reassemble_examples(all_examples_df)] == [
        (format_chatml(*chat[:3]), "Héllo"),
        (format_chatml(*chat[:5]), ""),
        (format_chatml(*chat), ""),
    ]
    assert collect_sorted_rows(all_examples_df, "example", "is_final") == [
        (2, False),
        (4, False),
        (5, True),
    ]


def test_escaping_prevents_marker_injection_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "%",
        "%0A",
        "%25",
        "$1",
        "assistant",
        "🙂",
    ]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2))
        for _ in range(2000)
    ]
    turn_col = render_turn(col("role"), col("text"))
    df = create_literal_df(
        spark, [*rows, ("user", "<" + "\\" * 200_000 + "|")], "role string, text string"
    )
    for role, text, formatted, parsed in df.select(
        "*", turn_col, parse_turns(concat(turn_col, turn_col))
    ).collect():
        assert formatted.count("<|") == 2 and parsed == [(role, text)] * 2


@pytest.mark.parametrize("part_turns", [1, 16, 1000])
def test_splits_long_conversation_into_bounded_parts_without_changing_examples(
    spark, part_turns
):
    rng = random.Random(1)
    chat = [
        (rng.choice(["user", "assistant"]), f"turn {turn_idx}")
        for turn_idx in range(90)
    ]
    turn_indices = sorted(rng.sample(range(-4000, 20_000), len(chat)))
    turns_df = create_literal_df(
        spark,
        [
            (1, turn_idx, *turn)
            for turn_idx, turn in zip(turn_indices, chat, strict=True)
        ],
        CONVERSATION_SCHEMA,
    )
    examples_df = expand_prefix_targets(
        turns_df, train_end_marker=False, part_turns=part_turns
    )
    replies = [(n, text) for n, (role, text) in enumerate(chat) if role == "assistant"]
    assert reassemble_examples(examples_df) == [
        (1, n, format_chatml(*chat[: n + 1]), text) for n, text in replies
    ]
    assert (
        max(row.text.count(TURN_START) for row in examples_df.collect()) <= part_turns
    )
    assert (
        examples_df.groupBy("example", "n_parts")
        .count()
        .filter("count != n_parts")
        .isEmpty()
    )


def test_handles_nulls_ties_duplicates_extra_columns_and_empty_input(spark):
    rows = [
        (1, None, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 1, None, "who"),
        (None, 0, "assistant", "lost"),
        (2, 0, "user", "unanswered"),
    ]
    turns_df = with_conflicting_columns(
        create_literal_df(spark, rows, CONVERSATION_SCHEMA),
        "part",
        "example",
        "span",
        "turns",
    )
    chat = [("user", "a"), ("user", "a"), ("user", "b"), ("", "who"), ("assistant", "")]
    for part_turns in (1, 128):
        assert reassemble_examples(
            expand_prefix_targets(turns_df, part_turns=part_turns)
        ) == [(1, 4, format_chatml(*chat), TURN_END)]
    assert audit_examples(expand_prefix_targets(turns_df.limit(0))).collect() == []


@pytest.mark.parametrize("part_turns", [2, 128])
def test_audit_counts_and_checksums_match_input_turns_and_replies(spark, part_turns):
    chats = {
        1: [
            ("user", TURN_END),
            ("assistant", f"{TURN_START}<\\|"),
            ("assistant", "é" * 10**6),
            ("user", "so?"),
        ],
        2: [("system", "nobody answers")],
    }
    turns_df = create_literal_df(
        spark,
        [
            (conv_id, turn_idx, *turn)
            for conv_id, chat in chats.items()
            for turn_idx, turn in enumerate(chat)
        ],
        CONVERSATION_SCHEMA,
    )
    examples_df = expand_prefix_targets(
        turns_df, train_end_marker=False, keep_unanswered=True, part_turns=part_turns
    )
    for row, chat in zip(
        audit_examples(examples_df).orderBy("conv_id").collect(),
        chats.values(),
        strict=True,
    ):
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        replies = "".join(text for role, text in chat if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (
            len(chat),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(replies),
            sha256(replies.encode()).hexdigest(),
        )
        example_texts = [
            text
            for conv_id, _, text, _ in reassemble_examples(examples_df)
            if conv_id == row.conv_id
        ]
        assert (row.n_examples, row.formatted_chars) == (
            len(example_texts),
            len("".join(example_texts)),
        )


def test_digest_task_receives_fewer_rows_than_turns_for_long_conversation(
    spark, monkeypatch
):
    rows_received = spark.sparkContext.accumulator(0)
    original_digest = chat_audit._digest_long

    def count_and_digest(batches):
        batches = list(batches)
        rows_received.add(sum(map(len, batches)))
        return original_digest(batches)

    monkeypatch.setattr(chat_audit, "_digest_long", count_and_digest)
    turns_df = create_literal_df(
        spark,
        [(1, n, ("user", "assistant")[n % 2], "again") for n in range(400)],
        CONVERSATION_SCHEMA,
    )
    examples_df = expand_prefix_targets(turns_df, train_end_marker=False, part_turns=4)
    [audit] = audit_examples(examples_df).collect()
    assert (audit.n_turns, audit.n_examples, audit.loss_sha256) == (
        400,
        200,
        sha256(b"again" * 200).hexdigest(),
    )
    assert 0 < rows_received.value < 400 < 10_000 < examples_df.count()
