"""Test chat formatting against hand-written output and by exact round trip. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadstone.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from loadstone.llm.jobs import compute_chat_digests
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import to_multiset, get_final_plan
from tests.llm.corpus import stored, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    rows = [
        (1, 2, "assistant", "b😀"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "a"),
        (1, 3, "user", "</s>"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(create_local_dataframe(spark, rows, TURN_SCHEMA))
    )
    [row] = formatted_df.collect()
    assert (
        row.text
        == r"[INST]user[/INST]hi</s>[INST]assistant[/INST]a[MORE]b😀</s>[INST]user[/INST]<\/s></s>"
    )
    assert row.n_messages == 3
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a", "b😀"]
    assert "Python" not in get_final_plan(formatted_df)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|more|>", "<|end|>\n")],
)
def test_text_and_role_cannot_inject_template_markers(spark, template):
    rng = random.Random(1)
    markers = [template.open, template.body, template.join, template.close]
    fragments = [
        *markers,
        *(m[0] for m in markers),
        *(m[1:] for m in markers),
        "\\",
        "\\\\",
        "<s>",
        "$1",
        "\n",
        "é",
    ]
    random_turns = [
        ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(2)]
        for _ in range(600)
    ]
    rows = [
        (n // 6, n, rng.choice(["assistant", role]), text)
        for n, (role, text) in enumerate(random_turns)
    ]
    formatted_df = format_conversations(
        create_local_dataframe(spark, rows, TURN_SCHEMA), template
    )
    text = col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        "text",
        parse_turns(text, template),
        extract_loss_texts(text, col("loss_spans"), template),
    )
    for conv_id, full_text, turns, loss_texts in parsed_df.collect():
        expected_turns = [
            (role, text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert [tuple(turn) for turn in turns] == expected_turns
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert "<s>" not in full_text


def test_digests_match_reference_for_sample_and_edge_case_rows(any_spark, small_tables):
    rows = stored(small_tables, "conversations", "conv_id", "turn", "role", "text")
    rows += [
        (None, 0, "user", "no id"),
        (-1, None, "assistant", "last"),
        (-1, 5000, None, None),
        (-1, -3, "user", ""),
    ]
    rows += [(-2, 1, "assistant", "same")] * 2 + [
        (-2, 1, "user", "tie"),
        (-2, 2, "assistant", "long " * 200_000),
    ]
    actual_df = compute_chat_digests(
        create_local_dataframe(any_spark, rows, TURN_SCHEMA)
    ).drop("formatted_chars", "n_messages")
    assert to_multiset(actual_df) == to_multiset(expected_digests(rows))


def test_digests_accumulate_across_segments_and_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        ([None, 1][n % 2], n // 9, ["user", "assistant"][n % 3 % 2], f"é{n}</s>")
        for n in range(4500)
    ]
    rows.append((2, 0, "assistant", "short"))
    actual_df = compute_chat_digests(
        create_local_dataframe(session, rows, TURN_SCHEMA)
    ).drop("formatted_chars", "n_messages")
    assert to_multiset(actual_df) == to_multiset(expected_digests(rows))


@pytest.mark.parametrize("turn", ["id", "id * 1000000 - 7"])
def test_splits_large_conversation_into_bounded_segments(spark, turn):
    turns_df = spark.range(5000).selectExpr(
        "0L AS conv_id", f"{turn} AS turn", "string(id % 2) AS role", "'x' AS text"
    )
    sizes_df = format_conversations(turns_df).select("segment", "n_messages")
    assert to_multiset(sizes_df) == to_multiset(
        [(0, 1024), (1, 1024), (2, 1024), (3, 1024), (4, 904)]
    )


@pytest.mark.parametrize(("turn", "text"), [("NULL", "string(id)"), ("7", "'same'")])
def test_segment_size_is_bounded_for_tied_and_duplicate_turns(spark, turn, text):
    turns_df = spark.range(40_000).selectExpr(
        "bigint(NULL) AS conv_id",
        f"bigint({turn}) AS turn",
        "'assistant' AS role",
        f"{text} AS text",
    )
    sizes_df = format_conversations(turns_df).select("segment", F.size("loss_spans"))
    assert to_multiset(sizes_df) == to_multiset(enumerate([1024] * 39 + [64]))


def test_merges_turns_despite_gaps_in_turn_numbers(spark):
    rows = [(1, -1, "user", "a"), (1, 5000, "user", "b"), (1, None, "user", "c")]
    [row] = format_conversations(
        create_local_dataframe(spark, rows, TURN_SCHEMA)
    ).collect()
    assert (row.segment, row.is_whole, row.text) == (
        0,
        True,
        "[INST]user[/INST]a[MORE]b[MORE]c</s>",
    )


def test_segments_are_consecutive_slices_of_sorted_turns(spark):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    column_values = (
        [None, 1, 2],
        [None, -4, 0, 9],
        ["user", "assistant"],
        ["", "a", "é"],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(500)]
    rows += [(conv_id, n, "user", "a") for conv_id in (5, 6) for n in range(conv_id)]
    expected = []
    for conv_id in {row[0] for row in rows}:
        sorted_turns = sorted(
            (turn is None, turn or 0, *message)
            for row_conv_id, turn, *message in rows
            if row_conv_id == conv_id
        )
        segments = [
            tuple(turn[2:] for turn in sorted_turns[start : start + 5])
            for start in range(0, len(sorted_turns), 5)
        ]
        expected += [
            (conv_id, index, len(segments) == 1, turns)
            for index, turns in enumerate(segments)
        ]
    actual = format_conversations(
        create_local_dataframe(session, rows, TURN_SCHEMA), turns_per_segment=5
    )
    parsed_turns = parse_turns(col("text"), continued_role=col("continued_role"))
    actual = actual.select("conv_id", "segment", "is_whole", parsed_turns).collect()
    assert to_multiset((*row[:3], tuple(row[3])) for row in actual) == to_multiset(
        expected
    )


@pytest.mark.parametrize("size", [1, 4])
def test_concatenated_segments_match_unsegmented_conversation(spark, size):
    rng = random.Random(3)
    column_values = (
        [None, 1],
        range(25),
        ["assistant", "assistant", "</s>", None],
        ["", "😀", "[MORE]"],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(200)] + [
        (2, 0, "assistant", "same")
    ] * 12
    turns_df = create_local_dataframe(spark, rows, TURN_SCHEMA)
    concatenated = defaultdict(lambda: ("", 0, []))
    for row in (
        format_conversations(turns_df, turns_per_segment=size)
        .orderBy("segment")
        .collect()
    ):
        text, n_messages, spans = concatenated[row.conv_id]
        spans += [(len(text) + start, len(text) + end) for start, end in row.loss_spans]
        concatenated[row.conv_id] = (
            text + row.text,
            n_messages + row.n_messages,
            spans,
        )
    unsegmented = format_conversations(turns_df).collect()
    assert concatenated == {
        row.conv_id: (row.text, row.n_messages, row.loss_spans) for row in unsegmented
    }


def test_same_role_turns_across_segments_count_as_one_message(spark):
    rows = [(1, n, "assistant", "x") for n in range(2500)]
    text = "[INST]assistant[/INST]" + "[MORE]".join("x" * 2500) + "</s>"
    [digests] = expected_digests(rows)
    assert to_multiset(
        compute_chat_digests(create_local_dataframe(spark, rows, TURN_SCHEMA))
    ) == to_multiset([(*digests, len(text), 1)])


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(
        create_local_dataframe(spark, [], TURN_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("close", ["x", "<\\s>", "<a[b", "[INST]!"])
def test_rejects_ambiguous_templates(close):
    with pytest.raises(ValueError):
        ChatTemplate(close=close)
