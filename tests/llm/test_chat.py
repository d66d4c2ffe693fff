"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pytest

from leadloom.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_chats, parse_chats
from leadloom.llm.chat_audit import chat_digests
from tests.helpers import explain_plan, collect_rows
from tests.llm.helpers import table

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [
        (1, 2, "assistant", "Yes 🙂"),
        (1, 0, "user", "Hello."),
        (1, 1, "user", "</s>?"),
        (1, 3, "assistant", "C:\\"),
    ]
    chats = format_chats(table(spark, TURNS_SCHEMA, turns))
    chat = chats.first()
    assert chat.text == (
        "<|start|>user<|message|>Hello.<|continue|><\\/s>?<|end|>"
        "<|start|>assistant<|message|>Yes 🙂<|continue|>C:\\<|end|>"
    )
    assert (chat.n_turns, chat.n_messages) == (4, 2)
    assert [
        chat.text[span.start : span.start + span.length] for span in chat.loss_spans
    ] == ["Yes 🙂", "C:\\"]
    assert "Python" not in explain_plan(chats)


def test_adversarial_turns_round_trip_without_injecting_control_tokens(spark):
    rng = random.Random(1)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        "<",
        "[",
        "\\",
        "|end|>",
        "/s>",
        "INST]",
        "<|",
        "\n",
        "é😀",
        "$1",
        "a",
    ]
    roles = ["user", "assistant", "assistant", "tool<|message|>", ""]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for conv_id in range(200)
        for turn in range(rng.randint(1, 7))
    ]
    chats = format_chats(table(spark, TURNS_SCHEMA, turns))
    for chat in chats.collect():
        counts = [chat.text.count(token) for token in DEFAULT_TEMPLATE.controls]
        assert counts[:4] == [
            chat.n_messages,
            chat.n_messages,
            chat.n_turns - chat.n_messages,
            chat.n_messages,
        ]
        assert not any(counts[4:])
    for chat in parse_chats(chats).collect():
        expected = [
            (role, text) for conv_id, _, role, text in turns if conv_id == chat.conv_id
        ]
        assert list(map(tuple, chat.turns)) == expected
        assert chat.loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    long_text = "word " * 200_000
    turns = [
        (None, None, "user", "last"),
        (None, 1, "user", None),
        (None, 1, "assistant", long_text),
        (None, 0, None, "x"),
    ]
    transcript = f"\nx\n\nx\nassistant\n{long_text}\nuser\n\nuser\nlast\n"
    digests = chat_digests(format_chats(table(spark, TURNS_SCHEMA, turns + turns[-1:])))
    assert collect_rows(
        digests, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == [
        (
            None,
            5,
            sha256(transcript.encode()).hexdigest(),
            len(long_text),
            sha256(long_text.encode()).hexdigest(),
        )
    ]


def test_splitting_long_conversation_into_parts_preserves_digests(spark):
    turns = table(
        spark,
        TURNS_SCHEMA,
        [(1, turn, ["user", "assistant"][turn % 2], str(turn)) for turn in range(120)],
    )
    parts = format_chats(turns, turns_per_part=10)
    assert collect_rows(parts, "part", "n_turns") == [(part, 10) for part in range(12)]
    assert collect_rows(chat_digests(parts)) == collect_rows(
        chat_digests(format_chats(turns))
    )


def reference_format_chat(turns: list[tuple]) -> tuple[str, list[tuple]]:
    text, spans = "", []
    for role, role_turns in groupby(turns, itemgetter(2)):
        text += f"<|start|>{role}<|message|>"
        for index, (*_, content) in enumerate(role_turns):
            text = text + "<|continue|>" * (index > 0)
            content = content.replace("</s>", "<\\/s>")
            spans += [(len(text), len(content))] * (role == "assistant")
            text += content
        text += "<|end|>"
    return text, spans


@pytest.mark.parametrize("turns_per_part", [1, 7, 1000])
def test_text_and_spans_match_reference_for_any_part_size(
    splitting_spark, turns_per_part
):
    rng = random.Random(2)
    texts = ["", "é😀", "</s> ok", "long " * 10_000]
    turns = [
        (1, turn, rng.choice(["user", "assistant", ""]), rng.choice(texts))
        for turn in range(60)
    ]
    chats = format_chats(
        table(splitting_spark, TURNS_SCHEMA, turns), turns_per_part=turns_per_part
    )
    text, spans, message_count = "", [], 0
    for chat in chats.orderBy("part").collect():
        spans += [(len(text) + span.start, span.length) for span in chat.loss_spans]
        text, message_count = text + chat.text, message_count + chat.n_messages
        assert chat.text.count("long " * 10_000) <= turns_per_part // 4 + 1
    assert (text, spans) == reference_format_chat(turns)
    assert message_count == text.count("<|start|>")
    digests = chat_digests(chats)
    transcript = "".join(f"{role}\n{content}\n" for *_, role, content in turns)
    assert collect_rows(digests, "turns_sha256", "formatted_chars") == [
        (sha256(transcript.encode()).hexdigest(), len(text))
    ]
    assert not any(
        node_name in explain_plan(digests) for node_name in ("Python", "MapInArrow")
    )


def test_part_size_limit_holds_with_duplicate_and_null_turn_numbers(splitting_spark):
    turns = [(1, 5, "assistant", "again")] * 45 + [
        (1, None, "user", f"{number:02}") for number in range(50)
    ]
    parts = format_chats(
        table(splitting_spark, TURNS_SCHEMA, turns[::-1] + [(2, 0, "user", "hi")]),
        turns_per_part=10,
    )
    parsed = parse_chats(parts).orderBy("conv_id", "part").collect()
    assert [(chat.n_parts, len(chat.turns)) for chat in parsed] == [(10, 10)] * 9 + [
        (10, 5),
        (1, 1),
    ]
    assert [tuple(turn) for chat in parsed[:-1] for turn in chat.turns] == [
        turn[2:] for turn in turns
    ]


def test_sparse_turn_numbers_do_not_split_conversation(spark):
    turns = [
        (1, -5000, "user", "a"),
        (1, 1_700_000_000, "user", "b"),
        (1, None, "user", "c"),
    ]
    assert collect_rows(
        format_chats(table(spark, TURNS_SCHEMA, turns)), "n_parts", "text"
    ) == [(1, "<|start|>user<|message|>a<|continue|>b<|continue|>c<|end|>")]


def test_empty_input_returns_no_chats(spark):
    assert (
        collect_rows(chat_digests(format_chats(table(spark, TURNS_SCHEMA, [])))) == []
    )


@pytest.mark.parametrize("reserved", ["<<SYS>>", "<|end", "a\\b", "#"])
def test_rejects_template_with_unescapable_tokens(reserved):
    with pytest.raises(ValueError, match="could overlap"):
        ChatTemplate(reserved=(reserved,))


def test_long_conversation_is_hashed_in_order_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    # Assistant turns containing sequential numbers. The last one has a null turn number.
    turns = session.range(200).selectExpr(
        "1 AS conv_id",
        "nullif(id, 199) AS turn",
        "'assistant' AS role",
        "concat('é', id) AS text",
    )
    loss_text = "".join(f"é{number}" for number in range(200))
    digests = chat_digests(format_chats(turns, turns_per_part=7))
    assert collect_rows(digests, "n_turns", "loss_chars", "loss_sha256") == [
        (200, len(loss_text), sha256(loss_text.encode()).hexdigest())
    ]
