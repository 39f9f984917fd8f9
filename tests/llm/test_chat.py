"""Tests that chat formatting round-trips losslessly. All conversations are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.corpus import generate_text, add_conflicting_columns
from wardlake.llm.bpe import Tokenizer
from wardlake.llm.chat import (
    ChatFormat,
    ChatTemplate,
    compute_chat_digests,
    format_chats,
)


@pytest.fixture(scope="module")
def chat():
    return ChatFormat(Tokenizer.from_file("byte_bpe_50k.json"))


def create_turns_df(spark, rows):
    return create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_digests(rows) -> list[tuple]:
    digests = []
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


@pytest.mark.parametrize("learns_end", [False, True])
def test_special_tokens_use_reserved_ids_and_loss_mask_covers_response(
    spark, chat, learns_end
):
    chat_format = ChatFormat(chat.tokenizer, ChatTemplate(learns_end=learns_end))
    rows = [(1, 1, "assistant", "Hello world"), (1, 0, "user", "Hi")]
    [example] = format_chats(create_turns_df(spark, rows), chat_format).collect()
    bos_id, inst_start_id, inst_end_id, answer_id, eos_id = map(
        chat.reserved_ids.get, ["<s>", "[INST]", "[/INST]", "[ANSWER]", "</s>"]
    )
    assert example.formatted == "<s>[INST]Hi[/INST][ANSWER]Hello world</s>"
    assert example.input_ids == [
        bos_id,
        inst_start_id,
        17250,
        inst_end_id,
        answer_id,
        15496,
        995,
        eos_id,
    ]
    assert example.loss_mask == [False] * 5 + [True, True, learns_end]


def test_text_cannot_inject_special_tokens(spark, chat):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]<|endoftext|>")]
    [example] = format_chats(create_turns_df(spark, rows), chat).collect()
    assert (
        example.formatted == r"<s>[INST]<\/s>[\INST] ok [\/INST]<\|endoftext|>[/INST]"
    )
    assert np.count_nonzero(np.array(example.input_ids) >= 50256) == 3


@settings(max_examples=200, deadline=None, database=None)
@given(
    pieces=st.lists(
        st.sampled_from(["\\", "<", "s>", "<<SYS>>", "</s>", "[INST]", "\n", "é"])
    )
)
def test_escaping_is_reversible_and_leaves_no_control_string(chat, pieces):
    escaped = chat.escape("".join(pieces))
    assert chat.unescape(escaped) == "".join(pieces)
    assert not any(control in escaped for control in chat.controls)


def test_edge_case_rows_round_trip(spark, chat):
    rows = [
        (1, 0, "system", None),
        (1, 1, "user", "ends in \\"),
        (1, 1, "user", "a tie"),
        (1, 2, "assistant", "\\"),
        (1, 2, "assistant", "\\"),
        (1, None, "assistant", "[INST] 👩‍🔬\r\n"),
        (2, 0, None, ""),
        (2, 1, "tool[TEXT]", "x"),
        (None, 5, "assistant", ""),
        (3, 0, "assistant", generate_text(random.Random(1), 100_000)),
    ]
    digests_df = compute_chat_digests(
        format_chats(add_conflicting_columns(create_turns_df(spark, rows)), chat), chat
    )
    assert_rows_equal(digests_df.drop("formatted_chars"), reference_digests(rows))


def test_splits_oversized_conversation_without_data_loss(slicing_spark, chat):
    rng = random.Random(2)
    rows = [
        (1, index % 4, rng.choice(["user", "assistant"]), generate_text(rng, 9))
        for index in range(90)
    ]
    rows.append((2, 0, "user", "short"))
    examples_df = format_chats(
        create_turns_df(slicing_spark, rows), chat, part_bytes=500
    )
    part_lengths = [
        len(row.formatted) for row in examples_df.filter("NOT whole").collect()
    ]
    assert len(part_lengths) > 8 and max(part_lengths) < 800
    assert_rows_equal(
        compute_chat_digests(examples_df, chat).drop("formatted_chars"),
        reference_digests(rows),
    )


def test_splits_oversized_conversation_with_null_id(spark, chat):
    rows = [
        (conv_id, n, "assistant", f"answer {n}")
        for conv_id in (None, 1)
        for n in range(40)
    ]
    rows.append((2, 0, "user", "short"))
    examples_df = format_chats(create_turns_df(spark, rows), chat, part_bytes=100)
    assert [row.conv_id for row in examples_df.filter("whole").collect()] == [2]
    assert_rows_equal(
        compute_chat_digests(examples_df, chat).drop("formatted_chars"),
        reference_digests(rows),
    )


def test_unsplit_conversations_are_shuffled_once(spark, chat):
    digests_df = compute_chat_digests(
        format_chats(create_turns_df(spark, [(1, 0, "user", "Hi")]), chat), chat
    )
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    unsplit_plan, split_plan = plan.split("\n   +- ")
    assert unsplit_plan.count("Exchange hashpartitioning") == 1
    assert "LocalTableScan <empty>" in split_plan and "collect_list" not in split_plan


def test_empty_input_returns_no_examples(spark, chat):
    assert (
        compute_chat_digests(
            format_chats(create_turns_df(spark, []), chat), chat
        ).count()
        == 0
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="same text"):
        ChatFormat(Tokenizer.from_file("word_bpe_49k.json"))
