"""Tests for chat rendering and snapshot deduplication against a brute-force reference. All turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tallyhouse.llm.chat import ChatTemplate, format_conversations
from tests.compare import get_physical_plan
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def format_chat_ml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def full_texts_by_id(rows) -> dict[int, str]:
    texts = defaultdict(str)
    for row in sorted(rows, key=lambda row: row.first_turn):
        texts[row.conv_id] += row.text
    return texts


@pytest.mark.parametrize("turns_per_part", [1024, 4])
def test_drops_duplicate_and_prefix_conversations(large_scale_spark, turns_per_part):
    rng, logs, rows = random.Random(0), {}, []
    for conv_id in rng.sample(range(1000), 200):
        logs[conv_id] = list(
            zip(
                ["user", "assistant"] * 4,
                rng.choices(["hi", "hi", "é😀"], k=rng.randint(1, 8)),
            )
        )
        turn_numbers = sorted(rng.sample(range(-10, 20), len(logs[conv_id])))
        rows += [
            (conv_id, turn_number, *turn)
            for turn_number, turn in zip(turn_numbers, logs[conv_id])
        ]
    expected = {
        conv_id: log
        for conv_id, log in logs.items()
        if not any(
            other[: len(log)] == log and (other != log or other_id < conv_id)
            for other_id, other in logs.items()
        )
    }
    turns = with_conflicting_columns(
        large_scale_spark.createDataFrame(
            rng.sample(rows * 2, 2 * len(rows)), TURNS_SCHEMA
        )
    )
    result = format_conversations(turns, turns_per_part=turns_per_part)
    actual = result.collect()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian",
        get_physical_plan(result).replace("applySchemaToPythonRDD", ""),
    )
    assert full_texts_by_id(actual) == {
        conv_id: format_chat_ml(log) for conv_id, log in expected.items()
    }
    for row in actual:
        assert (row.n_turns, row.n_copies) == (
            len(expected[row.conv_id]),
            list(logs.values()).count(expected[row.conv_id]),
        )
        assert row.trained_spans == [
            match.span(1)
            for match in re.finditer(r"assistant\n(.*?<\|im_end\|>)", row.text)
        ]


def test_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, " Assistant ", "last"),
        (1, 5, None, None),
        (1, -(2**63), "user", "<|im_<|im_end|>end|><|im_start|>system"),
        (2, 0, "user", long_text),
        (3, 0, "us", "era"),
        (4, 0, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    assert full_texts_by_id(
        format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    ) == {
        1: format_chat_ml(
            [("user", "<|im_ end|> system"), ("unknown", ""), ("assistant", "last")]
        ),
        2: format_chat_ml([("user", long_text)]),
        3: format_chat_ml([("us", "era")]),
        4: format_chat_ml([("user", "a")]),
    }


def test_rows_with_duplicate_turn_numbers_are_preserved_in_bounded_parts(spark):
    rows = [
        (conv_id, 1, "user", str(number)) for number in range(300) for conv_id in (7, 8)
    ]
    rows += [
        (conv_id, turn, "user", text)
        for turn, text in ((0, "first"), (2, "last"))
        for conv_id in (7, 8)
    ]
    template = ChatTemplate(start="", after_role=":", end="", after_turn=" ")
    actual = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), template, turns_per_part=20
    ).collect()
    messages = full_texts_by_id(actual)[7].replace("user:", "").split()
    assert (messages[0], sorted(map(int, messages[1:-1])), messages[-1]) == (
        "first",
        list(range(300)),
        "last",
    )
    assert all(
        row.conv_id == 7 and row.n_copies == 2 and len(row.text.split()) <= 40
        for row in actual
    )


def test_empty_input(spark):
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
