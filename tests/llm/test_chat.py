"""Test chat layout normalization and template round trips. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from racklake.llm.chat_layouts import (
    LAYOUTS,
    TurnField,
    Layout,
    normalise_turns,
    collect_turns,
)
from racklake.llm.chat_template import (
    ChatTemplate,
    audit_chats,
    format_chats,
    parse_formatted_chats,
)
from racklake.llm.tables import CORPUS_TABLES
from racklake.sources.tables import literal_table
from racklake.sources.workspace import written
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, assert_no_python_udfs, digest

EXCHANGE = [("user", "Q"), ("assistant", "A")]
CHAT_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def collect_canonical_turns(spark, records, layouts=LAYOUTS):
    json_records = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    records_df = literal_table(spark, {"record": "string"}, list(zip(json_records)))
    conflicting_df = records_df.withColumns(
        dict.fromkeys(["layout", "turns", "paths"], F.lit(0))
    )
    return normalise_turns(conflicting_df, layouts).collect()


def test_detects_each_layout_regardless_of_extra_fields(spark):
    parts = [{"type": "text", "text": "A"}, {"image": "x"}, {"text": "B"}]
    cases = [
        (
            {"completion": "A", "prompt": "Q", "meta": {"answer": 1}},
            "completion",
            EXCHANGE,
        ),
        ({"prompt": "Q", "response": "A", "system": None}, "prompt_response", EXCHANGE),
        (
            {"question": None, "answer": 42},
            "question",
            [("user", ""), ("assistant", "42")],
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"system": "S", "instruction": "Q", "input": "I", "output": "A"},
            "instruction",
            [("system", "S"), ("user", "Q\n\nI"), ("assistant", "A")],
        ),
        ({"instruction": "Q", "response": "A"}, "instruction_response", EXCHANGE),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"value": "A", "from": "gpt"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {
                "prompt": "ignored",
                "messages": [
                    {"role": "user", "content": "Q"},
                    {"role": "assistant", "content": parts},
                    {"role": None, "content": None},
                ],
            },
            "messages",
            [("user", "Q"), ("assistant", "AB"), ("", "")],
        ),
        (
            {"contents": [{"role": "model", "parts": parts}]},
            "parts",
            [("assistant", "AB")],
        ),
        (
            {"turns": [{"role": "tool", "text": LONG_TEXT}]},
            "turns",
            [("tool", LONG_TEXT)],
        ),
    ]
    records, layouts, turns = zip(*cases)
    actual = collect_canonical_turns(spark, records * 2)
    assert [(row.layout, row.turns) for row in actual] == list(zip(layouts, turns)) * 2


def test_keeps_unmatched_records_and_reports_json_paths(spark):
    unmatched_record = {"q": {"body": "Q"}, "replies": [{"body": "A", "votes": [[1]]}]}
    actual = collect_canonical_turns(
        spark,
        [unmatched_record, {"prompt": "Q"}, {"messages": []}, "[1]", "{cut", "", None],
    )
    assert {(row.layout, row.turns) for row in actual} == {(None, None)}
    assert actual[0].paths == ["q.body", "replies[].body", "replies[].votes[][]"]
    forum_layout = Layout(
        "forum", (TurnField("user", "q.body"), TurnField("assistant", "replies[].body"))
    )
    assert (
        collect_canonical_turns(spark, [unmatched_record], [*LAYOUTS, forum_layout])[
            0
        ].turns
        == EXCHANGE
    )
    assert collect_canonical_turns(spark, []) == []


def test_rejects_layouts_with_duplicate_fingerprints(spark):
    duplicate_layout = Layout(
        "twin", (TurnField("user", "answer"), TurnField("assistant", "question"))
    )
    with pytest.raises(ValueError, match="question and twin"):
        collect_canonical_turns(spark, [], [*LAYOUTS, duplicate_layout])


def test_collects_turns_in_order_with_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, "user", "b"),
        (1, 10, "user", "a"),
        (1, 10, "user", "a"),
        (1, 2, None, None),
        (None, 0, "user", "x"),
    ]
    actual = collect_turns(
        literal_table(spark, CORPUS_TABLES["conversations"], rows)
    ).collect()
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert dict(actual) == {1: expected_turns, None: [("user", "x")]}


def test_formatted_text_loss_mask_and_audit(spark):
    turns = [("user", "é \\n </s>"), ("assistant", "[INST]ok"), (None, None)]
    chats_df = format_chats(
        written(spark.createDataFrame([(1, turns), (2, []), (3, None)], CHAT_SCHEMA))
    )
    populated_row, empty_row, null_row = chats_df.orderBy("conv_id").collect()
    assert populated_row.formatted == (
        "<|im_start|>user<|im_sep|>é \\n <\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>[\\INST]ok<|im_end|>"
        "<|im_start|><|im_sep|><|im_end|>"
    )
    assert [
        populated_row.formatted.encode()[start:end]
        for start, end in populated_row.loss_spans
    ] == [b"[\\INST]ok"]
    assert (empty_row.formatted, empty_row.loss_spans, null_row.formatted) == (
        "",
        [],
        None,
    )
    serialized_turns = "user\né \\n </s>\nassistant\n[INST]ok\n\n\n"
    expected = (
        1,
        3,
        digest(serialized_turns),
        8,
        digest("[INST]ok"),
        len(populated_row.formatted),
    )
    assert_same_rows(audit_chats(chats_df).filter("conv_id = 1"), [expected])
    assert_no_python_udfs(audit_chats(chats_df))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("«turn", "«text", "«end\n", ())]
)
def test_formatting_round_trips_and_prevents_turn_injection(spark, template):
    rng = random.Random(1)
    control_tokens = [
        template.opening,
        template.divider,
        template.closing,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        *(token[1:] for token in control_tokens),
        *"<[«\\\\\n$😀 ",
        "assistant",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turn_counts = [*(rng.randrange(5) for _ in range(400)), 5_000]
    chats = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(n)
        ]
        for n in turn_counts
    ]
    formatted_df = format_chats(
        spark.createDataFrame(enumerate(chats), CHAT_SCHEMA), template
    )
    for row, turns in zip(
        parse_formatted_chats(formatted_df.drop("turns"), template).collect(), chats
    ):
        assert row.turns == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        counts = [row.formatted.count(token) for token in control_tokens]
        assert counts == [len(turns)] * 3 + [0] * len(template.reserved)


@pytest.mark.parametrize(
    "markers", [("##", "<a", "<b"), ("<a", "<ab", "<c"), ("<", "{a", "{b")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers, reserved=())
