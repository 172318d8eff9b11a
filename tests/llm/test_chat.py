"""Tests for chat layout detection and formatting round trips. All turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from filinghouse.llm import chat_format
from filinghouse.llm.chat_format import (
    ChatTemplate,
    audit_conversations,
    group_turns,
    with_formatted,
)
from filinghouse.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    Layout,
    SingleTurnSpec,
    count_unmapped_layouts,
    with_turns,
)
from filinghouse.steps import InputError
from tests.llm.texts import EDGE_CASE_TEXTS, table, add_conflicting_columns
from tests.support import get_executed_plan, collect_sorted

QA_TURNS = [("user", "q"), ("assistant", "a")]
MESSAGES = [{"role": role, "content": text} for role, text in QA_TURNS]
MULTIPART_MESSAGE = {
    "role": "user",
    "content": [{"type": "text", "text": ""}, {"text": "q"}],
}
TURNS_WITH_INPUT = [("user", "q\n\nx"), QA_TURNS[1]]
RECORD_CASES = [
    ({"messages": MESSAGES, "meta": {"a b": [1.5]}}, "messages", QA_TURNS),
    ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
    ({"messages": [MULTIPART_MESSAGE]}, "message_parts", QA_TURNS[:1]),
    ({"messages": [MULTIPART_MESSAGE, MESSAGES[1]]}, "messages", QA_TURNS),
    ({"conversations": [{"value": "q", "from": "human"}]}, "speakers", QA_TURNS[:1]),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction", QA_TURNS),
    (
        {"instruction": "q", "input": "x", "output": "a"},
        "instruction",
        TURNS_WITH_INPUT,
    ),
    (
        {"system": "s", "prompt": "q", "completion": "a"},
        "completion",
        [("system", "s"), *QA_TURNS],
    ),
    ({"system": None, "prompt": "q", "response": "a"}, "response", QA_TURNS),
    ({"answer": "a", "question": "q"}, "question", QA_TURNS),
    ({"prompt": "q"}, None, None),
    ([1], None, None),
]


def make_records_df(spark, records):
    return table(spark, "number int, record string", enumerate(records))


def test_detects_layouts_and_preserves_unknown_records(spark):
    records = [*(json.dumps(record) for record, _, _ in RECORD_CASES), None, "", "{cut"]
    parsed_df = with_turns(
        add_conflicting_columns(make_records_df(spark, records), "turns", "layout")
    )
    expected = [(layout, turns) for _, layout, turns in RECORD_CASES] + [
        (None, None)
    ] * 3
    assert [(row.layout, row.turns) for row in sorted(parsed_df.collect())] == expected
    assert "Python" not in get_executed_plan(parsed_df)
    assert "Exchange" not in get_executed_plan(parsed_df)


def test_reports_unmapped_layouts_and_supports_custom_layouts(spark):
    nested_df = make_records_df(
        spark, ['{"d": {"in": "q", "out": "a", "x: <y>": [[{"z": 1}]]}}'] * 2
    )
    expected_paths = ["d.`x: <y>`[][].z", "d.in", "d.out"]
    assert collect_sorted(count_unmapped_layouts(nested_df)) == [(expected_paths, 2)]
    custom_layout = Layout(
        "own", (SingleTurnSpec("user", "d.in"), SingleTurnSpec("assistant", "d.out"))
    )
    assert (
        collect_sorted(with_turns(nested_df, layouts=[custom_layout]), "turns")
        == [(QA_TURNS,)] * 2
    )
    with pytest.raises(InputError, match="look the same"):
        with_turns(nested_df, layouts=[*LAYOUTS, Layout("twin", LAYOUTS[0].sources)])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|text|>", "<|end|>\n")]
)
def test_formatting_escapes_control_tokens_and_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, "\\", "<", "[", "/s>", "\n", "😀", "<\\/s>"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["assistant", generate_text()]), generate_text())
            for _ in range(n % 5)
        ]
        for n in range(99)
    ]
    chats.append([("assistant", text or "") for text in EDGE_CASE_TEXTS])
    chats_df = add_conflicting_columns(
        table(spark, f"turns {TURNS_TYPE}", zip(chats)), "formatted"
    )
    formatted_col = F.col("formatted")
    spans_col = F.col("loss_spans")
    output_cols = [
        formatted_col,
        template.read_turns(formatted_col),
        template.masked_text(formatted_col, spans_col),
    ]
    result_df = with_formatted(chats_df, template).select("turns", *output_cols)
    for turns, formatted, parsed_turns, masked_text in result_df.collect():
        assert parsed_turns == turns
        assert masked_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert [formatted.count(token) for token in template.controls] == [
            len(turns)
        ] * 3 + [0, 0]


def test_orders_turns_across_parts_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"t{turn}")
        for turn in range(-20, 60)
    ]
    rows += [
        (1, 60, None, "x"),
        (1, 60, "assistant", None),
        *[(1, 60, "assistant", "ü")] * 40,
    ]
    rows += [(1, None, "user", "last")]
    schema = "conv_id long, turn long, role string, text string"
    parts_df = group_turns(
        add_conflicting_columns(table(spark, schema, rows[::-1]), "part", "number")
    )
    assert max(len(part.turns) for part in parts_df.collect()) == 16

    (audit,) = audit_conversations(with_formatted(parts_df)).collect()
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
    assistant_text = "".join(
        text or "" for _, _, role, text in rows if role == "assistant"
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    ]
    assert audit[:5] == (1, len(rows), digests[0], len(assistant_text), digests[1])
    assert audit_conversations(
        with_formatted(group_turns(table(spark, schema, [])))
    ).isEmpty()


def test_streamed_audit_of_oversized_conversations_matches_native_audit(
    spark, monkeypatch
):
    rows = [
        (conv_id, i // 2, ["assistant", "user"][i % 2], f"</s>ü😀{i}")
        for conv_id, num_turns in {1: 900, 2: 3, 3: 40, None: 500}.items()
        for i in range(num_turns)
    ]
    rows = table(spark, "conv_id long, turn long, role string, text string", rows[::-1])
    parts_df = with_formatted(group_turns(rows))
    native_df = audit_conversations(parts_df)
    assert "Arrow" not in get_executed_plan(native_df)

    monkeypatch.setattr(chat_format, "MAX_ROW_BYTES", 5000)
    oversized_df = chat_format.find_oversized_conversations(rows)
    assert collect_sorted(oversized_df) == [(None,), (1,)]
    for precomputed_df in (None, oversized_df):
        streamed_df = audit_conversations(parts_df, oversized=precomputed_df)
        assert "MapInArrow" in get_executed_plan(streamed_df)
        assert collect_sorted(streamed_df) == collect_sorted(native_df)


def test_audit_is_identical_for_whole_and_split_conversations(spark):
    turns_by_conv = {
        1: [0, 1, 2],
        2: [15, 16],
        3: [None] * 16,
        4: [None] * 17,
        5: [40],
        None: [0, 1],
    }
    rows = [
        (conv_id, turn, ["assistant", "user"][i % 2], f"</s>{i}")
        for conv_id, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]
    rows = table(spark, "conv_id long, turn long, role string, text string", rows)
    parts_df = group_turns(add_conflicting_columns(rows, "is_whole", "block", "fits"))
    assert sorted(part.conv_id for part in parts_df.filter("is_whole").collect()) == [
        1,
        3,
        5,
    ]

    single_turns_df = group_turns(rows, turns_per_part=1).drop("is_whole")
    expected = set(audit_conversations(with_formatted(single_turns_df)).collect())
    assert {row[:2] for row in expected} == {
        (conv_id, len(turns)) for conv_id, turns in turns_by_conv.items()
    }
    assert set(audit_conversations(with_formatted(parts_df)).collect()) == expected
