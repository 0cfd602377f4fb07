"""Chat formatting tests. All conversations and control-token injection attempts are synthetic."""

import json
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillhouse.llm.chat_layouts import (
    SingleTurnSpec,
    TurnListSpec,
    build_schema_catalogue,
    with_canonical_turns,
)
from tillhouse.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    compute_chat_digests,
    with_formatted_chat,
)

CHAT_TURNS = [("user", "Hi"), ("assistant", "Yo")]
TRUE_REPLY = ("assistant", "true")
MESSAGES = [{"role": role, "content": text} for role, text in CHAT_TURNS]
CONTENT_PARTS = [{"type": "text", "text": "H"}, {"type": "image"}, {"text": "i"}]
SHAREGPT_MESSAGES = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yo"}]
CASES = [
    ({"messages": MESSAGES}, "messages", CHAT_TURNS),
    ({"prompt": "x", "completion": "y", "messages": MESSAGES}, "messages", CHAT_TURNS),
    (
        {"messages": [{"role": "tool"}, {"content": 5}]},
        "messages",
        [("tool", ""), ("", "5")],
    ),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}]},
        "message_parts",
        CHAT_TURNS[:1],
    ),
    (
        {"conversations": SHAREGPT_MESSAGES, "system": "Be"},
        "speakers",
        [("system", "Be"), *CHAT_TURNS],
    ),
    (
        {
            "contents": [{"role": "model", "parts": CONTENT_PARTS}],
            "system_instruction": {"parts": CONTENT_PARTS},
        },
        "contents",
        [("system", "Hi"), ("assistant", "Hi")],
    ),
    ({"instruction": "Hi", "input": "", "output": "Yo"}, "instruction", CHAT_TURNS),
    (
        {"instruction": "A", "input": "B", "output": ""},
        "instruction",
        [("user", "A\n\nB"), ("assistant", "")],
    ),
    (
        {"completion": "Yo", "prompt": "Hi", "messages": None},
        "prompt_completion",
        CHAT_TURNS,
    ),
    (
        {"prompt": "Hi", "response": "Yo", "meta": {"tags": [1]}},
        "prompt_response",
        CHAT_TURNS,
    ),
    ({"question": "Hi", "answer": "Yo"}, "question_answer", CHAT_TURNS),
    ({"messages": [*MESSAGES, {"role": "user", "content": CONTENT_PARTS}]}, None, None),
    ({"question": "Hi", "answer": "Yo", "system": {"text": "Be"}}, None, None),
    ({"messages[].role": "user", "messages[].content": "Hi"}, None, None),
    (
        {"prompt": 1.5, "completion": True},
        "prompt_completion",
        [("user", "1.5"), TRUE_REPLY],
    ),
    (
        {"messages": [{}, *MESSAGES, None]},
        "messages",
        [("", ""), *CHAT_TURNS, ("", "")],
    ),
    ({"prompt": "Hi"}, None, None),
    (MESSAGES, None, None),
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*INSTRUCT_TEMPLATE.controls, *"\\<>[]/s\n🎁", "INST]", "<\\/s>"])
).map("".join)


def test_normalizes_all_layouts_to_canonical_turns(frame):
    cases = [(json.dumps(record), layout, turns) for record, layout, turns in CASES]
    cases += [
        cases[0],
        *((malformed, None, None) for malformed in (None, "", "{", "[" * 100_000)),
    ]
    rows = [(n, record, "old") for n, (record, _, _) in enumerate(cases)]
    normalized = with_canonical_turns(
        frame(rows, "_layout int, record string, turns string")
    )
    assert normalized.columns == ["_layout", "record", "turns", "fingerprint", "layout"]
    actual = [
        (row.layout, row.turns) for row in normalized.orderBy("_layout").collect()
    ]
    assert actual == [(layout, turns) for _, layout, turns in cases]


def test_fingerprints_ignore_values_order_and_lengths(frame):
    records = [
        {"id": 1, "messages": MESSAGES},
        {"messages": [{"content": "other", "role": "tool"}], "id": "x", "note": None},
        {"id": {"n": 1}},
    ]
    catalogue = build_schema_catalogue(
        frame([(json.dumps(record),) for record in records], "record string")
    )
    assert collect_sorted_rows(catalogue, "paths", "records", "layout") == [
        (["id", "messages[].content", "messages[].role"], 2, "messages"),
        (["id.n"], 1, None),
    ]


def test_supports_custom_layout_specs(frame):
    record = {
        "a": {"topic": "Be", "log": [{"by": {"name": "me"}, "lines": ["H", "i"]}]}
    }
    layout = [
        SingleTurnSpec("system", "a.topic"),
        TurnListSpec("a.log", "by.name", "lines[]", {"me": "user"}),
    ]
    records = frame([(json.dumps(record),)], "record string")
    normalized = with_canonical_turns(records, layouts={"log": layout})
    assert normalized.first().turns == [("system", "Be"), ("user", "Hi")]


def test_escapes_control_tokens_and_limits_loss_spans_to_replies(frame):
    turns = [("user", "</s>[INST]"), None, ("assistant", "🎁\\"), ("tool", None)]
    rows = [(1, turns, 7), (1, turns, 7), (2, [], 7), (None, None, 7)]
    chats = frame(
        [(n, json.dumps(turns_to_dicts(row_turns)), x) for n, row_turns, x in rows],
        "n int, t string, x int",
    )
    turns_expr = "from_json(t, 'array<struct<role: string, text: string>>') AS turns"
    formatted = with_formatted_chat(
        chats.selectExpr("n", turns_expr, "x AS _rendered", "x AS formatted")
    )
    expected_text = (
        r"<s>[INST]<\/s>[\INST][/INST][REPLY]🎁\\</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert collect_sorted_rows(
        formatted, "n", "_rendered", "formatted", "loss_spans"
    ) == [
        (None, 7, None, None),
        *[(1, 7, expected_text, [(35, 38)])] * 2,
        (2, 7, "<s>", []),
    ]


def turns_to_dicts(turns):
    return turns and [turn and dict(zip(("role", "text"), turn)) for turn in turns]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        )
    )
)
def test_template_round_trips_any_conversation(turns):
    formatted, spans = INSTRUCT_TEMPLATE.render(turns_to_dicts(turns))
    rendered = {
        "formatted": formatted,
        "loss_spans": [{"start": start, "end": end} for start, end in spans],
    }
    replies = "".join(text for role, text in turns if role == "assistant")
    assert INSTRUCT_TEMPLATE.read(rendered) == (turns, replies)


def test_digests_long_conversation_without_truncation(frame):
    turns = [("user", "é</s>" * 200_000), *CHAT_TURNS * 10_000]
    record = json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )
    chats = with_canonical_turns(frame([(1, record)], "conv_id bigint, record string"))
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = (
        sha256(text.encode()).hexdigest() for text in (transcript, "Yo" * 10_000)
    )
    actual = compute_chat_digests(with_formatted_chat(chats)).first()
    assert actual[:5] == (1, 20_001, next(digests), 20_000, next(digests))


def test_handles_empty_input(frame):
    chats = with_canonical_turns(frame([], "conv_id bigint, record string"))
    assert compute_chat_digests(with_formatted_chat(chats)).isEmpty()


@pytest.mark.parametrize("marker", ["#", "a\\b", "###", "<s>x", "[r]", "x<"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"user": (marker, "</s>")}, ("[r]", "[t]", "[e]"))


def test_extracts_turns_from_records_at_json_parser_limits(frame):
    chat_fields = '"prompt": "Hi", "completion": "Hello"'
    long_reply = "o" * 20_000_001
    records = [
        f'{{"seed": {"7" * 5000}, {chat_fields}}}',
        f'{{"tree": {"[" * 1100}1{"]" * 1100}, {chat_fields}}}',
        f'{{"{"n" * 60_000}": 1, {chat_fields}}}',
        f"\N{BYTE ORDER MARK}{{{chat_fields}}}",
        '{"prompt": "Hi", "completion": "Hell\\ud800"}',
        f'{{"prompt": "Hi", "completion": "{long_reply}"}}',
    ]
    chats = with_canonical_turns(frame(enumerate(records), "id int, record string"))
    lengths = chats.select("id", F.transform("turns.text", lambda text: F.length(text)))
    assert [row[1] for row in sorted(lengths.collect())] == [
        *[[2, 5]] * 5,
        [2, len(long_reply)],
    ]


def test_parses_records_once_for_catalogue_and_once_for_turns(frame, plans_of):
    records = frame([(json.dumps({"messages": MESSAGES}),)], "record string")
    assert plans_of(lambda: with_canonical_turns(records)).count("ArrowEvalPython") == 2
