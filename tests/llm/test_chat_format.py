"""Chat layouts to one template and back. All turns are made up for the tests."""

import hashlib
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postscape.llm.chat_format import (CONTROL, conversation_digests, escape, format_chats, format_turn,
                                       parse_turns, unescape)

PIECES = st.lists(st.sampled_from([*CONTROL, "\\", "<", "|", "[", "a", "\n", "<\\|im_end|>"])).map("".join)


@given(PIECES)
def test_escaping_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", ""]), PIECES), max_size=4))
def test_a_whole_conversation_parses_back(turns):
    text = "".join(format_turn(*t) for t in turns)
    assert [(role, said) for role, said, _, _ in parse_turns(text)] == turns


@pytest.mark.parametrize("record, turns", [
    ({"prompt": "q", "completion": "a"}, [("user", "q"), ("assistant", "a")]),
    ({"instruction": "do", "input": "x", "output": "y"}, [("user", "do\n\nx"), ("assistant", "y")]),
    ({"output": "y", "input": None, "instruction": "do"}, [("user", "do"), ("assistant", "y")]),
    ({"messages": [{"role": "system", "content": "s"}, {"content": "q", "role": "user"}]},
     [("system", "s"), ("user", "q")]),
    ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]},
     [("user", "q"), ("assistant", "")]),
    ({"role": None, "text": "x"}, [("", "x")]),
])
def test_layouts(spark, record, turns):
    df = spark.createDataFrame([(1, 0, json.dumps(record))], "conv_id long, turn long, record string")
    rows = sorted(format_chats(df).collect(), key=lambda r: r["position"])
    assert [t[:2] for r in rows for t in parse_turns(r["formatted"])] == turns
    for r, (role, text) in zip(rows, turns):
        if role == "assistant":
            assert unescape(r["formatted"][r["loss_start"]:r["loss_end"]]) == text
        else:
            assert r["loss_start"] is None


def test_unknown_and_broken_records_stay_visible(spark):
    df = spark.createDataFrame([(1, 0, '{"a": 1}'), (1, 1, "{"), (1, 2, None), (1, 3, "[]")],
                               "conv_id long, turn long, record string")
    assert [(r["layout"], r["formatted"]) for r in format_chats(df).collect()] == [(None, None)] * 4


def test_digests_match_plain_python(spark):
    said = [(1, t, "user" if t % 2 == 0 else "assistant", f"</s>[INST] {t} <|im_end|>") for t in range(50)]
    said += [(None, 0, "assistant", "ü"), (2, 0, "user", "")]
    df = spark.createDataFrame([(c, t, json.dumps({"role": r, "text": x})) for c, t, r, x in said],
                               "conv_id long, turn long, record string").repartition(5)
    got = {r["conv_id"]: r for r in conversation_digests(format_chats(df)).collect()}
    assert set(got) == {1, 2, None}
    for conv in got:
        turns = [(r, x) for c, _, r, x in said if c == conv]
        loss = "".join(x for r, x in turns if r == "assistant")
        assert got[conv]["n_turns"] == len(turns) and got[conv]["loss_chars"] == len(loss)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert got[conv]["formatted_chars"] == sum(len(format_turn(*t)) for t in turns)
    assert conversation_digests(format_chats(df.limit(0))).count() == 0
