"""Formatted conversations: exact round trips, places of turns, and templates that change earlier output."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tierflow.llm.chat_format import escape, format_conversations, locate_turns, marked_turns, read_turns, restore
from tierflow.llm.queries import conversation_digests

# Texts made up for the test, of pieces that together form control strings of templates.
TEXTS = st.lists(st.sampled_from(["<", "/", "s", ">", "|", "\\", "[", "INST", "]", "user", "\n", "é", " "]), max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=6))
def test_round_trip(turns):
    found = locate_turns(turns, reach=2)
    assert found.formatted == marked_turns(turns)
    assert read_turns(found.formatted) == turns
    assert [restore(found.formatted[a:b]) for *_, a, b in found.places] == [text for _, text in turns]
    for role, text in turns:
        assert restore(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]", "<|", "|>"))


def test_places_make_up_the_whole_text():
    turns = [("user", f"question {i}") if i % 2 == 0 else ("assistant", "") for i in range(50)]
    found = locate_turns(turns)
    assert found.places[0][0] == len("<s>")
    assert [a[1] for a in found.places] == [*(b[0] for b in found.places[1:]), len(found.formatted)]


def only_last_thought(turns):
    """A template that keeps the text before a bar in the last turn only."""
    return "".join(f"<{t if i == len(turns) - 1 else t.split('|')[-1]}>" for i, (_, t) in enumerate(turns))


def test_templates_that_rewrite_history():
    plain, thinking = ("user", "hello"), ("assistant", "hm|yes")
    assert locate_turns([plain, thinking], only_last_thought).rewritten_at is None
    assert locate_turns([plain, thinking, plain], only_last_thought).rewritten_at == 2
    assert locate_turns([*[plain] * 40, thinking, plain], only_last_thought).rewritten_at == 41


def test_templates_that_look_far_back():
    def with_topic(turns):
        return "".join(f"({turns[0][0]}:{text})" for _, text in turns)

    turns = [("topic", "0"), *(("user", str(i)) for i in range(1, 40))]
    found = locate_turns(turns, with_topic)
    assert found.formatted == with_topic(turns)
    assert found.formatted[found.places[30][2] : found.places[30][3]] == "30"


@pytest.fixture(scope="module")
def conversations(spark):
    # Made-up turns: marks of a template, NULLs, a repeated row, a turn without a conversation, a long conversation.
    said = "</s>[INST] ok [/INST]"
    rows = [
        (-7, 1, "assistant", said), (-7, 0, "user", said), (2, None, None, None), (2, 1, "assistant", None), (2, 1, "assistant", None),
        (3, 0, "assistant", "a"), (3, 2, "assistant", "b\n"), (3, 1, "tool", "|>"), (None, 0, "user", "x"),
        *((4, i, "assistant" if i % 2 else "user", f"text {i}") for i in range(300)),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string").repartition(6)


def test_digests(conversations):
    turns = {
        -7: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        2: [("", ""), ("assistant", ""), ("assistant", "")],
        3: [("assistant", "a"), ("tool", "|>"), ("assistant", "b\n")],
        4: [("assistant" if i % 2 else "user", f"text {i}") for i in range(300)],
    }
    found = {r.conv_id: r for r in conversation_digests(conversations).collect()}
    assert set(found) == set(turns)
    for number, own in turns.items():
        learned = "".join(text for role, text in own if role == "assistant")
        row = found[number]
        assert (row.n_turns, row.loss_chars, row.formatted_chars) == (len(own), len(learned), len(marked_turns(own)))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_no_conversations_and_rewritten_ones(conversations):
    assert conversation_digests(conversations.where("conv_id = 99")).collect() == []
    rewritten = format_conversations(conversations.where("conv_id = 3"), only_last_thought).first()
    assert (rewritten.rewritten_at, rewritten.turns, rewritten.loss) == (2, None, None)
