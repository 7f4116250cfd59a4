"""Conversation repair on small conversations. All turns are made up for the tests."""

import hashlib

import pytest

from barsmith.llm import conversations
from barsmith.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string, row long"


def frame(spark, convs):
    return spark.createDataFrame([(conv, turn, role, text, 7) for conv, turns in convs.items() for turn, role, text in turns], SCHEMA)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


CASES = {
    1: ([(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello.")],
        (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello."))),
    2: ([(0, "user", "Hi."), (4, "user", "Are you there?")],  # deleting costs 3, and so does no other pair of edits
        (3, 0, 0, 0, 1, 2, "KR", digest("user:Hi.", "assistant:Are you there?"))),
    3: ([(0, "user", "Hi."), (1, "assistant", " \t")], (0, 1, 0, 0, 0, 5, "KDI", digest("user:Hi.", "assistant:"))),
    4: ([(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "So")], (0, 0, 1, 1, 1, 4, "KDK", digest("user:Hi.", "assistant:So"))),
    5: ([(None, None, None), (None, "tool", "42.")], (0, 1, 0, 0, 1, 6, "DD", digest(""))),
}


@pytest.mark.parametrize("bits", [0, 10])
def test_hand_computed_repairs(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    turns = frame(spark, {conv: turns for conv, (turns, _) in CASES.items()})
    ids = spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert got == {conv: wanted for conv, (_, wanted) in CASES.items()} | {9: (0, 0, 0, 0, 0, 0, "", digest(""))}


def test_one_long_conversation_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_BITS", 3)
    turns = [((i + 1) // 2, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3001)]
    report = repair_report(frame(spark, {None: turns})).collect()
    assert [(r.conv_id, r.gaps, r.illegal, r.cost, r.audit) for r in report] == [(None, 0, 0, 2, "I".join(["K" * 3001, ""]))]
    rows = repaired_turns(frame(spark, {None: turns})).orderBy("turn").collect()
    assert [(r.turn, r.role, r.text) for r in rows] == [(i, role, text) for i, (_, role, text) in enumerate([*turns, (0, "assistant", "")])]


def test_no_turns(spark):
    assert repair_report(frame(spark, {})).count() == 0
    assert repaired_turns(frame(spark, {})).count() == 0
