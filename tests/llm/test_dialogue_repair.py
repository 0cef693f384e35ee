"""Repairs against all possible edits of short dialogues. All dialogues here are made up for the tests."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.llm.dialogue_repair import Dialogue, EditSearch, repair_dialogues, repair_reports

SOUND = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, score double"


def cheapest(messages):
    """The least (cost, edits) over all edits, trying every number of inserted messages between any two."""
    found = []
    limit = [4 * len(messages) + 6]

    def go(at, roles, cost, edits):
        if cost > limit[0] or not re.match(r"(s?(ua)*u?)?\Z", roles):
            return
        if at == len(messages) and SOUND.match(roles):
            found.append((cost, edits))
            limit[0] = min(limit[0], cost)
        for role in "ua":
            go(at, roles + role, cost + 3, edits + "I")
        if at < len(messages):
            initial, must_go, truncated = messages[at]
            go(at + 1, roles, cost + 4, edits + "D")
            if not must_go:
                go(at + 1, roles + initial, cost + 3 * truncated, edits + "K")
                for role in {"u", "a"} - {initial}:
                    go(at + 1, roles + role, cost + 3 * truncated + 3, edits + "R")

    go(0, "", 0, "")
    return min(found)


MESSAGES = st.lists(st.tuples(st.sampled_from("suax"), st.booleans(), st.booleans()), max_size=6)


@settings(max_examples=300, deadline=None)
@given(MESSAGES)
def test_search_finds_the_cheapest_edits(messages):
    search = EditSearch()
    edits = "".join([search.add(*m) for m in messages])
    cost, rest = search.finish()
    assert (cost, edits + rest) == cheapest(messages)


def test_certain_edits_are_handed_out_and_forgotten():
    chance = random.Random(5)
    messages = [(chance.choice("uuaas"), chance.random() < 0.2, chance.random() < 0.2) for _ in range(30_000)]
    search = EditSearch()
    given_out = "".join([search.add(*m) for m in messages])
    cost, rest = search.finish()
    assert len(rest) < 200
    late = EditSearch()
    late._patience = 1 << 40
    assert "".join([late.add(*m) for m in messages]) == "" and late.finish() == (cost, given_out + rest)


def test_a_dialogue_of_blank_messages():
    dialogue = Dialogue(1)
    rows = [r for turn in range(5_000) for r in dialogue.read(turn, "system" if not turn else "user", "Hm." if not turn else " ", False)]
    assert rows + list(dialogue.close()) == []
    assert "".join(dialogue.audit) == "D" * 5_000 and dialogue.blank == 4_999


def test_repaired_messages_and_reports(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 5, "assistant", "Hi."),
        (1, 6, "user", "And"), (2, None, "user", None), (2, 3, None, "Who?"), (3, 1, "user", ""),
        (4, 1, "user", "Same."), (4, 1, "user", "Same."), (4, 2, "assistant", "Yes!"), (4, 3, "user", "Same."),
    ]
    messages = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    repaired = {}
    for r in sorted(repair_dialogues(messages).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text, r.edit))
    assert repaired[1] == [("system", "Be kind.", "K"), ("user", "Hello?", "K"), ("assistant", "Hi.", "K")]
    assert repaired[4] == [("user", "Same.", "K"), ("assistant", "Yes!", "K")]
    assert 3 not in repaired
    reports = {r.conv_id: r for r in repair_reports(messages).collect()}
    assert tuple(reports[1])[1:8] == (2, 0, 1, 1, 1, 8, "KKDKD")
    assert tuple(reports[2])[1:8] == (0, 1, 0, 0, 1, 8, "DD") and 2 not in repaired
    assert tuple(reports[4])[1:8] == (0, 0, 2, 0, 1, 8, "KDKD")
    text = "\n".join(f"{role}:{said}" for role, said, _ in repaired[1])
    assert reports[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert reports[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_messages(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_dialogues(nothing).collect() == repair_reports(nothing).collect() == []
