"""Audits and repairs of conversations against a search through all edits. All turns here are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from boxoffice.llm.conversations import audit_conversations, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Cost, edits and result of the cheapest repair, by a search from the lowest cost up."""
    texts = [(role or " ", text if text is not None else " ") for _, role, text in turns]
    seen, must_go, cut_off = set(), [], []
    for turn in texts:
        body = turn[1].strip(" \t\n\x0b\x0c\r")
        must_go.append(not body or turn in seen)
        cut_off.append(bool(body) and body[-1] not in ".!?")
        seen.add(turn)
    limit = len(turns) + 4
    queue = [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, edits, at, initials, kept = heapq.heappop(queue)
        if at == len(texts) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, list(kept)
        # What came before matters only by its last initial, and by whether a system turn began it.
        state = (at, initials[-1:], len(initials) == 1, initials[:1] == "s" and len(initials) > 1)
        if state in done or len(edits) > limit + len(turns):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            if re.fullmatch("s?(ua)*u?", initials + role[0]):
                heapq.heappush(queue, (cost + 3, edits + "I", at, initials + role[0], (*kept, (role, ""))))
        if at == len(texts):
            continue
        role, text = texts[at]
        heapq.heappush(queue, (cost + 4, edits + "D", at + 1, initials, kept))
        if not must_go[at]:
            extra = 3 * cut_off[at]
            for letter, new, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                if re.fullmatch("s?(ua)*u?", initials + new[:1]) and new[:1]:
                    heapq.heappush(queue, (cost + price + extra, edits + letter, at + 1, initials + new[0], (*kept, (new, text))))
    raise AssertionError("every conversation can be deleted")


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, TURNS)
    audited = audit_conversations(turns)
    left = {}
    for r in repair_conversations(turns, audited).collect():
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return {r["conv_id"]: r for r in audited.collect()}, left


def test_edits_are_the_cheapest_and_least_ones(spark):
    draw = random.Random(5)
    rows, expected = [], {}
    for conv in range(300):
        turns = [
            (turn, draw.choice(["user", "assistant", "system", "tool", None]),
             draw.choice(["", "Yes.", f"Point {turn}.", f"Point {turn}", f"Why {turn}?", None]))
            for turn in range(draw.randint(1, 9))
        ]
        rows += [(conv, *t) for t in turns]
        expected[conv] = cheapest(turns)
    draw.shuffle(rows)
    found, left = repaired(spark, rows)
    for conv, (cost, edits, turns) in expected.items():
        assert (found[conv]["cost"], found[conv]["audit"], left.get(conv, [])) == (cost, edits, turns)


def test_a_long_conversation_is_repaired_like_short_ones(spark):
    turns = [(t, "assistant" if t % 2 else "user", f"Turn {t}.") for t in range(3000)]
    del turns[1001]
    found, left = repaired(spark, [(1, *t) for t in turns])
    assert found[1]["gaps"] == 1 and found[1]["illegal"] == 1
    assert found[1]["audit"] == "K" * 1001 + "I" + "K" * 1998
    assert len(left[1]) == 3000 and left[1][1001] == ("assistant", "")


def test_faults_count_once_in_their_order(spark):
    rows = [
        (1, None, "user", "First?"), (1, 2, "user", "First?"), (1, 5, "assistant", "\t"), (1, 5, "assistant", "\t"), (1, 6, "assistant", "cut"),
        (None, 1, "user", "Alone."), (2, None, None, None),
    ]
    found, left = repaired(spark, rows)
    counts = lambda r: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal"))
    assert counts(found[1]) == (2, 2, 1, 1, 3)
    assert counts(found[None]) == (0, 0, 0, 0, 0) and left[None] == [("user", "Alone."), ("assistant", "")]
    assert counts(found[2]) == (0, 1, 0, 0, 0) and 2 not in left


@pytest.mark.parametrize("rows", [[], [(7, 0, "user", "word " * 300_000 + ".")]])
def test_no_turns_and_a_very_long_one(spark, rows):
    found, left = repaired(spark, rows)
    assert len(found) == len(rows) and all(r["audit"] == "KI" for r in found.values())
