"""Auditing conversations for lost, repeated and broken turns, and repairing them.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing at all.  Every turn is kept (K), given another role (R)
or deleted (D), and turns without text may be inserted (I) anywhere.  The audit of a
conversation is the cheapest series of such edits, the first in ASCII order where
several cost the same.

Costs run backwards over the turns, from the end.  There are four nodes before each
turn, one for each thing that may come next, and each keeps the arc it is cheapest to
leave by.  These nodes are then ranked by the audits that start there, first by their
edits of one turn, then of two, four, eight and so on, each time from the ranks and
pointers of half the length.  The ranks tell which of the two ways to begin (with a
system turn or without) has the lesser audit, and the doubled pointers give its path.

Only a few bytes per turn meet in one task: its number, a hash and a code, no text.
That is as much as the audit itself takes, which has a letter for every turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # what each edit costs, and keeping a turn that was cut off

# What may come next: the system turn, the first user turn after it, a user turn or the end, an assistant turn.
SYSTEM, FIRST_USER, USER, ASSISTANT = range(4)
AWAITED = {SYSTEM: "s", FIRST_USER: "u", USER: "u", ASSISTANT: "a"}
THEN = {SYSTEM: FIRST_USER, FIRST_USER: ASSISTANT, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {"u": "user", "a": "assistant"}

# Inserted turns, the edit of one turn, and what is inserted after the last one.
EDITS = sorted("I" * before + edit + "I" * after for before in range(3) for edit in "DKR" for after in range(3))
AT_END = ((math.inf, 2 * INSERT, 0, INSERT), ("", "II", "", "I"))

TURNS_AT_ONCE = 50_000

REPORT = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


@cache
def cheapest_edits(code: int, later: tuple, closing: tuple) -> tuple[tuple, int, list[int], list[int]]:
    """The best edit of one turn from each node, given the costs that follow it.

    ``code`` is four times the place of the turn's initial in ``sua?``, plus 1 where it
    was cut off, or 2 where it must go.  Returns the costs before the turn, less their
    minimum, that minimum, and per node the edit's place in :data:`EDITS` and the next node.
    """
    initial, must_go, extra = "sua?"[code // 4], code % 4 == 2, CUT_OFF * (code % 4 == 1)
    found = []
    for node in range(4):
        ways, at = [], node
        for inserted in range(1 if node == SYSTEM else 3):
            paid, letters = INSERT * inserted, "I" * inserted
            ways.append((paid + DELETE + later[at], letters + "D" + closing[at], at))
            if not must_go and initial == AWAITED[at]:
                ways.append((paid + extra + later[THEN[at]], letters + "K" + closing[THEN[at]], THEN[at]))
            elif not must_go and at != SYSTEM:
                ways.append((paid + extra + RENAME + later[THEN[at]], letters + "R" + closing[THEN[at]], THEN[at]))
            at = THEN[at]
        found.append(min(ways))
    costs = [cost for cost, _, _ in found]
    if costs[SYSTEM] > costs[USER]:  # never worth it: the same turns could be deleted while a user turn is awaited
        costs[SYSTEM] = math.inf
    least = min(costs)
    return tuple(c - least for c in costs), least, [EDITS.index(e) for _, e, _ in found], [n for _, _, n in found]


def audits(codes: np.ndarray, first: np.ndarray) -> tuple[list[int], list[str]]:
    """Cost and edits of every conversation; ``codes`` holds their turns in order, ``first`` where each begins."""
    total = len(codes)
    sizes = np.diff(np.append(first, total))
    left = np.repeat(first + sizes, sizes) - 1 - np.arange(total)  # turns that follow in the same conversation
    edits, then, costs = [], [], []
    later, closing, paid = *AT_END, 0
    for code, begins in zip(codes[::-1].tolist(), np.isin(np.arange(total), first)[::-1].tolist()):
        later, least, edit, node = cheapest_edits(code, later, closing)
        edits.append(edit)
        then.append(node)
        closing, paid = ("",) * 4, paid + least
        if begins:
            costs.append((int(paid), later[SYSTEM], later[USER]))
            later, closing, paid = *AT_END, 0
    costs.reverse()
    edits, then = (np.array(rows[::-1], np.uint8) for rows in (edits, then))

    ranks, pointers, span = edits, [then], 1
    while span <= left.max():
        turns = np.flatnonzero(left >= span)
        at = pointers[-1][turns]
        both = ranks.astype(np.int16) * len(EDITS)
        both[turns] += np.take_along_axis(ranks[turns + span], at, axis=1)
        ranks = (both[:, :, None] > both[:, None, :]).sum(axis=2).astype(np.uint8)
        doubled = pointers[-1].copy()
        doubled[turns] = np.take_along_axis(pointers[-1][turns + span], at, axis=1)
        pointers.append(doubled)
        span *= 2

    node = np.zeros(total, np.uint8)
    known = np.zeros(total, bool)
    for start, (_, system, user) in zip(first, costs):
        lesser = (system, ranks[start, SYSTEM]) < (user, ranks[start, USER])
        node[start], known[start] = SYSTEM if lesser else USER, True
    for pointer in reversed(pointers):
        turns = np.flatnonzero(known & (left >= span))
        node[turns + span] = pointer[turns, node[turns]]
        known[turns + span] = True
        span //= 2
    letters = [EDITS[e] for e in edits[np.arange(total), node]]
    ends = [*first[1:].tolist(), total]
    return [c + int(min(s, u)) for c, s, u in costs], ["".join(letters[a:b]) for a, b in zip(first, ends)]


def begins(conv_id: pd.Series) -> np.ndarray:
    """Where a conversation's first turn stands."""
    conv = conv_id.to_numpy(object)
    return np.append(True, conv[1:] != conv[:-1])


def report(turns: pd.DataFrame) -> pd.DataFrame:
    """Faults, cost and audit of whole conversations, whose turns are in order."""
    begin = begins(turns["conv_id"])
    first = np.flatnonzero(begin)
    initial = turns["initial"].map({"s": 0, "u": 1, "a": 2}).fillna(3).to_numpy(np.int64)
    blank = turns["blank"].to_numpy(bool)
    duplicate = turns.duplicated(["conv_id", "hash"]).to_numpy() & ~blank
    truncated = turns["cut_off"].to_numpy(bool) & ~blank & ~duplicate
    number, numbered = turns["turn"].to_numpy(np.int64), turns["has_turn"].to_numpy(bool)
    inner = ~begin
    gap, illegal = np.zeros(len(turns), np.int64), np.zeros(len(turns), np.int64)
    follows = np.flatnonzero(inner & np.append(False, numbered[:-1]))
    gap[follows] = np.maximum(number[follows] - number[follows - 1] - 1, 0)
    later = np.flatnonzero(inner)
    illegal[later] = ~np.isin(4 * initial[later - 1] + initial[later], [1, 6, 9])  # su, ua, au
    cost, audit = audits(4 * initial + np.where(blank | duplicate, 2, truncated), first)
    sums = {
        name: np.add.reduceat(values.astype(np.int64), first)
        for name, values in (
            ("gaps", gap), ("blank", blank), ("duplicate", duplicate), ("truncated", truncated), ("illegal", illegal)
        )
    }
    return pd.DataFrame({"conv_id": turns["conv_id"].to_numpy(object)[first], **sums, "cost": cost, "audit": audit})


def text_or_blank(name: str) -> Column:
    """A column's text, NULL read as one space."""
    return F.coalesce(F.col(name), F.lit(" "))


def in_order(turns: DataFrame) -> DataFrame:
    """Turns sorted within partitions that hold whole conversations.

    Turns of one number follow each other by role and by a hash of their text, those without a number come first.
    """
    by = F.col("conv_id")
    return turns.repartition(by).sortWithinPartitions(by, F.col("turn").asc_nulls_first(), "role", "hash")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its faults and its audit.

    ``gaps`` counts the numbers missing between the least and greatest ``turn``.  Each
    turn counts once as ``blank`` (nothing but white space), else ``duplicate`` (its role
    and text came earlier), else ``truncated`` (does not end in ``.``, ``!`` or ``?``), or
    not at all.  ``illegal`` counts neighbours other than system-user, user-assistant and
    assistant-user, by the first letter of their roles.  ``cost`` and ``audit`` are the
    cheapest edits that make the conversation sound; blank and duplicate turns must go.

    A NULL role or text reads as one space, a NULL ``turn`` comes before all others and
    opens no gap, and turns without ``conv_id`` form one conversation.  Repeated rows are
    duplicates.  Other columns are ignored, and an empty table gives no rows.
    """
    role, text = text_or_blank("role"), text_or_blank("text")
    end = F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    described = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("hash"), (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut_off"),
    )
    columns = F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("has_turn")
    coded = in_order(described).select(
        "conv_id", *columns, F.substring("role", 1, 1).alias("initial"), "hash", "blank", "cut_off"
    )

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held, enough = [], 0, TURNS_AT_ONCE
        for batch in batches:
            waiting.append(batch)
            held += len(batch)
            if held >= enough:
                together = pd.concat(waiting, ignore_index=True)
                starts = np.flatnonzero(begins(together["conv_id"]))
                if starts[-1]:
                    yield report(together.iloc[: starts[-1]])
                waiting = [together.iloc[starts[-1] :]]
                held = len(waiting[0])
                enough = max(TURNS_AT_ONCE, 2 * held)  # the last conversation may go on
        if held:
            yield report(pd.concat(waiting, ignore_index=True))

    return coded.mapInPandas(audit, REPORT).withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_conversations(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``role``, ``text``) that remain of ``turns`` after the edits of ``audited``.

    ``audited`` is what :func:`audit_conversations` gives for ``turns``.  Each
    conversation's turns come together and in order, in one partition.  A turn that was
    cut off keeps its text, and inserted turns have an empty one.
    """
    role, text = text_or_blank("role"), text_or_blank("text")
    kind = F.col("conv_id").cast("string").alias("conv_id")
    rows = turns.select(
        kind, F.col("turn").cast("long").alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("hash"),
        text.alias("text"), F.lit(None).cast("string").alias("audit"),
    )
    # The audit comes before the conversation's first turn.
    heads = audited.select(
        kind, F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("long").alias("hash"), F.lit(None).cast("string").alias("text"), "audit",
    )

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, at, last, awaited = "", 0, 0, USER
        for batch in batches:
            done = []
            columns = (batch[c].to_numpy(object) for c in ("conv_id", "role", "text", "audit"))
            for conv, role, text, audit in zip(*columns):
                if audit is not None:
                    kept = len(audit) - audit.count("D")
                    edits, at, last, awaited = audit, 0, len(audit.rstrip("I")), SYSTEM if kept % 2 else USER
                    continue
                while True:
                    letter = edits[at]
                    at += 1
                    if letter != "D":
                        new_role = role if letter == "K" else ROLES[AWAITED[awaited]]
                        done.append((conv, new_role, "" if letter == "I" else text))
                        awaited = THEN[awaited]
                    if at == len(edits) or (letter != "I" and at < last):
                        break
            yield pd.DataFrame(done, columns=["conv_id", "role", "text"])

    edited = in_order(rows.union(heads)).mapInPandas(edit, "conv_id string, role string, text string")
    return edited.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 (``sha256``, in hex) of each conversation's turns, written ``role:text`` and joined by line feeds.

    ``turns`` comes from :func:`repair_conversations`; its order within partitions is used as it is.
    A conversation is read turn by turn and never held whole.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch[c].to_numpy(object) for c in ("conv_id", "role", "text"))):
                if running is None or conv != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if running is not None:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["conv_id", "sha256"])

    named = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "role", "text")
    return named.mapInPandas(digest, "conv_id string, sha256 string").withColumn(
        "conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType)
    )
