"""Judged changes against a replay, one change after the other. Feeds are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from boxoffice import schema as S
from boxoffice.functions.idsets import id_bitmaps, merge_bitmaps, without_ids
from boxoffice.functions.ordering import with_last_known
from boxoffice.operators.checked_changes import judge_changes

AS_OF = dt.date(2025, 1, 1)
GRANTS = [("cashier", "tickets", "ALL"), ("viewer", "tickets", "INSERT")]


def random_feed(draw: random.Random, size: int, tickets: int):
    def row(ticket):
        if draw.random() < 0.04:
            return None
        customer = draw.choice([1, 2, 3, 99]) if draw.random() < 0.15 else 1
        bought = dt.date(2031, 1, 1) if draw.random() < 0.05 else draw.choice([None, dt.date(2024, 11, 5)])
        price = None if draw.random() < 0.05 else draw.randint(100, 900)
        return (ticket, customer, draw.choice([1, 2]), bought, price, 1)

    feed = []
    for change in range(size):
        op = draw.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "UPSERT"] if draw.random() < 0.1 else ["INSERT", "UPDATE", "DELETE"])
        ticket = draw.choice([None, *range(tickets)]) if draw.random() < 0.1 else draw.randrange(tickets)
        old = None if op == "INSERT" else row(ticket)
        new = None if op == "DELETE" else row(draw.randrange(tickets) if op == "UPDATE" and draw.random() < 0.4 else ticket)
        role = draw.choice(["cashier"] * 8 + ["viewer", "manager", None])
        feed.append((change * 3, dt.datetime(2024, 10, 1 + change % 28), op, role, old, new))
    return feed


def replay(feed, stored: set) -> dict[int, list[str]]:
    """The rules each change breaks, and ``stored`` as the feed leaves it."""
    judged = {}
    for change, _, op, role, old, new in sorted(feed, key=lambda c: c[0]):
        failed = []
        allowed = (role == "cashier" and op in ("INSERT", "UPDATE", "DELETE")) or (role == "viewer" and op == "INSERT")
        if not allowed:
            failed.append("role")
        if op in ("INSERT", "UPDATE"):
            if new is None or None in (new[0], new[1], new[2], new[4], new[5]):
                failed.append("not_null")
            if new and new[3] and new[3] > AS_OF:
                failed.append("date")
            if new and new[1] == 99:
                failed.append("foreign_key")
        before, after = old and old[0], new and new[0]
        if after in stored and (op == "INSERT" or (op == "UPDATE" and before is not None and before != after)):
            failed.append("exists")
        if op in ("UPDATE", "DELETE") and before not in stored:
            failed.append("missing")
        if not failed:
            stored -= {before}
            stored |= {after} - {None}
        judged[change] = failed
    return judged


def inputs(spark):
    viewers = spark.createDataFrame([(1, 30, "A"), (2, 40, "B"), (2, 41, "B"), (3, None, "C")], S.SCHEMAS["viewers"])
    screenings = spark.createDataFrame([(1, 1, 1, None), (2, 1, 1, None)], S.SCHEMAS["screenings"])
    return viewers, screenings, spark.createDataFrame(GRANTS, S.SCHEMAS["role_grants"])


def test_judged_like_a_replay(spark):
    for seed, tickets in ((1, 4), (2, 60)):
        feed = random_feed(random.Random(seed), 400, tickets)
        stored = set(range(0, tickets, 3))
        changes = spark.createDataFrame(feed, S.TICKET_CHANGES)
        ids = spark.createDataFrame([(i,) for i in sorted(stored)], "id_ticket bigint")
        found = judge_changes(changes, ids, *inputs(spark), as_of=AS_OF)
        assert {r["change_id"]: r["failed"] for r in found.collect()} == replay(feed, stored)


def test_last_known_value_however_rows_are_cut(spark):
    draw = random.Random(4)
    rows = [(draw.randrange(3), k * 2, draw.choice([None, None, 0, 1])) for k in range(200)]
    expected, last = {}, {}
    for key, order, value in rows:
        expected[order] = last.get(key)
        last[key] = last.get(key) if value is None else value
    for width in (None, 1, 7, 1000):
        df = spark.createDataFrame(rows, "k int, o long, v int")
        assert {r["o"]: r["was"] for r in with_last_known(df, "k", "o", "v", "was", width).collect()} == expected


def test_id_sets_are_exact(spark):
    draw = random.Random(6)
    ids = {draw.choice([1, 70_000, -40_000, 1 << 40]) + draw.randrange(300) for _ in range(400)}
    halves = [spark.createDataFrame([(i,) for i in ids if i % 2 == k], "id long") for k in range(2)]
    bitmaps = merge_bitmaps(id_bitmaps(halves[0], "id").union(id_bitmaps(halves[1], "id")))
    every = [b + k for b in (1, 70_000, -40_000, 1 << 40) for k in range(300)]
    left = without_ids(spark.createDataFrame([(i,) for i in every] + [(None,)], "id long"), "id", bitmaps)
    assert sorted((r["id"] for r in left.collect()), key=str) == sorted([*(set(every) - ids), None], key=str)
