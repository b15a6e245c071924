"""New seats, and visit counts kept current. The rows are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.operators import seating as SE
from boxoffice.operators import visits as VI
from tables_for_tests import rows_of


def chain(spark, tickets, seats=4):
    screenings = spark.createDataFrame([(1, 1), (2, 2), (3, 9)], "id_session long, id_hall long")
    halls = spark.createDataFrame([(1, 1, seats), (2, 2, 0)], "id_hall long, id_cinema long, count_places int")
    return {"screenings": screenings, "halls": halls, "tickets": spark.createDataFrame(tickets, S.TICKETS)}


def test_tickets_without_a_seat_of_their_own_move(spark):
    places = [(10, 2), (11, 2), (12, 9), (13, None), (14, 1), (15, 2), (14, 1), (14, 3)]
    db = chain(spark, [(i, 1, 1, None, 5, p) for i, p in places] + [(20, 1, 2, None, 5, 1), (21, 1, 3, None, 5, 1)])
    moved = SE.reseat_tickets(db)
    assert rows_of(moved.collect()) == rows_of([(1, 11, 2, 3), (1, 12, 9, 4), (1, 13, None, None), (1, 15, 2, None)])
    after = SE.with_new_places(db["tickets"], moved)
    assert after.count() == len(places) + 2
    seated = after.where("id_session = 1").select("id_ticket", "place").distinct().collect()
    assert rows_of(seated) == rows_of([(10, 2), (11, 3), (12, 4), (13, None), (14, 1), (15, None)])


def test_all_seats_are_free_when_nobody_keeps_one(spark):
    db = chain(spark, [(i, 1, 1, None, 5, 0) for i in (7, 6)])
    assert rows_of(SE.reseat_tickets(db).collect()) == rows_of([(1, 6, 0, 1), (1, 7, 0, 2)])


def test_visit_counts_after_any_replacement_equal_those_of_all_tickets(spark):
    draw = random.Random(3)
    rows = [(i, draw.randrange(4), draw.randrange(1, 4), None, 5, 1) for i in range(60)]
    db = chain(spark, rows)
    counts = VI.visit_counts(db)
    for _ in range(3):
        at = draw.randrange(50)
        changed = [(i, draw.randrange(4), draw.randrange(1, 4), None, 5, 1) for i in range(at, at + 9)]
        gone, come = spark.createDataFrame(rows[at : at + 10], S.TICKETS), spark.createDataFrame(changed, S.TICKETS)
        counts = VI.replace_visits(db, counts, gone, come)
        rows = rows[:at] + changed + rows[at + 10 :]
        expected = VI.visit_counts(db, spark.createDataFrame(rows, S.TICKETS))
        assert rows_of(counts.collect()) == rows_of(expected.collect())
    none_left = VI.replace_visits(db, VI.visit_counts(db), db["tickets"], db["tickets"].where(F.lit(False)))
    assert none_left.count() == 0
