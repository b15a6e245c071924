"""Queries that group nearly unique keys deal them into pieces of bounded size first."""

from __future__ import annotations

import pytest

from boxoffice.functions import keys
from boxoffice.operators import audience as AU
from boxoffice.operators import reports as R
from boxoffice.operators import sales as SA

# Each query with its rows over the tables below, worked out by hand.
CASES = {
    "films_seen_together": (AU.films_seen_together, [(1, 1, 2, 2), (2, 1, 1, 2)]),
    "film_attendance": (SA.film_attendance, [(1, "Dawn", 2, 4, 30, 2), (2, "Dusk", 1, 3, 10, 2), (3, "Noon", 0, 0, 0, 0)]),
    "repeat_customers_by_sessions": (lambda db: R.repeat_customers(db, unit="sessions"), [("Ann",), ("Bo",)]),
}


@pytest.fixture
def db(spark):
    tickets = [(5, 10, 10), (5, 10, 10), (5, 11, None), (5, 12, 10), (6, 11, 10), (6, 12, None), (None, 12, None), (7, None, 5)]
    return {
        "films": spark.createDataFrame([(1, "Dawn"), (2, "Dusk"), (3, "Noon")], "id_film long, film string"),
        "screenings": spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "id_session long, id_film long"),
        "tickets": spark.createDataFrame(tickets, "id_customer long, id_session long, price int"),
        "viewers": spark.createDataFrame([(5, "Ann"), (6, "Bo"), (6, "Bo"), (7, "Cy")], "id_customer long, name string"),
    }


@pytest.mark.parametrize("name", CASES)
def test_groups_are_dealt_into_pieces_that_grow_in_number_not_in_size(db, monkeypatch, name):
    monkeypatch.setattr(keys, "GROUPED_AT_ONCE", 1)
    query, expected = CASES[name]
    result = query(db)
    assert sorted(map(tuple, result.collect())) == expected
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan
