"""Results worked out by hand on a small made-up chain: four venues, five sold tickets and a feed of four changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.operators import audit as A
from boxoffice.operators import changes as C
from boxoffice.operators import reports as R
from boxoffice.operators import sales as SA
from boxoffice.operators import summary as SU
from boxoffice.operators import validation as V

DAY = dt.date(2023, 6, 5)
NOON = dt.datetime(2023, 6, 5, 12)

CINEMAS = [(10, "Aurora", "Riverton"), (20, "Comet", "Lakeside"), (30, "Dune", "Riverton"), (40, "Empty Lot", None)]
HALLS = [(101, 10, 1, 40, "base"), (102, 10, 2, 10, "vip"), (201, 20, 1, 30, "base"), (301, 30, 1, None, "vip")]
FILMS = [(7, "Kites", DAY, 90, "animated", 0), (8, "Night Ferry", DAY, 118, "thriller", 16), (9, "Salt", None, 75, None, 12)]
SCREENINGS = [(1, 101, 7, NOON), (2, 102, 8, NOON), (3, 201, 8, NOON), (4, 301, 9, NOON)]
VIEWERS = [(51, 14, "Ada"), (52, 30, "Ben"), (53, None, "Cleo")]
REVIEWS = [(51, 7, 8, "lovely"), (52, 7, 5, ""), (53, 8, 9, "tense")]


def ticket(number: int, customer: int, screening: int, price: int) -> tuple:
    return number, customer, screening, DAY, price, number


TICKETS = [ticket(1, 51, 1, 10), ticket(2, 51, 3, 12), ticket(3, 52, 2, 25), ticket(4, 52, 4, 20), ticket(5, 53, 3, 12)]
FEED = [
    (1, NOON, "INSERT", "cashier", None, ticket(6, 53, 4, 20)),
    (2, NOON, "UPDATE", "cashier", ticket(2, 51, 3, 12), ticket(2, 51, 3, 15)),  # another price
    (3, NOON, "UPDATE", "cashier", ticket(5, 53, 3, 12), ticket(5, 53, 1, 9)),  # moves from Comet to Aurora
    (4, NOON, "DELETE", "cashier", ticket(3, 52, 2, 25), None),
]


@pytest.fixture(scope="module")
def before(spark):
    tables = {
        "cinemas": (CINEMAS, S.CINEMAS), "halls": (HALLS, S.HALLS), "films": (FILMS, S.FILMS),
        "screenings": (SCREENINGS, S.SCREENINGS), "viewers": (VIEWERS, S.VIEWERS), "tickets": (TICKETS, S.TICKETS),
        "reviews": (REVIEWS, S.REVIEWS), "ticket_changes": (FEED, S.TICKET_CHANGES),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}


@pytest.fixture(scope="module")
def after(before):
    return before | {"tickets": C.apply_changes(before["tickets"], before["ticket_changes"]).cache()}


def totals(df) -> dict:
    return {r.id_cinema: (r.summary_cost, r.ticket_count) for r in df.collect()}


def rows(df) -> list:
    return sorted(tuple(r) for r in df.collect())


def with_rows(db, table: str, *extra):
    more = db[table].sparkSession.createDataFrame(list(extra), db[table].schema)
    return db | {table: db[table].unionByName(more)}


def test_totals_after_each_step(spark, before, after):
    assert totals(SU.cinema_summary(before)) == {10: (35, 2), 20: (24, 2), 30: (20, 1), 40: (0, 0)}
    sold = before | {"ticket_changes": spark.createDataFrame(FEED[:1], S.TICKET_CHANGES)}
    assert totals(SU.summary_after(sold)) == {10: (35, 2), 20: (24, 2), 30: (40, 2), 40: (0, 0)}
    final = {10: (19, 2), 20: (15, 1), 30: (40, 2), 40: (0, 0)}
    assert totals(SU.summary_after(before)) == totals(SU.cinema_summary(after)) == final


def test_price_only_totals_drift_when_a_ticket_moves(before):
    kept = SU.summary_after(before, on_update="price_only")
    assert totals(kept) == {10: (7, 1), 20: (27, 2), 30: (40, 2), 40: (0, 0)}
    drift = {r.id_cinema: (r.cost_diff, r.count_diff) for r in SU.summary_drift(before, kept).collect()}
    assert drift == {10: (-12, -1), 20: (12, 1)}
    assert SU.summary_drift(before, SU.summary_after(before)).count() == 0


def test_tickets_and_their_venues(before, after):
    found = {r.id_ticket: r.id_cinema for r in SA.ticket_cinema(after).collect()}
    assert found == {1: 10, 2: 20, 4: 30, 5: 10, 6: 30}
    with pytest.raises(LookupError):
        SA.ticket_cinema(with_rows(after, "tickets", ticket(8, 51, 77, 1)), strict=True)
    operations = sorted(r.operation for r in A.ticket_audit_log(before["ticket_changes"]).collect())
    assert operations == ["DELETE", "INSERT", "UPDATE", "UPDATE"]


def test_reports(after):
    assert rows(R.repeat_customers(after)) == [("Ada",), ("Cleo",)]
    assert rows(R.underage_viewers(after)) == [("Ada", 14)]
    ratings = [tuple(r) for r in R.film_ratings(after).collect()]
    assert ratings == [("Night Ferry", 9.0), ("Kites", 6.5), ("Salt", 0.0)]
    assert rows(R.vip_customers(after)) == [("Ben",), ("Cleo",)]
    assert rows(R.multi_cinema_customers(after)) == [("Ada", 2), ("Cleo", 2)]
    assert rows(R.multi_city_customers(after)) == [("Ada", 2)]
    assert rows(R.film_in_cinema(after)) == [
        ("Aurora", "Kites"), ("Aurora", "Night Ferry"), ("Comet", "Night Ferry"), ("Dune", "Salt")]
    assert R.customer_without_age(after).columns == ["id_customer", "name"]
    assert sorted(r.name for r in R.hall_in_cinema(after).collect()) == ["Aurora", "Aurora", "Comet", "Dune"]


def test_namesakes_and_repeated_screenings(after):
    namesake = with_rows(with_rows(after, "viewers", (54, 20, "Ben")), "tickets", ticket(7, 54, 1, 10))
    assert ("Ben",) in rows(R.repeat_customers(namesake))
    again = with_rows(after, "tickets", ticket(7, 52, 4, 20))
    assert ("Ben",) in rows(R.repeat_customers(again))
    assert ("Ben",) not in rows(R.repeat_customers(again, unit="sessions"))


def test_films_of_one_title_share_their_reviews(after):
    renamed = after["films"].withColumn("film", F.when(F.col("id_film") == 8, "Kites").otherwise(F.col("film")))
    assert dict(rows(R.film_ratings(after | {"films": renamed}))) == {"Kites": pytest.approx(22 / 3), "Salt": 0.0}


def test_unknown_conditions_keep_rows(after):
    assert [r[2] for r in rows(C.delete_where(after["viewers"].where("id_customer > 51"), F.col("age") > 20))] == ["Cleo"]


def test_parents_in_use(spark, after):
    removed = spark.createDataFrame([(10,), (40,)], "id_cinema bigint")
    report = V.check_parent_removal(after, "cinemas", removed).collect()
    assert [(r.row_key, r.value) for r in report] == [("10", "halls")]
