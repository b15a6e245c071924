"""The lasting ticket table over several feeds. Feeds are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.operators import changes as C
from boxoffice.operators import summary as SU
from boxoffice.plans import ticket_book as B
from tables_for_tests import rows_of
from test_checked_changes import AS_OF, inputs, random_feed, replay


@pytest.fixture(scope="module")
def chain(spark):
    """Two venues with a screening each, and twelve tickets, one of them stored twice."""
    viewers, screenings, grants = inputs(spark)
    tickets = [(k, 1, 1 + k % 2, None, 100 + k, k) for k in (*range(12), 3)]
    return {
        "viewers": viewers, "role_grants": grants,
        "screenings": screenings.withColumn("id_hall", F.col("id_session")),
        "halls": spark.createDataFrame([(1, 1, 1, 50, "base"), (2, 2, 1, 50, "vip")], S.SCHEMAS["halls"]),
        "cinemas": spark.createDataFrame([(1, "Aurora", None), (2, "Luch", None)], S.SCHEMAS["cinemas"]),
        "tickets": spark.createDataFrame(tickets, S.TICKETS),
    }


def state(spark, chain, folder):
    """Everything the book holds after its last feed."""
    book = (B.current_tickets(spark, chain["tickets"], folder), B.venue_totals(spark, folder), B.ticket_log(spark, folder))
    return [rows_of(df.collect()) for df in (*book, B.refused_changes(spark, folder).select("change_id", "failed"))]


def test_any_split_with_repeats_leaves_the_same_book(spark, chain):
    feed = random_feed(random.Random(11), 90, 30)
    judged = replay(feed, set(range(12)))
    whole = tempfile.mkdtemp(prefix="boxoffice-book-")
    frame = lambda rows: {**chain, "ticket_changes": spark.createDataFrame(rows, S.TICKET_CHANGES)}
    found = B.take_in(spark, frame(feed + feed[:20]), whole, AS_OF)
    assert {r["change_id"]: r["failed"] for r in found.collect()} == judged
    expected = state(spark, chain, whole)

    applied = [c for c in feed if not judged[c[0]]]
    tickets = C.apply_changes(chain["tickets"], spark.createDataFrame(applied, S.TICKET_CHANGES))
    assert expected[0] == rows_of(tickets.collect())
    assert expected[1] == rows_of(SU.cinema_summary({**chain, "tickets": tickets}).collect())
    assert len(expected[2]) == len(applied) and len(expected[3]) == len(feed) - len(applied)

    parts = tempfile.mkdtemp(prefix="boxoffice-book-")
    for begin, end, again in ((0, 25, 0), (25, 26, 10), (26, 60, 26), (60, 90, 60)):
        B.take_in(spark, frame(feed[:again] + feed[begin:end]), parts, AS_OF)
    assert state(spark, chain, parts) == expected
    assert len(B.last_commit(spark, parts)["runs"]) == 1


def test_a_stopped_feed_counts_for_nothing_until_it_is_done(spark, chain, monkeypatch):
    feed = random_feed(random.Random(12), 40, 20)
    folder = tempfile.mkdtemp(prefix="boxoffice-book-")
    frame = lambda rows: {**chain, "ticket_changes": spark.createDataFrame(rows, S.TICKET_CHANGES)}
    B.take_in(spark, frame(feed[:20]), folder, AS_OF)
    before = state(spark, chain, folder)
    merge = B._merged

    def stop(*args):
        merge(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(B, "_merged", stop)
    with pytest.raises(KeyboardInterrupt):
        B.take_in(spark, frame(feed[20:]), folder, AS_OF)
    assert state(spark, chain, folder) == before
    monkeypatch.setattr(B, "_merged", merge)
    B.take_in(spark, frame(feed[20:]), folder, AS_OF)
    whole = tempfile.mkdtemp(prefix="boxoffice-book-")
    B.take_in(spark, frame(feed), whole, AS_OF)
    assert state(spark, chain, folder) == state(spark, chain, whole)
