"""How often each customer was at each venue, kept current as tickets change.

Counts instead of mere pairs let a visit be taken back: a pair disappears with its
last ticket.  Reports on customers of several venues then read one row per customer and venue,
and never the ticket table again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.venue import session_venues
from boxoffice.operators.changes import APPLY_TICKET_CHANGES_SQL


def visit_counts(db: Mapping[str, DataFrame], tickets: DataFrame | None = None) -> DataFrame:
    """``(id_customer, id_cinema, tickets)`` for the given ticket rows, by default all stored ones.

    Rows are counted per customer and screening before they meet their venue, so the
    walk-in account's many tickets cross the network as a few rows.
    """
    rows = db["tickets"] if tickets is None else tickets
    per_session = rows.groupBy("id_customer", "id_session").agg(F.count(F.lit(1)).alias("tickets"))
    located = per_session.join(session_venues(db["screenings"], db["halls"]), "id_session")
    return located.groupBy("id_customer", "id_cinema").agg(F.sum("tickets").alias("tickets"))


def replace_visits(db: Mapping[str, DataFrame], counts: DataFrame, gone: DataFrame, come: DataFrame) -> DataFrame:
    """``counts`` after the ticket rows ``gone`` were replaced by ``come``."""
    minus = visit_counts(db, gone).withColumn("tickets", -F.col("tickets"))
    signed = counts.unionByName(minus).unionByName(visit_counts(db, come))
    return signed.groupBy("id_customer", "id_cinema").agg(F.sum("tickets").alias("tickets")).where("tickets <> 0")


def regulars_of_several_cinemas(db: Mapping[str, DataFrame], counts: DataFrame, at_least: int = 2) -> DataFrame:
    """Names seen at venues of at least ``at_least`` distinct names, with the numbers of venue names and cities."""
    venues = db["cinemas"].select("id_cinema", F.col("name").alias("cinema"), "place")
    visits = counts.select("id_customer", "id_cinema").join(venues, "id_cinema")
    named = visits.join(db["viewers"].select("id_customer", "name"), "id_customer")
    found = named.groupBy("name").agg(
        F.count_distinct("cinema").alias("cinema_count"), F.count_distinct("place").alias("city_count")
    )
    return found.where(F.col("cinema_count") >= at_least)


REGULARS_AFTER_CHANGES_SQL = f"""
SELECT v.name, count(DISTINCT c.name) AS cinema_count, count(DISTINCT c.place) AS city_count
FROM ({APPLY_TICKET_CHANGES_SQL}) t
JOIN viewers v ON t.id_customer = v.id_customer
JOIN screenings s ON t.id_session = s.id_session
JOIN halls h ON s.id_hall = h.id_hall
JOIN cinemas c ON h.id_cinema = c.id_cinema
GROUP BY v.name
HAVING count(DISTINCT c.name) >= 2
"""
