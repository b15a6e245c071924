"""Tickets over time: every version of a ticket, and changes made at odd times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.functions.keys import size_checked
from boxoffice.functions.ordering import with_previous
from boxoffice.functions.venue import session_venues
from boxoffice.operators.changes import dedupe_changes, image, screen_changes, touched_ids


def ticket_history(tickets: DataFrame, changes: DataFrame, grants: DataFrame) -> DataFrame:
    """Every version of every ticket, from the stored rows through all allowed changes.

    Adds to the ticket columns ``from_change, from_time`` (NULL for stored rows) and
    ``to_change, to_time``, the next change that touches the ticket id (NULL while the
    version is current).  The current versions are the tickets after all changes.
    """
    feed = screen_changes(dedupe_changes(changes), grants).where("allowed")
    events = touched_ids(feed, "ts").withColumn("back", -F.col("change_id"))
    # Counted backwards, the previous change is the next one.
    versions = with_previous(events, "id_ticket", "back", ("change_id", "ts")).where("NOT deleted").select(
        "row.*", F.col("change_id").alias("from_change"), F.col("ts").alias("from_time"),
        F.col("prev_change_id").alias("to_change"), F.col("prev_ts").alias("to_time"),
    )
    first = events.groupBy("id_ticket").agg(F.min(F.struct("change_id", "ts")).alias("first"))
    stored = tickets.join(size_checked(first), "id_ticket", "left").select(
        *S.TICKET_COLUMNS, F.lit(None).cast("long").alias("from_change"), F.lit(None).cast("timestamp_ntz").alias("from_time"),
        F.col("first.change_id").alias("to_change"), F.col("first.ts").alias("to_time"),
    )
    return stored.unionByName(versions)


TICKET_HISTORY_SQL = """
WITH feed AS (SELECT DISTINCT ON (change_id) * FROM ticket_changes),
allowed AS (
  SELECT f.*, CASE WHEN op = 'DELETE' THEN old_row.id_ticket ELSE new_row.id_ticket END AS id
  FROM feed f WHERE EXISTS (SELECT 1 FROM role_grants g WHERE g.table_name = 'tickets' AND g.role = f.role
                            AND (g.privilege = f.op OR g.privilege = 'ALL'))),
events AS (
  SELECT id AS id_ticket, change_id, ts, op = 'DELETE' AS deleted, new_row AS row FROM allowed WHERE id IS NOT NULL
  UNION ALL
  SELECT old_row.id_ticket, change_id, ts, true, NULL FROM allowed
  WHERE op = 'UPDATE' AND id IS NOT NULL AND old_row.id_ticket <> id),
linked AS (
  SELECT *, lead(change_id) OVER w AS to_change, lead(ts) OVER w AS to_time
  FROM events WINDOW w AS (PARTITION BY id_ticket ORDER BY change_id)),
first AS (SELECT id_ticket, min(change_id) AS change_id, arg_min(ts, change_id) AS ts FROM events GROUP BY id_ticket)
SELECT t.id_ticket, t.id_customer, t.id_session, t.buy_time, t.price, t.place, NULL::BIGINT AS from_change,
       NULL::TIMESTAMP AS from_time, f.change_id AS to_change, f.ts AS to_time
FROM tickets t LEFT JOIN first f ON t.id_ticket = f.id_ticket
UNION ALL
SELECT row.id_ticket, row.id_customer, row.id_session, row.buy_time, row.price, row.place, change_id, ts, to_change, to_time
FROM linked WHERE NOT deleted
"""


def late_change_report(db: Mapping[str, DataFrame], lateness_days: int = 3) -> DataFrame:
    """Changes per venue made before the purchase date, or over ``lateness_days`` days after it.

    Returns ``id_cinema, early_changes, late_changes`` for venues that have any; changes
    without a venue share a row with a NULL id.
    """
    row = image(F.col("op"), F.col("old_row"), F.col("new_row"))
    delay = F.datediff(F.to_date("ts"), row["buy_time"])
    odd_times = db["ticket_changes"].select("change_id", row["id_session"].alias("id_session"), delay.alias("delay")).where(
        (F.col("delay") < 0) | (F.col("delay") > lateness_days)
    )
    per_session = dedupe_changes(odd_times).groupBy("id_session").agg(
        F.count_if(F.col("delay") < 0).alias("early"), F.count_if(F.col("delay") > lateness_days).alias("late")
    )
    venues = session_venues(db["screenings"], db["halls"], db["cinemas"])
    return per_session.join(venues, "id_session", "left").groupBy("id_cinema").agg(
        F.sum("early").alias("early_changes"), F.sum("late").alias("late_changes")
    )


LATE_CHANGE_REPORT_SQL = """
WITH feed AS (
  SELECT ts, CASE WHEN op = 'DELETE' THEN old_row ELSE new_row END AS row
  FROM (SELECT DISTINCT ON (change_id) * FROM ticket_changes)),
delays AS (SELECT row.id_session AS id_session, date_diff('day', row.buy_time, CAST(ts AS DATE)) AS delay FROM feed)
SELECT c.id_cinema, count(*) FILTER (delay < 0)::BIGINT AS early_changes, count(*) FILTER (delay > 3)::BIGINT AS late_changes
FROM delays d LEFT JOIN (screenings s JOIN halls h ON s.id_hall = h.id_hall JOIN cinemas c ON h.id_cinema = c.id_cinema)
  ON d.id_session = s.id_session
WHERE delay < 0 OR delay > 3 GROUP BY c.id_cinema
"""
