"""Closing the books month by month.

The lasting ticket table is the stored snapshot plus, for each closed month and feed, the
latest outcome of every ticket that changes made in that month touched.  A feed writes
only folders of its own, so a later one for the same month adds to the books instead of
replacing them, and changes delivered again are left out (see ``plans/journal.py``).

Totals of a month are those of the month before, plus what its changes replace.  They are
all written anew for each feed, since a late change also counts in the months after it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice import schema as S
from boxoffice.functions.keys import broadcast_if_small, written_once
from boxoffice.operators import audit as A
from boxoffice.operators import changes as C
from boxoffice.operators import summary as SU
from boxoffice.plans.journal import feed_name, new_changes, record_feed, recorded_feeds, rows_of_feeds
from boxoffice.plans.workspace import join, read_if_exists, stage, write

OUTCOMES = T.StructType(
    [
        S.TICKETS["id_ticket"],
        T.StructField("change_id", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("row", S.TICKETS),
        T.StructField("month", T.StringType()),
    ]
)
TOTALS = T.StructType(
    [
        T.StructField("month", T.DateType()),
        *[T.StructField(name, T.LongType()) for name in ("id_cinema", "summary_cost", "ticket_count")],
    ]
)


def _after(tickets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``tickets`` with every row of a changed ticket replaced by its latest outcome.

    The highest change id of a ticket decides, so a late change never undoes a later one.
    """
    last = outcomes.groupBy("id_ticket").agg(F.max(F.struct("change_id", "deleted", "row")).alias("last"))
    last = written_once(last.select("id_ticket", "last.deleted", "last.row"))
    touched = broadcast_if_small(last.select("id_ticket"))
    kept = tickets.select(*S.TICKET_COLUMNS).join(touched, "id_ticket", "left_anti")
    return kept.unionByName(last.where("NOT deleted").select("row.*"))


def tickets_at(spark: SparkSession, tickets: DataFrame, folder: str, month: str) -> DataFrame:
    """The tickets at the end of ``month`` (``yyyy-MM``), from the snapshot and the months closed in ``folder``."""
    outcomes = rows_of_feeds(spark, join(folder, "ticket_outcomes"), OUTCOMES, recorded_feeds(spark, folder))
    return _after(tickets, outcomes.where(F.col("month") <= month))


def ticket_log(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(time, operation)`` row per allowed change of all feeds."""
    return rows_of_feeds(spark, join(folder, "ticket_log"), S.TICKET_LOG, recorded_feeds(spark, folder))


def close_months(spark: SparkSession, db: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Closes every month in which a change of ``db["ticket_changes"]`` was made, oldest first.

    ``db["tickets"]`` is the snapshot that the books began with, the same for every feed.  Writes per
    month and feed ``quarantine`` (refused changes), ``ticket_outcomes`` and ``ticket_log`` (one
    row per allowed change), and per month ``totals``.  Returns the totals of all months
    closed so far: ``month, id_cinema, summary_cost, ticket_count``.
    """
    changes = new_changes(spark, C.dedupe_changes(db["ticket_changes"]), folder)
    known = F.col("op").isin(C.INSERT, C.UPDATE, C.DELETE)
    screened = C.screen_changes(changes, db["role_grants"]).withColumn("allowed", F.col("allowed") & known)
    feed = stage(screened.withColumn("_month", F.date_format("ts", "yyyy-MM")), join(folder, "_staging", "feed"))
    name = feed_name(feed)
    if name:
        months = [r["_month"] for r in feed.select("_month").distinct().orderBy("_month").collect()]
        for month in months:
            part = join(f"month={month}", f"feed={name}")
            of_month = feed.where(F.col("_month") == month).drop("_month")
            allowed = of_month.where("allowed").drop("allowed")
            write(of_month.where("NOT allowed").drop("allowed"), join(folder, "quarantine", part))
            write(C.latest_per_ticket(allowed), join(folder, "ticket_outcomes", part))
            write(A.audit_rows(allowed), join(folder, "ticket_log", part))
        _write_totals(spark, db, folder, name, months)
        record_feed(feed, folder, name)
    totals = read_if_exists(spark, join(folder, "totals"), TOTALS)
    return spark.createDataFrame([], TOTALS) if totals is None else totals


def _write_totals(spark: SparkSession, db: Mapping[str, DataFrame], folder: str, name: str, months: list[str]) -> None:
    """Totals at the end of the feed's ``months`` and of all months closed before.

    The snapshot is read once for its own totals and once for the tickets that changed.
    """
    feeds = [*recorded_feeds(spark, folder), name]
    outcomes = rows_of_feeds(spark, join(folder, "ticket_outcomes"), OUTCOMES, feeds)
    closed = read_if_exists(spark, join(folder, "totals"), TOTALS)
    if closed is not None:
        months = sorted({*months, *(f"{r['month']:%Y-%m}" for r in closed.select("month").distinct().collect())})
    touched = broadcast_if_small(written_once(outcomes.select("id_ticket").distinct()))
    changed = written_once(db["tickets"].select(*S.TICKET_COLUMNS).join(touched, "id_ticket", "left_semi"))
    tables = {table: db[table] for table in ("screenings", "halls", "cinemas")}
    totals = written_once(SU.cinema_summary({"tickets": db["tickets"], **tables}, ordered=False))
    before = changed
    for month in months:
        after = written_once(_after(changed, outcomes.where(F.col("month") <= month)))
        totals = SU.apply_deltas(totals, SU.replacement_deltas(tables, before, after))
        first_day = F.to_date(F.lit(f"{month}-01")).alias("month")
        written = stage(totals.select(first_day, "*"), join(folder, "totals", f"of={month}"))
        totals, before = written.drop("month"), after


MONTH_END_CLOSE_SQL = """
WITH feed AS (
  SELECT *, CASE WHEN op = 'DELETE' THEN old_row.id_ticket ELSE new_row.id_ticket END AS id
  FROM (SELECT DISTINCT ON (change_id) * FROM ticket_changes)),
months AS (SELECT DISTINCT date_trunc('month', ts) AS month FROM feed),
allowed AS (
  SELECT * FROM feed f WHERE id IS NOT NULL AND op IN ('INSERT', 'UPDATE', 'DELETE')
  AND EXISTS (SELECT 1 FROM role_grants g WHERE g.table_name = 'tickets' AND g.role = f.role AND g.privilege IN (f.op, 'ALL'))),
events AS (
  SELECT id AS id_ticket, change_id, ts, op = 'DELETE' AS deleted, new_row AS row FROM allowed
  UNION ALL
  SELECT old_row.id_ticket, change_id, ts, true, NULL FROM allowed WHERE op = 'UPDATE' AND old_row.id_ticket <> id),
latest AS (
  SELECT m.month, e.* FROM months m JOIN events e ON e.ts < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, e.id_ticket ORDER BY e.change_id DESC) = 1),
at_end AS (
  SELECT m.month, t.id_session, t.price FROM months m CROSS JOIN tickets t
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.month = m.month AND l.id_ticket = t.id_ticket)
  UNION ALL
  SELECT month, row.id_session, row.price FROM latest WHERE NOT deleted),
totals AS (
  SELECT a.month, h.id_cinema, sum(a.price) AS cost, count(*) AS n
  FROM at_end a JOIN screenings s ON a.id_session = s.id_session JOIN halls h ON s.id_hall = h.id_hall GROUP BY 1, 2)
SELECT CAST(m.month AS DATE) AS month, c.id_cinema, coalesce(t.cost, 0)::BIGINT AS summary_cost, coalesce(t.n, 0)::BIGINT AS ticket_count
FROM months m CROSS JOIN cinemas c LEFT JOIN totals t ON t.month = m.month AND t.id_cinema = c.id_cinema
"""
