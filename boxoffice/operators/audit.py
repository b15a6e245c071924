"""The audit log of ticket changes and checks on the change feed.

The log records one ``(time, operation)`` row per change and nothing else:
no ticket id and no user.  Identical rows from different changes are all
legitimate, so the log is never deduplicated; only re-deliveries of one
change (same ``change_id``) collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.functions.ordering import with_previous
from boxoffice.operators.changes import DELETE, INSERT, dedupe_changes, image


def audit_rows(changes: DataFrame) -> DataFrame:
    """Log rows for changes already deduplicated: ``time`` is ``ts``, ``operation`` is ``op``."""
    return changes.select(F.col("ts").alias("time"), F.col("op").alias("operation"))


def ticket_audit_log(changes: DataFrame) -> DataFrame:
    """One log row per distinct change."""
    return audit_rows(dedupe_changes(changes.select("change_id", "ts", "op")))


TICKET_AUDIT_LOG_SQL = """
SELECT ts AS time, op AS operation FROM (SELECT DISTINCT ON (change_id) * FROM ticket_changes)
"""


def audit_log_daily_counts(changes: DataFrame) -> DataFrame:
    """Distinct changes per calendar day of ``ts`` (no time zone shift) and operation."""
    return (
        dedupe_changes(changes.select("change_id", "ts", "op"))
        .groupBy(F.to_date("ts").alias("change_day"), F.col("op").alias("operation"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )


AUDIT_LOG_DAILY_COUNTS_SQL = """
SELECT CAST(ts AS DATE) AS change_day, op AS operation, count(*)::BIGINT AS changes
FROM (SELECT DISTINCT ON (change_id) * FROM ticket_changes)
GROUP BY 1, 2
"""


def _same_row(a: str, b: str):
    cond = F.lit(True)
    for c in S.TICKET_COLUMNS:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def check_feed_continuity(tickets: DataFrame, changes: DataFrame, chunk: int | None = None) -> DataFrame:
    """Changes whose before-image does not follow from the ticket as it stood.

    Changes are grouped by the id of their image and ordered by ``change_id``.
    An id is live before its first change when the snapshot holds it, and
    afterwards unless its previous change was a DELETE.  Reasons:
    ``insert_exists`` (INSERT of a live id), ``not_live`` (UPDATE or DELETE of
    an id that is not live) and ``stale_image`` (``old_row`` differs from the
    previous new image or, for a first change, from every snapshot row).

    Each change finds its predecessor with :func:`with_previous`, which
    splits a ticket's history into bounded chunks, so a ticket changed very
    often is not handled by one task.  ``chunk`` overrides the chunk width
    of ``change_id`` values.
    """
    feed = dedupe_changes(changes).select(
        "change_id", "op", "old_row", "new_row",
        image(F.col("op"), F.col("old_row"), F.col("new_row"))["id_ticket"].alias("id_ticket"),
    )
    ordered = (
        with_previous(feed, "id_ticket", "change_id", ("op", "new_row"), width=chunk)
        .withColumnRenamed("prev_new_row", "prev_row")
        .withColumnRenamed("is_first", "first")
    )
    stored_ids = tickets.select("id_ticket").distinct().select("id_ticket", F.lit(True).alias("stored"))
    stored_rows = tickets.select(F.struct(*S.TICKET_COLUMNS).alias("stored_row"))
    with_ids = ordered.join(stored_ids, "id_ticket", "left")
    live = F.when(F.col("first"), F.coalesce("stored", F.lit(False))).otherwise(F.col("prev_op") != DELETE)

    first_changes = with_ids.filter(F.col("first") & (F.col("op") != INSERT))
    matched_first = (
        first_changes.join(stored_rows, _same_row("old_row", "stored_row"), "left_semi").select("change_id", F.lit(True).alias("matches"))
    )
    flagged = with_ids.join(matched_first, "change_id", "left")
    stale = F.when(F.col("first"), ~F.coalesce("matches", F.lit(False))).otherwise(~_same_row("old_row", "prev_row"))
    reason = (
        F.when((F.col("op") == INSERT) & live, F.lit("insert_exists"))
        .when((F.col("op") != INSERT) & ~live, F.lit("not_live"))
        .when((F.col("op") != INSERT) & stale, F.lit("stale_image"))
    )
    return flagged.select("change_id", "id_ticket", "op", reason.alias("reason")).filter(F.col("reason").isNotNull())


CHECK_FEED_CONTINUITY_SQL = """
WITH feed AS (
  SELECT change_id, op, old_row, new_row,
         CASE WHEN op = 'DELETE' THEN old_row.id_ticket ELSE new_row.id_ticket END AS id_ticket
  FROM (SELECT DISTINCT ON (change_id) * FROM ticket_changes)),
ordered AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(new_row) OVER w AS prev_row, row_number() OVER w = 1 AS first
  FROM feed WINDOW w AS (PARTITION BY id_ticket ORDER BY change_id)),
assessed AS (
  SELECT o.*,
    CASE WHEN first THEN EXISTS (SELECT 1 FROM tickets t WHERE t.id_ticket = o.id_ticket)
         ELSE prev_op <> 'DELETE' END AS live,
    CASE WHEN first THEN NOT EXISTS (
           SELECT 1 FROM tickets t WHERE t.id_ticket IS NOT DISTINCT FROM o.old_row.id_ticket
             AND t.id_customer IS NOT DISTINCT FROM o.old_row.id_customer
             AND t.id_session IS NOT DISTINCT FROM o.old_row.id_session
             AND t.buy_time IS NOT DISTINCT FROM o.old_row.buy_time
             AND t.price IS NOT DISTINCT FROM o.old_row.price
             AND t.place IS NOT DISTINCT FROM o.old_row.place)
         ELSE NOT (old_row.id_ticket IS NOT DISTINCT FROM prev_row.id_ticket
             AND old_row.id_customer IS NOT DISTINCT FROM prev_row.id_customer
             AND old_row.id_session IS NOT DISTINCT FROM prev_row.id_session
             AND old_row.buy_time IS NOT DISTINCT FROM prev_row.buy_time
             AND old_row.price IS NOT DISTINCT FROM prev_row.price
             AND old_row.place IS NOT DISTINCT FROM prev_row.place) END AS stale
  FROM ordered o)
SELECT change_id, id_ticket, op,
  CASE WHEN op = 'INSERT' AND live THEN 'insert_exists'
       WHEN op <> 'INSERT' AND NOT live THEN 'not_live'
       WHEN op <> 'INSERT' AND stale THEN 'stale_image' END AS reason
FROM assessed
WHERE (op = 'INSERT' AND live) OR (op <> 'INSERT' AND (NOT live OR stale))
"""
