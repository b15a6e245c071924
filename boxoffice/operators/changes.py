"""Ticket changes: the feed, row changes and applying a feed to a snapshot.

A change feed has one row per change: ``change_id`` (orders changes), ``ts``,
``op`` (INSERT, UPDATE or DELETE), ``role`` and the ticket images
``old_row`` and ``new_row``.  Parquet tables cannot be changed in place, so
every operator returns a new DataFrame and callers write it to a new folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice import schema as S
from boxoffice.functions.keys import broadcast_if_small, size_checked, written_once

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
PRIVILEGES = (INSERT, UPDATE, DELETE, "SELECT")


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; re-delivered copies are identical, so any copy serves."""
    return changes.dropDuplicates(["change_id"])


def narrow(changes: DataFrame, *fields: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``change_id``, ``op``, the ``keep`` columns and both images cut down to ``fields``.

    Used before :func:`dedupe_changes` by jobs that read only a few image
    fields: the Parquet scan then reads only those nested fields and the
    de-duplicating shuffle carries only them.
    """
    def cut(image_col: str) -> Column:
        row = F.col(image_col)
        return F.when(row.isNotNull(), F.struct(*[row[f].alias(f) for f in fields])).alias(image_col)

    return changes.select("change_id", "op", *keep, cut("old_row"), cut("new_row"))


DEDUPE_CHANGE_FEED_SQL = """
SELECT change_id, ts, op, role, old_row, new_row
FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS k FROM ticket_changes)
WHERE k = 1
"""


def image(changes_op: Column, old_row: Column, new_row: Column) -> Column:
    """The image a change is about: ``new_row``, or ``old_row`` for a DELETE."""
    return F.when(changes_op == DELETE, old_row).otherwise(new_row)


def touched_ids(changes: DataFrame, *keep: str) -> DataFrame:
    """One event per ticket id a change touches.

    Columns: ``id_ticket, change_id, deleted, row`` and those of ``keep``.  An UPDATE that
    changes the ticket id is a DELETE of the old id and an INSERT of the new
    one.  A change whose image has no ticket id touches no ticket.
    """
    op, old, new = F.col("op"), F.col("old_row"), F.col("new_row")
    main = F.struct(
        image(op, old, new)["id_ticket"].alias("id_ticket"),
        (op == DELETE).alias("deleted"),
        F.when(op == DELETE, F.lit(None).cast(S.TICKETS)).otherwise(new).alias("row"),
    )
    moved = (op == UPDATE) & ~old["id_ticket"].eqNullSafe(new["id_ticket"])
    dropped = F.when(
        moved,
        F.struct(
            old["id_ticket"].alias("id_ticket"),
            F.lit(True).alias("deleted"),
            F.lit(None).cast(S.TICKETS).alias("row"),
        ),
    )
    named = changes.where(image(op, old, new)["id_ticket"].isNotNull())
    events = named.select("change_id", *keep, F.explode(F.array(main, dropped)).alias("e"))
    return events.filter(F.col("e.id_ticket").isNotNull()).select(
        F.col("e.id_ticket").alias("id_ticket"), "change_id", *keep, F.col("e.deleted").alias("deleted"), F.col("e.row").alias("row")
    )


def latest_per_ticket(changes: DataFrame) -> DataFrame:
    """The outcome of the highest ``change_id`` per touched ticket id.

    ``max`` over a struct led by ``change_id`` is an ordinary aggregate, so it
    combines map-side and a ticket changed many times costs one row per task.
    """
    latest = touched_ids(changes).groupBy("id_ticket").agg(
        F.max(F.struct("change_id", "deleted", "row")).alias("last")
    )
    return latest.select(
        "id_ticket",
        F.col("last.change_id").alias("change_id"),
        F.col("last.deleted").alias("deleted"),
        F.col("last.row").alias("row"),
    )


def apply_changes(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """The ticket table after a (deduplicated) feed, in ``change_id`` order.

    Every snapshot row of a touched id is replaced by the new image of its
    latest change, or removed when that change is a DELETE; untouched rows
    stay exactly as stored, repeats included.  Arrival order and ``ts`` play
    no part.  The touched ids are broadcast when their count allows, so the
    snapshot is scanned once and not shuffled.
    """
    latest = written_once(latest_per_ticket(changes))
    touched = broadcast_if_small(latest.select("id_ticket"))
    kept = tickets.select(*S.TICKET_COLUMNS).join(touched, "id_ticket", "left_anti")
    upserts = latest.filter(~F.col("deleted")).select("row.*")
    return kept.unionByName(upserts)


def expand_grants(grants: DataFrame) -> DataFrame:
    """``(role, table_name, privilege)`` with ALL read as SELECT, INSERT, UPDATE and DELETE."""
    privilege = F.when(
        F.col("privilege") == "ALL", F.array(*[F.lit(p) for p in PRIVILEGES])
    ).otherwise(F.array("privilege"))
    return grants.select("role", "table_name", F.explode(privilege).alias("privilege")).distinct()


def screen_changes(changes: DataFrame, grants: DataFrame, table_name: str = "tickets") -> DataFrame:
    """Adds ``allowed``: whether the change's role holds the privilege named by ``op`` on the table.

    The expanded grants of one table hold at most four rows per role; they
    are broadcast to the feed after a count confirms they are few.
    """
    rights = (
        expand_grants(grants)
        .filter(F.col("table_name") == table_name)
        .select(F.col("role").alias("_role"), F.col("privilege").alias("_privilege"), F.lit(True).alias("_granted"))
    )
    rights = size_checked(rights)
    joined = changes.join(
        rights,
        (changes["role"] == rights["_role"]) & (changes["op"] == rights["_privilege"]),
        "left",
    )
    return joined.withColumn("allowed", F.coalesce("_granted", F.lit(False))).drop("_role", "_privilege", "_granted")


SCREEN_CHANGES_SQL = """
WITH rights AS (
  SELECT DISTINCT role, p AS privilege FROM (
    SELECT role, unnest(CASE WHEN privilege = 'ALL' THEN ['SELECT', 'INSERT', 'UPDATE', 'DELETE']
                             ELSE [privilege] END) AS p
    FROM role_grants WHERE table_name = 'tickets')),
feed AS (SELECT DISTINCT change_id, role, op FROM ticket_changes)
SELECT f.change_id, f.role, f.op, (r.role IS NOT NULL) AS allowed
FROM feed f LEFT JOIN rights r ON f.role = r.role AND f.op = r.privilege
"""


def insert_rows(tickets: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored rows followed by the new ones; nothing is checked or merged."""
    return tickets.select(*S.TICKET_COLUMNS).unionByName(rows.select(*S.TICKET_COLUMNS))


def feed_inserts(changes: DataFrame) -> DataFrame:
    """The new rows of the feed's distinct INSERT changes."""
    return dedupe_changes(changes).filter(F.col("op") == INSERT).select("new_row.*")


INSERT_ROWS_SQL = """
SELECT id_ticket, id_customer, id_session, buy_time, price, place FROM tickets
UNION ALL
SELECT new_row.id_ticket, new_row.id_customer, new_row.id_session, new_row.buy_time, new_row.price, new_row.place
FROM (SELECT DISTINCT ON (change_id) * FROM ticket_changes WHERE op = 'INSERT')
"""


def update_where(table: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows matching ``condition`` get the assigned values; others stay.

    Condition and new values both read the old row, and a NULL condition does
    not match.
    """
    hit = F.coalesce(condition, F.lit(False))
    return table.select(
        *[
            F.when(hit, assignments[c]).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
            if c in assignments
            else F.col(c)
            for c in table.columns
        ]
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is not true; a NULL condition keeps the row."""
    return table.filter(~F.coalesce(condition, F.lit(False)))


UPDATE_WHERE_SQL = """
SELECT id_ticket, id_customer, id_session, buy_time,
       CASE WHEN price = 270 THEN 1000 ELSE price END AS price, place
FROM tickets
"""

DELETE_WHERE_SQL = """
SELECT * FROM tickets WHERE NOT coalesce(price <= 0, false)
"""


def change_rows(
    rows: DataFrame, op: str, ts: Column, first_change_id: int = 0, role: str | None = None
) -> DataFrame:
    """Change records for rows just inserted, updated or deleted.

    ``rows`` holds ``new`` and ``old`` struct columns (either may be absent).
    ``change_id`` is unique within the batch, starting at ``first_change_id``;
    ``role`` is who made the changes.
    """
    empty = F.lit(None).cast(S.TICKETS)
    old_col = F.col("old") if "old" in rows.columns else empty
    new_col = F.col("new") if "new" in rows.columns else empty
    return rows.select(
        (F.lit(first_change_id).cast(T.LongType()) + F.monotonically_increasing_id()).alias("change_id"),
        ts.cast(T.TimestampNTZType()).alias("ts"),
        F.lit(op).alias("op"),
        F.lit(role).cast("string").alias("role"),
        old_col.cast(S.TICKETS).alias("old_row"),
        new_col.cast(S.TICKETS).alias("new_row"),
    )


def ticket_struct(prefix: str | None = None) -> Column:
    """The ticket columns of the current row as one struct."""
    return F.struct(*[F.col(c) if prefix is None else F.col(f"{prefix}.{c}") for c in S.TICKET_COLUMNS])


APPLY_TICKET_CHANGES_SQL = """
WITH feed AS (SELECT DISTINCT ON (change_id) * FROM ticket_changes),
rights AS (
  SELECT DISTINCT role, p AS privilege FROM (
    SELECT role, unnest(CASE WHEN privilege = 'ALL' THEN ['SELECT', 'INSERT', 'UPDATE', 'DELETE']
                             ELSE [privilege] END) AS p
    FROM role_grants WHERE table_name = 'tickets')),
allowed AS (SELECT f.* FROM feed f JOIN rights r ON f.role = r.role AND f.op = r.privilege),
named AS (SELECT * FROM allowed WHERE (CASE WHEN op = 'DELETE' THEN old_row ELSE new_row END).id_ticket IS NOT NULL),
events AS (
  SELECT CASE WHEN op = 'DELETE' THEN old_row.id_ticket ELSE new_row.id_ticket END AS id_ticket,
         change_id, op = 'DELETE' AS deleted, new_row AS row
  FROM named
  UNION ALL
  SELECT old_row.id_ticket, change_id, true, NULL
  FROM named WHERE op = 'UPDATE' AND old_row.id_ticket <> new_row.id_ticket),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_ticket ORDER BY change_id DESC) AS k FROM events)
  WHERE k = 1)
SELECT t.id_ticket, t.id_customer, t.id_session, t.buy_time, t.price, t.place
FROM tickets t WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id_ticket = t.id_ticket)
UNION ALL
SELECT row.id_ticket, row.id_customer, row.id_session, row.buy_time, row.price, row.place
FROM latest WHERE NOT deleted
"""

APPLY_ALL_CHANGES_SQL = APPLY_TICKET_CHANGES_SQL.replace(
    "allowed AS (SELECT f.* FROM feed f JOIN rights r ON f.role = r.role AND f.op = r.privilege)",
    "allowed AS (SELECT * FROM feed)",
)
