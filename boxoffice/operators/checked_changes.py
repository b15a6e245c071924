"""Judging each ticket change by all ticket rules, given the tickets stored by then.

Whether a change applies depends on the changes before it: after a refused
sale, later changes of that ticket find no ticket.  Every change is therefore
written as what it does to a ticket, which is to store it, to remove it or to leave it as it
is, and a ticket is stored before a change if the last change that stored or removed it says so.
That lookup works in chunks of the change order (``functions/ordering.py``), so a
ticket changed very often is not one task.

Only a change from one ticket id to another depends on two tickets.  Such changes
are settled in rounds, each settling those with no unsettled one before them
on either ticket; a feed without them needs no round.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.functions.keys import size_checked, size_checked_together, written_once
from boxoffice.functions.ordering import with_last_known
from boxoffice.operators.changes import DELETE, INSERT, UPDATE, image, screen_changes
from boxoffice.operators.uploads import NOT_NULL

RULES = ("role", "not_null", "date", "foreign_key", "exists", "missing")

# What a change does to a ticket, where it does anything.
REMOVES, STORES, UNSETTLED = 0, 1, 2


def touched_tickets(changes: DataFrame) -> DataFrame:
    """Distinct ``id_ticket`` of all images in the feed."""
    ids = changes.select(F.explode(F.array("old_row.id_ticket", "new_row.id_ticket")).alias("id_ticket"))
    return ids.where("id_ticket IS NOT NULL").distinct()


def _unknown(changes: DataFrame, column: str, stored: DataFrame) -> DataFrame:
    """Distinct ids in the new images that ``stored`` lacks."""
    ids = changes.select(F.col(f"new_row.{column}").alias(column)).where(F.col(column).isNotNull()).distinct()
    return ids.join(stored.select(column), column, "left_anti")


def _with_own_rules(changes: DataFrame, viewers: DataFrame, screenings: DataFrame, grants: DataFrame, as_of) -> DataFrame:
    """Adds one flag for each rule that does not depend on other changes."""
    customers, sessions = size_checked_together(
        [_unknown(changes, "id_customer", viewers), _unknown(changes, "id_session", screenings)]
    )
    rows = (
        screen_changes(changes, grants)
        .join(customers.withColumnRenamed("id_customer", "_c"), F.col("new_row.id_customer") == F.col("_c"), "left")
        .join(sessions.withColumnRenamed("id_session", "_s"), F.col("new_row.id_session") == F.col("_s"), "left")
    )
    limit = F.current_date() if as_of is None else F.lit(as_of)
    written, bought, no = F.col("op").isin(INSERT, UPDATE), F.col("new_row.buy_time"), F.lit(False)
    empty = reduce(operator.or_, [F.col(f"new_row.{c}").isNull() for c in NOT_NULL])
    return rows.withColumns(
        {
            "role_failed": ~F.col("allowed") | ~F.col("op").isin(INSERT, UPDATE, DELETE),
            "not_null_failed": written & empty,
            "date_failed": written & F.coalesce((bought < F.lit(S.EARLIEST_DATE)) | (bought > limit), no),
            "foreign_key_failed": written & (F.col("_c").isNotNull() | F.col("_s").isNotNull()),
        }
    ).drop("allowed", "_c", "_s")


def _events(checked: DataFrame) -> DataFrame:
    """One row per change and ticket it is about: ``change_id, id_ticket, side, does``."""
    old, new, op = F.col("old_row.id_ticket"), F.col("new_row.id_ticket"), F.col("op")
    sound = ~reduce(operator.or_, [F.col(f"{r}_failed") for r in RULES[:4]])
    moves = (op == UPDATE) & (old != new)

    def event(when: Column, ticket: Column, side: str, does: Column) -> Column:
        row = F.struct(ticket.alias("id_ticket"), F.lit(side).alias("side"), F.when(sound, does).alias("does"))
        return F.when(when & ticket.isNotNull(), row)

    none, unsettled = F.lit(None).cast("int"), F.lit(UNSETTLED)
    found = F.array(
        event(op == INSERT, new, "new", F.lit(STORES)),
        event(op == DELETE, old, "old", F.lit(REMOVES)),
        event(op == UPDATE, old, "old", F.when(moves, unsettled).otherwise(none)),
        event(moves, new, "new", unsettled),
    )
    return checked.select("change_id", F.explode(found).alias("e")).where("e IS NOT NULL").select("change_id", "e.*")


def _with_stored(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Adds ``was``: whether the ticket is stored before the change, or UNSETTLED."""
    first = stored.select("id_ticket", F.lit(STORES).alias("_first"))
    known = with_last_known(events, "id_ticket", "change_id", "does", "_last").join(first, "id_ticket", "left")
    return known.withColumn("was", F.coalesce("_last", "_first", F.lit(REMOVES))).drop("_last", "_first")


def _settled(events: DataFrame, stored: DataFrame) -> DataFrame:
    """``events`` in which every change from one ticket id to another is known to apply or not."""
    while events.where(F.col("does") == UNSETTLED).limit(1).count():
        moved = size_checked(events.where(F.col("does") == UNSETTLED).select("id_ticket").distinct())
        state = _with_stored(events.join(moved, "id_ticket", "left_semi"), stored).where(F.col("does") == UNSETTLED)
        sides = [F.max(F.when(F.col("side") == side, F.col("was"))).alias(side) for side in ("old", "new")]
        clear = state.groupBy("change_id").agg(*sides).where((F.col("old") != UNSETTLED) & (F.col("new") != UNSETTLED))
        applies = clear.select("change_id", ((F.col("old") == STORES) & (F.col("new") == REMOVES)).alias("applies"))
        effect = F.when(F.col("applies"), F.when(F.col("side") == "new", STORES).otherwise(REMOVES))
        does = F.when(F.col("applies").isNull(), F.col("does")).otherwise(effect)
        events = written_once(events.join(applies, "change_id", "left").withColumn("does", does).drop("applies"))
    return events


def judge_changes(
    changes: DataFrame, stored: DataFrame, viewers: DataFrame, screenings: DataFrame, grants: DataFrame, as_of=None
) -> DataFrame:
    """Adds ``failed`` to a feed of distinct changes: the rules each breaks, in the order of :data:`RULES`.

    Changes are judged by ``change_id``, one after the other, starting from the tickets of
    ``stored`` (``id_ticket``, each once; those the feed names are enough).  One that breaks a rule alters nothing:

    - ``role``: its role may not do this to tickets, or ``op`` is not INSERT, UPDATE or DELETE;
    - ``not_null``, ``date``, ``foreign_key``: for the new row of an INSERT or UPDATE, as for uploads;
    - ``exists``: the id of a new ticket, or one that a ticket is moved to, is taken;
    - ``missing``: the ticket to update or delete has no id or is not stored.
    """
    checked = written_once(_with_own_rules(changes, viewers, screenings, grants, as_of))
    events = _with_stored(_settled(written_once(_events(checked)), stored), stored)
    sides = events.groupBy("change_id").agg(
        *[F.max(F.when(F.col("side") == side, F.col("was") == STORES)).alias(f"_{side}") for side in ("old", "new")]
    )
    op = F.col("op")
    flagged = checked.join(sides, "change_id", "left").withColumns(
        {
            "exists_failed": op.isin(INSERT, UPDATE) & F.coalesce("_new", F.lit(False)),
            "missing_failed": op.isin(UPDATE, DELETE) & ~F.coalesce("_old", F.lit(False)),
        }
    )
    failed = F.filter(F.array(*[F.when(F.col(f"{r}_failed"), F.lit(r)) for r in RULES]), lambda r: r.isNotNull())
    return flagged.select(*changes.columns, failed.alias("failed"))


def outcome_columns() -> list[Column]:
    """What a judged change is reported by: ``change_id, id_ticket, op, failed``."""
    ticket = image(F.col("op"), F.col("old_row"), F.col("new_row"))["id_ticket"]
    return [F.col("change_id"), ticket.alias("id_ticket"), F.col("op"), F.col("failed")]
