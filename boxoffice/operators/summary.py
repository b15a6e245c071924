"""Per-venue revenue and ticket totals.

The summary holds ``(id_cinema, summary_cost, ticket_count)`` for every
venue.  It can be recomputed from tickets (:func:`cinema_summary`) or kept
current from a change feed by adding signed deltas (:func:`apply_deltas`),
the set-based form of per-row triggers: each change becomes one or two
signed ticket images, images are summed per screening, the per-screening
sums find their venue, and venue sums are added to the totals.  Deltas
commute, so neither arrival order nor batching changes the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.keys import broadcast_if_small, written_once
from boxoffice.functions.venue import sales_by_session, session_venues
from boxoffice.operators.changes import (
    APPLY_ALL_CHANGES_SQL,
    DELETE,
    INSERT,
    UPDATE,
    apply_changes,
    dedupe_changes,
    latest_per_ticket,
    narrow,
)


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _totals_by_venue(per_session: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    venues = session_venues(db["screenings"], db["halls"])
    return (
        per_session.join(venues, "id_session")
        .groupBy("id_cinema")
        .agg(F.sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets"))
    )


def _per_cinema(cinemas: DataFrame, totals: DataFrame) -> DataFrame:
    return (
        cinemas.select("id_cinema")
        .join(totals, "id_cinema", "left")
        .select(
            "id_cinema",
            F.coalesce("revenue", _zero()).alias("summary_cost"),
            F.coalesce("tickets", _zero()).alias("ticket_count"),
        )
    )


def cinema_summary(db: Mapping[str, DataFrame], ordered: bool = True) -> DataFrame:
    """Totals recomputed from tickets, one row per venue, zeros without sales."""
    totals = _totals_by_venue(sales_by_session(db["tickets"]), db)
    result = _per_cinema(db["cinemas"], totals)
    return result.orderBy("id_cinema") if ordered else result


VENUE_TOTALS_SQL = """
SELECT c.id_cinema,
       coalesce(sum(t.price), 0)::BIGINT AS summary_cost,
       count(t.id_session)::BIGINT AS ticket_count
FROM cinemas c
LEFT JOIN (tickets t JOIN screenings s ON t.id_session = s.id_session JOIN halls h ON s.id_hall = h.id_hall)
  ON h.id_cinema = c.id_cinema
GROUP BY c.id_cinema
"""

CINEMA_SUMMARY_SQL = VENUE_TOTALS_SQL + "ORDER BY c.id_cinema\n"


def seed_summary(cinemas: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Adds a zero row for every venue id without a summary row."""
    ids = cinemas.select("id_cinema").distinct()
    if summary is not None:
        ids = ids.join(summary.select("id_cinema"), "id_cinema", "left_anti")
    seeded = ids.select("id_cinema", _zero().alias("summary_cost"), _zero().alias("ticket_count"))
    return seeded if summary is None else summary.select(*seeded.columns).unionByName(seeded)


SEED_SUMMARY_SQL = """
SELECT DISTINCT id_cinema, 0::BIGINT AS summary_cost, 0::BIGINT AS ticket_count FROM cinemas
"""

# How updates move totals: "rebalance" takes the old image out of its venue and
# puts the new one in; "price_only" books only the price difference at the new
# venue and never changes counts, as the original per-row trigger did.
UPDATE_MODES = ("rebalance", "price_only")


def _price(row: Column) -> Column:
    return F.coalesce(row["price"].cast("bigint"), _zero())


def signed_images(
    changes: DataFrame,
    ops: tuple[str, ...] = (INSERT, UPDATE, DELETE),
    on_update: str = "rebalance",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(id_session, revenue, tickets)`` deltas of the given change kinds.

    INSERT adds the new image, DELETE removes the old image, UPDATE does both
    (or, with ``on_update="price_only"``, adds the price difference at the new
    image's screening).  NULL prices count 0.  Columns named in ``keep`` are
    carried onto every delta of their change.
    """
    if on_update not in UPDATE_MODES:
        raise ValueError(f"on_update must be one of {UPDATE_MODES}")
    op, old, new = F.col("op"), F.col("old_row"), F.col("new_row")
    plus = F.struct(new["id_session"].alias("id_session"), _price(new).alias("revenue"), F.lit(1).cast("bigint").alias("tickets"))
    minus = F.struct(old["id_session"].alias("id_session"), (-_price(old)).alias("revenue"), F.lit(-1).cast("bigint").alias("tickets"))
    price_only = F.struct(
        new["id_session"].alias("id_session"), (_price(new) - _price(old)).alias("revenue"), _zero().alias("tickets")
    )
    parts = []
    if INSERT in ops:
        parts.append(F.when(op == INSERT, plus))
    if DELETE in ops:
        parts.append(F.when(op == DELETE, minus))
    if UPDATE in ops:
        if on_update == "rebalance":
            parts += [F.when(op == UPDATE, minus), F.when(op == UPDATE, plus)]
        else:
            parts.append(F.when(op == UPDATE, price_only))
    deltas = changes.filter(op.isin(*ops)).select(*keep, F.explode(F.array(*parts)).alias("d"))
    return deltas.filter(F.col("d").isNotNull()).select(*keep, "d.*")


def venue_deltas(db: Mapping[str, DataFrame], changes: DataFrame, **kwargs) -> DataFrame:
    """Signed deltas summed per venue: ``(id_cinema, revenue, tickets)``."""
    per_session = signed_images(changes, **kwargs).groupBy("id_session").agg(
        F.sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets")
    )
    return _totals_by_venue(per_session, db)


def replacement_deltas(db: Mapping[str, DataFrame], gone: DataFrame, come: DataFrame) -> DataFrame:
    """What replacing the ticket rows ``gone`` by ``come`` adds per venue: ``(id_cinema, revenue, tickets)``."""
    minus = sales_by_session(gone).withColumns({"revenue": -F.col("revenue"), "tickets": -F.col("tickets")})
    signed = sales_by_session(come).unionByName(minus)
    per_session = signed.groupBy("id_session").agg(F.sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets"))
    return _totals_by_venue(per_session, db)


def apply_deltas(summary: DataFrame, deltas: DataFrame) -> DataFrame:
    """Adds per-venue deltas to a summary; venues without deltas keep their totals."""
    return summary.join(deltas, "id_cinema", "left").select(
        "id_cinema",
        (F.col("summary_cost") + F.coalesce("revenue", _zero())).alias("summary_cost"),
        (F.col("ticket_count") + F.coalesce("tickets", _zero())).alias("ticket_count"),
    )


def summary_after(
    db: Mapping[str, DataFrame],
    ops: tuple[str, ...] = (INSERT, UPDATE, DELETE),
    on_update: str = "rebalance",
    summary: DataFrame | None = None,
) -> DataFrame:
    """Totals after the feed's distinct changes of the given kinds.

    Starts from ``summary`` or, by default, from the totals of the ticket
    snapshot.  All roles count; screening by role is the caller's choice.
    """
    start = summary if summary is not None else cinema_summary(db, ordered=False)
    feed = dedupe_changes(narrow(db["ticket_changes"], "id_session", "price"))
    deltas = venue_deltas(db, feed, ops=ops, on_update=on_update)
    return apply_deltas(start, deltas)


def _summary_after_sql(delta_rows: str) -> str:
    return f"""
WITH start AS ({VENUE_TOTALS_SQL}),
feed AS (SELECT DISTINCT ON (change_id) * FROM ticket_changes),
deltas AS ({delta_rows}),
per_venue AS (
  SELECT h.id_cinema, sum(d.revenue) AS revenue, sum(d.tickets) AS tickets
  FROM deltas d JOIN screenings s ON d.id_session = s.id_session JOIN halls h ON s.id_hall = h.id_hall
  GROUP BY h.id_cinema)
SELECT st.id_cinema,
       (st.summary_cost + coalesce(p.revenue, 0))::BIGINT AS summary_cost,
       (st.ticket_count + coalesce(p.tickets, 0))::BIGINT AS ticket_count
FROM start st LEFT JOIN per_venue p ON st.id_cinema = p.id_cinema
"""


_PLUS = "SELECT new_row.id_session AS id_session, coalesce(new_row.price, 0) AS revenue, 1 AS tickets FROM feed WHERE op IN ({ops})"
_MINUS = "SELECT old_row.id_session, -coalesce(old_row.price, 0), -1 FROM feed WHERE op IN ({ops})"

SUMMARY_AFTER_INSERTS_SQL = _summary_after_sql(_PLUS.format(ops="'INSERT'"))
SUMMARY_AFTER_DELETES_SQL = _summary_after_sql(
    "SELECT old_row.id_session AS id_session, -coalesce(old_row.price, 0) AS revenue, -1 AS tickets "
    "FROM feed WHERE op = 'DELETE'"
)
SUMMARY_AFTER_UPDATES_SQL = _summary_after_sql(
    _PLUS.format(ops="'UPDATE'") + " UNION ALL " + _MINUS.format(ops="'UPDATE'")
)
SUMMARY_AFTER_UPDATES_PRICE_ONLY_SQL = _summary_after_sql(
    "SELECT new_row.id_session AS id_session, coalesce(new_row.price, 0) - coalesce(old_row.price, 0) AS revenue, "
    "0 AS tickets FROM feed WHERE op = 'UPDATE'"
)
SUMMARY_AFTER_CHANGES_SQL = _summary_after_sql(
    _PLUS.format(ops="'INSERT', 'UPDATE'") + " UNION ALL " + _MINUS.format(ops="'DELETE', 'UPDATE'")
)


def summary_drift(db: Mapping[str, DataFrame], maintained: DataFrame | None = None) -> DataFrame:
    """Venues whose maintained totals differ from totals recomputed from the tickets.

    By default the maintained totals are kept as the original triggers kept
    them (updates book only the price difference at the new venue), and the
    true totals are recomputed over the tickets that result from applying
    every distinct change.  ``cost_diff`` and ``count_diff`` are maintained
    minus true.
    """
    changes = dedupe_changes(db["ticket_changes"])
    if maintained is None:
        return _drift_of_changes(db, changes)
    after = dict(db)
    after["tickets"] = apply_changes(db["tickets"], changes)
    true = cinema_summary(after, ordered=False)
    joined = maintained.alias("m").join(true.alias("t"), "id_cinema", "full")
    cost = F.coalesce("m.summary_cost", _zero()) - F.coalesce("t.summary_cost", _zero())
    count = F.coalesce("m.ticket_count", _zero()) - F.coalesce("t.ticket_count", _zero())
    return joined.select("id_cinema", cost.alias("cost_diff"), count.alias("count_diff")).filter(
        (F.col("cost_diff") != 0) | (F.col("count_diff") != 0)
    )


def _drift_of_changes(db: Mapping[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Drift of totals that were right before the feed.

    Only tickets that the feed touches can differ, so the ticket table is read once, for
    their rows, and nothing is totalled in full.
    """
    latest = written_once(latest_per_ticket(changes))
    gone = db["tickets"].join(broadcast_if_small(latest.select("id_ticket")), "id_ticket", "left_semi")
    true = replacement_deltas(db, gone, latest.where("NOT deleted").select("row.*"))
    kept = venue_deltas(db, narrow(changes, "id_session", "price"), on_update="price_only")
    signed = kept.unionByName(true.select("id_cinema", *[(-F.col(c)).alias(c) for c in ("revenue", "tickets")]))
    drift = signed.groupBy("id_cinema").agg(
        F.coalesce(F.sum("revenue"), _zero()).alias("cost_diff"), F.coalesce(F.sum("tickets"), _zero()).alias("count_diff")
    )
    return drift.join(db["cinemas"].select("id_cinema"), "id_cinema", "left_semi").where("cost_diff <> 0 OR count_diff <> 0")


def moved_tickets(db: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct UPDATE changes moving a ticket between two known, different venues."""
    venues = session_venues(db["screenings"], db["halls"], db["cinemas"])
    old_v = venues.select(F.col("id_session").alias("old_session"), F.col("id_cinema").alias("from_cinema"))
    new_v = venues.select(F.col("id_session").alias("new_session"), F.col("id_cinema").alias("to_cinema"))
    feed = narrow(db["ticket_changes"], "id_ticket", "id_session", "price")
    updates = dedupe_changes(feed).filter(F.col("op") == UPDATE).select(
        "change_id",
        F.col("new_row.id_ticket").alias("id_ticket"),
        F.col("old_row.id_session").alias("old_session"),
        F.col("new_row.id_session").alias("new_session"),
        (F.col("new_row.price") - F.col("old_row.price")).alias("price_change"),
    )
    return (
        updates.join(old_v, "old_session")
        .join(new_v, "new_session")
        .filter(F.col("from_cinema") != F.col("to_cinema"))
        .select("change_id", "id_ticket", "from_cinema", "to_cinema", "price_change")
    )


MOVED_TICKETS_SQL = """
WITH feed AS (SELECT DISTINCT ON (change_id) * FROM ticket_changes WHERE op = 'UPDATE'),
venues AS (
  SELECT s.id_session, h.id_cinema FROM screenings s JOIN halls h ON s.id_hall = h.id_hall
  JOIN cinemas c ON h.id_cinema = c.id_cinema)
SELECT f.change_id, f.new_row.id_ticket AS id_ticket, o.id_cinema AS from_cinema, n.id_cinema AS to_cinema,
       f.new_row.price - f.old_row.price AS price_change
FROM feed f JOIN venues o ON f.old_row.id_session = o.id_session JOIN venues n ON f.new_row.id_session = n.id_session
WHERE o.id_cinema <> n.id_cinema
"""


SUMMARY_DRIFT_SQL = f"""
WITH maintained AS ({_summary_after_sql(
    _PLUS.format(ops="'INSERT'") + " UNION ALL " + _MINUS.format(ops="'DELETE'") + " UNION ALL "
    "SELECT new_row.id_session, coalesce(new_row.price, 0) - coalesce(old_row.price, 0), 0 FROM feed WHERE op = 'UPDATE'"
)}),
recomputed AS ({VENUE_TOTALS_SQL.replace("(tickets t JOIN", "((" + APPLY_ALL_CHANGES_SQL + ") t JOIN")})
SELECT coalesce(m.id_cinema, r.id_cinema) AS id_cinema,
       (coalesce(m.summary_cost, 0) - coalesce(r.summary_cost, 0))::BIGINT AS cost_diff,
       (coalesce(m.ticket_count, 0) - coalesce(r.ticket_count, 0))::BIGINT AS count_diff
FROM maintained m FULL JOIN recomputed r ON m.id_cinema = r.id_cinema
WHERE coalesce(m.summary_cost, 0) <> coalesce(r.summary_cost, 0)
   OR coalesce(m.ticket_count, 0) <> coalesce(r.ticket_count, 0)
"""
