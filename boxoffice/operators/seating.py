"""When tickets are bought, and which seats they get."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions.venue import session_venues

FIRST_DAY = "1900-01-01"  # earlier purchase dates are typing errors


def booking_lead_times(db: Mapping[str, DataFrame]) -> DataFrame:
    """Tickets per venue and number of days bought ahead, with the share sold by then.

    Purchases without a date, before 1900 or after the day of the screening don't count.
    """
    sold = db["tickets"].where(F.col("buy_time") >= F.lit(FIRST_DAY).cast("date"))
    sold = sold.groupBy("id_session", "buy_time").agg(F.count(F.lit(1)).alias("n"))
    starts = db["screenings"].select("id_session", F.to_date("film_start").alias("day"))
    starts = starts.join(session_venues(db["screenings"], db["halls"]), "id_session")
    ahead = sold.join(starts, "id_session").withColumn("days_before", F.date_diff("day", "buy_time"))
    per_day = ahead.where("days_before >= 0").groupBy("id_cinema", "days_before").agg(F.sum("n").alias("tickets"))
    venue = Window.partitionBy("id_cinema")
    so_far = F.sum("tickets").over(venue.orderBy(F.desc("days_before")))
    return per_day.withColumn("share_sold", so_far / F.sum("tickets").over(venue))


BOOKING_LEAD_TIMES_SQL = """
WITH ahead AS (
  SELECT h.id_cinema, (s.film_start::DATE - t.buy_time)::INTEGER AS days_before
  FROM tickets t JOIN screenings s ON t.id_session = s.id_session JOIN halls h ON s.id_hall = h.id_hall
  WHERE t.buy_time >= DATE '1900-01-01' AND t.buy_time <= s.film_start::DATE)
SELECT id_cinema, days_before, count(*) AS tickets,
       (SELECT count(*) FROM ahead b WHERE b.id_cinema = a.id_cinema AND b.days_before >= a.days_before)::DOUBLE
       / (SELECT count(*) FROM ahead b WHERE b.id_cinema = a.id_cinema) AS share_sold
FROM ahead a GROUP BY id_cinema, days_before
"""


def reseat_tickets(db: Mapping[str, DataFrame]) -> DataFrame:
    """New places for tickets whose seat is sold twice or doesn't exist: ``id_session``, ``id_ticket``, old and new place.

    Of the tickets of one seat, that with the smallest id keeps it.  The others of a screening take its
    free seats in order of their ids; ``new_place`` is NULL once no seat is left.
    Screenings without a hall or seats are left out.
    """
    halls = db["halls"].where("count_places > 0").select("id_hall", "count_places")
    seats = db["screenings"].select("id_session", "id_hall").join(halls, "id_hall").drop("id_hall")
    tickets = db["tickets"].groupBy("id_session", "id_ticket").agg(F.min("place").alias("old_place"))
    by_id = F.asc_nulls_last("id_ticket")
    first = F.row_number().over(Window.partitionBy("id_session", "old_place").orderBy(by_id)) == 1
    exists = F.coalesce(F.col("old_place").between(1, F.col("count_places")), F.lit(False))
    judged = tickets.join(seats, "id_session").withColumn("keeps", first & exists)

    free = F.array_except(F.sequence(F.lit(1), "count_places"), "taken")
    # At most as many as the hall has seats.
    per_screening = judged.where("keeps").groupBy("id_session").agg(F.collect_list("old_place").alias("taken"))
    moving = judged.where("NOT keeps").withColumn("turn", F.row_number().over(Window.partitionBy("id_session").orderBy(by_id)))
    placed = moving.join(per_screening, "id_session", "left").withColumn(
        "taken", F.coalesce("taken", F.array().cast("array<int>"))
    )
    return placed.select("id_session", "id_ticket", "old_place", F.get(free, F.col("turn") - 1).alias("new_place"))


def with_new_places(tickets: DataFrame, moved: DataFrame) -> DataFrame:
    """The ticket rows with the places that ``moved`` gives them; NULL where no seat was left.

    In the same screenings, a ticket stored with several places is left with the smallest, as the others were given away.
    """
    key = ["id_session", "id_ticket"]
    places = tickets.groupBy(*key).agg(F.min("place").alias("new_place"), F.max("place").alias("_last"))
    several = places.where("new_place <> _last").join(moved.select("id_session").distinct(), "id_session", "left_semi")
    new = several.select(*key, "new_place", F.lit(0).alias("_moved")).unionByName(
        moved.select(*key, "new_place", F.lit(1).alias("_moved"))
    )
    new = new.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.max_by("new_place", "_moved").alias("new_place"), F.lit(True).alias("_new"))
    same = (F.col("id_session") == F.col("_id_session")) & F.col("id_ticket").eqNullSafe(F.col("_id_ticket"))
    place = F.when(F.col("_new"), F.col("new_place")).otherwise(F.col("place"))
    return tickets.join(new, same, "left").withColumn("place", place).select(*tickets.columns)


RESEAT_TICKETS_SQL = """
WITH sold AS (
  SELECT t.id_session, t.id_ticket, h.count_places, min(t.place) AS place
  FROM tickets t JOIN screenings s ON t.id_session = s.id_session JOIN halls h ON s.id_hall = h.id_hall
  WHERE h.count_places > 0 GROUP BY ALL),
keepers AS (
  SELECT id_session, place, min(id_ticket) AS id_ticket FROM sold
  WHERE place BETWEEN 1 AND count_places GROUP BY id_session, place),
moving AS (
  SELECT id_session, id_ticket, place, row_number() OVER (PARTITION BY id_session ORDER BY id_ticket) AS turn
  FROM sold ANTI JOIN keepers USING (id_session, id_ticket)),
seats AS (SELECT DISTINCT id_session, unnest(range(1, count_places + 1)) AS place FROM sold),
free AS (
  SELECT id_session, place, row_number() OVER (PARTITION BY id_session ORDER BY place) AS turn
  FROM seats ANTI JOIN keepers USING (id_session, place))
SELECT m.id_session, m.id_ticket, m.place AS old_place, f.place::INTEGER AS new_place
FROM moving m LEFT JOIN free f ON m.id_session = f.id_session AND m.turn = f.turn
"""
