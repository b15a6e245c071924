"""Sales, attendance and review analytics over the ticket snapshot.

Every query here starts by aggregating tickets on the key it needs (per
screening, per screening and day, per customer, per seat), so the fact table
crosses the network once, already combined map-side, and later joins and
aggregations handle one row per group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions.keys import dealt, size_checked
from boxoffice.functions.venue import sales_by_session, session_films, session_venues


def daily_cinema_revenue(db: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue and tickets per venue and purchase day; rows without a venue left out."""
    per_day = sales_by_session(db["tickets"], "buy_time")
    venues = session_venues(db["screenings"], db["halls"])
    return (
        per_day.join(venues, "id_session")
        .groupBy("id_cinema", "buy_time")
        .agg(F.sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets"))
    )


DAILY_CINEMA_REVENUE_SQL = """
SELECT h.id_cinema, t.buy_time, sum(t.price)::BIGINT AS revenue, count(*)::BIGINT AS tickets
FROM tickets t
JOIN screenings s ON t.id_session = s.id_session
JOIN halls h ON s.id_hall = h.id_hall
GROUP BY h.id_cinema, t.buy_time
"""


def _venue_totals(db: Mapping[str, DataFrame]) -> DataFrame:
    """``(id_cinema, revenue, tickets)`` for venues in ``cinemas`` with at least one ticket."""
    venues = session_venues(db["screenings"], db["halls"], db["cinemas"])
    return (
        sales_by_session(db["tickets"])
        .join(venues, "id_session")
        .groupBy("id_cinema")
        .agg(F.sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets"))
    )


def city_revenue(db: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue, tickets and active venues per city (NULL city is one group)."""
    return (
        _venue_totals(db)
        .join(db["cinemas"].select("id_cinema", "place"), "id_cinema")
        .groupBy("place")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("tickets").alias("tickets"),
            F.count(F.lit(1)).alias("venues"),
        )
    )


CITY_REVENUE_SQL = """
SELECT c.place, sum(t.price)::BIGINT AS revenue, count(*)::BIGINT AS tickets,
       count(DISTINCT c.id_cinema)::BIGINT AS venues
FROM tickets t
JOIN screenings s ON t.id_session = s.id_session
JOIN halls h ON s.id_hall = h.id_hall
JOIN cinemas c ON h.id_cinema = c.id_cinema
GROUP BY c.place
"""


def film_attendance(db: Mapping[str, DataFrame]) -> DataFrame:
    """Screenings, tickets, revenue and distinct customers per film; zeros when never screened."""
    screenings = db["screenings"]
    shows = screenings.groupBy("id_film").agg(F.count(F.lit(1)).alias("screenings"))
    # Joined first: grouping by screening and customer would hardly shrink the tickets.
    tickets = db["tickets"].select("id_session", "id_customer", "price")
    visits = tickets.join(screenings.select("id_session", "id_film"), "id_session")
    sold = (
        dealt(visits, tickets.count(), "id_film", "id_customer")
        .groupBy("id_film", "id_customer")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("price").alias("revenue"))
        .groupBy("id_film")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("revenue").alias("revenue"),
            F.count("id_customer").alias("customers"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        db["films"].select("id_film", "film")
        .join(shows, "id_film", "left")
        .join(sold, "id_film", "left")
        .select(
            "id_film",
            "film",
            F.coalesce("screenings", zero).alias("screenings"),
            F.coalesce("tickets", zero).alias("tickets"),
            F.coalesce("revenue", zero).alias("revenue"),
            F.coalesce("customers", zero).alias("customers"),
        )
    )


FILM_ATTENDANCE_SQL = """
WITH shows AS (SELECT id_film, count(*) AS screenings FROM screenings GROUP BY id_film),
sold AS (
  SELECT s.id_film, count(*) AS tickets, sum(t.price) AS revenue, count(DISTINCT t.id_customer) AS customers
  FROM tickets t JOIN screenings s ON t.id_session = s.id_session
  GROUP BY s.id_film)
SELECT f.id_film, f.film,
       coalesce(sh.screenings, 0)::BIGINT AS screenings,
       coalesce(so.tickets, 0)::BIGINT AS tickets,
       coalesce(so.revenue, 0)::BIGINT AS revenue,
       coalesce(so.customers, 0)::BIGINT AS customers
FROM films f LEFT JOIN shows sh ON f.id_film = sh.id_film LEFT JOIN sold so ON f.id_film = so.id_film
"""


def _seats_by_session(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy("id_session").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("place").alias("seats"),
        F.min("place").alias("min_place"),
        F.max("place").alias("max_place"),
    )


def screening_occupancy(db: Mapping[str, DataFrame]) -> DataFrame:
    """Tickets, distinct seats and capacity of every screening with an existing hall."""
    halls = db["halls"].select("id_hall", F.col("count_places").alias("capacity"))
    screens = db["screenings"].select("id_session", "id_hall").join(halls, "id_hall")
    zero = F.lit(0).cast("bigint")
    seats = F.coalesce("seats", zero)
    occupancy = F.when(F.col("capacity") > 0, seats.cast("double") / F.col("capacity"))
    return screens.join(_seats_by_session(db["tickets"]), "id_session", "left").select(
        "id_session",
        F.coalesce("tickets", zero).alias("tickets"),
        seats.alias("seats"),
        "capacity",
        occupancy.alias("occupancy"),
    )


SCREENING_OCCUPANCY_SQL = """
WITH sold AS (
  SELECT id_session, count(*) AS tickets, count(DISTINCT place) AS seats FROM tickets GROUP BY id_session)
SELECT s.id_session, coalesce(so.tickets, 0)::BIGINT AS tickets, coalesce(so.seats, 0)::BIGINT AS seats,
       h.count_places AS capacity,
       CASE WHEN h.count_places > 0 THEN coalesce(so.seats, 0)::DOUBLE / h.count_places END AS occupancy
FROM screenings s JOIN halls h ON s.id_hall = h.id_hall
LEFT JOIN sold so ON s.id_session = so.id_session
"""


def oversold_screenings(db: Mapping[str, DataFrame]) -> DataFrame:
    """Screenings selling more distinct seats than the hall holds, or a seat outside it."""
    halls = db["halls"].filter(F.col("count_places").isNotNull()).select(
        "id_hall", F.col("count_places").alias("capacity")
    )
    screens = db["screenings"].select("id_session", "id_hall").join(halls, "id_hall")
    sold = _seats_by_session(db["tickets"])
    outside = (F.col("min_place") < 1) | (F.col("max_place") > F.col("capacity"))
    return (
        screens.join(sold, "id_session")
        .filter((F.col("seats") > F.col("capacity")) | outside)
        .select("id_session", "seats", "capacity", "max_place")
    )


OVERSOLD_SCREENINGS_SQL = """
SELECT s.id_session, count(DISTINCT t.place)::BIGINT AS seats, h.count_places AS capacity,
       max(t.place) AS max_place
FROM screenings s JOIN halls h ON s.id_hall = h.id_hall JOIN tickets t ON t.id_session = s.id_session
WHERE h.count_places IS NOT NULL
GROUP BY s.id_session, h.count_places
HAVING count(DISTINCT t.place) > h.count_places OR min(t.place) < 1 OR max(t.place) > h.count_places
"""


def double_booked_seats(db: Mapping[str, DataFrame]) -> DataFrame:
    """Seats of a screening sold to two or more distinct ticket ids.

    The lowest and highest id already tell these seats; only their tickets are counted.
    """
    tickets = db["tickets"].select("id_session", "place", "id_ticket", "id_customer")
    ends = tickets.groupBy("id_session", "place").agg(F.min("id_ticket").alias("low"), F.max("id_ticket").alias("high"))
    doubled = size_checked(ends.where("low < high").select(F.col("id_session").alias("_session"), F.col("place").alias("_place")))
    same_seat = F.col("id_session").eqNullSafe(F.col("_session")) & F.col("place").eqNullSafe(F.col("_place"))
    return tickets.join(doubled, same_seat, "left_semi").groupBy("id_session", "place").agg(
        F.count_distinct("id_ticket").alias("tickets"), F.count_distinct("id_customer").alias("customers")
    )


DOUBLE_BOOKED_SEATS_SQL = """
SELECT id_session, place, count(DISTINCT id_ticket)::BIGINT AS tickets,
       count(DISTINCT id_customer)::BIGINT AS customers
FROM tickets GROUP BY id_session, place HAVING count(DISTINCT id_ticket) >= 2
"""


def reviews_without_ticket(db: Mapping[str, DataFrame]) -> DataFrame:
    """Review rows whose author holds no ticket for any screening of the film."""
    visits = db["tickets"].select("id_customer", "id_session")
    shows = db["screenings"].select("id_session", "id_film")
    seen = visits.join(shows, "id_session").select("id_customer", "id_film").distinct()
    return db["reviews"].join(seen, ["id_customer", "id_film"], "left_anti")


REVIEWS_WITHOUT_TICKET_SQL = """
SELECT r.* FROM reviews r
WHERE NOT EXISTS (
  SELECT 1 FROM tickets t JOIN screenings s ON t.id_session = s.id_session
  WHERE t.id_customer = r.id_customer AND s.id_film = r.id_film)
"""


def top_films_per_cinema(db: Mapping[str, DataFrame], top: int = 3) -> DataFrame:
    """The ``top`` best-selling films of each venue by ticket rows, ties included.

    The ranking window is partitioned by venue over one row per (venue, film),
    so a venue's partition is bounded by the number of films it showed.
    """
    screens = db["screenings"].select("id_session", "id_hall", "id_film").join(
        db["halls"].select("id_hall", "id_cinema"), "id_hall"
    ).join(db["cinemas"].select("id_cinema"), "id_cinema", "left_semi")
    per_film = (
        sales_by_session(db["tickets"])
        .join(screens, "id_session")
        .groupBy("id_cinema", "id_film")
        .agg(F.sum("tickets").alias("tickets"))
    )
    rank = F.rank().over(Window.partitionBy("id_cinema").orderBy(F.desc("tickets")))
    return per_film.withColumn("film_rank", rank.cast("int")).filter(F.col("film_rank") <= top)


TOP_FILMS_PER_CINEMA_SQL = """
WITH per_film AS (
  SELECT h.id_cinema, s.id_film, count(*)::BIGINT AS tickets
  FROM tickets t JOIN screenings s ON t.id_session = s.id_session
  JOIN halls h ON s.id_hall = h.id_hall JOIN cinemas c ON h.id_cinema = c.id_cinema
  GROUP BY h.id_cinema, s.id_film),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY id_cinema ORDER BY tickets DESC))::INTEGER AS film_rank FROM per_film)
SELECT id_cinema, id_film, tickets, film_rank FROM ranked WHERE film_rank <= 3
"""


def customer_spend(db: Mapping[str, DataFrame]) -> DataFrame:
    """Tickets, spend and first and last purchase day per customer id of the tickets."""
    return db["tickets"].groupBy("id_customer").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("price").alias("spend"),
        F.min("buy_time").alias("first_buy"),
        F.max("buy_time").alias("last_buy"),
    )


CUSTOMER_SPEND_SQL = """
SELECT id_customer, count(*)::BIGINT AS tickets, sum(price)::BIGINT AS spend,
       min(buy_time) AS first_buy, max(buy_time) AS last_buy
FROM tickets GROUP BY id_customer
"""


def film_mark_distribution(db: Mapping[str, DataFrame]) -> DataFrame:
    """Number of review rows per film and mark, out-of-range marks included."""
    return db["reviews"].groupBy("id_film", "mark").agg(F.count(F.lit(1)).alias("reviews"))


FILM_MARK_DISTRIBUTION_SQL = """
SELECT id_film, mark, count(*)::BIGINT AS reviews FROM reviews GROUP BY id_film, mark
"""


def revenue_by_genre(db: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue and tickets per genre text of the screened film."""
    films = session_films(db["screenings"], db["films"], "genre")
    return (
        sales_by_session(db["tickets"])
        .join(films, "id_session")
        .groupBy("genre")
        .agg(F.sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets"))
    )


REVENUE_BY_GENRE_SQL = """
SELECT f.genre, sum(t.price)::BIGINT AS revenue, count(*)::BIGINT AS tickets
FROM tickets t JOIN screenings s ON t.id_session = s.id_session JOIN films f ON s.id_film = f.id_film
GROUP BY f.genre
"""


def ticket_cinema(db: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Venue of every distinct ticket id, NULL when none reaches an existing venue.

    Looks up all ids in one distributed join instead of one query per ticket.
    With ``strict``, a check runs before returning and raises naming some of
    the unmatched ids.
    """
    venues = session_venues(db["screenings"], db["halls"], db["cinemas"])
    result = (
        db["tickets"].select("id_ticket", "id_session")
        .join(venues, "id_session", "left")
        .groupBy("id_ticket")
        .agg(F.max("id_cinema").alias("id_cinema"))
    )
    if strict:
        unmatched = [r.id_ticket for r in result.filter(F.col("id_cinema").isNull()).limit(10).collect()]
        if unmatched:
            raise LookupError(f"tickets without a venue, for example: {unmatched}")
    return result


TICKET_CINEMA_SQL = """
SELECT t.id_ticket, max(c.id_cinema) AS id_cinema
FROM tickets t
LEFT JOIN (screenings s JOIN halls h ON s.id_hall = h.id_hall JOIN cinemas c ON h.id_cinema = c.id_cinema)
  ON t.id_session = s.id_session
GROUP BY t.id_ticket
"""


def hall_load_by_hour(db: Mapping[str, DataFrame]) -> DataFrame:
    """Screenings, tickets sold, seats offered and seat load per hall and hour of day.

    The hour is that of the screening start.  Tickets are counted per
    screening first, so the join to screenings carries one row per
    screening.  Screenings in halls that do not exist are left out; seats
    ignore halls with unknown capacity, and load is NULL without seats.
    """
    sold = sales_by_session(db["tickets"]).select("id_session", "tickets")
    shows = db["screenings"].select("id_session", "id_hall", F.hour("film_start").alias("hour"))
    halls = db["halls"].select("id_hall", F.col("count_places").alias("capacity"))
    per_show = shows.join(halls, "id_hall").join(sold, "id_session", "left")
    totals = per_show.groupBy("id_hall", "hour").agg(
        F.count(F.lit(1)).alias("screenings"),
        F.coalesce(F.sum("tickets"), F.lit(0).cast("bigint")).alias("tickets"),
        F.sum("capacity").alias("seats"),
    )
    load = F.when(F.col("seats") > 0, F.col("tickets") / F.col("seats"))
    return totals.withColumn("load", load)


HALL_LOAD_BY_HOUR_SQL = """
WITH sold AS (SELECT id_session, count(*) AS tickets FROM tickets GROUP BY id_session),
shows AS (
  SELECT s.id_hall, hour(s.film_start)::INTEGER AS hour, h.count_places, so.tickets
  FROM screenings s JOIN halls h ON s.id_hall = h.id_hall LEFT JOIN sold so ON so.id_session = s.id_session)
SELECT id_hall, hour, count(*)::BIGINT AS screenings, coalesce(sum(tickets), 0)::BIGINT AS tickets,
       sum(count_places)::BIGINT AS seats,
       CASE WHEN sum(count_places) > 0 THEN coalesce(sum(tickets), 0) / sum(count_places) END AS load
FROM shows
GROUP BY id_hall, hour
"""
