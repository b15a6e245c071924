"""The chain's reports and views.

Reports join tickets to customers, screenings, halls, venues and films along
the foreign keys.  Names and titles are grouped as exact strings, so
namesakes merge, as in the chain's original reports.  Tables are used as
given: repeated rows multiply through joins and unmatched rows drop out.

Each report aggregates the ticket fact table as early as the result allows
(per customer, per screening, or per distinct pair), so the shuffles after
the first one carry aggregated rows, and map-side partial aggregation
absorbs hot keys such as the walk-in account or a blockbuster's screenings.
Dimension joins are left to Catalyst: small sides are broadcast under
``spark.sql.autoBroadcastJoinThreshold`` and AQE re-plans from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.keys import dealt
from boxoffice.functions.venue import session_films, session_venues


def repeat_customers(db: Mapping[str, DataFrame], at_least: int = 2, unit: str = "tickets") -> DataFrame:
    """Names of customers holding at least ``at_least`` tickets.

    ``unit="sessions"`` counts distinct screenings instead of ticket rows.
    """
    tickets, viewers = db["tickets"], db["viewers"]
    if unit == "tickets":
        per_customer = tickets.groupBy("id_customer").agg(F.count(F.lit(1)).alias("n"))
        joined = per_customer.join(viewers.select("id_customer", "name"), "id_customer")
        return joined.groupBy("name").agg(F.sum("n").alias("n")).filter(F.col("n") >= at_least).select("name")
    if unit == "sessions":
        # Visits collapse first (the walk-in account buys many tickets per screening);
        # repeated customer rows need no pass of their own, the second distinct absorbs them.
        n = tickets.count()
        visits = tickets.filter(F.col("id_session").isNotNull()).select("id_customer", "id_session")
        visits = dealt(visits, n, "id_customer", "id_session").distinct()
        names = viewers.select("id_customer", "name")
        return (
            dealt(visits.join(names, "id_customer").select("name", "id_session"), n, "name", "id_session")
            .distinct()
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= at_least)
            .select("name")
        )
    raise ValueError(f"unit must be 'tickets' or 'sessions', not {unit!r}")


REPEAT_CUSTOMERS_SQL = """
SELECT v.name
FROM tickets t JOIN viewers v ON t.id_customer = v.id_customer
GROUP BY v.name
HAVING count(*) >= 2
"""

REPEAT_CUSTOMERS_BY_SESSIONS_SQL = """
SELECT v.name
FROM tickets t JOIN viewers v ON t.id_customer = v.id_customer
GROUP BY v.name
HAVING count(DISTINCT t.id_session) >= 2
"""


def _session_min_age(db: Mapping[str, DataFrame]) -> DataFrame:
    return session_films(db["screenings"], db["films"].filter(F.col("min_age").isNotNull()), "min_age")


def underage_ticket_sales(db: Mapping[str, DataFrame]) -> DataFrame:
    """Every joined ticket row sold to a customer younger than the film's minimum age."""
    viewers = db["viewers"].filter(F.col("age").isNotNull()).select("id_customer", "age")
    sales = db["tickets"].select("id_ticket", "id_customer", "id_session").join(_session_min_age(db), "id_session")
    return (
        sales.join(viewers, "id_customer")
        .filter(F.col("age") < F.col("min_age"))
        .select("id_ticket", "id_customer", "age", "id_film", "min_age")
    )


UNDERAGE_TICKET_SALES_SQL = """
SELECT t.id_ticket, t.id_customer, v.age, f.id_film, f.min_age
FROM tickets t
JOIN viewers v ON t.id_customer = v.id_customer
JOIN screenings s ON t.id_session = s.id_session
JOIN films f ON s.id_film = f.id_film
WHERE v.age < f.min_age
"""


def underage_viewers(db: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct ``(name, age)`` of customers with a ticket for a film above their age.

    A customer qualifies when their age is below the highest minimum age among
    the films they hold tickets for, so tickets are reduced to one row per
    customer before meeting the customer table.
    """
    strictest = (
        db["tickets"].select("id_customer", "id_session")
        .join(_session_min_age(db), "id_session")
        .groupBy("id_customer")
        .agg(F.max("min_age").alias("min_age"))
    )
    viewers = db["viewers"].filter(F.col("age").isNotNull()).select("id_customer", "name", "age")
    return (
        viewers.join(strictest, "id_customer")
        .filter(F.col("age") < F.col("min_age"))
        .select("name", "age")
        .distinct()
    )


UNDERAGE_VIEWERS_SQL = """
SELECT DISTINCT v.name, v.age
FROM tickets t
JOIN viewers v ON t.id_customer = v.id_customer
JOIN screenings s ON t.id_session = s.id_session
JOIN films f ON s.id_film = f.id_film
WHERE v.age < f.min_age
"""


def film_ratings(db: Mapping[str, DataFrame]) -> DataFrame:
    """Mean review mark per title, 0.0 without reviews, highest first.

    Reviews are summed per film before the join, and titles then combine the
    sums, which equals the mean over all joined review rows.
    """
    marks = db["reviews"].groupBy("id_film").agg(F.sum("mark").alias("total"), F.count("mark").alias("n"))
    per_title = (
        db["films"].select("id_film", "film")
        .join(marks, "id_film", "left")
        .groupBy("film")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )
    mark = F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).otherwise(F.lit(0.0))
    return per_title.select("film", mark.alias("mark")).orderBy(F.desc("mark"), F.asc("film"))


FILM_RATINGS_SQL = """
SELECT f.film, coalesce(avg(r.mark), 0.0)::DOUBLE AS mark
FROM films f LEFT JOIN reviews r ON f.id_film = r.id_film
GROUP BY f.film
ORDER BY mark DESC, f.film
"""


def vip_customers(db: Mapping[str, DataFrame], specification: str = "vip") -> DataFrame:
    """Distinct names of customers holding a ticket in a hall of the given class."""
    halls = db["halls"].filter(F.col("specification") == specification).select("id_hall")
    sessions = db["screenings"].select("id_session", "id_hall").join(halls, "id_hall", "left_semi")
    holders = (
        db["tickets"].select("id_customer", "id_session")
        .join(sessions, "id_session", "left_semi")
        .select("id_customer")
        .distinct()
    )
    return db["viewers"].select("id_customer", "name").join(holders, "id_customer", "left_semi").select("name").distinct()


VIP_CUSTOMERS_SQL = """
SELECT DISTINCT v.name
FROM tickets t
JOIN viewers v ON t.id_customer = v.id_customer
JOIN screenings s ON t.id_session = s.id_session
JOIN halls h ON s.id_hall = h.id_hall
WHERE h.specification = 'vip'
"""


def _customer_venue_attribute(db: Mapping[str, DataFrame], attribute: str) -> DataFrame:
    """Distinct ``(id_customer, value)`` of a venue attribute the customer visited.

    Each screening gets its venue's value first; ticket rows then meet that
    per-screening table once and collapse straight to distinct pairs,
    combined map-side, without an earlier pass over ``(customer, screening)``.
    """
    venues = session_venues(db["screenings"], db["halls"])
    attr = db["cinemas"].select("id_cinema", F.col(attribute).alias("value")).filter(F.col("value").isNotNull())
    session_values = venues.join(attr, "id_cinema").select("id_session", "value")
    visits = db["tickets"].select("id_customer", "id_session")
    return visits.join(session_values, "id_session").select("id_customer", "value").distinct()


def _customers_across(db: Mapping[str, DataFrame], attribute: str, out: str, at_least: int) -> DataFrame:
    seen = _customer_venue_attribute(db, attribute)
    names = db["viewers"].select("id_customer", "name")
    return (
        seen.join(names, "id_customer")
        .groupBy("name")
        .agg(F.count_distinct("value").alias(out))
        .filter(F.col(out) >= at_least)
    )


def multi_cinema_customers(db: Mapping[str, DataFrame], at_least: int = 2) -> DataFrame:
    """Names seen at venues of at least ``at_least`` distinct venue names."""
    return _customers_across(db, "name", "cinema_count", at_least)


def multi_city_customers(db: Mapping[str, DataFrame], at_least: int = 2) -> DataFrame:
    """Names seen at venues in at least ``at_least`` distinct cities."""
    return _customers_across(db, "place", "city_count", at_least)


MULTI_CINEMA_CUSTOMERS_SQL = """
SELECT v.name, count(DISTINCT c.name) AS cinema_count
FROM tickets t
JOIN viewers v ON t.id_customer = v.id_customer
JOIN screenings s ON t.id_session = s.id_session
JOIN halls h ON s.id_hall = h.id_hall
JOIN cinemas c ON h.id_cinema = c.id_cinema
GROUP BY v.name
HAVING count(DISTINCT c.name) >= 2
"""

MULTI_CITY_CUSTOMERS_SQL = """
SELECT v.name, count(DISTINCT c.place) AS city_count
FROM tickets t
JOIN viewers v ON t.id_customer = v.id_customer
JOIN screenings s ON t.id_session = s.id_session
JOIN halls h ON s.id_hall = h.id_hall
JOIN cinemas c ON h.id_cinema = c.id_cinema
GROUP BY v.name
HAVING count(DISTINCT c.place) >= 2
"""


def film_in_cinema(db: Mapping[str, DataFrame]) -> DataFrame:
    """Venue name and film title for every screening; duplicates kept."""
    venues = db["halls"].select("id_hall", "id_cinema").join(db["cinemas"].select("id_cinema", "name"), "id_cinema")
    return (
        db["screenings"].select("id_hall", "id_film")
        .join(venues, "id_hall")
        .join(db["films"].select("id_film", "film"), "id_film")
        .select("name", "film")
    )


FILM_IN_CINEMA_SQL = """
SELECT c.name, f.film
FROM screenings s
JOIN halls h ON s.id_hall = h.id_hall
JOIN cinemas c ON h.id_cinema = c.id_cinema
JOIN films f ON s.id_film = f.id_film
"""


def customer_without_age(db: Mapping[str, DataFrame]) -> DataFrame:
    """The customer list with the age column hidden."""
    return db["viewers"].select("id_customer", "name")


CUSTOMER_WITHOUT_AGE_SQL = "SELECT id_customer, name FROM viewers"


def hall_in_cinema(db: Mapping[str, DataFrame]) -> DataFrame:
    """Halls of each venue; venues without halls are absent."""
    return (
        db["halls"].select("id_cinema", "hall_num", "specification")
        .join(db["cinemas"].select("id_cinema", "name"), "id_cinema")
        .select("name", "hall_num", "specification")
    )


HALL_IN_CINEMA_SQL = """
SELECT c.name, h.hall_num, h.specification
FROM halls h JOIN cinemas c ON h.id_cinema = c.id_cinema
"""
