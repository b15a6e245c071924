"""Declared schemas, keys and integrity rules of the stored tables.

The tables are flat.  Keys are ``bigint``, whole-number attributes ``int``,
dates ``date`` and times ``timestamp_ntz``.  Parquet does not enforce
``NOT NULL``, keys or value lists, so the rules below are checked by the
validation jobs in :mod:`boxoffice.operators.validation`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CINEMAS = _struct(("id_cinema", LongType()), ("name", StringType()), ("place", StringType()))
HALLS = _struct(
    ("id_hall", LongType()),
    ("id_cinema", LongType()),
    ("hall_num", IntegerType()),
    ("count_places", IntegerType()),
    ("specification", StringType()),
)
FILMS = _struct(
    ("id_film", LongType()),
    ("film", StringType()),
    ("start", DateType()),
    ("duration", IntegerType()),
    ("genre", StringType()),
    ("min_age", IntegerType()),
)
SCREENINGS = _struct(
    ("id_session", LongType()),
    ("id_hall", LongType()),
    ("id_film", LongType()),
    ("film_start", TimestampNTZType()),
)
VIEWERS = _struct(("id_customer", LongType()), ("age", IntegerType()), ("name", StringType()))
TICKETS = _struct(
    ("id_ticket", LongType()),
    ("id_customer", LongType()),
    ("id_session", LongType()),
    ("buy_time", DateType()),
    ("price", IntegerType()),
    ("place", IntegerType()),
)
REVIEWS = _struct(
    ("id_customer", LongType()),
    ("id_film", LongType()),
    ("mark", IntegerType()),
    ("review", StringType()),
)
TICKET_CHANGES = _struct(
    ("change_id", LongType()),
    ("ts", TimestampNTZType()),
    ("op", StringType()),
    ("role", StringType()),
    ("old_row", TICKETS),
    ("new_row", TICKETS),
)
TICKET_UPLOADS = _struct(
    ("src_file", StringType()),
    ("line_no", IntegerType()),
    ("id_ticket", StringType()),
    ("id_customer", StringType()),
    ("id_session", StringType()),
    ("buy_time", StringType()),
    ("price", StringType()),
    ("place", StringType()),
)
ROLE_GRANTS = _struct(("role", StringType()), ("table_name", StringType()), ("privilege", StringType()))

# Derived outputs.
CINEMA_SUMMARY = _struct(("id_cinema", LongType()), ("summary_cost", LongType()), ("ticket_count", LongType()))
HOURLY_REVENUE = _struct(
    ("id_cinema", LongType()),
    ("hour_start", TimestampNTZType()),
    ("net_revenue", LongType()),
    ("net_tickets", LongType()),
)
TICKET_LOG = _struct(("time", TimestampNTZType()), ("operation", StringType()))
VIOLATIONS = _struct(
    ("table_name", StringType()),
    ("column_name", StringType()),
    ("rule", StringType()),
    ("row_key", StringType()),
    ("value", StringType()),
)
BATCH_OUTCOME = _struct(
    ("src_file", StringType()),
    ("line_no", IntegerType()),
    ("accepted", BooleanType()),
    ("failed", ArrayType(StringType(), True)),
)

SCHEMAS: dict[str, StructType] = {
    "cinemas": CINEMAS,
    "halls": HALLS,
    "films": FILMS,
    "screenings": SCREENINGS,
    "viewers": VIEWERS,
    "tickets": TICKETS,
    "reviews": REVIEWS,
    "ticket_changes": TICKET_CHANGES,
    "ticket_uploads": TICKET_UPLOADS,
    "role_grants": ROLE_GRANTS,
}

# The seven stored tables of the chain, parents before children.
STORED_TABLES = ("cinemas", "halls", "films", "screenings", "viewers", "tickets", "reviews")

# Primary key of each stored table; reviews has none.
KEYS: dict[str, str | None] = {
    "cinemas": "id_cinema",
    "halls": "id_hall",
    "films": "id_film",
    "screenings": "id_session",
    "viewers": "id_customer",
    "tickets": "id_ticket",
    "reviews": None,
}

# Columns declared NOT NULL (keys are checked by the key rule, except the ticket id,
# which the schema also declares NOT NULL).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "cinemas": ("name",),
    "halls": ("id_cinema", "hall_num"),
    "films": ("film", "duration"),
    "screenings": ("id_hall", "id_film", "film_start"),
    "viewers": ("name",),
    "tickets": ("id_ticket", "id_customer", "id_session", "price", "place"),
    "reviews": ("id_customer", "id_film", "mark", "review"),
}

# Inclusive ranges; None means unbounded on that side.  duration must be above 0.
RANGES: dict[str, tuple[tuple[str, int | None, int | None], ...]] = {
    "halls": (("hall_num", 0, 100),),
    "films": (("duration", 1, None),),
    "reviews": (("mark", 0, 10),),
}

# Allowed values, compared as exact strings.
HALL_CLASSES = ("base", "vip")
GENRES = ("animated", "comedy", "documentary", "drama", "horror", "sci-fi", "thriller")
ENUMS: dict[str, tuple[tuple[str, tuple[str, ...]], ...]] = {
    "halls": (("specification", HALL_CLASSES),),
    "films": (("genre", GENRES),),
}

# Character limits, counted after removing trailing spaces.
LENGTHS: dict[str, tuple[tuple[str, int], ...]] = {
    "cinemas": (("name", 40), ("place", 30)),
    "halls": (("specification", 4),),
    "films": (("film", 30), ("genre", 15)),
    "viewers": (("name", 50),),
}

# Earliest valid date; purchase dates must also not lie after the as-of date.
EARLIEST_DATE = _dt.date(1900, 1, 1)
DATE_RULES: dict[str, tuple[tuple[str, bool], ...]] = {
    # (column, bounded above by as_of)
    "films": (("start", False),),
    "tickets": (("buy_time", True),),
}

# References between stored tables: (child, child column, parent, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("halls", "id_cinema", "cinemas", "id_cinema"),
    ("screenings", "id_hall", "halls", "id_hall"),
    ("screenings", "id_film", "films", "id_film"),
    ("tickets", "id_customer", "viewers", "id_customer"),
    ("tickets", "id_session", "screenings", "id_session"),
    ("reviews", "id_customer", "viewers", "id_customer"),
    ("reviews", "id_film", "films", "id_film"),
)

TICKET_COLUMNS = tuple(f.name for f in TICKETS.fields)
