"""Resolving a ticket to its venue.

A ticket belongs to the venue (``halls.id_cinema``) of the hall of its
screening.  The lookup table ``id_session -> id_cinema`` has one row per
screening with an existing hall, so joining it onto tickets never multiplies
rows.  Jobs that only need totals aggregate tickets by ``id_session`` first
(map-side partial aggregation absorbs hot screenings and the walk-in
account) and join the much smaller per-screening result to this table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def session_venues(screenings: DataFrame, halls: DataFrame, cinemas: DataFrame | None = None) -> DataFrame:
    """``(id_session, id_cinema)`` for every screening whose hall exists.

    With ``cinemas`` given, venues missing from it are dropped as well.
    Screenings and halls have unique keys, so each screening appears once.
    """
    venues = screenings.select("id_session", "id_hall").join(
        halls.select("id_hall", "id_cinema"), "id_hall"
    ).select("id_session", "id_cinema")
    if cinemas is not None:
        venues = venues.join(cinemas.select("id_cinema"), "id_cinema", "left_semi")
    return venues


def session_films(screenings: DataFrame, films: DataFrame, *film_columns: str) -> DataFrame:
    """``(id_session, id_film, *film_columns)`` for screenings of existing films."""
    return screenings.select("id_session", "id_film").join(
        films.select("id_film", *film_columns), "id_film"
    )


def sales_by_session(tickets: DataFrame, *extra_keys: str) -> DataFrame:
    """Ticket rows pre-aggregated per screening (and optional extra keys).

    ``revenue`` sums non-NULL prices (NULL when all are NULL) and ``tickets``
    counts rows, repeats included.
    """
    return tickets.groupBy("id_session", *extra_keys).agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("tickets")
    )
