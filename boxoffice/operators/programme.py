"""The screening programme of the halls."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_HOURS = 4


def _slot(time: Column) -> Column:
    """Number of the four-hour slot that holds ``time``."""
    return F.datediff(time, F.lit("1970-01-01")) * (24 // SLOT_HOURS) + F.floor(F.hour(time) / SLOT_HOURS).cast("int")


def clashing_screenings(db: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of screenings that overlap in one hall.

    Returns ``id_hall, first_session, first_end, second_session, second_start``; the
    first starts earlier, or has the smaller id.  A screening ends when its
    film does; with an unknown film or duration the end is NULL, and only a
    start at the same moment clashes with it.

    A screening is compared with those starting in the slots of time it
    covers, up to the last start in its hall, so a hall's whole programme never
    meets itself.
    """
    films = db["films"].where("duration > 0").select("id_film", "duration")
    shows = (
        db["screenings"].select("id_session", "id_hall", "id_film", "film_start")
        .where("id_hall IS NOT NULL AND film_start IS NOT NULL")
        .join(films, "id_film", "left")
        .withColumn("end", F.col("film_start") + F.make_dt_interval(mins=F.col("duration")))
    )
    last = shows.groupBy("id_hall").agg(F.max("film_start").alias("last_start"))
    covered = F.sequence(_slot(F.col("film_start")), _slot(F.least(F.coalesce("end", "film_start"), F.col("last_start"))))
    first = shows.join(last, "id_hall").select(
        "id_hall", F.col("id_session").alias("first_session"), F.col("film_start").alias("first_start"),
        F.col("end").alias("first_end"), F.explode(covered).alias("slot"),
    )
    second = shows.select(
        "id_hall", F.col("id_session").alias("second_session"), F.col("film_start").alias("second_start"),
        _slot(F.col("film_start")).alias("slot"),
    )
    together = (F.col("first_start") == F.col("second_start")) & (F.col("first_session") < F.col("second_session"))
    during = (F.col("first_start") < F.col("second_start")) & (F.col("second_start") < F.col("first_end"))
    return first.join(second, ["id_hall", "slot"]).where(together | during).select(
        "id_hall", "first_session", "first_end", "second_session", "second_start"
    )


CLASHING_SCREENINGS_SQL = """
WITH shows AS (
  SELECT s.id_session, s.id_hall, s.film_start, s.film_start + to_minutes(f.duration) AS film_end
  FROM screenings s LEFT JOIN films f ON s.id_film = f.id_film AND f.duration > 0)
SELECT a.id_hall, a.id_session AS first_session, a.film_end AS first_end,
       b.id_session AS second_session, b.film_start AS second_start
FROM shows a JOIN shows b ON a.id_hall = b.id_hall
WHERE (a.film_start = b.film_start AND a.id_session < b.id_session)
   OR (a.film_start < b.film_start AND b.film_start < a.film_end)
"""
