"""Approximate audience and price statistics with mergeable sketches.

The sketches are ordinary aggregate functions: each task builds a partial
sketch of bounded size from its rows and the final stage merges them, so a
venue holding a third of all tickets costs one small sketch per task, not
one oversized group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.venue import session_venues

# HyperLogLog sketch size, log2 of the number of buckets: relative standard
# error about 1.04 / sqrt(2 ** 16), i.e. 0.4%.
HLL_LG_K = 16
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def _sales_with_venue(db: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    venues = session_venues(db["screenings"], db["halls"])
    return db["tickets"].select("id_session", *columns).join(venues, "id_session")


def approx_distinct_viewers_per_cinema(db: Mapping[str, DataFrame], lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per venue with at least one ticket."""
    return (
        _sales_with_venue(db, "id_customer")
        .groupBy("id_cinema")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_customer", lg_k)).cast("double").alias("viewers_est"))
    )


DISTINCT_VIEWERS_PER_CINEMA_SQL = """
SELECT h.id_cinema, count(DISTINCT t.id_customer)::DOUBLE AS viewers_est
FROM tickets t JOIN screenings s ON t.id_session = s.id_session JOIN halls h ON s.id_hall = h.id_hall
GROUP BY h.id_cinema
"""


def approx_price_quantiles(
    db: Mapping[str, DataFrame], quantiles: tuple[float, float] = (0.5, 0.9), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median and 90th percentile of non-NULL ticket prices per venue; each is a price sold there."""
    q = F.percentile_approx("price", list(quantiles), accuracy)
    return (
        _sales_with_venue(db, "price")
        .filter(F.col("price").isNotNull())
        .groupBy("id_cinema")
        .agg(q.alias("q"))
        .select("id_cinema", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_top_films(db: Mapping[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Films selling at least ``share`` of all tickets with an existing screening.

    Counts are exact: tickets are counted per screening (combined map-side),
    then per film, which is one row per film however large the table is.
    The total comes from a scalar subquery over the same per-film counts.
    """
    per_session = db["tickets"].groupBy("id_session").agg(F.count(F.lit(1)).alias("n"))
    per_film = (
        per_session.join(db["screenings"].select("id_session", "id_film"), "id_session")
        .groupBy("id_film")
        .agg(F.sum("n").alias("n"))
    )
    total = per_film.select(F.sum("n")).scalar()
    return per_film.filter(F.col("n") >= F.lit(share) * total).select(
        "id_film", F.col("n").cast("double").alias("tickets_est")
    )


TOP_FILMS_SQL = """
WITH per_film AS (
  SELECT s.id_film, count(*) AS n FROM tickets t JOIN screenings s ON t.id_session = s.id_session GROUP BY s.id_film)
SELECT id_film, n::DOUBLE AS tickets_est FROM per_film WHERE n >= 0.01 * (SELECT sum(n) FROM per_film)
"""
