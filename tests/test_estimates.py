"""Sketch-based estimates against exact answers computed by DuckDB."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from boxoffice.operators import estimates as E
from boxoffice.plans import queries as Q
from tables_for_tests import duck_rows

FOLDERS = ["sf0.01", "odd"]

EXACT_PRICES_SQL = """
SELECT h.id_cinema, list(t.price ORDER BY t.price) AS prices
FROM tickets t JOIN screenings s ON t.id_session = s.id_session JOIN halls h ON s.id_hall = h.id_hall
WHERE t.price IS NOT NULL GROUP BY h.id_cinema
"""

FILM_COUNTS_SQL = """
SELECT s.id_film, count(*) AS n FROM tickets t JOIN screenings s ON t.id_session = s.id_session GROUP BY s.id_film
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_viewers_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.id_cinema: r.viewers_est for r in Q.approx_distinct_viewers_per_cinema(spark, path).collect()}
    _, exact = duck_rows(path, E.DISTINCT_VIEWERS_PER_CINEMA_SQL)
    assert set(got) == {k for k, _ in exact}
    for k, n in exact:
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_within_rank_error(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.id_cinema: (r.p50, r.p90) for r in Q.approx_price_quantiles(spark, path).collect()}
    _, exact = duck_rows(path, EXACT_PRICES_SQL)
    assert set(got) == {k for k, _ in exact}
    for k, prices in exact:
        n = len(prices)
        for q, value in zip((0.5, 0.9), got[k]):
            assert value in prices
            lo = prices.index(value) + 1
            hi = len(prices) - prices[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_films_cover_every_heavy_film(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.id_film: r.tickets_est for r in Q.approx_top_films(spark, path).collect()}
    _, counts = duck_rows(path, FILM_COUNTS_SQL)
    total = sum(n for _, n in counts)
    exact = dict(counts)
    for film, n in counts:
        if n >= 0.01 * total:
            assert film in got
    for film, est in got.items():
        assert exact[film] >= 0.005 * total
        assert abs(est - exact[film]) <= 0.02 * exact[film]


def test_heavy_venue_is_estimated_like_the_others(spark):
    # Made-up sales: one venue holds most tickets and customers.
    tickets = spark.createDataFrame(
        [(i, i % 5000 if i < 60000 else i, 1 if i < 60000 else 2 + i % 3, 100) for i in range(90000)],
        "id_ticket bigint, id_customer bigint, id_session bigint, price int",
    )
    screenings = spark.createDataFrame([(s, s) for s in range(1, 5)], "id_session bigint, id_hall bigint")
    halls = spark.createDataFrame([(1, 10), (2, 20), (3, 20), (4, 30)], "id_hall bigint, id_cinema bigint")
    db = {"tickets": tickets, "screenings": screenings, "halls": halls}
    got = {r.id_cinema: r.viewers_est for r in E.approx_distinct_viewers_per_cinema(db).collect()}
    exact = {r.id_cinema: r.n for r in E._sales_with_venue(db, "id_customer").groupBy("id_cinema")
             .agg(F.count_distinct("id_customer").alias("n")).collect()}
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n
