"""What customers do over time and across films.

The box-office walk-in account stands for many people and is left out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.functions.keys import dealt, written_once

WALK_IN = 1


def customer_retention(tickets: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Per month, how many new customers bought again on another day within ``days`` days.

    Returns ``month, new_customers, returned, share``.  Purchases before 1900 or after
    ``as_of`` are ignored.  The last months are not corrected for days still to come.
    """
    bought = tickets.where(F.col("buy_time").between(F.lit(S.EARLIEST_DATE), F.lit(as_of)) & (F.col("id_customer") != WALK_IN))
    visits = bought.select("id_customer", "buy_time").distinct()
    by_day = Window.partitionBy("id_customer").orderBy("buy_time")
    first = visits.select(
        F.trunc("buy_time", "month").alias("month"),
        F.row_number().over(by_day).alias("visit"),
        F.datediff(F.lead("buy_time").over(by_day), "buy_time").alias("gap"),
    ).where("visit = 1")
    counts = first.groupBy("month").agg(
        F.count(F.lit(1)).alias("new_customers"), F.count_if(F.coalesce(F.col("gap") <= days, F.lit(False))).alias("returned")
    )
    return counts.withColumn("share", F.col("returned") / F.col("new_customers"))


CUSTOMER_RETENTION_SQL = """
WITH bought AS (
  SELECT id_customer, buy_time FROM tickets
  WHERE buy_time BETWEEN DATE '1900-01-01' AND DATE '2025-01-01' AND id_customer <> 1),
first AS (SELECT id_customer, min(buy_time) AS day FROM bought GROUP BY id_customer),
flagged AS (
  SELECT f.day, EXISTS (SELECT 1 FROM bought b WHERE b.id_customer = f.id_customer
                        AND b.buy_time > f.day AND b.buy_time <= f.day + 90) AS back
  FROM first f)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*)::BIGINT AS new_customers,
       count(*) FILTER (back)::BIGINT AS returned, count(*) FILTER (back) / count(*) AS share
FROM flagged GROUP BY 1
"""


def films_seen_together(db: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """For each film the ``k`` other films that most of its customers saw as well.

    Returns ``id_film, position, other_film, customers``; equal numbers go to the smaller
    film id.  Tickets are first cut to distinct pairs of customer and film, and
    each two films of a customer are counted once, in one order.
    """
    visits = db["tickets"].where(F.col("id_customer") != WALK_IN).select("id_customer", "id_session")
    shows = db["screenings"].select("id_session", "id_film").where("id_film IS NOT NULL")
    watched = visits.join(shows, "id_session").select("id_customer", "id_film")
    seen = written_once(dealt(watched, db["tickets"].count(), "id_customer", "id_film").distinct())
    per_customer = seen.groupBy("id_customer").agg(F.count(F.lit(1)).alias("n"))
    # A pair is two numbers, so a task can take four times as many of them as of other rows.
    load = (per_customer.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0) // 4
    seen = dealt(seen, load, "id_customer")
    other = seen.select("id_customer", F.col("id_film").alias("other_film"))
    together = seen.join(other, "id_customer").where("id_film < other_film").select("id_film", "other_film")
    pairs = dealt(together, load, "id_film", "other_film").groupBy("id_film", "other_film").agg(
        F.count(F.lit(1)).alias("customers")
    )
    sides = F.array(F.struct("id_film", "other_film"), F.struct(F.col("other_film").alias("id_film"), F.col("id_film").alias("other_film")))
    both = pairs.select(F.explode(sides).alias("p"), "customers").select("p.*", "customers")
    order = Window.partitionBy("id_film").orderBy(F.desc("customers"), "other_film")
    return both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "id_film", "position", "other_film", "customers"
    )


FILMS_SEEN_TOGETHER_SQL = """
WITH seen AS (
  SELECT DISTINCT t.id_customer, s.id_film FROM tickets t JOIN screenings s ON t.id_session = s.id_session
  WHERE t.id_customer <> 1 AND s.id_film IS NOT NULL),
pairs AS (
  SELECT a.id_film, b.id_film AS other_film, count(*)::BIGINT AS customers
  FROM seen a JOIN seen b ON a.id_customer = b.id_customer AND a.id_film <> b.id_film GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_film ORDER BY customers DESC, other_film)::INTEGER AS position FROM pairs)
SELECT id_film, position, other_film, customers FROM ranked WHERE position <= 10
"""
