"""Venue totals kept current from the streamed change feed.

Each distinct change becomes signed ticket images (INSERT adds the new
image, DELETE removes the old one, UPDATE does both), the images meet the
static ``id_session -> id_cinema`` table in a stream-static join, and a
stateful aggregation sums them per venue (and per hour).  Deltas commute,
so arrival order and late ``ts`` do not change the totals.  State holds one
row per venue (per venue and hour for the hourly job), plus the ids used to
drop re-delivered changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxoffice import schema as S
from boxoffice.operators.changes import narrow
from boxoffice.operators.summary import apply_deltas, signed_images
from boxoffice.plans.workspace import join, read_if_exists, stage
from boxoffice.streaming.common import distinct_changes, epoch_writer, latest_epoch, read_epochs


def start_cinema_summary(
    spark: SparkSession,
    changes: DataFrame,
    start: DataFrame,
    venues: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    dedupe_horizon: str | None = None,
) -> StreamingQuery:
    """Starts the query keeping ``(id_cinema, summary_cost, ticket_count)`` current.

    ``start`` is the summary before the feed (one row per venue); it is
    written once under ``checkpoint`` so that micro-batches read a small
    stored table, and written again if an earlier start stopped before that
    was done.  ``venues`` is ``(id_session, id_cinema)``.  After every
    micro-batch, ``<out_path>/epoch=<id>`` holds the full summary.
    """
    start_path = join(checkpoint, "start")
    start_table = read_if_exists(spark, start_path, S.CINEMA_SUMMARY)
    if start_table is None or start_table.isEmpty():
        start_table = stage(start.select(*S.CINEMA_SUMMARY.fieldNames()), start_path)
    deltas = (
        signed_images(distinct_changes(narrow(changes, "id_session", "price", keep=("ts",)), dedupe_horizon))
        .join(venues, "id_session")
        .groupBy("id_cinema")
        .agg(F.sum("revenue").alias("revenue"), F.sum("tickets").alias("tickets"))
    )
    def write(batch: DataFrame, epoch_id: int) -> None:
        # The running totals are consumed whole, then combined with the start.
        totals = stage(batch, join(out_path, "_totals", f"epoch={epoch_id}"))
        apply_deltas(start_table, totals).write.mode("overwrite").parquet(join(out_path, f"epoch={epoch_id}"))

    return (
        deltas.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", join(checkpoint, "query"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_summary(spark: SparkSession, out_path: str) -> DataFrame:
    """The full summary written by the latest micro-batch."""
    latest = latest_epoch(spark, out_path, S.CINEMA_SUMMARY)
    if latest is None:
        raise FileNotFoundError(f"no summary written under {out_path} yet")
    return latest


def start_hourly_revenue(
    spark: SparkSession,
    changes: DataFrame,
    venues: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "4 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts the query keeping net revenue and tickets per venue and hour of ``ts``.

    Hours stay open for ``lateness`` past the watermark, so later-arriving
    changes within it still count; state for older hours is dropped.  Each
    micro-batch writes the hours it changed to ``<out_path>/epoch=<id>``.
    """
    timed = distinct_changes(narrow(changes, "id_session", "price", keep=("ts",)), lateness).withColumn("hour_start", F.date_trunc("hour", F.col("ts")))
    images = signed_images(timed.select("op", "old_row", "new_row", "hour_start", "event_time"), keep=("hour_start", "event_time"))
    totals = (
        images.join(venues, "id_session")
        .groupBy("id_cinema", "hour_start", F.window("event_time", "1 hour"))
        .agg(F.sum("revenue").alias("net_revenue"), F.sum("tickets").alias("net_tickets"))
        .drop("window")
    )
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def hourly_revenue(spark: SparkSession, out_path: str) -> DataFrame:
    """Latest value of every (venue, hour) written so far."""
    schema = S.HOURLY_REVENUE
    rows = read_epochs(spark, out_path, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    latest = rows.groupBy("id_cinema", "hour_start").agg(
        F.max_by(F.struct("net_revenue", "net_tickets"), "epoch").alias("v")
    )
    return latest.select("id_cinema", "hour_start", "v.net_revenue", "v.net_tickets")



HOURLY_CINEMA_REVENUE_SQL = """
WITH feed AS (SELECT DISTINCT ON (change_id) * FROM ticket_changes),
d AS (
  SELECT date_trunc('hour', ts) AS hour_start, new_row.id_session AS id_session,
         coalesce(new_row.price, 0) AS revenue, 1 AS tickets
  FROM feed WHERE op IN ('INSERT', 'UPDATE')
  UNION ALL
  SELECT date_trunc('hour', ts), old_row.id_session, -coalesce(old_row.price, 0), -1
  FROM feed WHERE op IN ('DELETE', 'UPDATE'))
SELECT h.id_cinema, d.hour_start, sum(d.revenue)::BIGINT AS net_revenue, sum(d.tickets)::BIGINT AS net_tickets
FROM d JOIN screenings s ON d.id_session = s.id_session JOIN halls h ON s.id_hall = h.id_hall
GROUP BY h.id_cinema, d.hour_start
"""
