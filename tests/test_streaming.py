"""Streaming jobs fed in several arrivals, restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.functions.venue import session_venues
from boxoffice.operators.audit import ticket_audit_log
from boxoffice.operators.summary import cinema_summary, summary_after
from boxoffice.operators.uploads import accepted_tickets
from boxoffice.sources.tables import load_catalog, stream_table
from boxoffice.streaming.common import run_to_end
from boxoffice.streaming.feed import start_audit_log
from boxoffice.streaming.totals import current_summary, hourly_revenue, start_cinema_summary, start_hourly_revenue
from boxoffice.streaming.uploads import accepted_uploads, start_upload_ingest
from tables_for_tests import rows_of


def _arrivals(spark, db, folder):
    """Writes the change feed as two arrivals; the second repeats part of the first."""
    changes = db["ticket_changes"]
    first = changes.filter(F.col("change_id") % 2 == 0)
    second = changes.filter(F.col("change_id") % 2 == 1).unionByName(first.limit(50))
    return [(first, os.path.join(folder, "a")), (second, os.path.join(folder, "b"))]


@pytest.mark.parametrize("interrupted", [False, True])
def test_summary_stream_survives_a_restart(spark, sf0001, interrupted):
    db = load_catalog(spark, sf0001)
    work = tempfile.mkdtemp(prefix="boxoffice-stream-")
    feed, out, checkpoint = os.path.join(work, "feed"), os.path.join(work, "out"), os.path.join(work, "ck")
    if interrupted:  # what a start leaves that stopped while writing its totals
        os.makedirs(os.path.join(checkpoint, "start", "_temporary"))
    venues = session_venues(db["screenings"], db["halls"])
    start = cinema_summary(db, ordered=False)
    for part, path in _arrivals(spark, db, feed):
        part.write.parquet(path + "_tmp")
        os.rename(path + "_tmp", path)
        # Each arrival is a fresh query restarted from the same checkpoint.
        changes = spark.readStream.schema(S.SCHEMAS["ticket_changes"]).option("recursiveFileLookup", "true").parquet(feed)
        run_to_end(start_cinema_summary(spark, changes, start, venues, out, checkpoint))
    assert rows_of(current_summary(spark, out).collect()) == rows_of(summary_after(db).collect())


def test_audit_log_stream_appends_each_change_once(spark, sf0001):
    db = load_catalog(spark, sf0001)
    work = tempfile.mkdtemp(prefix="boxoffice-stream-")
    feed, out, checkpoint = os.path.join(work, "feed"), os.path.join(work, "out"), os.path.join(work, "ck")
    for part, path in _arrivals(spark, db, feed):
        part.write.parquet(path + "_tmp")
        os.rename(path + "_tmp", path)
        changes = spark.readStream.schema(S.SCHEMAS["ticket_changes"]).option("recursiveFileLookup", "true").parquet(feed)
        run_to_end(start_audit_log(changes, out, checkpoint))
    got = spark.read.parquet(out)
    assert rows_of(got.collect()) == rows_of(ticket_audit_log(db["ticket_changes"]).collect())


def test_single_file_is_watched_through_its_folder(spark, sf0001):
    stream = stream_table(spark, os.path.join(sf0001, "ticket_changes.parquet"), "ticket_changes")
    assert stream.isStreaming


def test_dedupe_with_horizon_drops_copies(spark, sf0001):
    db = load_catalog(spark, sf0001)
    work = tempfile.mkdtemp(prefix="boxoffice-stream-")
    feed, out, checkpoint = os.path.join(work, "feed"), os.path.join(work, "out"), os.path.join(work, "ck")
    changes = db["ticket_changes"]
    # The same feed written twice: every change arrives as two copies.
    changes.unionByName(changes).write.parquet(feed)
    stream = spark.readStream.schema(S.SCHEMAS["ticket_changes"]).parquet(feed)
    run_to_end(start_audit_log(stream, out, checkpoint, dedupe_horizon="3650 days"))
    got = spark.read.parquet(out)
    assert rows_of(got.collect()) == rows_of(ticket_audit_log(changes).collect())


def test_hourly_revenue_counts_late_changes(spark):
    # Made-up feed: the second arrival carries sales stamped two hours before the first one's.
    t0 = dt.datetime(2024, 11, 5, 20, 15)

    def sale(cid, tid, ts, price):
        return (cid, ts, "INSERT", "cashier", None, (tid, 1, 1, dt.date(2024, 11, 5), price, tid))

    first = [sale(1, 1, t0, 100), sale(2, 2, t0 + dt.timedelta(minutes=20), 150)]
    late = [sale(3, 3, t0 - dt.timedelta(hours=2), 70), sale(4, 4, t0, 30)]
    venues = spark.createDataFrame([(1, 9)], "id_session bigint, id_cinema bigint")
    work = tempfile.mkdtemp(prefix="boxoffice-stream-")
    feed, out, checkpoint = os.path.join(work, "feed"), os.path.join(work, "out"), os.path.join(work, "ck")
    for n, rows in enumerate((first, late)):
        spark.createDataFrame(rows, S.TICKET_CHANGES).write.parquet(os.path.join(feed, f"part{n}"))
        stream = spark.readStream.schema(S.SCHEMAS["ticket_changes"]).option("recursiveFileLookup", "true").parquet(feed)
        run_to_end(start_hourly_revenue(spark, stream, venues, out, checkpoint))
    got = sorted((r.hour_start, r.net_revenue, r.net_tickets) for r in hourly_revenue(spark, out).collect())
    assert got == [(dt.datetime(2024, 11, 5, 18, 0), 70, 1), (dt.datetime(2024, 11, 5, 20, 0), 280, 3)]


def test_upload_stream_equals_one_batch_however_lines_arrive(spark, odd):
    db = load_catalog(spark, odd)
    work = tempfile.mkdtemp(prefix="boxoffice-stream-")
    feed, out, checkpoint = os.path.join(work, "feed"), os.path.join(work, "out"), os.path.join(work, "ck")
    # Made up: lines of a last file name ids again that earlier files hold, good and bad ones.
    lines = db["ticket_uploads"]
    again = lines.where("line_no % 7 = 0").withColumn("src_file", F.lit("again.csv"))
    parts = [lines.where("line_no % 2 = 0"), lines.where("line_no % 2 = 1"), again]
    for n, part in enumerate(parts):
        part.write.parquet(f"{feed}_{n}")
        os.makedirs(feed, exist_ok=True)
        os.rename(f"{feed}_{n}", os.path.join(feed, str(n)))
        uploads = spark.readStream.schema(S.SCHEMAS["ticket_uploads"]).option("recursiveFileLookup", "true").parquet(feed)
        run_to_end(start_upload_ingest(spark, uploads, db["tickets"], db["viewers"], db["screenings"], out, checkpoint))
    expected = accepted_tickets(lines.unionByName(again), db["tickets"], db["viewers"], db["screenings"])
    got = accepted_uploads(spark, out).collect()
    assert got and rows_of(got) == rows_of(expected.collect())
