"""Entry points ``(spark, folder) -> DataFrame`` for the streaming jobs.

Each reads ``ticket_changes`` (or ``ticket_uploads``) of ``folder`` as a
stream of Parquet files, runs its query with an ``availableNow`` trigger
into a new run folder under the session's shared checkpoint folder, and
returns the final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxoffice.functions.venue import session_films, session_venues
from boxoffice.operators.summary import cinema_summary
from boxoffice.plans.queries import AS_OF
from boxoffice.plans.workspace import join, run_dir
from boxoffice.sources.tables import load_catalog, stream_table
from boxoffice.streaming.common import run_to_end, use_disk_state
from boxoffice.streaming.feed import screened_changes, start_audit_log, start_screened_changes, start_underage_alerts
from boxoffice.streaming.snapshot import current_tickets, start_ticket_upserts
from boxoffice.streaming.totals import current_summary, hourly_revenue, start_cinema_summary, start_hourly_revenue
from boxoffice.streaming.uploads import accepted_uploads, start_upload_ingest


def _setup(spark: SparkSession, folder: str, job: str, table: str = "ticket_changes"):
    use_disk_state(spark)
    db = load_catalog(spark, folder)
    return db, stream_table(spark, db.path(table), table), run_dir(spark, job)


def stream_cinema_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Venue totals kept current while the change feed streams in, from the snapshot totals."""
    db, changes, run = _setup(spark, folder, "stream_cinema_summary")
    out = join(run, "summary")
    venues = session_venues(db["screenings"], db["halls"])
    run_to_end(start_cinema_summary(spark, changes, cinema_summary(db, ordered=False), venues, out, join(run, "checkpoint")))
    return current_summary(spark, out)


def stream_ticket_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """One audit log row appended per distinct change of the streamed feed."""
    _, changes, run = _setup(spark, folder, "stream_ticket_audit_log")
    out = join(run, "ticket_log")
    run_to_end(start_audit_log(changes, out, join(run, "checkpoint")))
    return spark.read.parquet(out)


def stream_ticket_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket table kept current by upserting each streamed change into the snapshot."""
    db, changes, run = _setup(spark, folder, "stream_ticket_snapshot")
    out = join(run, "upserts")
    run_to_end(start_ticket_upserts(changes, out, join(run, "checkpoint")))
    return current_tickets(spark, db["tickets"], out)


def stream_hourly_cinema_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue and tickets per venue and hour of the streamed feed, late changes included."""
    db, changes, run = _setup(spark, folder, "stream_hourly_cinema_revenue")
    out = join(run, "hourly")
    venues = session_venues(db["screenings"], db["halls"])
    run_to_end(start_hourly_revenue(spark, changes, venues, out, join(run, "checkpoint")))
    return hourly_revenue(spark, out)


def stream_screened_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed feed split into allowed changes and a quarantine, by the role grants."""
    db, changes, run = _setup(spark, folder, "stream_screened_changes")
    out = join(run, "screened")
    run_to_end(start_screened_changes(changes, db["role_grants"], out, join(run, "checkpoint")))
    return screened_changes(spark, out)


def stream_underage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """New sales to customers younger than the film's minimum age, flagged as they stream in."""
    db, changes, run = _setup(spark, folder, "stream_underage_alerts")
    out = join(run, "alerts")
    limits = session_films(db["screenings"], db["films"], "min_age")
    run_to_end(start_underage_alerts(changes, db["viewers"], limits, out, join(run, "checkpoint")))
    return spark.read.parquet(out)


def stream_validated_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Upload files ingested as they arrive: converted, checked, bad lines quarantined."""
    db, uploads, run = _setup(spark, folder, "stream_validated_uploads", "ticket_uploads")
    out = join(run, "uploads")
    run_to_end(
        start_upload_ingest(
            spark, uploads, db["tickets"], db["viewers"], db["screenings"], out, join(run, "checkpoint"), as_of=AS_OF
        )
    )
    return accepted_uploads(spark, out)
