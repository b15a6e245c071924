"""Streamed change feed: audit log, role screening and underage-sale alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxoffice.operators.audit import audit_rows
from boxoffice.operators.changes import INSERT, screen_changes
from boxoffice.plans.workspace import join
from boxoffice.schema import TICKET_CHANGES
from boxoffice.streaming.common import distinct_changes, read_epochs


def _start(frame: DataFrame, checkpoint: str, trigger: dict | None):
    return frame.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))


def start_audit_log(
    changes: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None, dedupe_horizon: str | None = None
) -> StreamingQuery:
    """Appends one ``(time, operation)`` row per distinct change to an append-only folder.

    The Parquet sink commits each micro-batch's files in its own log, and
    the checkpoint keeps offsets and seen change ids, so a restart writes
    no row twice and loses none.
    """
    rows = audit_rows(distinct_changes(changes.select("change_id", "ts", "op"), dedupe_horizon))
    return _start(rows, checkpoint, trigger).format("parquet").outputMode("append").option("path", out_path).start()


def start_screened_changes(
    changes: DataFrame, grants: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Splits distinct changes into ``allowed/`` and ``quarantine/`` by the role grants.

    Each micro-batch writes ``allowed/epoch=<id>`` and
    ``quarantine/epoch=<id>`` with all change columns; a replayed epoch
    overwrites its own folders.
    """
    screened = screen_changes(distinct_changes(changes), grants)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, keep in (("allowed", True), ("quarantine", False)):
                part = batch.filter(F.col("allowed") == keep).drop("allowed")
                part.write.mode("overwrite").parquet(join(out_path, name, f"epoch={epoch_id}"))
        finally:
            batch.unpersist()

    return _start(screened, checkpoint, trigger).foreachBatch(write).start()


def screened_changes(spark: SparkSession, out_path: str) -> DataFrame:
    """``(change_id, role, op, allowed)`` for every change written by the screening job."""
    frames = []
    for name, keep in (("allowed", True), ("quarantine", False)):
        rows = read_epochs(spark, join(out_path, name), TICKET_CHANGES)
        if rows is not None:
            frames.append(rows.select("change_id", "role", "op", F.lit(keep).alias("allowed")))
    if not frames:
        return spark.createDataFrame([], "change_id bigint, role string, op string, allowed boolean")
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])


def start_underage_alerts(
    changes: DataFrame,
    viewers: DataFrame,
    session_min_age: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Appends an alert per new sale to a customer younger than the film's minimum age.

    ``session_min_age`` is ``(id_session, id_film, min_age)``; both static
    sides join the stream on their keys, and repeated customer rows multiply
    as in the batch report.
    """
    sales = distinct_changes(changes).filter(F.col("op") == INSERT).select(
        "change_id",
        F.col("new_row.id_ticket").alias("id_ticket"),
        F.col("new_row.id_customer").alias("id_customer"),
        F.col("new_row.id_session").alias("id_session"),
    )
    ages = viewers.filter(F.col("age").isNotNull()).select("id_customer", "age")
    limits = session_min_age.select("id_session", "min_age")
    alerts = (
        sales.join(ages, "id_customer")
        .join(limits, "id_session")
        .filter(F.col("age") < F.col("min_age"))
        .select("change_id", "id_ticket", "id_customer", "age", "min_age")
    )
    return _start(alerts, checkpoint, trigger).format("parquet").outputMode("append").option("path", out_path).start()



UNDERAGE_ALERTS_SQL = """
SELECT f.change_id, f.new_row.id_ticket AS id_ticket, f.new_row.id_customer AS id_customer, v.age, fi.min_age
FROM (SELECT DISTINCT ON (change_id) * FROM ticket_changes WHERE op = 'INSERT') f
JOIN viewers v ON f.new_row.id_customer = v.id_customer
JOIN screenings s ON f.new_row.id_session = s.id_session
JOIN films fi ON s.id_film = fi.id_film
WHERE v.age < fi.min_age
"""
