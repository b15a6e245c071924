"""The current ticket table, upserted from the streamed change feed.

A stateful aggregation keeps, per touched ticket id, the change with the
highest ``change_id`` (``max`` over a struct led by ``change_id``).  The
maximum is idempotent and order-free, so re-delivered copies and late
changes never override a newer change, and the state store updates only
the ids a micro-batch touches.  Each micro-batch writes the ids whose
latest change moved as ``upserts/epoch=<id>``; the ticket table is the
snapshot with those ids replaced, composed when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from boxoffice import schema as S
from boxoffice.operators.changes import touched_ids
from boxoffice.streaming.common import epoch_writer, read_epochs

UPSERTS = StructType(
    [
        StructField("id_ticket", LongType()),
        StructField("change_id", LongType()),
        StructField("deleted", BooleanType()),
        StructField("row", S.TICKETS),
    ]
)


def start_ticket_upserts(changes: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the query writing per-ticket latest changes, micro-batch by micro-batch."""
    latest = (
        touched_ids(changes)
        .groupBy("id_ticket")
        .agg(F.max(F.struct("change_id", "deleted", "row")).alias("last"))
        .select("id_ticket", "last.change_id", "last.deleted", "last.row")
    )
    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_tickets(spark: SparkSession, snapshot: DataFrame, out_path: str) -> DataFrame:
    """The snapshot with every upserted id replaced by its latest image, or removed if deleted."""
    upserts = read_epochs(spark, out_path, UPSERTS)
    if upserts is None:
        return snapshot.select(*S.TICKET_COLUMNS)
    latest = upserts.groupBy("id_ticket").agg(F.max(F.struct("change_id", "deleted", "row")).alias("last"))
    kept = snapshot.select(*S.TICKET_COLUMNS).join(latest.select("id_ticket"), "id_ticket", "left_anti")
    return kept.unionByName(latest.filter(~F.col("last.deleted")).select("last.row.*"))
