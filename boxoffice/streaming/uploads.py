"""Upload files ingested as they arrive.

The file source hands each new upload file to one micro-batch and records
it in the checkpoint, so a restart never reads a file twice.  Exact
re-sends of a line (same file and line number) are dropped through state,
also across micro-batches.

However the lines are spread over micro-batches, the outcome is that of one
batch holding them all: a ticket id named by two lines is accepted from
neither.  The ids of all lines are kept, rejected ones included, and an
accepted row moves to the quarantine when a later line names its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from boxoffice import schema as S
from boxoffice.functions.keys import size_checked
from boxoffice.operators.uploads import assess, conform
from boxoffice.plans.workspace import join, stage
from boxoffice.streaming.common import read_epochs

LINE = [S.TICKET_UPLOADS["src_file"], S.TICKET_UPLOADS["line_no"]]
ACCEPTED = T.StructType([*LINE, *S.TICKETS.fields])
TEXTS = T.ArrayType(T.StringType())
QUARANTINE = T.StructType([*ACCEPTED.fields, T.StructField("failed", TEXTS), T.StructField("failed_rules", TEXTS)])
IDS = T.StructType([S.TICKETS["id_ticket"]])


def start_upload_ingest(
    spark: SparkSession,
    uploads: DataFrame,
    tickets: DataFrame,
    viewers: DataFrame,
    screenings: DataFrame,
    out_path: str,
    checkpoint: str,
    as_of=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Writes ``ids``, ``quarantine`` and ``tickets`` (accepted rows), each with a folder ``epoch=<id>`` per micro-batch.

    Rows withdrawn later stay in ``tickets`` and are listed in ``quarantine``; :func:`accepted_uploads` leaves them out.
    """
    lines = uploads.dropDuplicates(["src_file", "line_no"])

    def write(batch: DataFrame, epoch_id: int) -> None:
        def put(df: DataFrame, name: str) -> DataFrame:
            return stage(df, join(out_path, name, f"epoch={epoch_id}"))

        def before(name: str, schema: T.StructType) -> DataFrame:
            rows = read_epochs(spark, join(out_path, name), schema)
            if rows is None:
                return spark.createDataFrame([], schema)
            return rows.where(F.col("epoch") < epoch_id).drop("epoch")

        converted = put(conform(batch), "_converted")
        named = put(converted.select("id_ticket").where("id_ticket IS NOT NULL").distinct(), "ids")
        known = tickets.select("id_ticket").unionByName(before("ids", IDS))
        assessed = put(assess(converted, known, viewers, screenings, as_of), "_assessed")
        withdrawn = before("tickets", ACCEPTED).join(size_checked(named), "id_ticket", "left_semi")
        withdrawn = withdrawn.withColumn("failed", F.array().cast(TEXTS)).withColumn("failed_rules", F.array(F.lit("primary_key")))
        put(assessed.where("NOT accepted").drop("accepted").unionByName(withdrawn), "quarantine")
        put(assessed.where("accepted").select(*ACCEPTED.fieldNames()), "tickets")

    return (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def accepted_uploads(spark: SparkSession, out_path: str) -> DataFrame:
    """All ticket rows accepted so far whose id no other line has named since."""
    rows = read_epochs(spark, join(out_path, "tickets"), ACCEPTED)
    if rows is None:
        return spark.createDataFrame([], S.TICKETS)
    rejected = read_epochs(spark, join(out_path, "quarantine"), QUARANTINE).where("array_contains(failed_rules, 'primary_key')")
    return rows.join(rejected.select("id_ticket"), "id_ticket", "left_anti").select(*S.TICKET_COLUMNS)
