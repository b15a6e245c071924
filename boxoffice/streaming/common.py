"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from boxoffice.plans.workspace import join, read_if_exists

# Keeps large streaming state (seen change ids, per-ticket latest changes)
# on local disk with incremental checkpoints instead of in executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Selects the RocksDB state store unless the session already names one.

    Takes effect for queries started afterwards from a new checkpoint; a
    checkpoint keeps the provider it was created with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def event_time(ts: Column) -> Column:
    """A ``timestamp_ntz`` read as UTC wall-clock time, as a ``timestamp`` for watermarks.

    Watermarks need ``timestamp``; building it field by field keeps hour
    boundaries equal to the stored wall-clock hours whatever the session's
    time zone.
    """
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), F.lit("UTC")
    )


def distinct_changes(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """The change stream with re-deliveries of a ``change_id`` dropped.

    Without ``horizon`` every seen id stays in state, which is exact however
    late a copy arrives.  With ``horizon`` (such as ``"3 days"``) ids are
    remembered for that long past the watermark on ``ts``, bounding state;
    changes older than the watermark are then treated as too late.
    """
    if horizon is None:
        return stream.dropDuplicates(["change_id"])
    timed = stream.withColumn("event_time", event_time(F.col("ts"))).withWatermark("event_time", horizon)
    return timed.dropDuplicatesWithinWatermark(["change_id"])


def epoch_writer(path: str, select: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each micro-batch to ``<path>/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = select(batch) if select is not None else batch
        out.write.mode("overwrite").parquet(join(path, f"epoch={epoch_id}"))

    return write


def read_epochs(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """All epoch folders under ``path`` with an ``epoch`` column, or None if none exist."""
    try:
        return spark.read.parquet(path).select(*schema.fieldNames(), F.col("epoch").cast("long"))
    except AnalysisException:
        return None


def latest_epoch(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The rows of the highest epoch written under ``path``."""
    frames = read_epochs(spark, path, schema)
    if frames is None:
        return None
    last = frames.agg(F.max("epoch")).first()[0]
    return read_if_exists(spark, join(path, f"epoch={last}"), schema)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to finish and raises its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
