"""Where jobs write: folders under the cluster's shared checkpoint folder.

Jobs take their output folders as arguments.  The ``(spark, folder)`` entry
points need somewhere to put outputs and stream checkpoints, and use a new
run folder under ``spark.checkpoint.dir``, the folder the cluster shares
between driver and executors.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def has_shared_dir(spark: SparkSession) -> bool:
    """Whether the cluster names a shared checkpoint folder."""
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when the cluster names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors can reach")
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return join(shared_dir(spark), "boxoffice", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def join(*parts: str) -> str:
    """Joins folder names with ``/``, also for URIs such as ``hdfs://`` or ``s3a://``."""
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path`` with ``schema``, or None when nothing is there yet.

    Batch sub-folders (``batch=<id>``) are read as one table; the folder
    name does not become a column.
    """
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return None


def write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes Parquet; ``overwrite`` makes a rerun replace what a failed run left."""
    df.write.mode(mode).parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` and reads it back, cutting the lineage at a shared table.

    Later steps read the written files, so a lost executor costs a re-read,
    not a recomputation of everything before.
    """
    write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
