"""Which changes a folder has taken in, however they are delivered.

A feed is named by a hash of the change ids that are new in it, and its outputs go
to sub-folders of that name.  Once they are written, its ids are recorded as bitmaps (``functions/idsets.py``).
Only recorded feeds count, so what a stopped run left is written over or ignored, and a change delivered
again, alone or among others, is not taken in twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.idsets import id_bitmaps, merge_bitmaps, without_ids
from boxoffice.plans.workspace import join, read_if_exists, write

IDS = "_change_ids"  # readers of the folder's tables skip names that begin with an underscore
BITMAPS = T.StructType(
    [T.StructField("bucket", T.LongType()), T.StructField("bits", T.BinaryType()), T.StructField("feed", T.StringType())]
)


def _ids(spark: SparkSession, folder: str) -> DataFrame:
    found = read_if_exists(spark, join(folder, IDS), BITMAPS)
    return spark.createDataFrame([], BITMAPS) if found is None else found


def recorded_feeds(spark: SparkSession, folder: str) -> list[str]:
    """The names of the feeds that count."""
    return [r["feed"] for r in _ids(spark, folder).select("feed").distinct().orderBy("feed").collect()]


def new_changes(spark: SparkSession, changes: DataFrame, folder: str) -> DataFrame:
    """The distinct ``changes`` that ``folder`` has not taken in."""
    return without_ids(changes, "change_id", merge_bitmaps(_ids(spark, folder)))


def feed_name(changes: DataFrame) -> str | None:
    """A name for a feed of distinct changes, the same however they are ordered; None for an empty one."""
    ids = changes.agg(F.bit_xor(F.xxhash64("change_id")).alias("h"), F.count(F.lit(1)).alias("n")).first()
    return f"b{ids['h'] & 0xFFFFFFFFFFFFFFFF:016x}-{ids['n']}" if ids["n"] else None


def record_feed(changes: DataFrame, folder: str, name: str) -> None:
    """Makes the feed count; called when all its outputs are written."""
    write(id_bitmaps(changes, "change_id"), join(folder, IDS, f"feed={name}"))


def rows_of_feeds(spark: SparkSession, path: str, schema: T.StructType, feeds: list[str]) -> DataFrame:
    """The rows below ``path`` in the ``feed=`` folders of ``feeds``."""
    with_feed = T.StructType([*schema.fields, T.StructField("feed", T.StringType())])
    rows = read_if_exists(spark, path, with_feed)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.where(F.col("feed").isin(*feeds) if feeds else F.lit(False)).drop("feed")
