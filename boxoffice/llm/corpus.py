"""Reading corpus tables and the small helpers that the text operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.plans import workspace

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"

# Rows that one task numbers at a time.
NUMBERED_AT_ONCE = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` with the schema stored in its files."""
    return spark.read.parquet(workspace.join(folder, f"{name}.parquet"))


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read back.

    A lost executor then costs a re-read of these files, and row ids given
    before the write stay as they are.
    """
    return workspace.stage(df, workspace.run_dir(df.sparkSession, job))


def words_of(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def numbered(df: DataFrame, by: str, row_id: str, into: str, rows: int) -> DataFrame:
    """Adds ``into``: 0, 1, 2, ... without gaps among the rows of each ``by``.

    ``rows`` is the number of rows of ``df`` and ``row_id`` tells its rows
    apart.  Rows are dealt by the hash of ``row_id`` into chunks of bounded
    size, numbered within their chunk and moved on by the sizes of the chunks
    before, so that no value of ``by`` has to fit one task.
    """
    chunks = max(1, math.ceil(rows / NUMBERED_AT_ONCE))
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(row_id), F.lit(chunks)))
    sizes = dealt.groupBy(by, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(by, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(by, "_chunk").orderBy(row_id))
    return (
        dealt.withColumn("_place", place)
        .join(starts, [by, "_chunk"])
        .withColumn(into, F.col("_start") + F.col("_place") - 1)
        .drop("_chunk", "_place", "_start")
    )
