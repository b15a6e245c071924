"""Numbering rows without gaps, however many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.plans.workspace import stage

# monotonically_increasing_id holds the partition above this bit and the row below it.
ROW_BITS = 33


def numbered(df: DataFrame, into: str, path: str) -> DataFrame:
    """Adds ``into``: 0, 1, 2, ... in the order of ``df``, which is written to ``path`` once.

    Rows are numbered within their partition and moved on by the sizes of the
    partitions before, so only one row per partition is ever in one place.
    """
    marked = stage(df.withColumn("_mark", F.monotonically_increasing_id()), path)
    part = F.shiftright("_mark", ROW_BITS)
    sizes = marked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    row = F.col("_mark").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (
        marked.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(into, F.col("_start") + row)
        .drop("_mark", "_part", "_start")
    )
