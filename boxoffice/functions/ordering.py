"""The previous row of the same key in a given order, without one task per key.

A window partitioned by the key alone puts all rows of a key in one task,
which stalls when one key holds a large share of the rows.  Here rows are
cut into chunks of the ordering column, about the square root of its range
wide.  The previous row within a chunk comes from a window over
``(key, chunk)``; the first row of a chunk takes the last row of the key's
previous chunk, found from one summary row per ``(key, chunk)``.  Every
window group then holds at most one chunk's worth of rows, and every key at
most one summary row per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chunk_width(df: DataFrame, order: str) -> tuple[int, int]:
    """``(low, width)``: the smallest ``order`` value and a chunk width near the square root of its range."""
    low, high = df.agg(F.min(order), F.max(order)).first()
    if low is None:
        return 0, 1
    return int(low), max(1, math.isqrt(int(high) - int(low)) + 1)


def with_previous(
    df: DataFrame, key: str, order: str, columns: Sequence[str], width: int | None = None
) -> DataFrame:
    """Adds ``prev_<c>`` for each of ``columns`` and ``is_first`` (no earlier row of the key).

    ``order`` must be an integer column, unique within a key.  Rows with a
    NULL key form one key of their own.
    """
    low, auto = chunk_width(df, order)
    size = width or auto
    chunked = df.withColumn("_chunk", F.floor((F.col(order) - F.lit(low)) / F.lit(size)).cast("long"))
    inside = Window.partitionBy(key, "_chunk").orderBy(order)
    within = chunked.select(
        "*",
        *[F.lag(c).over(inside).alias(f"_lag_{c}") for c in columns],
        (F.row_number().over(inside) == 1).alias("_head"),
    )
    tails = chunked.groupBy(key, "_chunk").agg(
        F.max_by(F.struct(*columns), F.col(order)).alias("_tail")
    )
    across = Window.partitionBy(key).orderBy("_chunk")
    before = tails.select(
        F.col(key).alias("_key"), F.col("_chunk").alias("_at"), F.lag("_tail").over(across).alias("_before")
    )
    joined = within.join(
        before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_chunk") == F.col("_at")), "left"
    )
    head = F.col("_head")
    return joined.select(
        *df.columns,
        *[F.when(head, F.col("_before")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in columns],
        (head & F.col("_before").isNull()).alias("is_first"),
    )


def with_last_known(df: DataFrame, key: str, order: str, value: str, into: str, width: int | None = None) -> DataFrame:
    """Adds ``into``: the last non-NULL ``value`` among earlier rows of the same key, NULL without one.

    ``order`` and ``key`` are as in :func:`with_previous`.
    """
    low, auto = chunk_width(df, order)
    chunked = df.withColumn("_chunk", F.floor((F.col(order) - F.lit(low)) / F.lit(width or auto)).cast("long"))
    inside = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    tails = chunked.groupBy(key, "_chunk").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_tail"))
    before = tails.select(
        F.col(key).alias("_key"), F.col("_chunk").alias("_at"), F.last("_tail", True).over(across).alias("_before")
    )
    return (
        chunked.withColumn("_within", F.last(value, True).over(inside))
        .join(before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_chunk") == F.col("_at")), "left")
        .select(*df.columns, F.coalesce("_within", "_before").alias(into))
    )
