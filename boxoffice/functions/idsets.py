"""Exact sets of integer ids as bitmaps.

One row holds the ids of a range of 32,768, so a set's size follows the ranges
its ids fall in, not how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAPS = "bucket bigint, bits binary"


def id_bitmaps(rows: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL values of a ``bigint`` column: ``bucket, bits``."""
    ids = rows.where(F.col(column).isNotNull())
    return ids.groupBy(F.bitmap_bucket_number(column).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("bits")
    )


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """The union of several sets, one row per range."""
    return bitmaps.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def _holds(bits: Column, position: Column) -> Column:
    """Whether the bit at ``position`` is set."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1


def without_ids(rows: DataFrame, column: str, bitmaps: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is not in the set; those with NULL stay.

    ``bitmaps`` holds one row per range (see :func:`merge_bitmaps`).
    """
    known = bitmaps.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"))
    joined = rows.join(known, F.bitmap_bucket_number(column) == F.col("_bucket"), "left")
    held = F.coalesce(_holds(F.col("_bits"), F.bitmap_bit_position(column)), F.lit(False))
    return joined.where(~held).drop("_bucket", "_bits")
