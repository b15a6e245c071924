"""Joining a large table to a set of keys that is usually small.

A key set (missing parent ids, tickets touched by a feed) is written and
counted first; when it is below a bound it is broadcast, so the large table is
only scanned, never shuffled.  Above the bound the join falls back to a
shuffle join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.plans.workspace import has_shared_dir, run_dir, stage

# Most keys joined by broadcast (a few bytes each); a larger set is joined
# with a shuffle instead.
BROADCAST_KEYS = 2_000_000

# Rows that one task groups at a time, about.
GROUPED_AT_ONCE = 500_000


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that using it twice computes it once.

    Without a shared folder ``df`` itself is returned.
    """
    spark = df.sparkSession
    return stage(df, run_dir(spark, "keys")) if has_shared_dir(spark) else df


def broadcast_if_small(keys: DataFrame, limit: int | None = None) -> DataFrame:
    """``keys`` marked for broadcast when counting shows at most ``limit`` rows (:data:`BROADCAST_KEYS`)."""
    bound = BROADCAST_KEYS if limit is None else limit
    return F.broadcast(keys) if keys.count() <= bound else keys


def size_checked(keys: DataFrame, limit: int | None = None) -> DataFrame:
    """:func:`broadcast_if_small` for keys that still have to be computed."""
    return broadcast_if_small(written_once(keys), limit)


def size_checked_together(key_sets: list[DataFrame], limit: int | None = None) -> list[DataFrame]:
    """:func:`size_checked` for several sets of one ``bigint`` column each, written and counted in one job."""
    bound = BROADCAST_KEYS if limit is None else limit
    if not key_sets:
        return []
    labelled = [keys.select(F.lit(i).alias("_set"), F.col(keys.columns[0]).alias("_key")) for i, keys in enumerate(key_sets)]
    together = written_once(reduce(DataFrame.unionByName, labelled))
    counts = {r["_set"]: r["n"] for r in together.groupBy("_set").agg(F.count(F.lit(1)).alias("n")).collect()}
    sets = [together.where(F.col("_set") == i).select(F.col("_key").alias(keys.columns[0])) for i, keys in enumerate(key_sets)]
    return [F.broadcast(keys) if counts.get(i, 0) <= bound else keys for i, keys in enumerate(sets)]


def dealt(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """``rows`` (about ``n``) dealt by ``keys`` into pieces of bounded size, to be grouped by these keys.

    Where nearly every row has its own key, grouping before the shuffle saves
    nothing, and the memory it takes grows with the files that one task reads.
    """
    return rows.repartition(max(1, math.ceil(n / GROUPED_AT_ONCE)), *keys)
