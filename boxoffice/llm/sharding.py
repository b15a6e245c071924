"""Shards of nearly equal size that keep equal texts together.

Documents with the same text form one group.  Groups are put in the order of
their text's hash, and that order is cut into ``n`` contiguous runs.  The
largest run is as small as any such cut allows: the smallest feasible capacity
is found by binary search, each capacity being checked greedily.

The groups stay in Spark.  The search works on a histogram of the order (a few
thousand ranges of hashes) and gives two answers for each capacity, one that
assumes cuts only between ranges and one that assumes cuts anywhere.  Where the
two disagree, the ranges that hold a cut are split finer by another aggregation
until both answers meet, which makes the capacity exact.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.corpus import numbered, staged, text_bytes

HASH_BITS = 64
FIRST_BITS = 12  # the histogram starts with 2^12 ranges
MORE_BITS = 8  # a range is split into 2^8
SPLIT_AT_ONCE = 64  # ranges split by one aggregation


class Range(NamedTuple):
    """Groups whose hash starts with the same ``bits`` bits as ``start``."""

    start: int
    bits: int
    size: int
    groups: int
    largest: int

    def end(self) -> int:
        """The last hash of the range."""
        return self.start + (1 << (HASH_BITS - self.bits)) - 1


def _ranges(groups: DataFrame, bits: int) -> list[Range]:
    """Sizes of the groups by the first ``bits`` bits of their hash, in order."""
    shift = HASH_BITS - bits
    rows = (
        groups.groupBy(F.shiftright("text_hash", shift).alias("head"))
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups"), F.max("size").alias("largest"))
        .collect()
    )
    return sorted(Range(r["head"] << shift, bits, r["size"], r["groups"], r["largest"]) for r in rows)


class Order:
    """The order of groups, as far as its ranges tell."""

    def __init__(self, ranges: list[Range]) -> None:
        self.ranges = ranges
        self.ends = list(accumulate((r.size for r in ranges), initial=0))
        self.total = self.ends[-1]

    def last_cut(self, position: int, anywhere: bool) -> int:
        """The last place to cut at or before ``position``; ``anywhere`` allows cuts inside a range of several groups."""
        i = bisect_right(self.ends, position) - 1
        if anywhere and i < len(self.ranges) and self.ranges[i].groups > 1:
            return position
        return self.ends[i]

    def greedy_cuts(self, capacity: int, shards: int, anywhere: bool = False, start: int = 0) -> list[int]:
        """Ends of ``shards`` runs that are each filled up to ``capacity``."""
        cuts = []
        for _ in range(shards):
            start = self.last_cut(start + capacity, anywhere)
            cuts.append(start)
        return cuts

    def fits(self, capacity: int, shards: int, anywhere: bool = False, start: int = 0) -> bool:
        """Whether what follows ``start`` fits into ``shards`` runs of ``capacity``."""
        if shards == 0:
            return start >= self.total
        return self.greedy_cuts(capacity, shards, anywhere, start)[-1] >= self.total

    def smallest_capacity(self, shards: int, anywhere: bool) -> int:
        """The smallest capacity that fits, found by binary search."""
        low, high = max([0, *(r.largest for r in self.ranges)]), self.total
        while low < high:
            middle = (low + high) // 2
            if self.fits(middle, shards, anywhere):
                high = middle
            else:
                low = middle + 1
        return low


def minimax_order(groups: DataFrame, shards: int) -> tuple[Order, int]:
    """The order, fine enough for the cuts, and the smallest capacity that ``shards`` runs need.

    ``groups`` has one row per group: ``text_hash`` and ``size``.
    """
    order = Order(_ranges(groups, FIRST_BITS))
    while True:
        low, high = order.smallest_capacity(shards, True), order.smallest_capacity(shards, False)
        if low == high:
            return order, high
        spans = zip(order.greedy_cuts(low, shards), order.greedy_cuts(high, shards, True))
        unsure = {
            r
            for first, last in spans
            for r in order.ranges[max(0, bisect_right(order.ends, first) - 1) : bisect_right(order.ends, last)]
            if r.groups > 1
        }
        split = sorted(unsure, key=lambda r: -r.size)[:SPLIT_AT_ONCE]
        finer = []
        for bits in {r.bits for r in split}:
            within = F.lit(False)
            for r in split:
                if r.bits == bits:
                    within |= F.col("text_hash").between(r.start, r.end())
            finer += _ranges(groups.where(within), min(HASH_BITS, bits + MORE_BITS))
        order = Order(sorted(set(order.ranges).difference(split).union(finer)))


def even_cuts(order: Order, capacity: int, shards: int) -> list[int | None]:
    """First hash of each run after the first; None for a run without groups.

    Every run takes its even share of what is left, to the nearest place to
    cut, unless the rest would then need more than ``capacity``; in that case
    it is filled up to ``capacity``.
    """
    starts: list[int | None] = []
    position = 0
    for left in range(shards - 1, 0, -1):
        share = position + (order.total - position) / (left + 1)
        i = bisect_right(order.ends, share) - 1
        near = [p for p in order.ends[i : i + 2] if position <= p <= position + capacity]
        near = [p for p in near if order.fits(capacity, left, start=p)]
        full = order.last_cut(position + capacity, False)
        position = min(near, key=lambda p: abs(p - share), default=full)
        at = bisect_right(order.ends, position) - 1
        starts.append(order.ranges[at].start if at < len(order.ranges) else None)
    return starts


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Puts every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot`` (the row's place in its shard,
    from 0 without gaps).  A NULL text counts as an empty one; repeated rows
    are kept and stay together; an empty table gives no rows.  Shards may stay
    empty when there are fewer distinct texts than shards.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (text_bytes(text) + 1).alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.monotonically_increasing_id().alias("row_id"),
        ),
        "sharding",
    )
    groups = staged(rows.groupBy("text_hash").agg(F.sum("size").alias("size")), "sharding")
    order, capacity = minimax_order(groups, shards)
    shard = F.lit(0)
    for start in even_cuts(order, capacity, shards):
        shard += F.lit(0) if start is None else (F.col("text_hash") >= start).cast("int")
    placed = numbered(rows.withColumn("shard", shard), "shard", "row_id", "slot", rows.count())
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")
