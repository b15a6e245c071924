"""Groups of sets that share most of their items, from buckets in which such sets meet.

Sets are compared with one of each bucket first, drawn anew each round, and links are
joined into components, so groups in which most sets are alike never form all pairs.
What then still lies in one bucket but in different components is compared by
fragments: the order of all items is cut into equal ranges, at least twice as many as a set has
items, and a byte of each fragment tells whether two sets differ there.  Each
fragment that differs takes an item from what they can share.  Only pairs that
could still be linked leave the task and are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.components import connected_components
from boxoffice.llm.corpus import staged

STAR_ROUNDS = 2
SETS_AT_ONCE = 400  # of a bucket; two such blocks meet in one comparison


def fragment_bytes(items: np.ndarray) -> np.ndarray:
    """One byte for each fragment of the item order, of a sorted set of 64-bit hashes.

    There are two to four times as many fragments as items, a power of two.
    """
    bits = 1 + max(1, int(len(items) - 1).bit_length())
    fragment = (items >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(fragment, prepend=-1))
    found = np.zeros(1 << bits, np.uint8)
    # No item has the byte 0, so a single one always shows.
    found[fragment[first]] = np.bitwise_xor.reduceat((items % np.uint64(255) + np.uint64(1)).astype(np.uint8), first)
    return found


def may_link(one: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can share ``percent`` of their union."""
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets share at least ``percent`` of their union."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["set_a"], batch["set_b"]):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.loc[linked, ["a", "b"]]

    first, second = (sets.select(F.col("node").alias(c), F.col("items").alias(f"set_{c}")) for c in "ab")
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
    return both.mapInPandas(compare, "a long, b long")


def close_pairs(sizes: np.ndarray, components: np.ndarray, rows: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs of places whose sets lie in different components and, by their fragments, may be linked."""
    order = np.argsort(sizes, kind="stable")
    sizes, components = sizes[order], components[order]
    found = []
    for width in {len(r) for r in rows}:
        # A linked set is at most 100 / percent times as large, so it has as many fragments or twice as many.
        at = [k for k, place in enumerate(order) if len(rows[place]) in (width, 2 * width)]
        table = np.stack([r if len(r) == width else r[::2] ^ r[1::2] for r in (rows[order[k]] for k in at)])
        at = np.array(at)
        for k in range(len(at) - 1):
            if len(rows[order[at[k]]]) != width:
                continue
            size = sizes[at[k]]
            stop = np.searchsorted(sizes[at], 100 * size // percent, side="right")
            others = np.arange(k + 1, stop)
            others = others[components[at[others]] != components[at[k]]]
            differ = np.count_nonzero(table[others] != table[k], axis=1)
            both = size + sizes[at[others]]
            shared = (both - differ) // 2
            others = at[others[100 * shared >= percent * (both - shared)]]
            found.append(np.stack([np.full(len(others), order[at[k]]), order[others]], axis=1))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def _close(open_entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of one bucket but different components that may be linked, from bounded blocks of each bucket."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [fragment_bytes(np.frombuffer(raw, np.uint64)).tobytes() for raw in batch["items"]]
            yield pd.DataFrame({"node": batch["node"], "fragments": rows})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[c] for c in ("bucket", "nodes", "sizes", "components", "fragments", "buckets"))
            for bucket, nodes, sizes, components, raw, buckets in zip(*columns):
                pairs = close_pairs(sizes, components, [np.frombuffer(r, np.uint8) for r in raw], percent)
                met = {k: set(buckets[k].tolist()) for k in np.unique(pairs).tolist()}
                first = [min(met[a] & met[b]) == bucket for a, b in pairs.tolist()]
                ends = np.sort(nodes[pairs[np.array(first, bool)]], axis=1)
                yield pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1]})

    # Two sets may meet in many buckets; only the first of these reports them.
    met_in = open_entries.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    fragments = sets.join(met_in.select("node"), "node").select("node", "items").mapInPandas(cut, "node long, fragments binary")
    fragments = staged(fragments.join(met_in, "node"), "similar_sets")
    blocks = open_entries.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / SETS_AT_ONCE).cast("int").alias("blocks"))
    own = F.pmod(F.hash("node"), "blocks")
    met = (
        open_entries.join(blocks, "bucket").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 OR own <> other")  # where two blocks meet, each is compared with itself too
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .join(fragments, "node")
    )
    members = F.collect_list(F.struct("node", "size", "component", "fragments", "buckets")).alias("members")
    grouped = met.groupBy("bucket", "low", "high").agg(members)
    return grouped.select(
        "bucket", F.col("members.node").alias("nodes"), F.col("members.size").alias("sizes"),
        F.col("members.component").alias("components"), "members.fragments", "members.buckets",
    ).mapInPandas(compare, "a long, b long")


def linked_sets(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the sets that share ``percent`` of their union and a bucket: ``node``, ``component``.

    ``entries`` has ``bucket``, ``node`` and the set's ``size``, and ``sets`` each node's
    ``items``, the bytes of its sorted 64-bit hashes.  Sets without links are left out.
    ``percent`` is 50 or more.
    """
    links = None
    placed = entries.select("bucket", "node", "size", F.col("node").alias("component"))
    for turn in range(STAR_ROUNDS + 1):
        # Only buckets that hold several components still matter.
        state = placed.groupBy("bucket").agg(
            F.min_by(F.struct("node", "size", "component"), F.xxhash64("node", F.lit(turn))).alias("other"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        )
        state = state.where("low <> high").select("bucket", "other")
        if turn < STAR_ROUNDS:
            pairs = placed.join(state, "bucket").where(may_link("size", "other.size", percent))
            pairs = pairs.where("component <> other.component").select(
                F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")
            )
        else:
            pairs = _close(staged(placed.join(state.select("bucket"), "bucket"), "similar_sets"), sets, percent)
        found = confirmed(staged(pairs.distinct(), "similar_sets"), sets, percent)
        links = staged(found if links is None else links.union(found), "similar_sets")
        components = staged(connected_components(links), "similar_sets")
        placed = entries.select("bucket", "node", "size").join(components, "node", "left")
        placed = placed.withColumn("component", F.coalesce("component", "node"))
    return components
