"""Documents linked by the n-grams they share, found fragment by fragment.

All n-grams are ordered by their hash and this order is cut into fragments.  A linked
document can miss only so many of another's n-grams, wherever in the order they lie.
The first fragment, a quarter of the order, is counted for all documents: one that has
too many n-grams there which no other document holds is linked with nothing.  Only for
what is left are all n-grams counted.  Rare ones then come first, and linked documents
share one of the first few, which is where they meet (see :mod:`similar_sets`).  There,
what two documents can share is counted in each fragment separately and summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.keys import size_checked
from boxoffice.llm.corpus import staged
from boxoffice.llm.near_duplicates import row_key, set_hash, shingles
from boxoffice.llm.similar_sets import linked_sets

FIRST_FRAGMENT = np.uint64(1 << 62)  # hashes below: a quarter of all


def _must_share(size: str, percent: int) -> Column:
    """How many of its n-grams a set of this size has in common with any it is linked to, at least."""
    return F.ceil(F.lit(percent) * F.col(size) / 100)


def _items(sets: DataFrame) -> DataFrame:
    """One row per set and item: ``item``, ``node``."""

    def numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            items = [np.frombuffer(raw, np.int64) for raw in batch["items"]]
            yield pd.DataFrame({"item": np.concatenate(items), "node": np.repeat(batch["node"], list(map(len, items)))})

    return sets.select("node", "items").mapInPandas(numbers, "item long, node long")


def _single(sets: DataFrame) -> DataFrame:
    """How many ``items`` of each set no other has: ``node``, ``single``; only where there are any."""
    owners = _items(sets).groupBy("item").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
    return owners.groupBy("node").agg(F.count(F.lit(1)).alias("single"))


def _shared(sets: DataFrame) -> DataFrame:
    """Per set the items that others hold too, rarest first, each with the number of sets: ``node``, ``items``."""
    items = staged(_items(sets), "ngram_join")
    shared = items.join(items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "item")
    return shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items"))


def ngram_components(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Links rows of ``docs`` (``doc_id``, ``text``) whose sets of word n-grams share ``percent`` of their union.

    Returns per row ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``,
    the smallest ``doc_id`` that links reach, itself included.  A-Z count as lower case.
    A text of fewer than ``words`` words is one n-gram; one without words, or NULL, has
    none and is linked with nothing.  Repeated rows are linked like other copies, rows
    without an id are linked by their text, other columns are ignored, and an empty
    table gives no rows.  Sets and n-grams are told apart by 64-bit hashes.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"], "row_key": batch["row_key"], "n_shingles": [len(s) for s in sets],
                    "node": [set_hash(s) if len(s) else None for s in sets],
                    "items": [s[: np.searchsorted(s, FIRST_FRAGMENT)].tobytes() for s in sets],
                }
            )

    keyed = docs.select("doc_id", "text", row_key().alias("row_key"))
    schema = "doc_id long, row_key long, n_shingles long, node long, items binary"
    counted = staged(keyed.mapInPandas(count, schema), "ngram_join")

    may_miss = F.col("n_shingles") - _must_share("n_shingles", percent)
    nodes = counted.where("node IS NOT NULL").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.any_value("n_shingles").alias("n_shingles")
    )
    single = _single(counted.where("node IS NOT NULL"))
    left = nodes.join(single, "node", "left").where(F.coalesce("single", F.lit(0)) <= may_miss)
    left = size_checked(left.select("row_key", "node"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "items": [shingles(text, words).tobytes() for text in batch["text"]]})

    texts = keyed.join(left, "row_key").select("node", "text")
    sets = staged(texts.mapInPandas(whole, "node long, items binary").dropDuplicates(["node"]), "ngram_join")

    # Rare n-grams first; those of one set alone come before them and are not listed.
    listed = _shared(sets).join(sets.select("node", (F.octet_length("items") / 8).cast("long").alias("size")), "node")
    spare = F.size("items") - _must_share("size", percent) + 1
    first = listed.where(spare > 0).select("node", "size", F.explode(F.slice("items", 1, spare.cast("int"))).alias("found"))
    entries = staged(first.select(F.col("found.item").alias("bucket"), "node", "size"), "ngram_join")
    components = linked_sets(entries, sets, percent)

    grouped = counted.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )
