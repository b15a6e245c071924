"""Groups of documents whose sets of word shingles are nearly the same.

Each distinct set gets a SuperMinHash signature.  Every shingle draws a random
order of the signature's slots and offers each slot its rank there plus a random
fraction; a slot keeps the least offer.  Low ranks fill the slots early, so most
texts need only a few ranks of each shingle, and as the offers of one shingle
never fall on the same slot, signatures vary less than with independent minima.

Signatures are cut into bands, and sets that agree on a band are candidates.
A link counts once it is confirmed on the full sets, and large groups of copies
never form all pairs (see :mod:`boxoffice.llm.similar_sets`).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.keys import size_checked
from boxoffice.llm.corpus import staged
from boxoffice.llm.similar_sets import linked_sets

SLOTS = 163  # a prime: slot = step * rank + start then visits every slot once
BAND_ROWS, BANDS = 5, 32  # misses a pair at similarity 0.8 about three times in a million
HASHED_AT_ONCE = 400_000  # shingles

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``words`` words, A-Z in lower case.

    A shorter text is one run; a text without words, or NULL, has none.
    """
    parts = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    starts = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), MULTIPLIER))
    letters = BYTE_VALUES[np.frombuffer(b"".join(parts), np.uint8)]
    hashes = mixed(np.add.reduceat(letters * powers[places], starts))
    run = min(words, len(parts))
    joined = np.zeros(len(parts) - run + 1, dtype=np.uint64)
    for k in range(run):
        joined = mixed(joined * MULTIPLIER + hashes[k : k + len(joined)] + np.uint64(1))
    return np.unique(joined)


def set_hash(items: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int.from_bytes(blake2b(items.tobytes(), digest_size=8).digest(), "little", signed=True)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The SuperMinHash signature of each non-empty set: rank and random fraction of the least offer per slot."""
    found = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max)
    flat = found.ravel()
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    draw = mixed(items ^ MULTIPLIER)
    step = (draw % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    slot = ((draw >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.int64)
    for rank in range(SLOTS):
        shift = np.uint64((rank + 1) * int(MULTIPLIER) % (1 << 64))
        offer = (np.uint64(rank) << np.uint64(48)) | (mixed(items + shift) >> np.uint64(16))
        np.minimum.at(flat, owner * SLOTS + slot, offer)
        open_sets = found.max(axis=1) >> np.uint64(48) > rank
        going = open_sets[owner]
        if not going.any():
            break
        items, owner, step = items[going], owner[going], step[going]
        slot = (slot[going] + step) % SLOTS
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    rows = found[:, : BAND_ROWS * BANDS].reshape(len(found), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        keys = mixed(keys * MULTIPLIER + rows[:, :, k])
    return keys.view(np.int64)


def row_key() -> Column:
    """A hash of a row's id and text, either of which may be NULL."""
    return F.xxhash64("doc_id", "text")


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """Per row its number of shingles, a hash of their set (``node``) and the band keys.

    The last two are NULL for texts without words.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = 0
            while start < len(batch):
                sets, total = [], 0
                while start + len(sets) < len(batch) and total < HASHED_AT_ONCE:
                    sets.append(shingles(batch["text"].iloc[start + len(sets)], words))
                    total += len(sets[-1])
                part = batch.iloc[start : start + len(sets)]
                start += len(sets)
                full = [k for k, s in enumerate(sets) if len(s)]
                node, bands = np.full(len(sets), None), np.full(len(sets), None)
                if full:
                    for k, keys in zip(full, band_keys(signatures([sets[k] for k in full]))):
                        node[k], bands[k] = set_hash(sets[k]), keys
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "row_key": part["row_key"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "node": node,
                        "bands": bands,
                    }
                )

    schema = "doc_id long, row_key long, n_shingles long, node long, bands array<long>"
    return docs.select("doc_id", "text", row_key().alias("row_key")).mapInPandas(sign, schema)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Links rows of ``docs`` (``doc_id``, ``text``) whose shingle sets share ``percent`` of their union.

    Returns per row ``doc_id``, :func:`row_key`, ``n_shingles``, ``component`` (a number
    that linked rows share), ``component_id`` (the smallest ``doc_id`` that links
    reach, itself included) and ``kept``, true for the row that stands for its
    component.  Ids may be NULL or shared; they decide no link.  Texts without
    words, or NULL, are linked with nothing and have no ``component``.  Repeated
    rows are linked like other copies, and the flag is the same for rows with
    equal id and text; an empty table gives no rows.  Rows, sets and shingles are told
    apart by 64-bit hashes.
    """
    signed = staged(_signed(docs, words), "near_duplicates")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("row_key").alias("row_key"),
        F.any_value("n_shingles").alias("size"),
        F.any_value("bands").alias("bands"),
    )
    entries = nodes.select("node", "size", "row_key", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    entries = staged(entries.join(shared, "bucket"), "near_duplicates")

    def as_set(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            items = [shingles(text, words).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "items": items})

    wanted = size_checked(entries.select("node", "row_key").distinct())
    texts = docs.select("text", row_key().alias("row_key")).join(wanted, "row_key")
    sets = staged(
        texts.select("node", "text").mapInPandas(as_set, "node long, items binary").dropDuplicates(["node"]),
        "near_duplicates",
    )
    components = linked_sets(entries, sets, percent)

    grouped = signed.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Rows without an id stand for their component only where no row has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    result = grouped.join(grouped.where("component IS NOT NULL").groupBy("component").agg(first), "component", "left")
    linked = F.col("component").isNotNull()
    return result.select(
        "doc_id", "row_key", "n_shingles", "component",
        F.when(linked, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        (~linked | (F.col("row_key") == F.col("first.row_key"))).alias("kept"),
    )
