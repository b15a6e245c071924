"""Fingerprints of whole texts that stay close when the text changes a little.

Every run of three bytes is hashed into one of 256 buckets.  The fingerprint
says for each bucket in which quartile of the text's own counts it lies, and how
long the text is.  Two fingerprints are compared by the distance of their
quartiles, opposite ends weighing double, which gives a likeness from 0 to 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.corpus import staged

BUCKETS = 256
AT_ONCE = 1 << 20  # bytes hashed at a time

# Distance of two quartiles, and how much lengths of different scale add.
QUARTILE_DISTANCE = np.array([[0, 1, 2, 6], [1, 0, 1, 2], [2, 1, 0, 1], [6, 2, 1, 0]])
LENGTH_DISTANCE = 12
MOST_LENGTH_DISTANCE = 20 * LENGTH_DISTANCE


def bucket_counts(raw: bytes) -> np.ndarray:
    """How many runs of three bytes fall into each bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, max(0, len(raw) - 2), AT_ONCE):
        b = np.frombuffer(raw, np.uint8, count=min(AT_ONCE + 2, len(raw) - start), offset=start).astype(np.uint32)
        mixed = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        counts += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    return counts


def fingerprint(text: str) -> bytes:
    """One byte for the length on a logarithmic scale, then two bits for each bucket."""
    raw = text.encode("utf-8", "replace")
    counts = bucket_counts(raw)
    quartiles = np.partition(counts, [63, 127, 191])[[63, 127, 191]]
    codes = (counts[:, None] > quartiles).sum(axis=1).reshape(-1, 4)
    length = min(255, round(8 * np.log2(len(raw) + 1)))
    return bytes([length]) + (codes << np.array([0, 2, 4, 6])).sum(axis=1).astype(np.uint8).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """1 for equal fingerprints, falling to 0 as they differ."""
    if one == other:
        return 1.0
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    shifts = np.array([[0], [2], [4], [6]], dtype=np.uint8)
    distance = int(QUARTILE_DISTANCE[a[1:] >> shifts & 3, b[1:] >> shifts & 3].sum())
    distance += min(MOST_LENGTH_DISTANCE, LENGTH_DISTANCE * abs(int(a[0]) - int(b[0])) // 8)
    return 1 - distance / (6 * BUCKETS + MOST_LENGTH_DISTANCE)


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by the first characters of ``following``, as many or all."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare(doc_id: int | None, text: str, own: bytes, following: str, next_one: bytes) -> tuple:
    """A row of :data:`COMPARED` for a text and the one that follows it."""
    edited = half_replaced(text, following)
    changed = fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
    return doc_id, len(text), digest, own, changed, likeness(own, changed), likeness(own, next_one)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints every row of ``docs`` (``doc_id``, ``text``) and compares it with the next one.

    Rows follow one another by ``doc_id``, repeated ids by their text; the first
    row follows the last.  ``near_edited`` is the likeness of a text to itself
    with the last half replaced by the start of the next text, ``near_next`` that to the next
    text.  A NULL text counts as empty, a NULL id comes first; an empty table gives no rows.

    The texts are sorted over all partitions, and each task compares its rows in
    passing.  Only the first and last text of each partition are set aside and
    matched afterwards.
    """
    names = [column.split()[0] for column in COMPARED.split(", ")]
    with_edges = [*names, "part", "last", "text"]

    def in_passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, previous = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id, text = None if pd.isna(doc_id) else int(doc_id), text or ""
                own = fingerprint(text)
                if previous is None:
                    rows.append((*[None] * len(names), part, False, text))
                else:
                    rows.append((*compare(*previous, text, own), part, None, None))
                previous = doc_id, text, own
            yield pd.DataFrame(rows, columns=with_edges, dtype=object)
        if previous is not None:
            edge = (previous[0], *[None] * (len(names) - 1), part, True, previous[1])
            yield pd.DataFrame([edge], columns=with_edges, dtype=object)

    def at_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                compare(None if pd.isna(i) else int(i), text, fingerprint(text), following, fingerprint(following))
                for i, text, following in zip(batch["doc_id"], batch["text"], batch["following"])
            ]
            yield pd.DataFrame(rows, columns=names, dtype=object)

    order = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    passed = staged(
        order.repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", "text")
        .mapInPandas(in_passing, f"{COMPARED}, part long, last boolean, text string"),
        "fingerprints",
    )
    parts = [r["part"] for r in passed.where("last").select("part").orderBy("part").collect()]
    following = dict(zip(parts, parts[1:] + parts[:1]))
    firsts = passed.where("NOT last").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    links = docs.sparkSession.createDataFrame(list(following.items()), "part long, next_part long")
    edges = passed.where("last").select("doc_id", "text", "part").join(links, "part").join(firsts, "next_part")
    return (
        passed.where("last IS NULL")
        .select(*names)
        .unionByName(edges.select("doc_id", "text", "following").mapInPandas(at_edges, COMPARED))
    )
