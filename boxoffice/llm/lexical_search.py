"""Ranked search of a few texts (items) in all documents, by the terms that they share.

Every document becomes a vector of its counts of the items' terms.  For one item, the
vectors of a batch of documents are cut to its terms, rarest first, and sorted.
Documents that begin alike then lie side by side, and every node of the tree of shared
beginnings is a range of rows: those that hold its term, or those that do not.  The
highest count of each term in a range and its lowest length bound every score in it.
The search goes depth first, into the rows that hold the rarer term, and leaves out
ranges whose bound is below the scores already found.

Only the best documents of each batch leave their task, and are ranked once more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from boxoffice.llm.corpus import staged

# Terms are runs of letters A-Z (in lower case), digits and all characters beyond ASCII.
SEPARATED = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

ITEMS_AT_ONCE = 1_000  # their terms go to every task
DOCUMENTS_AT_ONCE = 40_000
SCORED_AT_ONCE = 200  # ranges of up to so many documents are scored, not split further


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for NULL."""
    return (text or "").encode("utf-8", "replace").translate(SEPARATED).split()


def gains(weights: np.ndarray, counts: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What each term adds to a score, for its count and the document's ``m``."""
    return weights * (1_000_000_000 * counts // np.maximum(1000 * counts + 12 * m, 1))


def best_rows(weights: np.ndarray, counts: np.ndarray, m: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` rows with the highest scores above 0 and these scores; equal ones by ``ids``.

    ``counts`` has a row per document and a column per term, rarest terms first.
    """
    width = len(weights)
    present = np.packbits(counts > 0, axis=1)
    order = np.lexsort(present.T[::-1])[::-1]  # rows that hold the rarest term first
    counts, m, ids = counts[order], m[order], ids[order]
    rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    least = 1
    # Depth first: begin and end of a range, its next term, and bounds of what each term adds.
    stack = [(0, len(m), 0, gains(weights, counts.max(axis=0), m.min()))]
    while stack:
        low, high, term, bounds = stack.pop()
        if bounds.sum() < least:
            continue
        if high - low <= SCORED_AT_ONCE or term == width:
            found = gains(weights, counts[low:high], m[low:high, None]).sum(axis=1)
            good = np.flatnonzero(found >= least)
            rows, scores = np.append(rows, good + low), np.append(scores, found[good])
            first = np.lexsort((ids[rows], -scores))[:top]
            rows, scores = rows[first], scores[first]
            least = scores[-1] if len(rows) == top else 1
            continue
        holds = low + int(np.count_nonzero(counts[low:high, term]))
        if holds < high:
            # Bounds of the whole range hold for its parts; the term itself adds nothing here.
            without = bounds.copy()
            without[term] = 0
            stack.append((holds, high, term + 1, without))
        if holds > low:
            stack.append((low, holds, term + 1, gains(weights, counts[low:holds].max(axis=0), m[low:holds].min())))
    return order[rows], scores


def _vectors(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and the places and counts of those in ``places``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                words = terms(text)
                lengths.append(len(words))
                found.append(Counter(places[w] for w in words if w in places))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"], "length": lengths,
                    "places": [np.fromiter(f.keys(), np.int32, len(f)).tobytes() for f in found],
                    "counts": [np.fromiter(f.values(), np.int32, len(f)).tobytes() for f in found],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, length long, places binary, counts binary")


def _holding(vectors: DataFrame) -> dict[int, int]:
    """How many documents hold each of the items' terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place, n = np.unique(np.frombuffer(b"".join(batch["places"]), np.int32), return_counts=True)
            yield pd.DataFrame({"place": place, "n": n})

    counted = vectors.select("places").mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    return {r["place"]: r["n"] for r in counted.collect()}


def _search(docs: DataFrame, items: list[Row], top: int) -> DataFrame:
    """The best documents of every batch for each of ``items``: ``item``, ``doc_id``, ``score``."""
    wanted = [Counter(terms(r["text"])) for r in items]
    places = {term: k for k, term in enumerate(sorted(set().union(*wanted)))}
    vectors = staged(_vectors(docs, places), "lexical_search")
    number, total = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = _holding(vectors)

    searches = []
    for item, counted in enumerate(wanted):
        held = sorted((holding[places[t]], places[t], n) for t, n in counted.items() if places[t] in holding)
        weights = [n * math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1))) for df, _, n in held]
        if held:
            searches.append((item, np.array([p for _, p, _ in held]), np.array(weights, np.int64)))

    def best(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sizes = [len(raw) // 4 for raw in batch["places"]]
        place, count = (np.frombuffer(b"".join(batch[c]), np.int32) for c in ("places", "counts"))
        by_place = np.argsort(place, kind="stable")
        row, count = np.repeat(np.arange(len(batch)), sizes)[by_place], count[by_place]
        begin = np.searchsorted(place[by_place], np.arange(len(places) + 1))
        m = 75 + 25 * batch["length"].to_numpy(np.int64) * number // max(total, 1)
        doc_id = batch["doc_id"]
        order_id = doc_id.fillna(-(1 << 62)).to_numpy(np.int64)
        for item, columns, weights in searches:
            counts = np.zeros((len(batch), len(columns)), np.int64)
            for k, p in enumerate(columns):
                counts[row[begin[p] : begin[p + 1]], k] = count[begin[p] : begin[p + 1]]
            rows, scores = best_rows(weights, counts, m, order_id, top)
            yield pd.DataFrame({"item": item, "doc_id": doc_id.iloc[rows].to_numpy(), "score": scores})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= DOCUMENTS_AT_ONCE:
                yield from best(pd.concat(waiting, ignore_index=True))
                waiting = []
        if any(map(len, waiting)):
            yield from best(pd.concat(waiting, ignore_index=True))

    found = vectors.mapInPandas(search, "item int, doc_id long, score long")
    named = docs.sparkSession.createDataFrame([(k, r["item_id"]) for k, r in enumerate(items)], f"item int, item_id {items[0]['kind']}")
    return found.join(F.broadcast(named), "item")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it.  It adds more the more often a
    document holds it, and less in long documents.  Only scores above 0 count, and equal
    ones are ranked by ``doc_id``, NULL first.  All arithmetic but the weights is in whole numbers.

    Texts without terms, or NULL, are found by nothing and find nothing.  Repeated
    documents are ranked one by one, and repeated rows of ``items`` count once.  Items that
    share an id but not their text get a ranking each.  Other columns are ignored.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    asked = staged(items.select("item_id", "text").distinct(), "lexical_search")
    blocks = math.ceil(asked.count() / ITEMS_AT_ONCE)
    result = None
    for block in range(max(blocks, 1)):
        of_block = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))) == block)
        rows = of_block.withColumn("kind", F.lit(kind)).collect()
        if not rows:
            continue
        by = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        found = _search(docs, rows, top).withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= top)
        found = found.select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.union(found)
    if result is None:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return result
