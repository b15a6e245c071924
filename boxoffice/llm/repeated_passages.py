"""Removing passages that appeared before, in any document.

Whole lines and the phrases inside them are compared by the hash of their words
without case and punctuation.  Across all documents the earliest occurrence of a
line stays and each later one goes, unless it has a few words only.

A passage pasted into the middle of a line is found by its phrases, the stretches
between punctuation marks.  Long stretches are cut further at words that the words
around them choose, so a passage without punctuation is cut alike wherever it
stands.  Later phrases go where they form a passage of enough words in a row; a
phrase that merely recurs is left alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.corpus import staged

UNIT = re.compile(r"[^.,;:!?\n]+[.,;:!?\n]*|[.,;:!?\n]+")
LINE = re.compile(r"[^\n]+\n?")
WORD = re.compile(r"\w+")

UNIT_WORDS = 4  # shorter lines and phrases recur everywhere
LONG_PHRASE = 16  # words from which a phrase is cut further
PASSAGE_WORDS = 35  # of a passage that repeats, what its whole units hold at least


def digest_of(words: list[str], kind: int = 0) -> int:
    """A signed 64-bit hash of words; phrases and lines (``kind`` 1) never share one."""
    return xxhash.xxh64_intdigest(" ".join(words).encode("utf-8", "replace"), kind) - (1 << 63)


def pieces(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """``(start, end, words)`` of each phrase, long ones cut after words whose hash is the least within three words."""
    for unit in UNIT.finditer(text):
        words = WORD.findall(unit[0].lower())
        start = unit.start()
        if len(words) >= LONG_PHRASE:
            ends = [word.end() for word in WORD.finditer(text, start, unit.end())]
            if len(ends) == len(words):
                ranks = [zlib.crc32(word.encode("utf-8", "replace")) for word in words]
                first = 0
                for k in range(3, len(words) - 4):
                    if ranks[k] < min(ranks[k - 3 : k]) and ranks[k] < min(ranks[k + 1 : k + 4]):
                        yield start, ends[k], words[first : k + 1]
                        start, first = ends[k], k + 1
                words = words[first:]
        yield start, unit.end(), words


def lines(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, hash)`` of each line that has more than a few words."""
    found = ((line, WORD.findall(line[0].lower())) for line in LINE.finditer(text))
    return [(line.start(), line.end(), digest_of(words, 1)) for line, words in found if len(words) >= UNIT_WORDS]


def cut(text: str) -> list[tuple[int, int, int, int | None]]:
    """``(start, end, words, hash)`` of each unit in order.

    Short units in a row are joined up to :data:`UNIT_WORDS`; what is left of
    them before a longer unit has no hash.
    """
    units: list[tuple[int, int, int, int | None]] = []
    start, words = 0, []
    for begin, end, more in pieces(text):
        if words and len(more) >= UNIT_WORDS:
            units.append((start, begin, len(words), None))
            start, words = begin, []
        words += more
        if len(words) >= UNIT_WORDS:
            units.append((start, end, len(words), digest_of(words)))
            start, words = end, []
    if start < len(text):
        units.append((start, len(text), len(words), None))
    return units


def repeated_spans(text: str, repeated: set[int], passage_words: int = PASSAGE_WORDS) -> list[tuple[int, int]]:
    """Start and end of what goes, given the places of ``repeated`` units: those of :func:`cut`, then :func:`lines`.

    Lines go whole, phrases as passages over the short ones between them.
    """
    units = cut(text)
    spans = [(start, stop) for place, (start, stop, _) in enumerate(lines(text), len(units)) if place in repeated]
    repeated = {place for place in repeated if place < len(units)}
    run, words, between, end = None, 0, 0, 0
    for place, (start, stop, n, digest) in enumerate([*units, (len(text), len(text), 0, 0)]):
        if place in repeated:
            run = start if run is None else run
            words, between, end = words + between + n, 0, stop
        elif digest is None:
            between += n
        else:
            if run is not None and words >= passage_words:
                spans.append((run, end))
            run, words, between = None, 0, 0
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, stop = merged[-1][0], max(stop, merged.pop()[1])
        merged.append((start, stop))
    return merged


def remove_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Takes out of each text the lines and passages that an earlier place holds already.

    Documents rank by ``doc_id`` and a hash of the row, places within one by position.  Returns the
    columns of ``docs`` with ``text`` shortened, ``n_chars`` (if there)
    following it, and ``removed``: the start and end of each passage taken
    out, in characters of the original text; a column ``removed`` in ``docs`` is
    replaced.  All rows stay, if need be with an empty text; a NULL text stays
    NULL.  Rows with equal id and text count as one document and change alike;
    a NULL id ranks first.
    """

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [[digest for *_, digest in [*cut(text or ""), *lines(text or "")]] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row_key": batch["row_key"], "hashes": hashes})

    row_key = F.xxhash64("doc_id", "text")
    cut_up = staged(
        docs.select("doc_id", "text", row_key.alias("row_key"))
        .mapInPandas(units, "doc_id long, row_key long, hashes array<long>"),
        "repeated_passages",
    )
    places = cut_up.select("row_key", "doc_id", F.posexplode("hashes").alias("place", "unit")).where("unit IS NOT NULL")
    place = F.struct("doc_id", "row_key", "place")
    first = places.groupBy("unit").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.where("n > 1").select("unit", "first")
    later = places.join(first, "unit").where(~place.eqNullSafe(F.col("first")))
    by_row = later.groupBy("row_key").agg(F.collect_set("place").alias("places"))

    @F.pandas_udf("text string, start array<int>, end array<int>")
    def shortened(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(texts, repeated):
            spans = [] if places is None else repeated_spans(text, set(places), passage_words)
            starts, ends = [a for a, _ in spans], [b for _, b in spans]
            kept = [text[a:b] for a, b in zip([0, *ends], [*starts, None])] if spans else None
            rows.append((kept and "".join(kept), starts, ends))
        return pd.DataFrame(rows, columns=["text", "start", "end"])

    joined = docs.select(F.struct("*").alias("doc"), row_key.alias("row_key")).join(by_row, "row_key", "left")
    changed = joined.select("doc", shortened("doc.text", "places").alias("new"))
    text = F.coalesce("new.text", "doc.text")
    replaced = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(
        *[replaced.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c.lower() != "removed"],
        F.arrays_zip("new.start", "new.end").alias("removed"),
    )
