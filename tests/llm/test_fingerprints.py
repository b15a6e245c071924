"""Fingerprints of edited, equal and odd texts; the order of neighbours over partitions."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from boxoffice.llm.fingerprints import compare_with_next, fingerprint, half_replaced, likeness


def prose(seed: int, words: int = 300) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvz", k=6)) for _ in range(words))


def test_likeness_falls_with_the_changed_share():
    text, other = prose(1), prose(2)
    steps = [likeness(fingerprint(text), fingerprint(text[:k] + other[k:])) for k in (len(text), 2000, 1000, 0)]
    assert steps[0] == 1.0
    assert steps == sorted(steps, reverse=True)
    assert 0 <= steps[-1] < steps[1]


def test_every_text_meets_the_next_across_partitions(spark, make_docs):
    rows = [(i * 7 % 101, prose(i, i % 23), "en", "web") for i in range(101)]
    got = {r["doc_id"]: r for r in compare_with_next(make_docs(rows).repartition(7)).collect()}
    ordered = sorted(rows)
    assert len(got) == 101
    for (doc_id, text, *_), (_, following, *_) in zip(ordered, ordered[1:] + ordered[:1]):
        edited = half_replaced(text, following)
        assert got[doc_id]["n_chars"] == len(text)
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id]["fingerprint"] == fingerprint(text)
        assert got[doc_id]["edited_fingerprint"] == fingerprint(edited)
        assert got[doc_id]["near_next"] == pytest.approx(likeness(fingerprint(text), fingerprint(following)))


def test_odd_rows(odd_docs, make_docs):
    rows = compare_with_next(odd_docs.withColumns({"part": F.lit("x"), "last": F.lit(1)})).collect()
    assert sorted(r["doc_id"] for r in rows) == [0, 1, 2, 3, 3, 4, 5]
    assert {r["n_chars"] for r in rows if r["doc_id"] < 2} == {0}
    alone = compare_with_next(make_docs(["only one"])).first()
    assert alone["near_next"] == 1.0
    assert compare_with_next(odd_docs.limit(0)).count() == 0
