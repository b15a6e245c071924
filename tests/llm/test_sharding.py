"""Shard sizes against the best contiguous cut, found by trying all capacities."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boxoffice.llm.sharding import shard_documents


def best_capacity(sizes: list[int], shards: int) -> int:
    """The smallest largest run when ``sizes`` are cut into ``shards`` runs, by dynamic programming."""
    before = [0]
    for s in sizes:
        before.append(before[-1] + s)
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[i], before[j] - before[i]) for i in range(j + 1)) for j in range(len(sizes) + 1)]
    return best[-1]


@pytest.mark.parametrize("texts", [3, 40, 150])
def test_largest_shard_is_the_smallest_possible(make_docs, texts):
    draw = random.Random(texts)
    docs = make_docs([f"{i % texts}-" + "x" * ((i % texts) ** 2 % 97) for i in range(texts * 2)])
    docs = docs.union(make_docs(["hot " * draw.randint(50, 90)] * 30))
    rows = shard_documents(docs, shards=5).collect()
    groups = docs.groupBy("text").agg(F.sum(F.octet_length("text") + 1).alias("n")).orderBy(F.xxhash64("text"))
    sizes = defaultdict(int)
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) == best_capacity([r["n"] for r in groups.collect()], 5)


def test_slots_have_no_gaps_and_equal_texts_stay_together(make_docs):
    docs = make_docs([f"text {i % 300}" for i in range(1000)])
    rows = shard_documents(docs).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        shards[r["text_crc32"]].add(r["shard"])
    assert len(rows) == 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_odd_rows(odd_docs):
    rows = shard_documents(odd_docs.withColumns({"size": F.lit("x"), "shard": F.lit(9)})).collect()
    assert len(rows) == odd_docs.count()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows if r["doc_id"] < 2} == {0: (1, 0), 1: (1, 0)}
    assert shard_documents(odd_docs.limit(0)).count() == 0
