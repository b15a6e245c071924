"""Groups of near copies against all pairs; signatures against exact similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxoffice.llm.components import connected_components
from boxoffice.llm.near_duplicates import near_duplicate_groups, signatures


def smallest_reachable(nodes, links) -> dict:
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert {r["node"]: r["component"] for r in rows} == expected
    assert len(rows) == len(expected)


def test_signatures_estimate_the_similarity():
    draw = np.random.default_rng(2)
    for shared in (0, 300, 900):
        items = draw.integers(0, 1 << 63, 2000 - shared, dtype=np.uint64)
        one, other = signatures([items[:1000], items[1000 - shared :]])
        assert (one == other).mean() == pytest.approx(shared / (2000 - shared), abs=0.12)


@pytest.mark.parametrize("words", [2, 5])
def test_groups_match_all_pairs(make_docs, words):
    draw = random.Random(words)
    texts = []
    for _ in range(12):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(1, 120))]
        for _ in range(draw.randint(1, 12)):
            copy = [w if draw.random() > 0.04 else f"x{draw.randint(0, 99)}" for w in base]
            texts.append(draw.choice([" ", "\n"]).join(copy).replace("w1", "W1"))
    sets = []
    for text in texts:
        split = text.lower().split()
        sets.append({tuple(split[i : i + words]) for i in range(max(1, len(split) - words + 1))})
    links = [(i, j) for i, j in combinations(range(len(sets)), 2) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = smallest_reachable(range(len(sets)), links)
    rows = near_duplicate_groups(make_docs(texts).repartition(3), words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(sets[i]), expected[i]) for i in range(len(sets))
    }
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_odd_rows(odd_docs, make_docs):
    docs = odd_docs.withColumns({"node": F.lit("x"), "bucket": F.lit(1)})
    rows = sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs, 2).collect())
    assert rows == [
        (0, 0, 0, True), (1, 0, 1, True), (2, 3, 2, True), (3, 3, 3, True), (3, 3, 3, True), (4, 0, 4, True), (5, 3, 5, True),
    ]
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_rows_without_an_id_link_like_others(make_docs):
    words = [f"w{i}" for i in range(100)]
    near = " ".join([*words[:-1], "other"])
    low, high = 2**60 + 1, 2**60 + 3
    rows = [(None, " ".join(words)), (low, " ".join(words)), (high, near), (None, "alone it stands here"), (None, None)]
    found = near_duplicate_groups(make_docs([(*r, "en", "web") for r in rows]), 2).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"], r["kept"]) for r in found) == [
        (0, 0, None, True), (0, 3, None, True), (0, 99, low, False), (low, 99, low, True), (high, 99, low, False),
    ]
