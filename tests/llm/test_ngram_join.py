"""N-gram links against a comparison of all pairs. Texts are random words made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from boxoffice.llm import similar_sets
from boxoffice.llm.ngram_join import ngram_components
from boxoffice.llm.similar_sets import close_pairs, fragment_bytes


def all_pairs(texts, words, percent):
    """Size of each set and the smallest place that links reach."""
    sets = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        parts = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        run = min(words, len(parts))
        sets.append({tuple(parts[k : k + run]) for k in range(len(parts) - run + 1)} if parts else set())
    least = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(least[a], least[b])
                    changed |= least[a] != low or least[b] != low
                    least[a] = least[b] = low
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, least))]


def family(draw, size, words, edits):
    """Copies of one text, each with its own changes."""
    base = [f"w{draw.randrange(4000)}" for _ in range(words)]
    for _ in range(size):
        copy = list(base)
        for _ in range(draw.randint(0, edits)):
            copy[draw.randrange(words)] = f"w{draw.randrange(4000)}"
        yield " ".join(copy)


def test_links_equal_those_of_all_pairs(make_docs, monkeypatch):
    monkeypatch.setattr(similar_sets, "SETS_AT_ONCE", 7)
    draw = random.Random(3)
    texts = [*family(draw, 60, 120, 6), *family(draw, 40, 30, 2), *family(draw, 30, 8, 1)]
    texts += [" ".join(f"w{draw.randrange(4000)}" for _ in range(draw.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " \t", "one two", "ONE two", "one two three", texts[0], texts[0].upper(), "ä Ä", "ä ä"]
    draw.shuffle(texts)
    found = ngram_components(make_docs(texts)).collect()
    assert sorted(map(tuple, found)) == all_pairs(texts, 4, 85)


def test_odd_rows_and_an_empty_table(odd_docs, spark):
    found = {r["doc_id"]: r for r in ngram_components(odd_docs.withColumn("node", odd_docs["lang"])).collect()}
    assert ngram_components(odd_docs).count() == 7
    assert [found[i]["n_shingles"] for i in (0, 1, 4)] == [0, 0, 0]
    assert all(r["component_id"] == i for i, r in found.items())
    assert ngram_components(odd_docs.limit(0)).count() == 0


def test_rows_without_an_id_are_linked_by_their_text(make_docs):
    text = "a b c d e f g h i j k l"
    found = ngram_components(make_docs([(None, text, "en", "web"), (5, text, "en", "web"), (4, text + " m", "en", "web")]))
    assert {r["component_id"] for r in found.collect()} == {4}


def test_fragments_never_rule_out_a_link():
    draw = np.random.default_rng(2)
    for size in (1, 6, 7, 60, 129, 500):
        base = draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        sets = [np.unique(np.append(base[draw.random(size) > 0.06], draw.integers(0, 1 << 63, size // 14 + 1, dtype=np.uint64))) for _ in range(12)]
        pairs = close_pairs(np.array([len(s) for s in sets]), np.arange(12), [fragment_bytes(s) for s in sets], 85)
        found = {tuple(sorted(p)) for p in pairs.tolist()}
        for a in range(12):
            for b in range(a + 1, 12):
                shared = len(np.intersect1d(sets[a], sets[b]))
                if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                    assert (a, b) in found
