"""Ranked search against scoring every document for every item. Texts are random words made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from boxoffice.llm import lexical_search
from boxoffice.llm.lexical_search import rank_documents

ITEMS = "item_id long, text string"


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def score_all(docs, items, top):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    number = sum(bool(c) for _, c in counted)
    total = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc_id, c in counted:
            m = 100 - 25 + 25 * c.total() * number // max(total, 1)
            weigh = lambda t: math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1)))
            score = sum(weigh(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


def test_ranking_equals_scoring_every_document(make_docs, spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SCORED_AT_ONCE", 5)
    draw = random.Random(8)
    word = lambda: f"w{int(draw.paretovariate(0.5)) % 900}"
    texts = [" ".join(word() for _ in range(draw.randint(0, 80))) for _ in range(500)]
    texts += [None, "", "?!", texts[3], texts[3], "Été élan W1-w2_w3", "été"]
    items = [(k, " ".join(word() for _ in range(draw.randint(1, 90)))) for k in range(12)]
    items += [(12, None), (13, "-"), (14, "ÉTÉ été Élan"), (15, "unheard of"), (16, "W1 w1 w1"), (11, items[11][1])]
    docs = list(enumerate(texts))
    found = rank_documents(make_docs(texts), spark.createDataFrame(items, ITEMS), 7)
    assert sorted(map(tuple, found.collect())) == score_all(docs, items[:-1], 7)


def test_more_items_than_one_block(make_docs, spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 2)
    texts = ["red fox", "red hen", "blue hen and fox", "grey"]
    items = [(k, t) for k, t in enumerate(["red", "hen", "fox", "blue", "grey fox"])]
    found = rank_documents(make_docs(texts), spark.createDataFrame(items, ITEMS), 2)
    assert sorted(map(tuple, found.collect())) == score_all(list(enumerate(texts)), items, 2)


def test_odd_rows_and_empty_tables(odd_docs, spark):
    items = spark.createDataFrame([(1, "same row three"), (2, None)], ITEMS)
    found = rank_documents(odd_docs.withColumn("item_id", odd_docs["doc_id"]), items).collect()
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert sorted(map(tuple, found)) == score_all(docs, [(1, "same row three")], 20)
    assert rank_documents(odd_docs.limit(0), items).count() == 0
    assert rank_documents(odd_docs, items.limit(0)).count() == 0
