"""The context tree gives probabilities, comes close to the entropy of unseen texts, and counts tokens exactly."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boxoffice.llm.context_tree import DEPTH, build_tree, score_documents, score_texts, words_of


def test_byte_probabilities_sum_to_one_in_every_context():
    text = b"\n" * DEPTH + b"the cat sat on the mat and the cat ran\n" * 20
    runs = Counter((d, text[i - d : i], text[i]) for i in range(DEPTH, len(text)) for d in range(DEPTH + 1))
    rows = [(d, int.from_bytes(context), byte, n) for (d, context, byte), n in runs.items()]
    logs, following = build_tree(pd.DataFrame(rows, columns=["depth", "context", "byte", "n"]))
    assert np.allclose((10 ** logs.astype(float)).sum(axis=1), 1, atol=1e-4)
    state, total = 0, 0.0
    for k, byte in enumerate(b"\n" * DEPTH + b"the rat sat\n"):
        total += logs[state, byte] if k >= DEPTH else 0
        state = following[state, byte]
    scores = score_texts([words_of("a mat " * 900), words_of("The  rat\tsat"), []], logs, following)
    assert scores[1] == pytest.approx(total, rel=1e-5)


def test_scores_against_entropy_and_counted_words(make_docs, odd_docs):
    draw = random.Random(8)
    parts = ["ba", "ro", "mi", "ten", "sul", "ka", "gre", "on"]
    texts = [" ".join("".join(draw.choices(parts, k=4)) for _ in range(60)) for _ in range(300)]
    training = make_docs(texts[:250])
    docs = make_docs(texts).union(odd_docs.where("doc_id <> 2"))
    tokens = Counter(w for t in texts[:250] for w in [*words_of(t), None])
    n, v = sum(tokens.values()), len(tokens)
    expected = []
    for r in docs.collect():
        own = [*words_of(r["text"]), None]
        base = sum(math.log10((tokens[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        expected.append((r["doc_id"], len(own), sum(tokens[w] > 0 for w in own), n, round(base, 6)))
    rows = score_documents(docs.withColumn("row", F.lit("x")), training).collect()
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens")
    assert sorted((*(r[c] for c in columns), round(r["base_score"], 6)) for r in rows) == sorted(expected)
    # Each word takes four draws of three bits, so no model can do with less on unseen texts.
    bits = [-r["score"] * math.log2(10) / (60 * 12) for r in rows if r["doc_id"] >= 250]
    assert 0.98 < np.mean(bits) < 1.25


def test_no_training_rows_and_no_texts(odd_docs):
    rows = score_documents(odd_docs, odd_docs.limit(0)).collect()
    assert len(rows) == 7
    assert all(r["n_known"] == 0 and r["bits_per_byte"] == pytest.approx(8.0) for r in rows)
    assert score_documents(odd_docs.limit(0), odd_docs).count() == 0


def test_every_context_counts_however_rare(make_docs):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdef", k=5)) for _ in range(700)]
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(90)]
    runs: Counter[tuple[int, bytes, int]] = Counter()
    for text in texts[:80]:
        padded = b"\n" * DEPTH + text.encode() + b"\n"
        runs.update((d, padded[i - d : i], padded[i]) for i in range(DEPTH, len(padded)) for d in range(DEPTH + 1))
    rows = [(d, int.from_bytes(context), byte, n) for (d, context, byte), n in runs.items()]
    whole = build_tree(pd.DataFrame(rows, columns=["depth", "context", "byte", "n"]))
    expected = score_texts([words_of(t) for t in texts], *whole)
    got = {r["doc_id"]: r["score"] for r in score_documents(make_docs(texts), make_docs(texts[:80])).collect()}
    assert [got[i] for i in range(90)] == pytest.approx(list(expected), rel=1e-4)
