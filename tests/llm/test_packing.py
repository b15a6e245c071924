"""Packed pieces give back every document's tokens and fill their sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxoffice.llm.packing import END_ID, QUADRATIC, pack_documents, pack_lengths

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("seed", range(5))
def test_lengths_are_packed_whole_and_evenly(seed):
    draw = random.Random(seed)
    lengths = [int(draw.lognormvariate(4, 1.5)) + 1 for _ in range(400)] + [512] * 4
    pieces = pack_lengths(lengths, 512)
    documents, sequences = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in pieces:
        documents[doc].append((start, length))
        sequences[sequence].append((offset, length))
    for spans, whole in [*((documents[d], n) for d, n in enumerate(lengths)), *((s, None) for s in sequences.values())]:
        end = 0
        for start, length in sorted(spans):
            assert start == end and length > 0
            end += length
        assert end == whole if whole else end <= 512
    assert len(sequences) == -(-sum(lengths) // 512)
    cost = [sum(n + QUADRATIC * n * n for _, n in s) for s in sequences.values()]
    assert max(cost) < 1.3 * np.mean(cost)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")
def test_tokens_round_trip(odd_docs, make_docs):
    strange = make_docs([(9, "<|endoftext|> it's<|endoftext|><|endoftext|  a\t\n\n  x" + " " * 50 + "中文 \x1c 12ab\r\n", "en", "web")])
    docs = odd_docs.union(strange).withColumns({"ids": F.lit("x"), "start": F.lit(1)})
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces = defaultdict(list)
    for r in pack_documents(docs, VOCABULARY).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        times = 2 if doc_id == 3 else 1
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        assert sum((ids for _, ids, _ in sorted(pieces[doc_id])[::times]), []) == expected
        assert {n for *_, n in pieces[doc_id]} == {len(expected)}
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
