"""The pipeline drops what it should and keeps the documents' columns up to the last stage."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")
def test_stages_on_built_documents(spark, make_docs, tmp_path):
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(90)) + "." for _ in range(120)]
    junk = ["!! ".join(t.split()).upper() for t in texts[:40]]
    docs = make_docs([*texts, *junk, *texts[:30]])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    good = (F.col("id") < 120) | (F.col("id") >= 160)
    labels = spark.range(190).select(F.col("id").alias("doc_id"), good.cast("int").alias("quality"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted({r["doc_id"] for r in docs.select("doc_id").collect()}))
    assert kept[0] == [*range(120), *range(160, 190)]
    assert kept[1] == kept[2] == list(range(120))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == set(kept[3])


def test_near_copies_of_odd_rows(spark, odd_docs):
    rows = corpus_pipeline.keep_one_of_near_copies(spark, odd_docs, "").collect()
    assert sorted(r["doc_id"] for r in rows) == [0, 1, 2, 3, 4, 5]


def test_ids_play_no_part_in_what_near_copies_lose(spark, make_docs):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    ids = [None, None, None, 5, 5, 6]
    rows = [*zip(ids, texts), (None, texts[0]), (None, texts[0]), (9, texts[1] + " more"), (None, None), (None, "")]
    docs = make_docs([(*r, "en", "web") for r in rows])
    found = [r["text"] for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    assert len(found) == 8
    assert {(text or "")[:2] for text in found} == {"", "a0", "b0", "c0", "d0", "e0", "f0"}
