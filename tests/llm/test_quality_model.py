"""Held-out accuracy of the additive classifier, and its answers without labels."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from boxoffice.llm.quality_model import QualityModel, fit_quality_model


def test_pairs_learn_what_single_measures_cannot():
    draw = np.random.default_rng(3)
    values = draw.random((4000, 3))
    good = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = QualityModel(0.0).fit(values[:3000], good[:3000])
    right = (model.probability(values[3000:]) > 0.5) == (good[3000:] == 1)
    assert right.mean() > 0.95


def test_held_out_texts_are_told_apart(spark, make_docs):
    draw = random.Random(4)

    def text(good: bool) -> str:
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(20, 80))]
        return " ".join(words) + "." if good else "!! ".join(words).upper()

    docs = make_docs([text(i % 3 > 0) for i in range(600)])
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 3 > 0).cast("int").alias("quality"))
    model = fit_quality_model(docs, labels.where("doc_id < 400"))
    scored = docs.where("doc_id >= 400").select("doc_id", model.score(F.col("text")).alias("score")).collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 3 > 0) for r in scored)


def test_odd_texts_and_missing_labels(spark, odd_docs):
    labels = spark.createDataFrame([(None, 1), (0, None), (0, 1), (1, 0), (2, 0), (5, 1)], "doc_id long, quality int")
    scores = odd_docs.select(fit_quality_model(odd_docs, labels).score(F.col("text")).alias("s")).toPandas()["s"]
    assert scores.between(0, 1).all()
    unlabelled = fit_quality_model(odd_docs, labels.limit(0))
    assert odd_docs.select(unlabelled.score(F.col("text")).alias("s")).toPandas()["s"].eq(1.0).all()
    assert isinstance(scores, pd.Series)
