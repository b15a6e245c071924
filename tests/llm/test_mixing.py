"""Repetition counts, shares and determinism of the source mix."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxoffice.llm.mixing import first_step, mix_sources, poisson_steps


def test_cumulative_poisson_probabilities(spark):
    means = spark.createDataFrame([(0.3,), (4.0,), (900.0,), (1e6,)], "mean double")
    means = means.withColumn("first", first_step(F.col("mean")))
    for mean, first, steps in means.select("*", poisson_steps("mean", "first")).collect():
        terms = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(int(mean) + 1)]
        assert steps[-1] == pytest.approx(1.0, abs=1e-7)
        assert steps[int(mean) - first] == pytest.approx(math.fsum(terms), rel=1e-7)
        assert len(steps) < 30 * math.sqrt(mean) + 50


def test_sources_reach_their_target_share(make_docs):
    docs = make_docs([(i, "x" * 99, "en", "big" if i % 10 else "small") for i in range(20_000)])
    mixed = mix_sources(docs, weights={"big": 1, "small": 1})
    rows = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert rows["big"] == pytest.approx(10_000, rel=0.05)
    assert rows["small"] == pytest.approx(10_000, rel=0.05)


def test_repetitions_are_numbered_and_repeatable(make_docs):
    docs = make_docs([f"text {i}" for i in range(500)])
    runs = [[tuple(r) for r in mix_sources(docs, budget=3.0).select("doc_id", "repetition").collect()] for _ in range(2)]
    assert sorted(runs[0]) == sorted(runs[1])
    times = Counter(doc for doc, _ in runs[0])
    assert sorted(runs[0]) == [(d, k) for d in sorted(times) for k in range(times[d])]
    assert 2.7 < len(runs[0]) / 500 < 3.3


def test_each_document_is_drawn_by_its_own_hash(make_docs):
    docs = make_docs([(i if i % 2 else None, f"text {i}", "en", "web") for i in range(800)])
    expected = Counter()
    document = F.xxhash64(F.lit(17), "doc_id", "text")
    for text, number in docs.select("text", document).collect():
        draw, k, term = ((number % 2**64) >> 11) / 2**53, 0, math.exp(-2.0)
        total = term
        while total <= draw:
            k += 1
            term *= 2.0 / k
            total += term
        expected[text] = k
    found = Counter(r["text"] for r in mix_sources(docs, budget=2.0).collect())
    assert found == +expected
    without_id = sum(n for text, n in found.items() if int(text.split()[1]) % 2 == 0)
    assert 650 < without_id < 950


def test_odd_rows_and_clashing_columns(odd_docs):
    mixed = mix_sources(odd_docs.withColumns({"rate": F.lit("x"), "steps": F.lit(1), "doc": F.lit(2)}), budget=20.0)
    assert mixed.columns == [*odd_docs.columns, "steps", "doc", "repetition", "rate", "shuffle_key"]
    rows = mixed.collect()
    same = [r for r in rows if r["doc_id"] == 3]
    assert {r["source"] for r in rows} == {"web", None}
    assert len(same) % 2 == 0
    assert mix_sources(odd_docs.limit(0)).count() == 0
    assert mix_sources(odd_docs, weights={"elsewhere": 1}).count() == 0
