"""Measures against a plain Python count; thresholds that follow their stratum."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from boxoffice.llm.quality_rules import apply_quality_rules


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_match_a_plain_count(make_docs, odd_docs):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["a", "b#", "c\n", "\td", "e|"]) for _ in range(draw.randint(0, 60))) for _ in range(80)]
    docs = make_docs(texts).union(odd_docs)
    expected = sorted((r["doc_id"], *counted(r["text"])) for r in docs.collect())
    measures = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = apply_quality_rules(docs.withColumns({"words": F.lit(1), "kept": F.lit("x")})).select(*measures).collect()
    assert sorted(map(tuple, rows)) == expected


def test_a_threshold_follows_its_source(make_docs):
    draw = random.Random(6)

    def text(symbols: float) -> str:
        return " ".join(f"w{draw.randint(0, 9999)}" + "#" * (draw.random() < symbols) for _ in range(100))

    prose = [(i, text(0.0), "en", "prose") for i in range(100)]
    notation = [(100 + i, text(0.3 + i % 7 / 20), "en", "notation") for i in range(100)]
    strays = [(200, text(0.5), "en", "prose"), (201, text(0.5), "en", "notation"), (202, text(0.0), None, None)]
    kept = {r["doc_id"]: r["kept"] for r in apply_quality_rules(make_docs(prose + notation + strays)).collect()}
    assert all(kept[i] for i in range(200))
    assert (kept[200], kept[201], kept[202]) == (False, True, True)


def test_base_rules_and_empty_input(odd_docs):
    rows = {r["doc_id"]: r for r in apply_quality_rules(odd_docs).collect()}
    assert all(rows[i]["base_failed"] and not rows[i]["kept"] for i in (0, 1, 2, 4, 5))
    assert apply_quality_rules(odd_docs.limit(0)).count() == 0
