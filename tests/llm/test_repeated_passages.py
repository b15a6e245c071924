"""Passages pasted into several documents: found wherever they stand, kept once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from boxoffice.llm.repeated_passages import remove_repeated_passages


def sentences(draw: random.Random, n: int) -> str:
    return " ".join(
        " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(draw.randint(4, 9))).capitalize() + "."
        for _ in range(n)
    )


def test_a_passage_stays_in_the_first_document_only(make_docs):
    draw = random.Random(1)
    passage = sentences(draw, 10)
    own = [(sentences(draw, 5), sentences(draw, 5)) for _ in range(40)]
    docs = make_docs([f"{a} {passage.upper() if i % 2 else passage}\n{b}" for i, (a, b) in enumerate(own)]).repartition(5)
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in remove_repeated_passages(docs).collect():
        first, last = own[r["doc_id"]]
        assert (passage.lower() in r["text"].lower()) == (r["doc_id"] == 0)
        assert r["text"].startswith(first) and r["text"].endswith(last)
        assert r["n_chars"] == len(r["text"])
        taken = sum(s["end"] - s["start"] for s in r["removed"])
        assert taken == len(before[r["doc_id"]]) - len(r["text"])


def test_short_repeats_inside_lines_and_distinct_texts_stay(make_docs):
    draw = random.Random(2)
    texts = [f"{sentences(draw, 6)} All rights are reserved by the owner. {sentences(draw, 6)}\nThe end." for _ in range(20)]
    rows = remove_repeated_passages(make_docs(texts)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == dict(enumerate(texts))
    assert all(r["removed"] == [] for r in rows)


def test_a_short_line_stays_where_it_came_first(make_docs):
    draw = random.Random(2)
    line = "All rights, if any, are reserved by the owner.\n"
    own = [(sentences(draw, 6) + "\n", sentences(draw, 6)) for _ in range(20)]
    # Half of the documents have no id, and they rank first.
    docs = make_docs([(None if i % 2 else i, f"{a}{line}{b}{chr(10)}{line}", "en", "web") for i, (a, b) in enumerate(own)])
    rows = remove_repeated_passages(docs.repartition(3)).collect()
    assert sorted(r["text"].replace(line, "") for r in rows) == sorted(f"{a}{b}\n" for a, b in own)
    assert [r["doc_id"] for r in rows for _ in range(r["text"].count(line))] == [None]


def test_a_passage_without_punctuation_inside_lines(make_docs):
    draw = random.Random(4)
    words = lambda n: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))
    passage = words(100)
    docs = make_docs([f"{words(9 + i)} {passage} {words(12)}" for i in range(12)])
    middle = " ".join(passage.split()[15:-15])
    rows = remove_repeated_passages(docs).collect()
    assert [r["doc_id"] for r in rows if middle in r["text"]] == [0]
    assert all(len(r["text"].split()) < 60 for r in rows if r["doc_id"])


def test_odd_rows(odd_docs):
    docs = odd_docs.withColumns({"removed": F.lit("x"), "places": F.lit(1)})
    result = remove_repeated_passages(docs)
    assert result.columns == [*odd_docs.columns, "places", "removed"]
    rows = {r["doc_id"]: r for r in result.collect()}
    assert rows[0]["text"] is None and rows[1]["text"] == "" and rows[4]["text"] == "   \t\n "
    assert rows[3]["text"] == "The same row.\nThe same row."
    assert result.count() == 7
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0
