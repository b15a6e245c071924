"""Small documents that the tests build, odd rows included."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts, or from (doc_id, text, lang, source) rows."""

    def build(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in full], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """NULLs in every column but the id, an empty and a very long text, repeated rows."""
    return make_docs(
        [
            (0, None, "en", "web"),
            (1, "", None, "web"),
            (2, "one two three. " * 20_000, "en", None),
            (3, "The same row.\nThe same row.", "en", "web"),
            (3, "The same row.\nThe same row.", "en", "web"),
            (4, "   \t\n ", None, None),
            (5, "über naïve \U0001f600 text", "de", "web"),
        ]
    )
