"""A text-quality classifier that is a sum of lookup tables.

Each text gives a dozen simple measures.  Every measure is cut into bins, and
boosting goes round the measures again and again, each time fitting a shallow
tree to what the sum does not yet explain and adding it to the measure's table.
Pairs of measures that still explain something together then get tables of
their own.  A text's score is read off by adding one entry of each table.

The tables are fitted on a bounded sample of labelled texts, of which only the
measures reach the driver; scoring covers every text, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "symbol_share", "capital_share", "digit_share", "mark_share",
    "exclamation_share", "non_ascii_share", "distinct_words", "distinct_pairs", "repeated_lines", "words_per_line",
)

SAMPLE_ROWS = 20_000  # labelled texts the tables are fitted on, at most
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS = 150, 50
PAIRS = 6
RATE = 0.1
LEAF_ROWS = 5.0


def measure_text(text: str | None) -> tuple[float, ...]:
    """The values of :data:`FEATURES` for one whole text; NULL counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in map(bytes.strip, raw.split(b"\n")) if line]
    n, size = len(words), max(1, sum(map(len, words)))

    def share(characters: bytes) -> float:
        return (len(raw) - len(raw.translate(None, characters))) / size

    return (
        float(np.log1p(n)),
        size / max(1, n),
        share(b"#*$%&|<>"),
        share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        share(b"0123456789"),
        share(b".,;:?"),
        share(b"!"),
        share(bytes(range(128, 256))),
        len(set(words)) / max(1, n),
        len(set(zip(words, words[1:]))) / max(1, n - 1),
        1 - len(set(lines)) / max(1, len(lines)),
        n / max(1, len(lines)),
    )


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Steps that fit ``slope / weight`` over a grid of bins, split at most ``depth`` times along any axis."""
    best, total, mass = 0.0, slope.sum(), weight.sum()
    cut = None
    for axis in range(slope.ndim) if depth else ():
        rest = tuple(a for a in range(slope.ndim) if a != axis)
        left, left_mass = np.cumsum(slope.sum(axis=rest))[:-1], np.cumsum(weight.sum(axis=rest))[:-1]
        gain = left**2 / (left_mass + 1) + (total - left) ** 2 / (mass - left_mass + 1) - total**2 / (mass + 1)
        gain[(left_mass < LEAF_ROWS / 10) | (mass - left_mass < LEAF_ROWS / 10)] = 0
        if gain.size and gain.max() > best:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return np.full(slope.shape, total / (mass + 1))
    axis, at = cut
    parts = zip(np.split(slope, [at], axis), np.split(weight, [at], axis))
    return np.concatenate([shallow_tree(s, w, depth - 1) for s, w in parts], axis)


@dataclass
class QualityModel:
    """Lookup tables over binned measures; without any, each text scores the sample's share of good texts."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def _cells(self, values: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The fine and the coarse bin of every value, per measure."""
        fine = [np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(self.edges)]
        return fine, [b * PAIR_BINS // (len(e) + 1) for b, e in zip(fine, self.edges)]

    def _at(self, key: tuple[int, ...], fine: list[np.ndarray], coarse: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        return (fine[key[0]],) if len(key) == 1 else tuple(coarse[k] for k in key)

    def probability(self, values: np.ndarray) -> np.ndarray:
        """The probability that a text is good, from a row of measures per text."""
        total = np.full(len(values), self.base)
        fine, coarse = self._cells(values)
        for key, table in self.tables.items():
            total += table[self._at(key, fine, coarse)]
        return 1 / (1 + np.exp(-total))

    def fit(self, values: np.ndarray, good: np.ndarray) -> QualityModel:
        """Boosts the tables, first one per measure, then those of the pairs that help most."""
        self.edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
        fine, coarse = self._cells(values)
        total = np.full(len(values), self.base)

        def sums(key: tuple[int, ...], shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            at = np.ravel_multi_index(self._at(key, fine, coarse), shape)
            size = int(np.prod(shape))
            slope, weight = np.bincount(at, good - p, size), np.bincount(at, p * (1 - p), size)
            return slope.reshape(shape), weight.reshape(shape)

        def boost(keys: list[tuple[int, ...]], rounds: int) -> None:
            for key in keys:
                shape = (len(self.edges[key[0]]) + 1,) if len(key) == 1 else (PAIR_BINS,) * 2
                self.tables[key] = np.zeros(shape)
            for _ in range(rounds):
                for key in keys:
                    step = RATE * shallow_tree(*sums(key, self.tables[key].shape), depth=2)
                    self.tables[key] += step
                    total[:] += step[self._at(key, fine, coarse)]

        def gain(key: tuple[int, ...]) -> float:
            slope, weight = sums(key, (PAIR_BINS,) * 2)
            return float((shallow_tree(slope, weight, depth=2) * slope).sum())

        boost([(k,) for k in range(len(self.edges))], ROUNDS)
        pairs = sorted(combinations(range(len(self.edges)), 2), key=gain, reverse=True)[:PAIRS]
        boost(pairs, PAIR_ROUNDS)
        return self

    def score(self, text: Column) -> Column:
        """The probability that a text is good, as a column."""

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                values = np.array([measure_text(t) for t in texts], dtype=float).reshape(len(texts), len(FEATURES))
                yield pd.Series(self.probability(values))

        return probability(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fits the tables on ``docs`` (``doc_id``, ``text``) labelled by ``labels`` (``doc_id``, ``quality`` 1 or 0).

    At most ``sample_rows`` labels are used, those with the smallest hash of
    their id.  Rows with a NULL id or label are left out.  When no label
    matches a document, nothing speaks against any text and all score 1.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select("doc_id", F.col("quality").cast("double").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "good")
        .limit(sample_rows)
    )
    measures = F.pandas_udf(lambda texts: pd.Series([list(measure_text(t)) for t in texts]), "array<double>")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("good", measures("text").alias("values"))
        .collect()
    )
    good = np.array([r["good"] for r in rows])
    share = np.clip((good.sum() + 1) / (len(good) + 1), 1e-6, 1 - 1e-6) if rows else 1.0
    model = QualityModel(float(np.log(share) - np.log1p(-share)) if rows else np.inf)
    return model.fit(np.array([r["values"] for r in rows]), good) if 0 < good.sum() < len(good) else model
