"""Mixing sources to target weights by repeating documents.

The target weights and the sizes of the sources give each source a mean number
of repetitions.  A document is repeated as often as a Poisson variable with
that mean says, whose uniform draw is a hash of the seed and the document; so
every run, and every retry of a lost task, repeats the same documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from boxoffice.functions.keys import size_checked
from boxoffice.llm.corpus import staged, text_bytes

SOURCES = 100_000  # whose rates travel to all tasks; more are joined by a shuffle


def tempered_weight(size: Column, exponent: float) -> Column:
    """A weight that grows with a source's size to the power ``exponent``: 1 keeps the mix, 0 makes all equal."""
    return F.pow(size.cast("double"), F.lit(exponent))


def first_step(mean: Column) -> Column:
    """The smallest count that a Poisson variable with this mean reaches, as far as doubles tell."""
    return F.greatest(F.lit(0), F.floor(mean - 12 * F.sqrt(mean) - 20)).cast("int")


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_steps(mean: pd.Series, first: pd.Series) -> pd.Series:
    """The cumulative probabilities of ``first``, ``first`` + 1, ... for a Poisson variable, until they reach 1.

    Terms are summed in logarithms, so a large mean does not underflow.
    """

    def steps(m: float, k: int) -> np.ndarray:
        counts = np.arange(k + 1, math.ceil(m + 12 * math.sqrt(m) + 20) + 1)
        start = k * math.log(m) - m - math.lgamma(k + 1)
        return np.cumsum(np.exp(np.cumsum(np.concatenate([[start], math.log(m) - np.log(counts)]))))

    return pd.Series([steps(m, k) for m, k in zip(mean, first)], dtype=object)


def repetition_rates(
    docs: DataFrame, weights: Mapping[str | None, float] | None, exponent: float, budget: float
) -> DataFrame:
    """Mean repetitions per source: ``mix_source``, ``rate``, and the cumulative Poisson probabilities ``steps`` from ``first`` on.

    Sizes are UTF-8 bytes, each text counting one more, over all documents.
    """
    per_source = docs.groupBy(F.col("source").alias("mix_source"))
    sizes = staged(per_source.agg(F.sum(text_bytes(F.col("text")) + 1).alias("size")), "mixing")
    if weights is None:
        weight = tempered_weight(F.col("size"), exponent)
    else:
        weight = F.lit(float(weights.get(None, 0.0)))
        for name, value in weights.items():
            if name is not None:
                weight = F.when(F.col("mix_source") == name, F.lit(float(value))).otherwise(weight)
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("weight").alias("weight"), F.sum("size").alias("size")).first()
    if not total["weight"]:
        return weighed.select("mix_source", F.lit(0.0).alias("rate"), F.lit(0).alias("first"), F.array(F.lit(1.0)).alias("steps")).limit(0)
    rate = F.col("weight") / total["weight"] * (budget * total["size"]) / F.col("size")
    rates = weighed.select("mix_source", rate.alias("rate"))
    rates = rates.where("rate > 0").withColumn("first", first_step(F.col("rate")))
    return staged(rates.withColumn("steps", poisson_steps("rate", "first")), "mixing")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    budget: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """Repeats documents until sources hold their target share of the bytes, in random order.

    ``weights`` gives each source's share (any scale; the key None serves
    sources not named); without it shares follow the sources' sizes to the power
    ``exponent``.  ``budget`` is the size of the mix relative to ``docs``.

    Returns the columns of ``docs`` with ``repetition`` (0, 1, ...), ``rate``
    (the source's mean number of repetitions) and ``shuffle_key``: rows are
    dealt over all partitions by that random key and sorted by it within each;
    columns of those names in ``docs`` are replaced.  A NULL source is a source
    of its own and a NULL text counts as empty.  Documents are told apart by id
    and text, so those without an id are drawn by their texts.  Repeated rows get
    the same number of repetitions; an empty table gives no rows.
    """
    added = {"repetition", "rate", "shuffle_key"}
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in added]
    rates = size_checked(repetition_rates(docs, weights, exponent, budget), limit=SOURCES)
    document = F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text"))
    draw = F.shiftrightunsigned("document", 11) / F.lit(float(1 << 53))
    times = F.col("first") + F.size(F.filter("steps", lambda step: step <= F.col("draw")))
    repeated = (
        docs.select(F.struct("*").alias("doc"))
        .join(rates, F.col("doc.source").eqNullSafe(F.col("mix_source")))
        .withColumn("document", document)
        .withColumn("draw", draw)
        .withColumn("times", times)
        .where("times > 0")
        .select("doc", "document", "rate", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("repetition"))
        .withColumn("shuffle_key", F.xxhash64(F.lit(seed + 1), F.col("document"), F.col("repetition")))
    )
    return (
        repeated.repartition("shuffle_key")
        .sortWithinPartitions("shuffle_key")
        .select(*kept, "repetition", "rate", "shuffle_key")
    )
