"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run``
applies them in order, writing each result and reading it back for the next, so
a lost executor costs a re-read of one stage's input at most.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.corpus import read_table, staged
from boxoffice.llm.mixing import mix_sources
from boxoffice.llm.near_duplicates import near_duplicate_groups, row_key
from boxoffice.llm.packing import pack_documents
from boxoffice.llm.quality_model import fit_quality_model
from boxoffice.llm.queries import GOOD_SCORE, VOCABULARY
from boxoffice.llm.repeated_passages import remove_repeated_passages


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier, fitted on the folder's labels, rejects."""
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) >= GOOD_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles agree to 80 % or more.

    Of repeated rows one stays as well.  The texts alone decide: ids may be missing
    or shared.  Documents without words resemble nothing and all stay.
    """
    groups = near_duplicate_groups(docs, words=5, percent=80).where("kept AND component IS NOT NULL")
    kept = groups.select(F.col("row_key").alias("_key"), F.col("component").alias("_component")).distinct()
    first = docs.withColumn("_key", row_key()).join(kept, "_key").dropDuplicates(["_component"])
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return first.select(*docs.columns).union(docs.where(~has_words))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out the passages that an earlier document holds already."""
    return remove_repeated_passages(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents so that each source's share follows the square root of its size."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences of like cost."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
