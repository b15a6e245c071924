"""Entry points ``(spark, folder) -> DataFrame`` for the text operators.

Each reads its table from ``folder`` whole and applies one operator with the
parameters meant for production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.context_tree import score_documents
from boxoffice.llm.corpus import read_table
from boxoffice.llm.fingerprints import compare_with_next
from boxoffice.llm.lexical_search import rank_documents
from boxoffice.llm.mixing import mix_sources
from boxoffice.llm.near_duplicates import near_duplicate_groups
from boxoffice.llm.ngram_join import ngram_components
from boxoffice.llm.packing import pack_documents
from boxoffice.llm.quality_model import fit_quality_model
from boxoffice.llm.quality_rules import apply_quality_rules
from boxoffice.llm.repeated_passages import remove_repeated_passages
from boxoffice.llm.sharding import shard_documents

VOCABULARY = "byte_bpe_50k.json"  # in the folder that TOKENIZER_DIR names

# Scores from here on count as good.
GOOD_SCORE = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in four, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated until each source's share follows the square root of its size, in random order."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of eight shards of nearly equal bytes; equal texts share a shard."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=8)
    return placed.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether it passes the rules of its language and source."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to the next document."""
    compared = compare_with_next(read_table(spark, folder, "documents"))
    in_hex = {name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")}
    return compared.withColumns(in_hex)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of 2048, with a checksum of each piece's ids."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds, and where these stood."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select("doc_id", "text", "removed")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: at least 80 % of their pairs of neighbouring words agree."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=2, percent=80).drop("row_key", "component")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a context tree learned from nine tenths of the documents."""
    docs = read_table(spark, folder, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(docs, docs.where(~unseen)).withColumn("held_out", unseen)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to find where items leaked into the corpus."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), top=20)


def documents_sharing_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of those that share at least 85 % of their runs of four words."""
    return ngram_components(read_table(spark, folder, "documents"), words=4, percent=85)
