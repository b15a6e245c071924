"""Quality rules whose thresholds follow each language and source.

A fixed cutoff on, say, the share of symbols suits one source and ruins
another.  Here every measured share gets a quantile sketch per language and
source.  The sketches merge into one per language and one for all documents,
and each document is held against the fence of its own stratum: the median plus
a multiple of the distance from the median to the upper quartile.  All work is
done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.keys import size_checked
from boxoffice.llm.corpus import staged, words_of

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Shares that rise with poor text: (name, least allowance above the median).
# The allowance keeps ordinary variation in strata whose quartiles coincide.
SHARES = (
    ("symbol_share", 0.05),
    ("capital_share", 0.15),
    ("repeated_line_share", 0.4),
    ("repeated_word_share", 0.2),
)
SPREADS = 6.0  # fence: median + SPREADS * (upper quartile - median)
SKETCH_SIZE = 2000  # items a sketch keeps per level; exact for strata up to this size
LEAST_ROWS = 50  # a stratum with fewer documents takes the fence of its language, then of all




def measure(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each whole text.

    ``n_repeat_words`` counts the words that lie in a window of five words
    found at least twice in the text; ``n_dup_lines`` the lines with a word that
    equal an earlier line.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\r\x0b\x0c", "")) > 0)
    split = docs.select(
        "doc_id", "lang", "source", words_of(text).alias("words"), lines.alias("lines"),
        F.length(text).alias("n_chars"),
        F.length(F.translate(text, " \t\n\r\x0b\x0c", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    window_hashes = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
        lambda _, i: F.xxhash64(F.slice("words", i + 1, WINDOW)),
    )
    hashed = split.select(
        "*", window_hashes.alias("windows"), F.size("words").cast("long").alias("n_words"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("lines")).alias("n_distinct_lines"),
    ).drop("words", "lines")
    # Windows sorted by hash bring equal ones together; most texts have none and skip the sort.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = hashed.select(
        "*",
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
        .alias("sorted"),
    ).drop("windows")
    equal = F.filter(
        "sorted",
        lambda w, k: ((k > 0) & (F.get("sorted", k - 1)["h"] == w["h"]))
        | F.coalesce(F.get("sorted", k + 1)["h"] == w["h"], F.lit(False)),
    )
    found = in_order.select("*", F.sort_array(F.transform(equal, lambda w: w["at"])).alias("starts")).drop("sorted")
    covered = F.aggregate(
        F.transform("starts", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return found.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
        (F.col("n_lines") - F.col("n_distinct_lines")).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_capitals", "n_lines",
    )


def with_shares(measured: DataFrame) -> DataFrame:
    """Adds the shares of :data:`SHARES`, 0 for a text without words."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return measured.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("n_capitals", "word_chars"),
            "repeated_line_share": share("n_dup_lines", "n_lines"),
            "repeated_word_share": share("n_repeat_words", "n_words"),
        }
    )


def _fences(sketches: DataFrame, keys: list[str], level: str) -> DataFrame:
    """Per stratum its number of documents and the highest share of each kind that passes."""

    def fence(name: str, allowance: float) -> Column:
        median = F.kll_sketch_get_quantile_double(F.col(name), F.lit(0.5))
        upper = F.kll_sketch_get_quantile_double(F.col(name), F.lit(0.75))
        return (median + F.greatest(SPREADS * (upper - median), F.lit(allowance))).alias(name)

    return sketches.select(
        *keys,
        F.struct(
            F.kll_sketch_get_n_double(F.col(SHARES[0][0])).alias("rows"), *[fence(*share) for share in SHARES]
        ).alias(level),
    )


def thresholds(shares: DataFrame) -> DataFrame:
    """The fences of every language and source: ``lang``, ``source``, ``fence``.

    Documents are sketched once, per language and source; the sketches of
    languages and of the whole are merged from these.  A stratum with fewer than
    :data:`LEAST_ROWS` documents takes the fence of its language, a language with
    fewer that of all documents.
    """
    names = [name for name, _ in SHARES]
    by_source = staged(
        shares.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(n, F.lit(SKETCH_SIZE)).alias(n) for n in names]),
        "quality_rules",
    )
    merged = [F.kll_merge_agg_double(n, F.lit(SKETCH_SIZE)).alias(n) for n in names]
    by_lang = _fences(by_source.groupBy("lang").agg(*merged), ["lang"], "of_lang").withColumnRenamed("lang", "_lang")
    overall = _fences(by_source.groupBy(F.lit(1).alias("_one")).agg(*merged), ["_one"], "of_all")
    levels = (
        _fences(by_source, ["lang", "source"], "own")
        .join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(overall), "_one")
    )
    return levels.select(
        "lang", "source",
        F.when(F.col("own.rows") >= LEAST_ROWS, F.col("own"))
        .when(F.col("of_lang.rows") >= LEAST_ROWS, F.col("of_lang"))
        .otherwise(F.col("of_all"))
        .alias("fence"),
    )


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measures every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) and tells whether it passes.

    ``base_failed`` marks texts of fewer than ten words and texts with more
    than a fifth of their words in repeated five-word windows.  ``failed_rules``
    names the shares above the fence of the document's language and source;
    ``kept`` is true when neither applies.  NULL and empty texts have no words
    and fail; a NULL language or source is a stratum of its own; repeated rows
    get the same verdict each.
    """
    measured = staged(measure(docs), "quality_rules")
    shares = with_shares(measured)
    fences = size_checked(thresholds(shares).withColumnsRenamed({"lang": "_lang", "source": "_source"}))
    same_stratum = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    failed = F.array_compact(
        F.array(*[F.when(F.col(n) > F.col(f"fence.{n}"), F.lit(n)) for n, _ in SHARES])
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        shares.join(fences, same_stratum)
        .withColumns({"failed_rules": failed, "base_failed": base_failed})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_lang", "_source", "fence", "n_capitals", "n_lines")
    )
