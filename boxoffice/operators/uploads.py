"""Box-office upload lines: conversion, validation and the accepted tickets.

An upload line carries ``src_file`` and ``line_no`` and the six ticket
values as text.  :func:`conform` converts every line and lists the columns
that failed to convert, :func:`assess` applies the ticket rules to a
converted batch, and :func:`accepted_tickets` keeps the lines that pass.

Lookups against stored tables go from the big table to the batch: the
stored ids are semi-joined with the batch's distinct ids, which are
broadcast when counting shows they are few, so a large ticket or customer
table is scanned once and never shuffled whole.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.functions.convert import clean_text, to_date, to_integer
from boxoffice.functions.keys import size_checked, size_checked_together
from boxoffice.operators.sales import ticket_cinema

# Converted column, its type, in the order failures are listed.
CONVERSIONS = (
    ("id_ticket", "bigint"),
    ("id_customer", "bigint"),
    ("id_session", "bigint"),
    ("buy_time", "date"),
    ("price", "int"),
    ("place", "int"),
)
NOT_NULL = ("id_ticket", "id_customer", "id_session", "price", "place")
RULE_ORDER = ("convert", "not_null", "date", "foreign_key", "primary_key")


def conform(uploads: DataFrame) -> DataFrame:
    """Every upload line with typed values and ``failed``, the columns that did not convert.

    A failed value becomes NULL; NULL or empty text is not a failure.  No
    range rule is applied here.
    """
    text = {c: clean_text(F.col(c)) for c, _ in CONVERSIONS}
    typed = {
        c: (to_date(text[c]) if t == "date" else to_integer(text[c], t)).alias(c)
        for c, t in CONVERSIONS
    }
    failed = F.filter(
        F.array(*[F.when(text[c].isNotNull() & typed[c].isNull(), F.lit(c)) for c, _ in CONVERSIONS]),
        lambda x: x.isNotNull(),
    )
    return uploads.select("src_file", "line_no", *typed.values(), failed.alias("failed"))


def _known(stored: DataFrame, column: str, wanted: DataFrame, flag: str) -> DataFrame:
    """Distinct ``wanted`` values of ``column`` present in ``stored``, flagged true."""
    return stored.select(column).join(wanted, column, "left_semi").distinct().withColumn(flag, F.lit(True))


def assess(
    converted: DataFrame,
    tickets: DataFrame,
    viewers: DataFrame,
    screenings: DataFrame,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Adds ``failed_rules`` (in rule order, each once) and ``accepted`` to a converted batch.

    Rules: convert, not_null, date (1900-01-01 to ``as_of``), foreign_key
    (customer and screening exist) and primary_key (the id is not stored and
    no other batch row holds it).
    """
    limit = F.lit(as_of) if as_of is not None else F.current_date()
    held = (
        converted.filter(F.col("id_ticket").isNotNull())
        .groupBy("id_ticket")
        .agg(F.count(F.lit(1)).alias("_holders"))
    )
    customers, sessions, ids = size_checked_together(
        [converted.select(c).filter(F.col(c).isNotNull()).distinct() for c in ("id_customer", "id_session", "id_ticket")]
    )
    flagged = (
        converted.join(_known(viewers, "id_customer", customers, "_customer"), "id_customer", "left")
        .join(_known(screenings, "id_session", sessions, "_session"), "id_session", "left")
        .join(_known(tickets, "id_ticket", ids, "_stored"), "id_ticket", "left")
        .join(held, "id_ticket", "left")
    )
    no = F.lit(False)
    fails = {
        "convert": F.size("failed") > 0,
        "not_null": reduce(operator.or_, [F.col(c).isNull() for c in NOT_NULL]),
        "date": F.coalesce((F.col("buy_time") < F.lit(S.EARLIEST_DATE)) | (F.col("buy_time") > limit), no),
        "foreign_key": (F.col("id_customer").isNotNull() & F.col("_customer").isNull())
        | (F.col("id_session").isNotNull() & F.col("_session").isNull()),
        "primary_key": F.col("id_ticket").isNotNull()
        & (F.coalesce("_stored", no) | (F.coalesce("_holders", F.lit(0)) >= 2)),
    }
    rules = F.filter(F.array(*[F.when(fails[r], F.lit(r)) for r in RULE_ORDER]), lambda x: x.isNotNull())
    return flagged.withColumn("failed_rules", rules).withColumn("accepted", F.size("failed_rules") == 0).drop(
        "_customer", "_session", "_stored", "_holders"
    )


def validate_batch(uploads: DataFrame, tickets: DataFrame, viewers: DataFrame, screenings: DataFrame, as_of=None) -> DataFrame:
    """``(src_file, line_no, accepted, failed)`` for every upload row, repeats included."""
    assessed = assess(conform(uploads), tickets, viewers, screenings, as_of)
    return assessed.select("src_file", "line_no", "accepted", F.col("failed_rules").alias("failed"))


def distinct_lines(uploads: DataFrame) -> DataFrame:
    """Upload lines with exact re-sends (same file and line number) counted once."""
    return uploads.dropDuplicates(["src_file", "line_no"])


def accepted_tickets(uploads: DataFrame, tickets: DataFrame, viewers: DataFrame, screenings: DataFrame, as_of=None) -> DataFrame:
    """Typed ticket rows of the distinct upload lines that pass every rule."""
    assessed = assess(conform(distinct_lines(uploads)), tickets, viewers, screenings, as_of)
    return assessed.filter("accepted").select(*S.TICKET_COLUMNS)


def _clean_sql(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _conform_sql() -> str:
    months = ", ".join(f"'{m}'" for m in ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"))
    dmy = "'^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$'"
    cols = []
    for c, t in CONVERSIONS:
        if t == "date":
            month = f"list_position([{months}], upper(regexp_extract(t_{c}, {dmy}, 2)))"
            expr = (
                f"CASE WHEN regexp_matches(t_{c}, {dmy}) AND {month} > 0 THEN "
                f"try_cast(regexp_extract(t_{c}, {dmy}, 3) || '-' || lpad(CAST({month} AS VARCHAR), 2, '0') || '-' || "
                f"lpad(regexp_extract(t_{c}, {dmy}, 1), 2, '0') AS DATE) "
                f"WHEN regexp_matches(t_{c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(t_{c} AS DATE) END"
            )
        else:
            typ = "BIGINT" if t == "bigint" else "INTEGER"
            expr = f"CASE WHEN regexp_matches(t_{c}, '^[+-]?[0-9]+$') THEN try_cast(t_{c} AS {typ}) END"
        cols.append((c, expr))
    texts = ", ".join(f"{_clean_sql(c)} AS t_{c}" for c, _ in CONVERSIONS)
    typed = ", ".join(f"{e} AS {c}" for c, e in cols)
    failed = "list_filter([" + ", ".join(
        f"CASE WHEN t_{c} IS NOT NULL AND {c} IS NULL THEN '{c}' END" for c, _ in CONVERSIONS
    ) + "], lambda x: x IS NOT NULL)"
    return (
        f"WITH t AS (SELECT src_file, line_no, {texts} FROM {{source}}),\n"
        f"typed AS (SELECT *, {typed} FROM t)\n"
        f"SELECT src_file, line_no, id_ticket, id_customer, id_session, buy_time, price, place, {failed} AS failed FROM typed"
    )


CONFORM_TABLE_SQL = _conform_sql().replace("{source}", "ticket_uploads") + "\n"


def _assess_sql(source: str) -> str:
    return f"""
WITH c AS ({_conform_sql().replace("{source}", source)}),
held AS (SELECT id_ticket, count(*) AS n FROM c WHERE id_ticket IS NOT NULL GROUP BY id_ticket),
j AS (
  SELECT c.*, list_filter([
    CASE WHEN len(failed) > 0 THEN 'convert' END,
    CASE WHEN id_ticket IS NULL OR id_customer IS NULL OR id_session IS NULL OR price IS NULL OR place IS NULL
         THEN 'not_null' END,
    CASE WHEN buy_time < DATE '1900-01-01' OR buy_time > DATE '2025-01-01' THEN 'date' END,
    CASE WHEN (id_customer IS NOT NULL AND id_customer NOT IN (SELECT id_customer FROM viewers WHERE id_customer IS NOT NULL))
           OR (id_session IS NOT NULL AND id_session NOT IN (SELECT id_session FROM screenings WHERE id_session IS NOT NULL))
         THEN 'foreign_key' END,
    CASE WHEN id_ticket IS NOT NULL AND (id_ticket IN (SELECT id_ticket FROM tickets WHERE id_ticket IS NOT NULL)
           OR (SELECT n FROM held h WHERE h.id_ticket = c.id_ticket) >= 2) THEN 'primary_key' END
  ], lambda x: x IS NOT NULL) AS failed_rules
  FROM c)
"""


VALIDATE_BATCH_SQL = _assess_sql("ticket_uploads") + "SELECT src_file, line_no, len(failed_rules) = 0 AS accepted, failed_rules AS failed FROM j\n"

INGEST_TICKET_UPLOADS_SQL = (
    _assess_sql("(SELECT DISTINCT ON (src_file, line_no) * FROM ticket_uploads)")
    + "SELECT id_ticket, id_customer, id_session, buy_time, price, place FROM j WHERE len(failed_rules) = 0\n"
)


def lookup_tickets(db: Mapping[str, DataFrame], ids: DataFrame, strict: bool = False) -> DataFrame:
    """Whether the ticket ids of ``ids`` are sold, and at which venue: ``(id_ticket, known, id_cinema)``.

    The venue is NULL for unknown tickets and for those that reach no existing
    venue; ``strict`` raises :class:`LookupError` when there are any.
    """
    wanted = ids.select("id_ticket").where("id_ticket IS NOT NULL").distinct()
    sold = db["tickets"].join(size_checked(wanted), "id_ticket", "left_semi")
    places = {name: db[name] for name in ("screenings", "halls", "cinemas")}
    found = ticket_cinema({"tickets": sold, **places}).withColumn("known", F.lit(True))
    result = wanted.join(found, "id_ticket", "left").select("id_ticket", F.coalesce("known", F.lit(False)).alias("known"), "id_cinema")
    if strict:
        missing = result.where("id_cinema IS NULL").agg(F.count(F.lit(1)).alias("n"), F.min("id_ticket").alias("first")).first()
        if missing["n"]:
            raise LookupError(f"{missing['n']} tickets without a venue, the first is {missing['first']}")
    return result


LOOKUP_TICKETS_SQL = f"""
WITH asked AS (SELECT DISTINCT id_ticket FROM ({CONFORM_TABLE_SQL}) WHERE id_ticket IS NOT NULL)
SELECT a.id_ticket, count(t.id_ticket) > 0 AS known, max(c.id_cinema) AS id_cinema
FROM asked a LEFT JOIN tickets t ON a.id_ticket = t.id_ticket
LEFT JOIN (screenings s JOIN halls h ON s.id_hall = h.id_hall JOIN cinemas c ON h.id_cinema = c.id_cinema)
  ON t.id_session = s.id_session
GROUP BY a.id_ticket
"""
