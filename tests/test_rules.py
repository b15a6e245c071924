"""Boundaries of the integrity rules: which values pass and which fail."""

from __future__ import annotations

import datetime as dt

from boxoffice import schema as S
from boxoffice.operators import validation as V

AS_OF = dt.date(2025, 1, 1)


def _failures(spark, table, rows, rules=V.ROW_RULES):
    df = spark.createDataFrame(rows, S.SCHEMAS[table])
    return sorted((r.row_key, r.column_name, r.rule) for r in V.row_violations(df, table, rules, AS_OF).collect())


def test_ranges(spark):
    halls = [(1, 1, 0, 10, "base"), (2, 1, 100, 10, "base"), (3, 1, -1, 10, "base"), (4, 1, 101, 10, "base")]
    assert _failures(spark, "halls", halls, ("range",)) == [("3", "hall_num", "range"), ("4", "hall_num", "range")]
    films = [(1, "a", None, 1, None, None), (2, "b", None, 0, None, None)]
    assert _failures(spark, "films", films, ("range",)) == [("2", "duration", "range")]
    reviews = [(1, 1, 0, "x"), (1, 2, 10, "x"), (1, 3, -1, "x"), (1, 4, 11, "x")]
    assert _failures(spark, "reviews", reviews, ("range",)) == [("1:3", "mark", "range"), ("1:4", "mark", "range")]


def test_value_lists_are_case_sensitive(spark):
    halls = [(1, 1, 1, 10, "vip"), (2, 1, 1, 10, None), (3, 1, 1, 10, "VIP")]
    assert _failures(spark, "halls", halls, ("enum",)) == [("3", "specification", "enum")]
    films = [(1, "a", None, 90, "drama", None), (2, "b", None, 90, "western", None), (3, "c", None, 90, "Drama", None)]
    assert _failures(spark, "films", films, ("enum",)) == [("2", "genre", "enum"), ("3", "genre", "enum")]


def test_dates(spark):
    films = [(1, "a", dt.date(1900, 1, 1), 90, None, None), (2, "b", dt.date(1899, 12, 31), 90, None, None),
             (3, "c", None, 90, None, None), (4, "d", dt.date(2030, 5, 1), 90, None, None)]
    assert _failures(spark, "films", films, ("date",)) == [("2", "start", "date")]
    tickets = [(1, 1, 1, AS_OF, 100, 1), (2, 1, 1, AS_OF + dt.timedelta(days=1), 100, 1), (3, 1, 1, None, 100, 1)]
    assert _failures(spark, "tickets", tickets, ("date",)) == [("2", "buy_time", "date")]


def test_lengths_count_letters_and_ignore_trailing_spaces(spark):
    # Made-up venue names of Cyrillic letters.
    forty, forty_one = "Ж" * 40, "Ж" * 41
    cinemas = [(1, forty, None), (2, forty + "   ", None), (3, forty_one, None)]
    assert _failures(spark, "cinemas", cinemas, ("length",)) == [("3", "name", "length")]


def test_not_null(spark):
    reviews = [(1, 1, 5, ""), (1, 2, 5, None)]
    assert _failures(spark, "reviews", reviews, ("not_null",)) == [("1:2", "review", "not_null")]
    tickets = [(1, 1, 1, None, None, 1)]
    assert ("1", "price", "not_null") in _failures(spark, "tickets", tickets, ("not_null",))


def test_keys(spark):
    # Made-up viewers: a NULL id and an id held twice; reviews have no key, so repeats pass.
    tables = {t: spark.createDataFrame([], S.SCHEMAS[t]) for t in S.STORED_TABLES}
    tables["viewers"] = spark.createDataFrame([(None, 20, "a"), (7, 30, "b"), (7, 31, "c"), (8, 40, "d")], S.SCHEMAS["viewers"])
    tables["reviews"] = spark.createDataFrame([(1, 1, 5, "x"), (1, 1, 5, "x")], S.SCHEMAS["reviews"])
    got = sorted(((r.table_name, r.row_key, r.value) for r in V.check_primary_key(tables).collect()), key=repr)
    assert got == sorted([("viewers", "7", "2"), ("viewers", None, None)], key=repr)
