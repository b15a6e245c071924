"""Text exports of the stored tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from boxoffice import schema as S
from boxoffice.operators.exports import typed_rows
from boxoffice.plans import jobs as J


def _texts(spark, table, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.SCHEMAS[table].fieldNames()))


def test_times_convert_only_when_real(spark):
    # Made-up export lines.
    rows = [
        ("1", "5", "7", "2021-03-4 09:05:00"), (" 2 ", "5", "", "  2021-3-04 23:59:59 "), ("3", "5", "7", "2021-02-31 10:00:00"),
        ("4", "5", "7", "2021-03-04 24:30:00"), ("5", "x", "7", "2021-03-04"), ("6", None, None, None),
    ]
    got = {r.original.id_session.strip(): r for r in typed_rows(_texts(spark, "screenings", rows), "screenings").collect()}
    assert (got["1"].film_start, got["1"].failed) == (dt.datetime(2021, 3, 4, 9, 5), [])
    assert (got["2"].id_session, got["2"].id_film, got["2"].film_start) == (2, None, dt.datetime(2021, 3, 4, 23, 59, 59))
    assert [got[n].failed for n in "3456"] == [["film_start"], ["film_start"], ["id_hall", "film_start"], []]


def test_dates_are_converted_without_formatting_or_rewriting_text(spark):
    # A made-up export line. These functions cost far more per row than all other steps of the load.
    typed = typed_rows(_texts(spark, "films", [("1", "Dawn", "\t7-OCT-2020 ", "95", "drama", "12")]), "films")
    good = typed.where("size(failed) = 0")
    assert good.first().start == dt.date(2020, 10, 7)
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert "format_string" not in plan and "regexp_replace" not in plan


def test_all_tables_are_loaded_with_their_types(spark):
    # Made-up export lines: one good row per table and one film with an impossible date.
    rows = {
        "cinemas": [("1", " Aurora ", None)], "halls": [("2", "1", "3", "40", "vip")],
        "films": [("3", "Dawn", "7-oct-2020", "95", "drama", "12"), ("4", "Dusk", "31-FEB-2020", "95", "drama", "12")],
        "screenings": [("5", "2", "3", "2021-01-02 10:00:00")], "viewers": [("6", "30", "Ann")],
        "tickets": [("7", "6", "5", "2021-01-01", "300", "9")], "reviews": [("6", "3", "8", "")],
    }
    out = tempfile.mkdtemp(prefix="boxoffice-exports-")
    loaded = J.ingest_text_tables(spark, {t: _texts(spark, t, r) for t, r in rows.items()}, out)
    assert {t: df.schema == S.SCHEMAS[t] for t, df in loaded.items()} == dict.fromkeys(S.STORED_TABLES, True)
    assert [tuple(r) for r in loaded["films"].collect()] == [(3, "Dawn", dt.date(2020, 10, 7), 95, "drama", 12)]
    assert loaded["cinemas"].first().name == " Aurora " and loaded["reviews"].first().review == ""
    bad = spark.read.parquet(os.path.join(out, "quarantine", "films")).collect()
    assert [(r.table_name, r.original.start, r.failed) for r in bad] == [("films", "31-FEB-2020", ["start"])]
