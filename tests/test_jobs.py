"""Jobs that write tables: what they leave on disk, and the row-change jobs' change records."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from boxoffice.operators import changes as C
from boxoffice.operators import uploads as U
from boxoffice.plans import jobs as J
from boxoffice.plans import month_end as M
from boxoffice.sources.tables import load_catalog
from tables_for_tests import rows_of


def _out() -> str:
    return tempfile.mkdtemp(prefix="boxoffice-job-")


def test_publish_writes_only_readable_tables(spark, sf0001):
    db = load_catalog(spark, sf0001)
    out = _out()
    manifest = {(r.role, r.table_name): r.row_count for r in J.publish_extracts(spark, db, ("viewer", "cashier"), out).collect()}
    assert sorted(os.listdir(os.path.join(out, "viewer"))) == ["cinemas", "films", "halls", "reviews", "screenings"]
    assert "tickets" in os.listdir(os.path.join(out, "cashier"))
    assert "reviews" not in os.listdir(os.path.join(out, "cashier"))
    for (role, table), n in manifest.items():
        assert spark.read.parquet(os.path.join(out, role, table)).count() == n


def test_reports_keep_their_order_on_disk(spark, sf0001):
    db = load_catalog(spark, sf0001)
    out = _out()
    J.box_office_reports(spark, db, out).collect()
    ids = [r.id_cinema for r in spark.read.parquet(os.path.join(out, "reports", "cinema_summary")).collect()]
    assert ids == sorted(ids)


def test_add_cinemas_quarantines_bad_rows(spark):
    # Made-up venues: a repeated id, a missing name and an over-long place.
    batch = spark.createDataFrame(
        [(1, "Aurora", "Omsk"), (2, "Rodina", None), (2, "Rodina 2", None), (3, None, "Tver"),
         (4, "Luch" + " " * 50, "x" * 31), (5, "Mir", "y" * 30 + "   ")],
        "id_cinema bigint, name string, place string",
    )
    out = _out()
    summary = J.add_cinemas(spark, batch, out)
    assert sorted(r.id_cinema for r in summary.collect()) == [1, 5]
    bad = {r.id_cinema: sorted(r.failed) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert bad[3] == ["not_null"] and bad[4] == ["length"] and bad[2] == ["primary_key"]
    # A second batch against the stored venues: id 1 is taken, id 6 is new.
    more = spark.createDataFrame([(1, "Again", None), (6, "Zarya", None)], "id_cinema bigint, name string, place string")
    stored = spark.read.parquet(os.path.join(out, "cinemas"))
    again = J.add_cinemas(spark, more, _out(), cinemas=stored, summary=summary)
    assert sorted(r.id_cinema for r in again.collect()) == [1, 5, 6]


def test_row_changes_record_one_change_per_row(spark):
    tickets = spark.createDataFrame(
        [(1, 1, 1, None, 270, 1), (2, 1, 1, None, 270, 1), (2, 1, 1, None, 270, 1), (3, 1, 1, None, None, 2),
         (4, 1, 1, None, -5, 3)],
        "id_ticket bigint, id_customer bigint, id_session bigint, buy_time date, price int, place int",
    )
    out = _out()
    updated = J.update_where(spark, tickets, F.col("price") == 270, {"price": F.col("price") + 730}, out)
    assert sorted((r.id_ticket, r.price) for r in updated.collect()) == [(1, 1000), (2, 1000), (2, 1000), (3, None), (4, -5)]
    changes = spark.read.parquet(os.path.join(out, "changes")).collect()
    assert len(changes) == 3 and {c.op for c in changes} == {"UPDATE"}
    assert all(c.old_row.price == 270 and c.new_row.price == 1000 for c in changes)
    out = _out()
    kept = J.delete_where(spark, tickets, F.col("price") <= 0, out)
    assert sorted(r.id_ticket for r in kept.collect()) == [1, 2, 2, 3]
    assert [c.old_row.id_ticket for c in spark.read.parquet(os.path.join(out, "changes")).collect()] == [4]


def test_load_catalog_tables_counts_add_up(spark, data_root):
    out = _out()
    report = J.load_catalog_tables(spark, os.path.join(data_root, "odd"), out).collect()
    assert len(report) == 7
    for r in report:
        assert r.repeats_dropped + r.rows_accepted + r.rows_rejected == r.rows_read
        assert spark.read.parquet(os.path.join(out, "tables", r.table_name)).count() == r.rows_accepted


def test_failing_batch_is_refused_whole(spark, odd):
    db = load_catalog(spark, odd)
    out = _out()
    with pytest.raises(J.BatchRejected):
        J.ingest_ticket_uploads(
            spark, db["ticket_uploads"], db["tickets"], db["viewers"], db["screenings"], out, on_error="fail"
        )
    assert not os.path.exists(os.path.join(out, "tickets"))
    assert not os.path.exists(os.path.join(out, "quarantine"))


def test_clean_batch_passes_in_fail_mode(spark, odd):
    db = load_catalog(spark, odd)
    first = _out()
    J.ingest_ticket_uploads(spark, db["ticket_uploads"], db["tickets"], db["viewers"], db["screenings"], first)
    quarantined = spark.read.parquet(os.path.join(first, "quarantine")).select("src_file", "line_no")
    clean = db["ticket_uploads"].join(quarantined, ["src_file", "line_no"], "left_anti")
    appended = J.ingest_ticket_uploads(spark, clean, db["tickets"], db["viewers"], db["screenings"], _out(), on_error="fail")
    assert appended.count() == spark.read.parquet(os.path.join(first, "tickets")).count()


@pytest.mark.parametrize("stop_before", ["tickets", "changes", "ticket_log", "ledger"])
def test_ingest_resumes_after_a_stop(spark, odd, monkeypatch, stop_before):
    db = load_catalog(spark, odd)
    run = [db["ticket_uploads"], db["tickets"], db["viewers"], db["screenings"]]
    whole = J.ingest_ticket_uploads(spark, *run, _out()).collect()
    out = _out()

    def stopping(write):
        def step(df, path, *rest):
            if f"/{stop_before}/" in path:
                raise InterruptedError(path)
            return write(df, path, *rest)

        return step

    with monkeypatch.context() as patch:
        patch.setattr(J, "write", stopping(J.write))
        patch.setattr(J, "stage", stopping(J.stage))
        with pytest.raises(InterruptedError):
            J.ingest_ticket_uploads(spark, *run, out)
    again = J.ingest_ticket_uploads(spark, *run, out).collect()
    assert len(whole) > 0 and sorted(again, key=str) == sorted(whole, key=str)
    assert spark.read.parquet(os.path.join(out, "changes")).count() == len(whole)


def test_two_ingests_number_their_changes_apart(spark, odd):
    db = load_catalog(spark, odd)
    out = _out()
    for part in (F.col("line_no") % 2 == 0, F.col("line_no") % 2 == 1):
        J.ingest_ticket_uploads(
            spark, db["ticket_uploads"].where(part), db["tickets"], db["viewers"], db["screenings"], out,
            role="cashier", last_change_id=1000,
        )
    changes = spark.read.parquet(os.path.join(out, "changes")).select("change_id", "role").collect()
    assert len({c.change_id for c in changes}) == len(changes) > 0
    assert min(c.change_id for c in changes) > 1000 and {c.role for c in changes} == {"cashier"}


def test_validation_separates_lines_or_refuses_them_all(spark, odd):
    db = load_catalog(spark, odd)
    run = [db["ticket_uploads"], db["tickets"], db["viewers"], db["screenings"]]
    out = _out()
    outcome = J.validate_batch(spark, *run, out)
    assert outcome.where("accepted <> (size(failed) = 0)").count() == 0
    assert outcome.count() == db["ticket_uploads"].count()
    assert {"accepted=true", "accepted=false"} <= set(os.listdir(out))
    refused = os.path.join(_out(), "outcome")
    with pytest.raises(J.BatchRejected):
        J.validate_batch(spark, *run, refused, on_error="fail")
    assert not os.path.exists(refused)


def test_feeds_share_a_log_and_log_no_change_twice(spark, odd):
    changes = load_catalog(spark, odd)["ticket_changes"].dropDuplicates(["change_id"])
    out = _out()
    J.append_ticket_log(spark, changes.where("change_id % 2 = 0"), out)
    for again in ("change_id % 2 = 1", "change_id % 2 = 1", "change_id % 3 = 0", "true"):
        log = J.append_ticket_log(spark, changes.where(again), out)
        assert log.count() == changes.count()


def test_row_changes_follow_the_feed(spark, odd):
    db = load_catalog(spark, odd)
    last, out = 10**6, _out()
    J.delete_where(spark, db["tickets"], F.col("price") <= 0, out, role="cashier", last_change_id=last)
    made = spark.read.parquet(os.path.join(out, "changes")).select("change_id", "role").collect()
    assert made and min(c.change_id for c in made) > last and {c.role for c in made} == {"cashier"}


def test_strict_lookup_names_what_is_missing(spark, odd):
    db = load_catalog(spark, odd)
    ids = spark.createDataFrame([(-5,), (-5,), (None,)], "id_ticket bigint")
    assert [tuple(r) for r in U.lookup_tickets(db, ids).collect()] == [(-5, False, None)]
    with pytest.raises(LookupError, match="1 tickets without a venue"):
        U.lookup_tickets(db, ids, strict=True)


def test_closing_months_again_gives_the_same_tables(spark, odd):
    db = load_catalog(spark, odd)
    out = _out()
    first = sorted(M.close_months(spark, db, out).collect())
    months = sorted({r.month for r in first})
    last = f"{months[-1]:%Y-%m}"
    expected = C.apply_changes(db["tickets"], C.screen_changes(C.dedupe_changes(db["ticket_changes"]), db["role_grants"]).where("allowed"))
    assert len(months) > 1 and rows_of(M.tickets_at(spark, db["tickets"], out, last).collect()) == rows_of(expected.collect())
    logged = M.ticket_log(spark, out).count()
    assert sorted(M.close_months(spark, db, out).collect()) == first
    assert M.ticket_log(spark, out).count() == logged > 0


def test_closing_months_over_several_feeds_equals_one_feed(spark, odd):
    db = load_catalog(spark, odd)
    whole, parts = _out(), _out()
    expected = M.close_months(spark, db, whole).collect()
    # Both feeds hold changes of every month, and the second delivers a third of the first again.
    for part in ("change_id % 2 = 0", "change_id % 2 = 1 OR change_id % 3 = 0"):
        found = M.close_months(spark, {**db, "ticket_changes": db["ticket_changes"].where(part)}, parts)
    assert rows_of(found.collect()) == rows_of(expected)
    assert rows_of(M.ticket_log(spark, parts).collect()) == rows_of(M.ticket_log(spark, whole).collect())
    tickets = [rows_of(M.tickets_at(spark, db["tickets"], out, "2024-12").collect()) for out in (parts, whole)]
    assert tickets[0] == tickets[1]
