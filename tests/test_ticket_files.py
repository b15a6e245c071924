"""Row changes that rewrite single files of the ticket table. Tickets are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.operators import changes as C
from boxoffice.plans import ticket_files as TF
from tables_for_tests import rows_of


@pytest.fixture
def table(spark):
    """Four files of tickets, some without a price, one without an id and one stored twice."""
    rows = [(k, 1, 1, None, None if k % 50 == 0 else 100 + k, k) for k in (*range(400), 7)]
    tickets = spark.createDataFrame([*rows, (None, 1, 1, None, 5, 1)], S.TICKETS)
    folder = tempfile.mkdtemp(prefix="boxoffice-files-")
    # Small tables end up in one file unless partitions keep their number.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    TF.create(spark, tickets, folder)
    yield tickets, folder
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def paths(spark, folder, version=None):
    return {r["path"] for r in TF.files_of(spark, folder, version).collect()}


def test_changing_one_ticket_replaces_one_file(spark, table):
    tickets, folder = table
    assert rows_of(TF.read_tickets(spark, folder).collect()) == rows_of(tickets.collect())
    condition, assigned = F.col("id_ticket") == 123, {"price": F.col("price") + 1}
    found = TF.update_where(spark, folder, condition, assigned)
    assert rows_of(found.collect()) == rows_of(C.update_where(tickets, condition, assigned).collect())
    assert len(paths(spark, folder, 1)) > 2 and len(paths(spark, folder, 1) - paths(spark, folder, 2)) == 1
    assert rows_of(TF.read_tickets(spark, folder, 1).collect()) == rows_of(tickets.collect())


def test_deletes_keep_rows_where_the_condition_is_unknown(spark, table):
    tickets, folder = table
    condition = F.col("price") > 300
    found = TF.delete_where(spark, folder, condition)
    assert rows_of(found.collect()) == rows_of(C.delete_where(tickets, condition).collect())
    TF.delete_where(spark, folder, F.col("price") < 0)
    assert TF.last_version(spark, folder) == 2


def test_lookup_opens_only_files_that_can_hold_the_ids(spark, table, monkeypatch):
    tickets, folder = table
    ids = spark.createDataFrame([(7,), (8,), (8,), (-3,), (None,)], "id_ticket bigint")
    found = TF.lookup(spark, folder, ids)
    assert [r["id_ticket"] for r in found.orderBy("id_ticket").collect()] == [7, 7, 8]
    assert len(found.inputFiles()) < len(paths(spark, folder))
    monkeypatch.setattr(TF, "IDS_BY_RANGE", 1)
    assert rows_of(TF.lookup(spark, folder, ids).collect()) == rows_of(found.collect())


def test_deleting_everything_leaves_an_empty_version(spark, table):
    _, folder = table
    assert TF.delete_where(spark, folder, F.lit(True)).count() == 0
    assert TF.read_tickets(spark, folder, 1).count() == 402
