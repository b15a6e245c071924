"""Validation helpers: both join paths of the reference check agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxoffice.functions import keys
from boxoffice.operators import validation as V
from tables_for_tests import rows_of


def test_reference_check_same_with_and_without_broadcast(spark, monkeypatch):
    # Made-up tickets: customer 1 holds most rows; customers 7 and 9 do not exist.
    tickets = spark.createDataFrame(
        [(i, 1 if i < 800 else (7 if i % 2 else 9) if i >= 990 else i, 5) for i in range(1000)],
        "id_ticket bigint, id_customer bigint, id_session bigint",
    ).unionByName(spark.createDataFrame([(2000, None, 5)], "id_ticket bigint, id_customer bigint, id_session bigint"))
    viewers = spark.range(0, 990).select(F.col("id").alias("id_customer")).filter("id_customer NOT IN (7, 9)")
    small = V.reference_violations(tickets, "tickets", "id_customer", viewers, "id_customer")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    broadcast = small.collect()
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 0)
    large = V.reference_violations(tickets, "tickets", "id_customer", viewers, "id_customer")
    shuffled = large.collect()
    assert rows_of(broadcast) == rows_of(shuffled)
    assert sorted(r.value for r in broadcast) == ["7"] * 5 + ["9"] * 5
