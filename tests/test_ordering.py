"""The chunked predecessor lookup against a plain window over the whole key."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from boxoffice.functions.ordering import with_previous
from boxoffice.operators.audit import check_feed_continuity
from boxoffice.sources.tables import load_catalog
from tables_for_tests import rows_of


def _rows(seed=9):
    # Made-up events: key 1 holds most rows, key None a few, the rest one or two each.
    rng = random.Random(seed)
    ids = rng.sample(range(1, 5000), 900)
    keys = [1] * 600 + [None] * 20 + [rng.randint(2, 150) for _ in range(280)]
    return [(k, i, f"v{i}") for k, i in zip(keys, ids)]


@pytest.mark.parametrize("width", [1, 7, 64, None])
def test_previous_row_matches_whole_key_window(spark, width):
    df = spark.createDataFrame(_rows(), "k bigint, n bigint, v string")
    w = Window.partitionBy("k").orderBy("n")
    expected = df.select(
        "k", "n", "v", F.lag("v").over(w).alias("prev_v"), (F.row_number().over(w) == 1).alias("is_first")
    )
    got = with_previous(df, "k", "n", ("v",), width=width)
    assert got.columns == ["k", "n", "v", "prev_v", "is_first"]
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_feed_continuity_same_for_any_chunk_width(spark, odd):
    db = load_catalog(spark, odd)
    plain = check_feed_continuity(db["tickets"], db["ticket_changes"]).collect()
    for width in (1, 5, 1000):
        assert rows_of(check_feed_continuity(db["tickets"], db["ticket_changes"], chunk=width).collect()) == rows_of(plain)
    assert plain


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(-50, 50)), max_size=40),
    width=st.integers(1, 20),
)
def test_previous_row_for_any_keys_and_orders(spark, rows, width):
    unique = list({(k, n): (k, n) for k, n in rows}.values())
    df = spark.createDataFrame([(k, n, f"v{n}") for k, n in unique], "k bigint, n bigint, v string")
    w = Window.partitionBy("k").orderBy("n")
    expected = df.select("k", "n", "v", F.lag("v").over(w).alias("prev_v"), (F.row_number().over(w) == 1).alias("is_first"))
    assert rows_of(with_previous(df, "k", "n", ("v",), width=width).collect()) == rows_of(expected.collect())
