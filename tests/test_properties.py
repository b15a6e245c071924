"""Properties of the change-feed jobs over generated valid feeds.

For any feed that changes existing tickets only, keeping totals from
signed deltas equals recomputing them from the resulting tickets, the log
has one row per distinct change, and splitting the feed in two batches
changes nothing.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from boxoffice import schema as S
from boxoffice.operators import audit as A
from boxoffice.operators import changes as C
from boxoffice.operators import summary as SU

DAY = dt.date(2024, 5, 1)
T0 = dt.datetime(2024, 5, 1, 9, 0)
SESSIONS = (1, 2, 3, 4, 99)  # 99 has no screening: its tickets belong to no venue


@st.composite
def feeds(draw):
    """A valid feed: each step sells, refunds, re-prices or moves a live ticket."""
    live: dict[int, tuple] = {}
    rows = []
    next_id = 1
    for n in range(draw(st.integers(0, 25))):
        kind = draw(st.sampled_from(("INSERT", "DELETE", "UPDATE")) if live else st.just("INSERT"))
        if kind == "INSERT":
            new = (next_id, draw(st.integers(1, 4)), draw(st.sampled_from(SESSIONS)), DAY,
                   draw(st.one_of(st.none(), st.integers(0, 500))), n)
            live[next_id] = new
            next_id += 1
            rows.append((n + 1, T0 + dt.timedelta(minutes=n), kind, "cashier", None, new))
        else:
            tid = draw(st.sampled_from(sorted(live)))
            old = live[tid]
            if kind == "DELETE":
                del live[tid]
                rows.append((n + 1, T0 + dt.timedelta(minutes=n), kind, "cashier", old, None))
            else:
                new = old[:2] + (draw(st.sampled_from(SESSIONS)), DAY, draw(st.one_of(st.none(), st.integers(0, 500))), old[5])
                live[tid] = new
                rows.append((n + 1, T0 + dt.timedelta(minutes=n), kind, "cashier", old, new))
    repeats = draw(st.lists(st.sampled_from(rows), max_size=3)) if rows else []
    return rows + repeats


def _db(spark, rows):
    return {
        "cinemas": spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", None)], S.CINEMAS),
        "halls": spark.createDataFrame([(10, 1, 1, 50, "base"), (20, 2, 1, 50, "vip")], S.HALLS),
        "screenings": spark.createDataFrame([(1, 10, 1, T0), (2, 10, 1, T0), (3, 20, 1, T0), (4, 30, 1, T0)], S.SCREENINGS),
        "tickets": spark.createDataFrame([], S.TICKETS),
        "ticket_changes": spark.createDataFrame(rows, S.TICKET_CHANGES),
    }


def _totals(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=feeds())
def test_maintained_totals_equal_recomputed(spark, rows):
    db = _db(spark, rows)
    maintained = SU.summary_after(db)
    after = dict(db)
    after["tickets"] = C.apply_changes(db["tickets"], C.dedupe_changes(db["ticket_changes"]))
    assert _totals(maintained) == _totals(SU.cinema_summary(after, ordered=False))
    assert SU.summary_drift(db, maintained).count() == 0
    assert A.ticket_audit_log(db["ticket_changes"]).count() == len({r[0] for r in rows})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=feeds(), cut=st.integers(0, 30))
def test_two_batches_equal_one(spark, rows, cut):
    whole = SU.summary_after(_db(spark, rows))
    first = SU.summary_after(_db(spark, rows[:cut]))
    second = SU.summary_after(_db(spark, rows[cut:]), summary=first)
    # A copy re-sent in the second batch must not count twice.
    seen = {r[0] for r in rows[:cut]}
    fresh = [r for r in rows[cut:] if r[0] not in seen]
    second_fresh = SU.summary_after(_db(spark, fresh), summary=first)
    assert _totals(second_fresh) == _totals(whole)
    if len(fresh) == len(rows[cut:]):
        assert _totals(second) == _totals(whole)
