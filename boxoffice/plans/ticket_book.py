"""A lasting ticket table that takes in one change feed after another.

The tickets are those of a snapshot, which is never written again, plus the outcome of
every ticket that a feed changed.  Each feed writes its outcomes as one run, sorted by
ticket id.  When the two newest runs hold as many feeds, they are merged, so after a hundred feeds at most
seven runs are read.  Merged runs stay on disk until someone removes them.  The ids of all changes taken in are kept as bitmaps, in
the same runs: a change delivered again does nothing.

Folders under the book's, each with one sub-folder per feed or run:

- ``outcomes``, ``seen``: the runs;
- ``ticket_log``: one row per change applied; ``refused``: the others, with the rules they broke;
- ``totals``: revenue and ticket count of every venue after the feed;
- ``commits``: written last.  It names the runs that count.

A feed counts once its commit is there.  After a stop, the next call writes over
what was left, and runs merged in between stay readable until their successor counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice import schema as S
from boxoffice.functions.idsets import BITMAPS, id_bitmaps, merge_bitmaps, without_ids
from boxoffice.functions.keys import broadcast_if_small
from boxoffice.operators import audit as A
from boxoffice.operators import changes as C
from boxoffice.operators import summary as SU
from boxoffice.operators.checked_changes import judge_changes, touched_tickets
from boxoffice.plans.workspace import join, read_if_exists, stage, write

OUTCOMES = T.StructType(
    [
        S.TICKETS["id_ticket"],
        T.StructField("feed", T.IntegerType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("row", S.TICKETS),
    ]
)
RUN = T.StructType([T.StructField("name", T.StringType()), T.StructField("feeds", T.IntegerType())])
COMMITS = T.StructType([T.StructField("feed", T.IntegerType()), T.StructField("runs", T.ArrayType(RUN))])
REFUSED = T.StructType([*S.TICKET_CHANGES.fields, T.StructField("failed", T.ArrayType(T.StringType()))])
TOTALS = "id_cinema bigint, summary_cost bigint, ticket_count bigint"


def last_commit(spark: SparkSession, folder: str) -> Row:
    """The number of feeds taken in, and the runs that hold them."""
    commits = read_if_exists(spark, join(folder, "commits"), COMMITS)
    found = None if commits is None else commits.orderBy(F.desc("feed")).first()
    return found or Row(feed=0, runs=[])


def _runs(spark: SparkSession, folder: str, kind: str, schema, names: list[str]) -> DataFrame:
    """The rows of the named runs."""
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[join(folder, kind, name) for name in names])


def _latest(outcomes: DataFrame) -> DataFrame:
    """The last outcome of every ticket."""
    last = outcomes.groupBy("id_ticket").agg(F.max(F.struct("feed", "change_id", "row")).alias("last"))
    return last.select("id_ticket", "last.*")


def current_tickets(spark: SparkSession, snapshot: DataFrame, folder: str, of: DataFrame | None = None) -> DataFrame:
    """The ticket table after all feeds taken in; with ``of`` (``id_ticket``), only these tickets.

    Rows of the snapshot that no feed changed stay as stored, repeats included.
    """
    outcomes = _runs(spark, folder, "outcomes", OUTCOMES, [r["name"] for r in last_commit(spark, folder)["runs"]])
    rows = snapshot.select(*S.TICKET_COLUMNS)
    if of is not None:
        rows, outcomes = rows.join(of, "id_ticket", "left_semi"), outcomes.join(of, "id_ticket", "left_semi")
    changed = broadcast_if_small(outcomes.select("id_ticket"))
    kept = rows.join(changed, "id_ticket", "left_anti")
    return kept.unionByName(_latest(outcomes).where("row IS NOT NULL").select("row.*"))


def ticket_log(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(time, operation)`` row for every change applied."""
    return _of_feeds(spark, folder, "ticket_log", S.TICKET_LOG)


def refused_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The changes refused, with the rules that each ``failed``."""
    return _of_feeds(spark, folder, "refused", REFUSED)


def venue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every venue's revenue and ticket count after the last feed."""
    return spark.read.schema(TOTALS).parquet(join(folder, "totals", _name(last_commit(spark, folder)["feed"])))


def _name(feed: int) -> str:
    return f"feed={feed}"


def _of_feeds(spark: SparkSession, folder: str, kind: str, schema: T.StructType) -> DataFrame:
    """Rows of all feeds that count; those of a stopped one are left out."""
    last = last_commit(spark, folder)["feed"]
    if not last:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("feed", T.IntegerType())])).parquet(join(folder, kind))
    return rows.where(F.col("feed") <= last).drop("feed")


def _write_sorted(outcomes: DataFrame, path: str) -> None:
    """Rows by ticket id, so that a file holds a range of ids and readers can skip it."""
    write(outcomes.repartitionByRange("id_ticket").sortWithinPartitions("id_ticket"), path)


def _merged(spark: SparkSession, folder: str, runs: list[Row]) -> list[Row]:
    """``runs`` with the newest ones merged while the one before holds no more feeds."""
    tail = [runs[-1]]
    rest = list(runs[:-1])
    while rest and rest[-1]["feeds"] <= sum(r["feeds"] for r in tail):
        tail.insert(0, rest.pop())
    if len(tail) == 1:
        return runs
    names = [r["name"] for r in tail]
    feeds = sum(r["feeds"] for r in tail)
    merged = Row(name=f"{names[-1]}-merged{feeds}", feeds=feeds)
    _write_sorted(_latest(_runs(spark, folder, "outcomes", OUTCOMES, names)), join(folder, "outcomes", merged["name"]))
    write(merge_bitmaps(_runs(spark, folder, "seen", BITMAPS, names)), join(folder, "seen", merged["name"]))
    return [*rest, merged]


def take_in(spark: SparkSession, db: Mapping[str, DataFrame], folder: str, as_of=None) -> DataFrame:
    """Applies the feed ``db["ticket_changes"]`` to the book in ``folder``, change by change, under all ticket rules.

    ``db["tickets"]`` is the snapshot that the book began with, the same for every feed.
    Changes taken in before, or delivered twice, are left out.  Returns the feed's new changes
    with the rules that each ``failed``, none where it applied.
    """
    commit = last_commit(spark, folder)
    feed = commit["feed"] + 1
    name, run, staging = _name(feed), f"run{feed}", join(folder, "_staging", _name(feed))
    seen = merge_bitmaps(_runs(spark, folder, "seen", BITMAPS, [r["name"] for r in commit["runs"]]))
    changes = without_ids(C.dedupe_changes(db["ticket_changes"]), "change_id", seen)
    changes = stage(changes, join(staging, "changes"))

    named = broadcast_if_small(stage(touched_tickets(changes), join(staging, "named")))
    before = stage(current_tickets(spark, db["tickets"], folder, named), join(staging, "before"))
    ids = before.select("id_ticket").distinct()
    judged = judge_changes(changes, ids, db["viewers"], db["screenings"], db["role_grants"], as_of)
    judged = stage(judged, join(staging, "judged"))
    applied = judged.where(F.size("failed") == 0)

    outcomes = C.latest_per_ticket(applied).select("id_ticket", F.lit(feed).alias("feed"), "change_id", "row")
    _write_sorted(outcomes, join(folder, "outcomes", run))
    outcomes = spark.read.schema(OUTCOMES).parquet(join(folder, "outcomes", run))
    write(id_bitmaps(changes, "change_id"), join(folder, "seen", run))
    write(A.audit_rows(applied), join(folder, "ticket_log", name))
    write(judged.where(F.size("failed") > 0), join(folder, "refused", name))

    tables = {t: db[t] for t in ("cinemas", "halls", "screenings")}
    if feed == 1:
        totals = SU.cinema_summary({"tickets": db["tickets"], **tables}, ordered=False)
    else:
        totals = venue_totals(spark, folder)
    gone = before.join(outcomes.select("id_ticket"), "id_ticket", "left_semi")
    come = outcomes.where("row IS NOT NULL").select("row.*")
    write(SU.apply_deltas(totals, SU.replacement_deltas(tables, gone, come)), join(folder, "totals", name))

    runs = _merged(spark, folder, [*commit["runs"], Row(name=run, feeds=1)])
    write(spark.createDataFrame([(feed, runs)], COMMITS).coalesce(1), join(folder, "commits", f"of={feed}"))
    return judged
