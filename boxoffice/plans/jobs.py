"""Jobs that write: bulk load, upload ingest, change application, extracts, nightly reports.

Each job takes input DataFrames or folders and an output folder, writes its
outputs as Parquet under that folder and returns its main output read back
from the written files.  Writes go to fixed sub-folders with ``overwrite``,
so rerunning a job after a failure replaces partial output and gives the
same result.  Intermediate results that feed several outputs are staged as
written tables, which cuts the lineage and lets a lost executor cost a
re-read instead of a recomputation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice import schema as S
from boxoffice.functions.keys import size_checked_together
from boxoffice.operators import audit as A
from boxoffice.operators import changes as C
from boxoffice.operators import exports as X
from boxoffice.operators import reports as R
from boxoffice.operators import summary as SU
from boxoffice.operators import uploads as U
from boxoffice.operators import validation as V
from boxoffice.plans.journal import feed_name, new_changes, record_feed, recorded_feeds, rows_of_feeds
from boxoffice.plans.workspace import join, read_if_exists, stage, write
from boxoffice.sources.tables import read_table, table_path

MANIFEST_COLUMNS = ("table_name", "rows_read", "repeats_dropped", "rows_accepted", "rows_rejected")


def _violation_rows(staged: DataFrame, table: str) -> DataFrame:
    return staged.select("row_key", F.explode("failed").alias("v")).select(
        F.lit(table).alias("table_name"),
        F.col("v.column_name").alias("column_name"),
        F.col("v.rule").alias("rule"),
        "row_key",
        F.col("v.value").alias("value"),
    )


def _cell(column: str, rule: str, value: Column) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), value.cast("string").alias("value"))


def load_catalog_tables(spark: SparkSession, in_folder: str, out_folder: str, as_of=None) -> DataFrame:
    """Reads the seven stored tables, applies every rule and writes the clean rows.

    Exact repeated rows collapse (except in reviews, where repeats are
    legitimate), a key held by two or more different rows rejects all of
    them, and references are checked against the parent rows accepted
    before, so parents are loaded before children.  Writes
    ``tables/<table>``, ``violations/<table>`` and ``manifest``; returns the
    manifest ``(table_name, rows_read, repeats_dropped, rows_accepted,
    rows_rejected)``.
    """
    accepted: dict[str, DataFrame] = {}
    manifest = []
    for table in S.STORED_TABLES:
        raw = read_table(spark, table_path(in_folder, table), table)
        cols = raw.columns
        key = S.KEYS[table]
        rows = raw if key is None else raw.distinct()
        flagged = rows.withColumn("_row", V.failed_checks(table, V.ROW_RULES, as_of))
        extra: list[Column] = []
        if key is not None:
            holders = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_holders"))
            flagged = flagged.join(holders, key, "left")
            extra.append(
                F.when(F.col(key).isNull(), _cell(key, "primary_key", F.lit(None)))
                .when(F.col("_holders") >= 2, _cell(key, "primary_key", F.col("_holders")))
            )
        references = [(column, parent, key_) for child, column, parent, key_ in S.FOREIGN_KEYS if child == table]
        missing_sets = size_checked_together(
            [V.missing_references(rows, column, accepted[parent], key_) for column, parent, key_ in references]
        )
        for (column, _, _), missing in zip(references, missing_sets):
            flag = f"_missing_{column}"
            flagged = flagged.join(missing.withColumn(flag, F.lit(True)), column, "left")
            extra.append(F.when(F.col(flag).isNotNull(), _cell(column, "foreign_key", F.col(column))))
        failed = F.concat("_row", F.filter(F.array(*extra), lambda x: x.isNotNull())) if extra else F.col("_row")
        staged = stage(
            flagged.select(*cols, V.row_key(table).alias("row_key"), failed.alias("failed")),
            join(out_folder, "_staging", table),
        )
        write(_violation_rows(staged, table), join(out_folder, "violations", table))
        accepted[table] = stage(staged.filter(F.size("failed") == 0).select(*cols), join(out_folder, "tables", table))
        rows_read = raw.count()
        counts = staged.agg(
            F.count(F.lit(1)).alias("kept"), F.count(F.when(F.size("failed") == 0, F.lit(1))).alias("ok")
        ).first()
        manifest.append((table, rows_read, rows_read - counts["kept"], counts["ok"], counts["kept"] - counts["ok"]))
    result = spark.createDataFrame(manifest, ", ".join(f"{c} {'string' if c == 'table_name' else 'bigint'}" for c in MANIFEST_COLUMNS))
    return stage(result.coalesce(1), join(out_folder, "manifest"))


def ingest_text_tables(spark: SparkSession, texts: Mapping[str, DataFrame], out_folder: str) -> dict[str, DataFrame]:
    """Loads text exports of the stored tables, each with its declared types.

    Writes ``tables/<table>`` (rows whose every value converts) and
    ``quarantine/<table>`` (the others: ``table_name``, ``original`` text and the ``failed``
    columns).  Returns the tables written.  No other rule is applied; see
    :func:`load_catalog_tables` for these.
    """
    loaded = {}
    for table in S.STORED_TABLES:
        rows = X.typed_rows(texts[table], table)
        bad = rows.where(F.size("failed") > 0).select(F.lit(table).alias("table_name"), "original", "failed")
        write(bad, join(out_folder, "quarantine", table))
        good = rows.where(F.size("failed") == 0).select(*S.SCHEMAS[table].fieldNames())
        loaded[table] = stage(good, join(out_folder, "tables", table))
    return loaded


ON_ERROR_MODES = ("quarantine", "fail")


class BatchRejected(ValueError):
    """A batch refused whole because some of its lines broke a rule."""


def _load_catalog_sql(as_of: str = "2025-01-01") -> str:
    steps, manifest = [], []
    for table in S.STORED_TABLES:
        key = S.KEYS[table]
        steps.append(f"dist_{table} AS (SELECT {'' if key is None else 'DISTINCT '}* FROM {table})")
        fails = [f"coalesce({cond}, false)" for _, _, cond, _ in V.row_rule_conditions(table, V.ROW_RULES, as_of)]
        if key is not None:
            fails.append(f"{key} IS NULL")
            fails.append(f"{key} IN (SELECT {key} FROM dist_{table} GROUP BY {key} HAVING count(*) >= 2)")
        for child, column, parent, parent_key in S.FOREIGN_KEYS:
            if child == table:
                fails.append(f"({column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key} FROM acc_{parent}))")
        steps.append(f"acc_{table} AS (SELECT * FROM dist_{table} WHERE NOT ({' OR '.join(fails)}))")
        manifest.append(
            f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table})::BIGINT AS rows_read, "
            f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM dist_{table}))::BIGINT AS repeats_dropped, "
            f"(SELECT count(*) FROM acc_{table})::BIGINT AS rows_accepted, "
            f"((SELECT count(*) FROM dist_{table}) - (SELECT count(*) FROM acc_{table}))::BIGINT AS rows_rejected"
        )
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(manifest) + "\n"


LOAD_CATALOG_TABLES_SQL = _load_catalog_sql()


def ingest_ticket_uploads(
    spark: SparkSession,
    uploads: DataFrame,
    tickets: DataFrame,
    viewers: DataFrame,
    screenings: DataFrame,
    out_folder: str,
    as_of=None,
    ts: dt.datetime | None = None,
    on_error: str = "quarantine",
    role: str | None = None,
    last_change_id: int = 0,
) -> DataFrame:
    """Loads new upload lines into the ticket table kept under ``out_folder``.

    ``on_error="quarantine"`` appends the good lines and sets the bad ones
    aside; ``on_error="fail"`` refuses the whole batch when any line fails,
    as a single insert statement would: neither tickets nor a quarantine are
    written and :class:`BatchRejected` is raised.

    Lines already recorded in ``ledger`` are skipped, so rerunning the same
    files appends nothing twice.  A batch is named by a hash of its lines, and
    only batches in the ledger count as stored, so a rerun after a stop at any
    point overwrites what the stopped run left.  The changes are made by ``role`` and
    numbered after ``last_change_id`` and all changes of earlier batches.  Writes,
    per batch: ``tickets/batch=<id>`` (accepted rows appended to the ticket
    table), ``quarantine/batch=<id>`` (rejected lines with failed rules),
    ``changes/batch=<id>`` (one INSERT change per accepted ticket),
    ``ticket_log/batch=<id>`` and finally ``ledger/batch=<id>``.  Returns all
    rows appended under ``out_folder`` so far.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    lines = U.distinct_lines(uploads)
    ledger = read_if_exists(spark, join(out_folder, "ledger"), _with_batch(lines.select("src_file", "line_no").schema))
    if ledger is not None:
        lines = lines.join(ledger.drop("batch"), ["src_file", "line_no"], "left_anti")
    found = lines.agg(F.bit_xor(F.xxhash64("src_file", "line_no")).alias("h"), F.count(F.lit(1)).alias("n")).first()
    if found["n"]:
        batch = f"batch=b{found['h'] & 0xFFFFFFFFFFFFFFFF:016x}-{found['n']}"
        known = tickets.select(*S.TICKET_COLUMNS)
        appended = _recorded(spark, out_folder, "tickets", S.TICKETS, ledger)
        if appended is not None:
            known = known.unionByName(appended)
        converted = stage(U.conform(lines), join(out_folder, "_staging", "converted", batch))
        assessed = stage(U.assess(converted, known, viewers, screenings, as_of), join(out_folder, "_staging", batch))
        good = assessed.filter("accepted").select(*S.TICKET_COLUMNS)
        bad = assessed.filter(~F.col("accepted"))
        if on_error == "fail":
            rejected = bad.count()
            if rejected:
                raise BatchRejected(f"{rejected} upload lines failed their rules")
        write(
            bad.select("src_file", "line_no", *S.TICKET_COLUMNS, "failed", "failed_rules"),
            join(out_folder, "quarantine", batch),
        )
        write(good, join(out_folder, "tickets", batch))
        stamp = F.lit(ts) if ts is not None else F.localtimestamp()
        earlier = _recorded(spark, out_folder, "changes", S.TICKET_CHANGES, ledger)
        highest = None if earlier is None else earlier.agg(F.max("change_id")).first()[0]
        change = C.change_rows(
            good.select(C.ticket_struct().alias("new")), C.INSERT, stamp, max(last_change_id, highest or 0) + 1, role=role
        )
        change = stage(change, join(out_folder, "changes", batch))
        write(A.audit_rows(change), join(out_folder, "ticket_log", batch))
        write(assessed.select("src_file", "line_no"), join(out_folder, "ledger", batch))
        ledger = read_if_exists(spark, join(out_folder, "ledger"), _with_batch(lines.select("src_file", "line_no").schema))
    appended = _recorded(spark, out_folder, "tickets", S.TICKETS, ledger)
    return appended if appended is not None else spark.createDataFrame([], S.TICKETS)


def validate_batch(
    spark: SparkSession,
    uploads: DataFrame,
    tickets: DataFrame,
    viewers: DataFrame,
    screenings: DataFrame,
    out_folder: str,
    as_of=None,
    on_error: str = "quarantine",
) -> DataFrame:
    """Checks every upload line; writes ``accepted=true`` and ``accepted=false`` under ``out_folder``.

    Both hold ``src_file``, ``line_no`` and the rules that ``failed``.  With
    ``on_error="fail"`` any bad line raises :class:`BatchRejected` and nothing is written.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    outcome = U.validate_batch(uploads, tickets, viewers, screenings, as_of)
    if on_error == "fail":
        rejected = outcome.where("NOT accepted").count()
        if rejected:
            raise BatchRejected(f"{rejected} upload lines failed their rules")
    outcome.write.mode("overwrite").partitionBy("accepted").parquet(out_folder)
    # An empty batch leaves a folder without files, so the schema is given.
    return spark.read.schema(S.BATCH_OUTCOME).parquet(out_folder).select(*S.BATCH_OUTCOME.fieldNames())


def append_ticket_log(spark: SparkSession, changes: DataFrame, log_folder: str) -> DataFrame:
    """Appends one ``(time, operation)`` row per change to the log in ``log_folder``; returns the whole log.

    ``changes`` are distinct.  Those that an earlier feed logged are left out, so any way to
    deliver the same changes gives the same log (see :mod:`boxoffice.plans.journal`).
    """
    changes = new_changes(spark, changes, log_folder)
    name = feed_name(changes)
    if name:
        write(A.audit_rows(changes), join(log_folder, f"feed={name}"))
        record_feed(changes, log_folder, name)
    return rows_of_feeds(spark, log_folder, S.TICKET_LOG, recorded_feeds(spark, log_folder))


def _with_batch(schema: T.StructType) -> T.StructType:
    """``schema`` with the batch that the folder name gives."""
    return T.StructType([*schema.fields, T.StructField("batch", T.StringType())])


def _recorded(
    spark: SparkSession, out_folder: str, name: str, schema: T.StructType, ledger: DataFrame | None
) -> DataFrame | None:
    """The rows of ``name`` whose batch the ledger records; those of a stopped run are left out."""
    rows = None if ledger is None else read_if_exists(spark, join(out_folder, name), _with_batch(schema))
    return None if rows is None else rows.join(ledger.select("batch").distinct(), "batch", "left_semi").drop("batch")


def apply_ticket_changes(spark: SparkSession, db: Mapping[str, DataFrame], out_folder: str) -> DataFrame:
    """Applies the allowed changes of ``db["ticket_changes"]`` to ``db["tickets"]``.

    Writes ``tickets`` (the new table, never over the input),
    ``quarantine`` (disallowed changes), ``cinema_summary`` (totals of the
    new tickets), and appends one row per allowed change to ``ticket_log``.
    Returns the new tickets.
    """
    feed = stage(
        C.screen_changes(C.dedupe_changes(db["ticket_changes"]), db["role_grants"]), join(out_folder, "_staging", "feed")
    )
    write(feed.filter(~F.col("allowed")).drop("allowed"), join(out_folder, "quarantine"))
    allowed = feed.filter("allowed").drop("allowed")
    tickets = stage(C.apply_changes(db["tickets"], allowed), join(out_folder, "tickets"))
    after = dict(db)
    after["tickets"] = tickets
    write(SU.cinema_summary(after), join(out_folder, "cinema_summary"))
    append_ticket_log(spark, allowed, join(out_folder, "ticket_log"))
    return tickets


def readable_tables(grants: DataFrame, role: str) -> list[str]:
    """Tables ``role`` may read: SELECT or ALL granted.  Bounded by the number of tables."""
    rows = (
        grants.filter((F.col("role") == role) & F.col("privilege").isin("SELECT", "ALL"))
        .select("table_name")
        .distinct()
        .orderBy("table_name")
        .collect()
    )
    return [r.table_name for r in rows]


def derived_table(db: Mapping[str, DataFrame], name: str) -> DataFrame:
    """A stored table, or one of the tables jobs produce: the audit log and the venue summary."""
    if name == "ticket_log":
        return A.ticket_audit_log(db["ticket_changes"])
    if name == "cinema_summary":
        return SU.cinema_summary(db)
    return db[name]


def _counted(spark: SparkSession, path: str, schema, *labels: tuple[str, str]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels], "row_count"
    )


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_for_role(spark: SparkSession, db: Mapping[str, DataFrame], role: str, out_folder: str) -> DataFrame:
    """Writes one folder per table ``role`` may read; returns ``(role, table_name, row_count)``.

    Nothing is written for tables the role may not read, and counts are taken
    from the written files.
    """
    frames = []
    for name in readable_tables(db["role_grants"], role):
        path = join(out_folder, role, name)
        table = derived_table(db, name)
        write(table, path)
        frames.append(_counted(spark, path, table.schema, ("role", role), ("table_name", name)))
    if not frames:
        return spark.createDataFrame([], "role string, table_name string, row_count bigint")
    return _union_all(frames)


PUBLISH_FOR_ROLE_SQL = """
WITH readable AS (
  SELECT DISTINCT role, table_name FROM role_grants
  WHERE role IN ('viewer', 'cashier') AND privilege IN ('SELECT', 'ALL')),
counts AS (
  SELECT 'cinemas' AS table_name, count(*) AS n FROM cinemas
  UNION ALL SELECT 'halls', count(*) FROM halls
  UNION ALL SELECT 'films', count(*) FROM films
  UNION ALL SELECT 'screenings', count(*) FROM screenings
  UNION ALL SELECT 'reviews', count(*) FROM reviews
  UNION ALL SELECT 'tickets', count(*) FROM tickets
  UNION ALL SELECT 'viewers', count(*) FROM viewers
  UNION ALL SELECT 'ticket_changes', count(*) FROM ticket_changes
  UNION ALL SELECT 'ticket_log', count(DISTINCT change_id) FROM ticket_changes
  UNION ALL SELECT 'cinema_summary', count(*) FROM cinemas)
SELECT r.role, r.table_name, c.n::BIGINT AS row_count
FROM readable r JOIN counts c ON r.table_name = c.table_name
"""


def publish_extracts(spark: SparkSession, db: Mapping[str, DataFrame], roles: tuple[str, ...], out_folder: str) -> DataFrame:
    """Extracts for several roles and the union of their manifests, written as ``manifest``."""
    manifests = [publish_for_role(spark, db, role, out_folder) for role in roles]
    return stage(_union_all(manifests).coalesce(1), join(out_folder, "manifest"))


# The nightly reports, with default parameters.
NIGHTLY_REPORTS: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "repeat_customers": R.repeat_customers,
    "underage_viewers": R.underage_viewers,
    "film_ratings": R.film_ratings,
    "vip_customers": R.vip_customers,
    "multi_cinema_customers": R.multi_cinema_customers,
    "multi_city_customers": R.multi_city_customers,
    "film_in_cinema": R.film_in_cinema,
    "customer_without_age": R.customer_without_age,
    "hall_in_cinema": R.hall_in_cinema,
    "cinema_summary": SU.cinema_summary,
}


def _count_sql(name: str, sql: str, label: str = "report") -> str:
    return f"SELECT '{name}' AS {label}, (SELECT count(*) FROM ({sql.strip()}))::BIGINT AS row_count"


BOX_OFFICE_REPORTS_SQL = "\nUNION ALL\n".join(
    _count_sql(name, sql)
    for name, sql in (
        ("repeat_customers", R.REPEAT_CUSTOMERS_SQL),
        ("underage_viewers", R.UNDERAGE_VIEWERS_SQL),
        ("film_ratings", R.FILM_RATINGS_SQL),
        ("vip_customers", R.VIP_CUSTOMERS_SQL),
        ("multi_cinema_customers", R.MULTI_CINEMA_CUSTOMERS_SQL),
        ("multi_city_customers", R.MULTI_CITY_CUSTOMERS_SQL),
        ("film_in_cinema", R.FILM_IN_CINEMA_SQL),
        ("customer_without_age", R.CUSTOMER_WITHOUT_AGE_SQL),
        ("hall_in_cinema", R.HALL_IN_CINEMA_SQL),
        ("cinema_summary", SU.CINEMA_SUMMARY_SQL),
    )
)


def box_office_reports(spark: SparkSession, db: Mapping[str, DataFrame], out_folder: str) -> DataFrame:
    """Runs the nightly reports, writes each to ``reports/<name>`` and returns ``(report, row_count)``.

    Ordered reports are written from a global sort, so their part files, in
    name order, hold the rows in order.
    """
    frames = []
    for name, report in NIGHTLY_REPORTS.items():
        path = join(out_folder, "reports", name)
        result = report(db)
        write(result, path)
        frames.append(_counted(spark, path, result.schema, ("report", name)))
    return stage(_union_all(frames).coalesce(1), join(out_folder, "manifest"))


def cinema_batch_rules(batch: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Adds ``failed``: primary_key (id repeated in the batch or already stored), not_null, length."""
    holders = batch.groupBy("id_cinema").agg(F.count(F.lit(1)).alias("_holders"))
    flagged = batch.join(holders, "id_cinema", "left")
    stored = F.lit(False)
    if existing is not None:
        flagged = flagged.join(existing.select("id_cinema").distinct().withColumn("_stored", F.lit(True)), "id_cinema", "left")
        stored = F.coalesce("_stored", F.lit(False))
    too_long = F.coalesce(F.length(F.rtrim("name")) > 40, F.lit(False)) | F.coalesce(
        F.length(F.rtrim("place")) > 30, F.lit(False)
    )
    failed = F.filter(
        F.array(
            F.when(F.col("id_cinema").isNull() | (F.col("_holders") >= 2) | stored, F.lit("primary_key")),
            F.when(F.col("name").isNull(), F.lit("not_null")),
            F.when(too_long, F.lit("length")),
        ),
        lambda x: x.isNotNull(),
    )
    return flagged.select(*S.CINEMAS.fieldNames(), failed.alias("failed"))


def add_cinemas(
    spark: SparkSession,
    batch: DataFrame,
    out_folder: str,
    cinemas: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Adds venues, each accepted one with a zero summary row.

    Writes ``cinemas`` (stored plus accepted venues), ``quarantine``
    (rejected rows with failed rules) and ``cinema_summary`` (rows seeded
    only for venues that lack one).  Returns the summary.
    """
    assessed = stage(cinema_batch_rules(batch, cinemas), join(out_folder, "_staging", "cinemas"))
    good = assessed.filter(F.size("failed") == 0).drop("failed")
    write(assessed.filter(F.size("failed") > 0), join(out_folder, "quarantine"))
    venues = good if cinemas is None else cinemas.select(*good.columns).unionByName(good)
    write(venues, join(out_folder, "cinemas"))
    return stage(SU.seed_summary(good, summary), join(out_folder, "cinema_summary"))


ADD_CINEMAS_SQL = """
SELECT id_cinema, 0::BIGINT AS summary_cost, 0::BIGINT AS ticket_count
FROM (SELECT *, count(*) OVER (PARTITION BY id_cinema) AS holders FROM cinemas)
WHERE id_cinema IS NOT NULL AND holders = 1 AND name IS NOT NULL AND length(rtrim(name)) <= 40
  AND (place IS NULL OR length(rtrim(place)) <= 30)
"""


def _changed_rows(spark: SparkSession, result: DataFrame, changes: DataFrame, out_folder: str) -> DataFrame:
    write(changes, join(out_folder, "changes"))
    return stage(result, join(out_folder, "tickets"))


def insert_rows(
    spark: SparkSession, tickets: DataFrame, rows: DataFrame, out_folder: str, ts=None,
    role: str | None = None, last_change_id: int = 0,
) -> DataFrame:
    """Appends rows; writes ``tickets`` and one INSERT change per row to ``changes``.

    Here and in the next two jobs the changes are made by ``role`` and numbered after ``last_change_id``.
    """
    stamp = F.lit(ts) if ts is not None else F.localtimestamp()
    changes = C.change_rows(rows.select(C.ticket_struct().alias("new")), C.INSERT, stamp, last_change_id + 1, role)
    return _changed_rows(spark, C.insert_rows(tickets, rows), changes, out_folder)


def update_where(
    spark: SparkSession, tickets: DataFrame, condition: Column, assignments: Mapping[str, Column], out_folder: str, ts=None,
    role: str | None = None, last_change_id: int = 0,
) -> DataFrame:
    """Rewrites matching rows; writes ``tickets`` and one UPDATE change per matching row."""
    stamp = F.lit(ts) if ts is not None else F.localtimestamp()
    matched = tickets.filter(F.coalesce(condition, F.lit(False)))
    new = F.struct(
        *[
            (assignments[c] if c in assignments else F.col(c)).cast(tickets.schema[c].dataType).alias(c)
            for c in S.TICKET_COLUMNS
        ]
    )
    changes = C.change_rows(matched.select(C.ticket_struct().alias("old"), new.alias("new")), C.UPDATE, stamp, last_change_id + 1, role)
    return _changed_rows(spark, C.update_where(tickets, condition, assignments), changes, out_folder)


def delete_where(
    spark: SparkSession, tickets: DataFrame, condition: Column, out_folder: str, ts=None,
    role: str | None = None, last_change_id: int = 0,
) -> DataFrame:
    """Removes rows where ``condition`` is true; writes ``tickets`` and one DELETE change per removed row."""
    stamp = F.lit(ts) if ts is not None else F.localtimestamp()
    removed = tickets.filter(F.coalesce(condition, F.lit(False)))
    changes = C.change_rows(removed.select(C.ticket_struct().alias("old")), C.DELETE, stamp, last_change_id + 1, role)
    return _changed_rows(spark, C.delete_where(tickets, condition), changes, out_folder)


def summary_drift_report(spark: SparkSession, db: Mapping[str, DataFrame], out_folder: str) -> DataFrame:
    """Writes the drift report to ``drift``; venues that agree give no row."""
    return stage(SU.summary_drift(db), join(out_folder, "drift"))
