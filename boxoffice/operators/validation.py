"""Integrity rules of the stored tables, checked as DataFrame jobs.

Parquet keeps no constraints, so rules are checked by jobs that return one
violation row per offending cell: ``(table_name, column_name, rule,
row_key, value)``, all strings.  ``row_key`` is the row's key as decimal
text (``id_customer:id_film`` for reviews, which have no key) and ``value``
the offending value as text (dates as yyyy-mm-dd, NULL as NULL).

Row-local rules (not NULL, ranges, value lists, dates, lengths) of a table
are evaluated together in one scan: each row builds an array of failed
checks that is exploded, with no shuffle at all.  Key rules aggregate per
key (combined map-side), and references are anti-joins against the parent
keys.  A rule other than "not NULL" lets a NULL pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.functions.keys import size_checked, size_checked_together

ROW_RULES = ("not_null", "range", "enum", "date", "length")


def row_key(table: str) -> Column:
    """The key of a row of ``table`` as decimal text."""
    key = S.KEYS[table]
    if key is None:
        return F.concat(F.col("id_customer").cast("string"), F.lit(":"), F.col("id_film").cast("string"))
    return F.col(key).cast("string")


def _date(value: dt.date | str | Column | None) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def row_checks(table: str, rules: Iterable[str] = ROW_RULES, as_of=None) -> list[tuple[str, str, Column]]:
    """``(column, rule, fails)`` for the row-local rules of ``table``.

    ``fails`` is true exactly when the cell breaks the rule; it is never NULL.
    """
    rules = set(rules)
    checks: list[tuple[str, str, Column]] = []
    if "not_null" in rules:
        for c in S.NOT_NULL.get(table, ()):
            checks.append((c, "not_null", F.col(c).isNull()))
    if "range" in rules:
        for c, lo, hi in S.RANGES.get(table, ()):
            cond = F.lit(False)
            if lo is not None:
                cond = cond | (F.col(c) < lo)
            if hi is not None:
                cond = cond | (F.col(c) > hi)
            checks.append((c, "range", F.coalesce(cond, F.lit(False))))
    if "enum" in rules:
        for c, allowed in S.ENUMS.get(table, ()):
            checks.append((c, "enum", F.coalesce(~F.col(c).isin(*allowed), F.lit(False))))
    if "date" in rules:
        for c, bounded in S.DATE_RULES.get(table, ()):
            cond = F.col(c) < F.lit(S.EARLIEST_DATE)
            if bounded:
                cond = cond | (F.col(c) > _date(as_of))
            checks.append((c, "date", F.coalesce(cond, F.lit(False))))
    if "length" in rules:
        for c, limit in S.LENGTHS.get(table, ()):
            checks.append((c, "length", F.coalesce(F.length(F.rtrim(F.col(c))) > limit, F.lit(False))))
    return checks


def failed_checks(table: str, rules: Iterable[str] = ROW_RULES, as_of=None) -> Column:
    """Array of ``struct(column_name, rule, value)`` for every row-local rule the row breaks."""
    checks = row_checks(table, rules, as_of)
    if not checks:
        return F.array().cast("array<struct<column_name:string,rule:string,value:string>>")
    cells = [
        F.when(
            fails,
            F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(c).cast("string").alias("value")),
        )
        for c, rule, fails in checks
    ]
    return F.filter(F.array(*cells), lambda x: x.isNotNull())


def row_violations(df: DataFrame, table: str, rules: Iterable[str] = ROW_RULES, as_of=None) -> DataFrame:
    """Violations of the row-local rules of one table, one row per offending cell."""
    rules = tuple(rules)
    if not row_checks(table, rules, as_of):
        return df.sparkSession.createDataFrame([], S.VIOLATIONS)
    exploded = df.select(row_key(table).alias("row_key"), F.explode(failed_checks(table, rules, as_of)).alias("v"))
    return exploded.select(
        F.lit(table).alias("table_name"),
        F.col("v.column_name").alias("column_name"),
        F.col("v.rule").alias("rule"),
        "row_key",
        F.col("v.value").alias("value"),
    )


def _union(frames: list[DataFrame], spark) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], S.VIOLATIONS)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_rows(db: Mapping[str, DataFrame], rules: Iterable[str], as_of=None, tables=S.STORED_TABLES) -> DataFrame:
    """Row-local violations of the given rules across the stored tables."""
    rules = tuple(rules)
    frames = [row_violations(db[t], t, rules, as_of) for t in tables if row_checks(t, rules, as_of)]
    return _union(frames, db[tables[0]].sparkSession)


def check_not_null(db: Mapping[str, DataFrame]) -> DataFrame:
    return check_rows(db, ("not_null",))


def check_ranges(db: Mapping[str, DataFrame]) -> DataFrame:
    return check_rows(db, ("range",))


def check_enums(db: Mapping[str, DataFrame]) -> DataFrame:
    return check_rows(db, ("enum",))


def check_dates(db: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    return check_rows(db, ("date",), as_of)


def check_lengths(db: Mapping[str, DataFrame]) -> DataFrame:
    return check_rows(db, ("length",))


def validate_batch_rules(db: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """Every row-local violation of the seven stored tables, one scan per table."""
    return check_rows(db, ROW_RULES, as_of)


def key_violations(df: DataFrame, table: str) -> DataFrame:
    """NULL keys (one row each) and keys held by two or more rows (one row per key)."""
    key = S.KEYS[table]
    head = [F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule")]
    nulls = df.filter(F.col(key).isNull()).select(
        *head, F.lit(None).cast("string").alias("row_key"), F.lit(None).cast("string").alias("value")
    )
    repeated = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .select(*head, F.col(key).cast("string").alias("row_key"), F.col("n").cast("string").alias("value"))
    )
    return nulls.unionByName(repeated)


def check_primary_key(db: Mapping[str, DataFrame]) -> DataFrame:
    frames = [key_violations(db[t], t) for t in S.STORED_TABLES if S.KEYS[t] is not None]
    return _union(frames, db["cinemas"].sparkSession)


def missing_references(child: DataFrame, column: str, parent_keys: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` that no parent key holds."""
    ids = child.select(column).filter(F.col(column).isNotNull()).distinct()
    return ids.join(parent_keys.select(F.col(parent_key).alias(column)), column, "left_anti")


def reference_violations(
    child: DataFrame,
    table: str,
    column: str,
    parent_keys: DataFrame,
    parent_key: str,
    missing: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` names no parent key.

    The missing ids are found from the child's distinct ids, so the child
    table itself is only scanned and joined to that (normally small) set,
    not shuffled by ``column``; hot ids collapse in the distinct step.
    ``missing`` may be given already size-checked.
    """
    if missing is None:
        missing = size_checked(missing_references(child, column, parent_keys, parent_key))
    return (
        child.join(missing, column, "left_semi")
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit("foreign_key").alias("rule"),
            row_key(table).alias("row_key"),
            F.col(column).cast("string").alias("value"),
        )
    )


def check_foreign_keys(db: Mapping[str, DataFrame]) -> DataFrame:
    missing = size_checked_together(
        [missing_references(db[child], col, db[parent], pkey) for child, col, parent, pkey in S.FOREIGN_KEYS]
    )
    frames = [
        reference_violations(db[child], child, col, db[parent], pkey, keys)
        for (child, col, parent, pkey), keys in zip(S.FOREIGN_KEYS, missing)
    ]
    return _union(frames, db["cinemas"].sparkSession)


def check_parent_removal(db: Mapping[str, DataFrame], table: str, removed: DataFrame) -> DataFrame:
    """Parents about to be removed that still have children; nothing cascades.

    ``removed`` holds the key column of the parents to remove.  One row per
    removed key and child table holding at least one row with that key.
    """
    key = S.KEYS[table]
    ids = removed.select(key).filter(F.col(key).isNotNull()).distinct()
    frames = []
    for child, col, parent, pkey in S.FOREIGN_KEYS:
        if parent != table:
            continue
        used = db[child].select(F.col(col).alias(key)).filter(F.col(key).isNotNull()).distinct()
        in_use = ids.join(used, key, "left_semi")
        frames.append(
            in_use.select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.lit("parent_in_use").alias("rule"),
                F.col(key).cast("string").alias("row_key"),
                F.lit(child).alias("value"),
            )
        )
    return _union(frames, removed.sparkSession)


def check_invalid_film_removal(db: Mapping[str, DataFrame]) -> DataFrame:
    """Films a purge of invalid durations (0 or less) would remove while still in use."""
    removed = db["films"].filter(F.col("duration") <= 0).select("id_film")
    return check_parent_removal(db, "films", removed)


def _table_counts(df: DataFrame, table: str, references: list[tuple[str, DataFrame]], as_of=None) -> DataFrame:
    """``(table_name, column_name, rule, n, table_rows)`` of one table from a single aggregation.

    Covers row-local rules, NULL keys and references to missing parents
    (``references`` pairs a column with its size-checked missing ids).
    """
    checks = row_checks(table, ROW_RULES, as_of)
    key = S.KEYS[table]
    if key is not None:
        checks.append((key, "primary_key", F.col(key).isNull()))
    for column, missing in references:
        flag = f"_missing_{column}"
        df = df.join(missing.withColumn(flag, F.lit(True)), column, "left")
        checks.append((column, "foreign_key", F.col(flag).isNotNull()))
    counts = df.agg(F.count(F.lit(1)).alias("table_rows"), *[F.count_if(fails).alias(f"n{i}") for i, (_, _, fails) in enumerate(checks)])
    cells = [
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"n{i}").alias("n"))
        for i, (column, rule, _) in enumerate(checks)
    ]
    return counts.select("table_rows", F.inline(F.array(*cells))).select(
        F.lit(table).alias("table_name"), "column_name", "rule", "n", "table_rows"
    )


def _repeated_keys(df: DataFrame, table: str) -> DataFrame:
    """Number of key values held by two or more rows, as one ``primary_key`` count without the table's rows."""
    key = S.KEYS[table]
    repeated = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("holders"))
    return repeated.filter(F.col("holders") >= 2).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"), "n",
        F.lit(None).cast("long").alias("table_rows"),
    )


def validation_report(db: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """Violations per table, column and rule, with the table's stored row count.

    Each table is scanned once for its row rules, NULL keys, references and
    row count; repeated keys take one aggregation of the key column, and the
    missing parent ids of all references are size-checked in one job.
    """
    missing = size_checked_together(
        [missing_references(db[child], col, db[parent], pkey) for child, col, parent, pkey in S.FOREIGN_KEYS]
    )
    frames = []
    for table in S.STORED_TABLES:
        references = [(col, keys) for (child, col, _, _), keys in zip(S.FOREIGN_KEYS, missing) if child == table]
        frames.append(_table_counts(db[table], table, references, as_of))
        if S.KEYS[table] is not None:
            frames.append(_repeated_keys(db[table], table))
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    totals = counts.groupBy("table_name", "column_name", "rule").agg(
        F.sum("n").alias("violations"), F.max("table_rows").alias("table_rows")
    )
    return totals.filter(F.col("violations") > 0)


def _violation_sql(table: str, column: str, rule: str, cond: str, key: str, value: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
        f"{key} AS row_key, {value} AS value FROM {table} WHERE {cond}"
    )


def _key_sql(table: str) -> str:
    key = S.KEYS[table]
    return "CAST(id_customer AS VARCHAR) || ':' || CAST(id_film AS VARCHAR)" if key is None else f"CAST({key} AS VARCHAR)"


def row_rule_conditions(table: str, rules: Iterable[str] = ROW_RULES, as_of: str = "2025-01-01"):
    """``(column, rule, condition, value)`` SQL pieces of the row-local checks of ``table``.

    A condition that is NULL passes, as a CHECK constraint does.
    """
    rules = set(rules)
    if "not_null" in rules:
        for c in S.NOT_NULL.get(table, ()):
            yield c, "not_null", f"{c} IS NULL", "NULL::VARCHAR"
    if "range" in rules:
        for c, lo, hi in S.RANGES.get(table, ()):
            cond = " OR ".join(x for x in (f"{c} < {lo}" if lo is not None else "", f"{c} > {hi}" if hi is not None else "") if x)
            yield c, "range", cond, f"CAST({c} AS VARCHAR)"
    if "enum" in rules:
        for c, allowed in S.ENUMS.get(table, ()):
            values = ", ".join(f"'{a}'" for a in allowed)
            yield c, "enum", f"{c} NOT IN ({values})", f"CAST({c} AS VARCHAR)"
    if "date" in rules:
        for c, bounded in S.DATE_RULES.get(table, ()):
            cond = f"{c} < DATE '1900-01-01'" + (f" OR {c} > DATE '{as_of}'" if bounded else "")
            yield c, "date", cond, f"CAST({c} AS VARCHAR)"
    if "length" in rules:
        for c, limit in S.LENGTHS.get(table, ()):
            yield c, "length", f"length(rtrim({c}, ' ')) > {limit}", c


def row_rules_sql(rules: Iterable[str] = ROW_RULES, as_of: str = "2025-01-01") -> str:
    """DuckDB SQL of the row-local checks, written out rule by rule."""
    parts = [
        _violation_sql(t, c, rule, cond, _key_sql(t), value)
        for t in S.STORED_TABLES
        for c, rule, cond, value in row_rule_conditions(t, rules, as_of)
    ]
    return "\nUNION ALL\n".join(parts) + "\n"


CHECK_NOT_NULL_SQL = row_rules_sql(("not_null",))
CHECK_RANGES_SQL = row_rules_sql(("range",))
CHECK_ENUMS_SQL = row_rules_sql(("enum",))
CHECK_DATES_SQL = row_rules_sql(("date",))
CHECK_LENGTHS_SQL = row_rules_sql(("length",))
VALIDATE_BATCH_RULES_SQL = row_rules_sql()

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS column_name, 'primary_key' AS rule, NULL::VARCHAR AS row_key, "
    f"NULL::VARCHAR AS value FROM {t} WHERE {k} IS NULL\nUNION ALL\n"
    f"SELECT '{t}', '{k}', 'primary_key', CAST({k} AS VARCHAR), CAST(count(*) AS VARCHAR) FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2"
    for t, k in S.KEYS.items()
    if k is not None
) + "\n"

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    _violation_sql(
        child, col, "foreign_key",
        f"{col} IS NOT NULL AND {col} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)",
        _key_sql(child), f"CAST({col} AS VARCHAR)",
    )
    for child, col, parent, pkey in S.FOREIGN_KEYS
) + "\n"

CHECK_PARENT_REMOVAL_SQL = """
SELECT DISTINCT 'films' AS table_name, 'id_film' AS column_name, 'parent_in_use' AS rule,
       CAST(f.id_film AS VARCHAR) AS row_key, x.child AS value
FROM films f
JOIN (SELECT id_film, 'screenings' AS child FROM screenings UNION ALL SELECT id_film, 'reviews' FROM reviews) x
  ON f.id_film = x.id_film
WHERE f.duration <= 0
"""

VALIDATION_REPORT_SQL = f"""
WITH v AS ({VALIDATE_BATCH_RULES_SQL} UNION ALL {CHECK_PRIMARY_KEY_SQL} UNION ALL {CHECK_FOREIGN_KEYS_SQL}),
sizes AS (
  {" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS table_rows FROM {t}" for t in S.STORED_TABLES)})
SELECT v.table_name, v.column_name, v.rule, count(*)::BIGINT AS violations, s.table_rows
FROM v JOIN sizes s ON v.table_name = s.table_name
GROUP BY v.table_name, v.column_name, v.rule, s.table_rows
"""
