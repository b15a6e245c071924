"""A ticket table of which row changes rewrite only the files they touch.

Tickets are written once, each file with a range of ticket ids.  A version of the table
is a list of its files with the lowest and highest id in each.  Changing rows finds the
files that hold them, writes these anew and lists them in place of the old ones, so
the cost follows the files touched and not the table.  Files are never changed, so every
earlier version stays readable, and a stopped change leaves the last version as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice import schema as S
from boxoffice.operators import changes as C
from boxoffice.plans.workspace import join, read_if_exists, write

FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("low", T.LongType()),
        T.StructField("high", T.LongType()),
        T.StructField("unnamed", T.BooleanType()),  # whether it holds tickets without an id
        T.StructField("version", T.IntegerType()),
    ]
)

# Most ids that a lookup compares with the ranges of files; more are looked up in all files.
IDS_BY_RANGE = 10_000


def last_version(spark: SparkSession, folder: str) -> int:
    """The number of the newest version, 0 where there is none."""
    files = read_if_exists(spark, join(folder, "versions"), FILES)
    return 0 if files is None else files.agg(F.max("version")).first()[0] or 0


def files_of(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The files of a version, the newest by default: ``path, low, high, unnamed``."""
    wanted = last_version(spark, folder) if version is None else version
    files = spark.read.schema(FILES).parquet(join(folder, "versions"))
    return files.where((F.col("version") == wanted) & F.col("path").isNotNull()).drop("version")


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(S.TICKETS).parquet(*paths) if paths else spark.createDataFrame([], S.TICKETS)


def read_tickets(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The tickets of a version, the newest by default."""
    return _read(spark, [r["path"] for r in files_of(spark, folder, version).select("path").collect()])


def _write_files(spark: SparkSession, tickets: DataFrame, path: str) -> DataFrame:
    """Writes ``tickets`` by ranges of their ids; returns the new files, empty ones left out."""
    write(tickets.repartitionByRange("id_ticket").sortWithinPartitions("id_ticket"), path)
    return spark.read.schema(S.TICKETS).parquet(path).groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.min("id_ticket").alias("low"), F.max("id_ticket").alias("high"), F.bool_or(F.col("id_ticket").isNull()).alias("unnamed")
    )


def _list_files(files: DataFrame, folder: str, version: int) -> None:
    """Makes ``files`` a version.  A row without a path stands for the version itself, which may have no files."""
    marker = files.sparkSession.createDataFrame([(None, None, None, None)], T.StructType(FILES.fields[:4]))
    write(files.unionByName(marker).coalesce(1), join(folder, "versions", f"version={version}"))


def create(spark: SparkSession, tickets: DataFrame, folder: str) -> None:
    """Writes ``tickets`` as the first version."""
    files = _write_files(spark, tickets.select(*S.TICKET_COLUMNS), join(folder, "files", "1"))
    _list_files(files, folder, 1)


def _rewrite(spark: SparkSession, folder: str, condition: Column, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A new version in which ``change`` was applied to all files with rows that meet ``condition``."""
    number = last_version(spark, folder)
    touched = read_tickets(spark, folder).where(condition).select(F.col("_metadata.file_path").alias("path")).distinct()
    paths = [r["path"] for r in touched.collect()]
    if paths:
        new = _write_files(spark, change(_read(spark, paths)), join(folder, "files", str(number + 1)))
        kept = files_of(spark, folder, number).where(~F.col("path").isin(*paths))
        _list_files(kept.unionByName(new), folder, number + 1)
    return read_tickets(spark, folder)


def update_where(spark: SparkSession, folder: str, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assigns values to the rows that meet ``condition``, both reading the old row; returns the new version.

    Without such rows there is no new version.
    """
    return _rewrite(spark, folder, condition, lambda rows: C.update_where(rows, condition, assignments))


def delete_where(spark: SparkSession, folder: str, condition: Column) -> DataFrame:
    """Removes the rows for which ``condition`` is true, not those where it is unknown; returns the new version."""
    return _rewrite(spark, folder, condition, lambda rows: C.delete_where(rows, condition))


def lookup(spark: SparkSession, folder: str, ids: DataFrame) -> DataFrame:
    """The tickets with one of the ``id_ticket`` in ``ids``, from the files that can hold them."""
    wanted = ids.select("id_ticket").where("id_ticket IS NOT NULL").distinct()
    few = sorted(r["id_ticket"] for r in wanted.limit(IDS_BY_RANGE + 1).collect())
    if len(few) > IDS_BY_RANGE:
        return read_tickets(spark, folder).join(wanted, "id_ticket", "left_semi")
    among = F.exists(F.lit(few).cast("array<bigint>"), lambda i: i.between(F.col("low"), F.col("high")))
    paths = [r["path"] for r in files_of(spark, folder).where(among).select("path").collect()]
    return _read(spark, paths).where(F.col("id_ticket").isin(*few) if few else F.lit(False))
