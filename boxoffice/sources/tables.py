"""Parquet tables with declared schemas.

Each table is read with its declared ``StructType`` so that nothing is
inferred; a column missing from the files reads as NULL and an extra column
is ignored.  Reads stay lazy, so Catalyst prunes columns and pushes filters
into the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from boxoffice import schema as S


def table_path(folder: str, table: str) -> str:
    """Path of a table inside a folder: ``<folder>/<table>.parquet``.

    The name may be a single Parquet file or a directory of part files.
    """
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table from ``path`` with the declared schema of ``table``."""
    return spark.read.schema(S.SCHEMAS[table]).parquet(path)


def scan_table(spark: SparkSession, path: str, table: str = "tickets") -> DataFrame:
    """Every stored row and column unchanged, one row per stored copy."""
    return read_table(spark, path, table)


def stream_table(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of Parquet files.

    ``path`` may be a directory that receives new files, or one file; a file
    is watched through its folder with a glob filter on its name, since the
    file source wants a directory.
    """
    reader = spark.readStream.schema(S.SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


class Catalog(Mapping[str, DataFrame]):
    """Lazy mapping from table name to DataFrame for one folder of tables."""

    def __init__(self, spark: SparkSession, folder: str, tables: Iterable[str] | None = None):
        self.spark = spark
        self.folder = folder
        self._names = tuple(tables) if tables is not None else tuple(S.SCHEMAS)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, table_path(self.folder, name), name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """All tables of a folder, read lazily with declared schemas."""
    return Catalog(spark, folder)
