"""Table bundle and loaders.

Tables are read lazily.  A loader matches columns by name (ignoring case),
casts each required column to its declared type and keeps extra columns, so
column order in the files does not matter.  Because every report selects only
the columns it needs, Catalyst prunes the Parquet scan to those columns.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlens import schemas


#: Other names under which tables are delivered as CSV.
CSV_NAMES = {"account_transactions": "transactions"}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` by name, cast to their types.

    Raises ``ValueError`` naming the table and the column when a required
    column is missing.  Extra columns follow the declared ones unchanged.
    """
    by_lower = {c.lower(): c for c in df.columns}
    declared = schemas.columns(table)
    picked = []
    for name, dtype in declared:
        actual = by_lower.get(name.lower())
        if actual is None:
            raise ValueError(f"table {table}: required column {name} is missing")
        picked.append(F.col(f"`{actual}`").cast(dtype).alias(name))
    wanted = {n.lower() for n, _ in declared}
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted]
    return df.select(*picked, *extras)


def read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table from Parquet and conform it to its declared schema."""
    return conform(spark.read.parquet(path), table)


def _utc_unless_zoned(text: Column) -> Column:
    """Mark a time without a zone as UTC, so the session's time zone doesn't shift it."""
    return F.when(text.rlike(r"[ T]\d+:\d+(:\d+(\.\d+)?)?\s*$"), F.concat(F.rtrim(text), F.lit("Z"))).otherwise(text)


def read_csv_table(spark: SparkSession, path: str, table: str, **options: str) -> DataFrame:
    """Read one table from CSV with a header row, every field as text, then conform it.

    ``path`` is a file or a folder of files.  Values are cast by column name, so the
    column order is irrelevant.  An empty field is NULL, a quoted empty one is empty
    text; times without a zone are UTC.  Quoted fields may hold commas, line breaks and
    doubled quotes; because of the line breaks one file is read by one task, so large
    tables should come as folders of many files.
    """
    null_mark = uuid.uuid4().hex  # made anew for each read, so no field can hold it
    reader = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"', nullValue=null_mark, emptyValue="")
    for key, value in options.items():
        reader = reader.option(key, value)
    delivered = reader.csv(path)
    times = {name.lower() for name, dtype in schemas.columns(table) if isinstance(dtype, T.TimestampType)}
    return conform(delivered.withColumns({c: _utc_unless_zoned(F.col(f"`{c}`")) for c in delivered.columns if c.lower() in times}), table)


def table_path(directory: str, table: str, extension: str = "parquet") -> str:
    """Location of a table inside a folder of tables: ``<directory>/<table>.<extension>``."""
    return os.path.join(directory, f"{table}.{extension}") if extension else os.path.join(directory, table)


def csv_path(spark: SparkSession, directory: str, table: str) -> str:
    """Location of a delivered CSV table: ``<table>.csv``, or the short name it may be delivered under."""
    paths = [table_path(directory, name, "csv") for name in (table, CSV_NAMES.get(table)) if name]
    for path in paths:
        location = spark._jvm.org.apache.hadoop.fs.Path(path)
        if location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location):
            return path
    return paths[0]


class BankTables:
    """A bundle of the bank's tables and feeds as lazy DataFrames.

    Build one from a folder (:meth:`parquet`, :meth:`csv`) or from DataFrames
    (:meth:`of`).  Access tables by attribute (``tables.accounts``) or name.
    """

    def __init__(self, frames: Mapping[str, DataFrame]):
        unknown = set(frames) - set(schemas.SOURCE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
        self._frames = dict(frames)

    @classmethod
    def parquet(cls, spark: SparkSession, directory: str, tables: Iterable[str] = schemas.SOURCE_NAMES) -> BankTables:
        """Tables stored as ``<directory>/<name>.parquet``; the files are not opened until used."""
        return cls({t: _LazyTable(lambda t=t: read_parquet_table(spark, table_path(directory, t), t)) for t in tables})

    @classmethod
    def csv(cls, spark: SparkSession, directory: str, tables: Iterable[str] = schemas.SOURCE_NAMES, **options: str) -> BankTables:
        """Tables stored as ``<directory>/<name>.csv`` with a header row."""
        return cls({t: _LazyTable(lambda t=t: read_csv_table(spark, csv_path(spark, directory, t), t, **options)) for t in tables})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> BankTables:
        """Tables given as DataFrames; missing tables are empty with the declared schema."""
        full = {}
        for t in schemas.SOURCE_NAMES:
            df = frames.get(t)
            full[t] = conform(df, t) if df is not None else spark.createDataFrame([], schemas.schema(t))
        return cls(full)

    def table(self, name: str) -> DataFrame:
        try:
            frame = self._frames[name]
        except KeyError:
            raise ValueError(f"table {name} is not in this bundle") from None
        if isinstance(frame, _LazyTable):
            frame = frame.resolve()
            self._frames[name] = frame
        return frame

    def names(self) -> list[str]:
        return list(self._frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in schemas.SOURCE_NAMES:
            return self.table(name)
        raise AttributeError(name)


class _LazyTable:
    """Defers opening a file until a report first uses the table."""

    def __init__(self, make):
        self._make = make

    def resolve(self) -> DataFrame:
        return self._make()
