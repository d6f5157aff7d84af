"""Deduplicating, restartable ingestion of a feed into a stored table.

The feed is read with the table's declared schema by Spark's file source.
Redelivered copies are identical in every column, so each row is keyed by a
SHA-256 fingerprint of all its columns and Spark's streaming deduplication
keeps the first row per fingerprint.  The state holds only the 32-byte
fingerprints, never the rows (narrations can run to thousands of
characters), and it is never expired: a copy is dropped however late it
arrives.  The Parquet file sink commits each micro-batch through its
metadata log and the checkpoint records source offsets and state, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from branchlens import schemas
from branchlens.functions import exact_json


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, as it outgrows an executor's memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def row_fingerprint(columns: list[str]) -> Column:
    """SHA-256 over an exact JSON encoding of all ``columns``; only rows equal in each, NULLs and microseconds included, share it."""
    return F.unhex(F.sha2(exact_json(*columns), 256))


def feed_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path`` (a folder, or one file) in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(location) and files.getFileStatus(location).isFile():
        return reader.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())
    return reader.parquet(path)


def start_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    **trigger: str | bool,
) -> StreamingQuery:
    """Start appending each distinct row of the ``table`` feed at ``source`` once to the Parquet table at ``output``.

    ``trigger`` is passed to the stream writer (``processingTime="1 minute"`` by
    default).  The running query is the caller's to await or stop;
    :func:`stored_feed` reads what it has stored so far.
    """
    stream = feed_stream(spark, source, schemas.schema(table), max_files_per_trigger)
    keyed = stream.withColumn("_fingerprint", row_fingerprint(stream.columns))
    writer = (
        keyed.dropDuplicates(["_fingerprint"]).drop("_fingerprint").writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    with rocksdb_state(spark):
        return writer.start()


def stored_feed(spark: SparkSession, table: str, output: str) -> DataFrame:
    """The stored table, as far as the sink's commit log reaches now."""
    return spark.read.schema(schemas.schema(table)).parquet(output)


def ingest_feed(
    spark: SparkSession, source: str, table: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest everything that has arrived, stop, and return the stored table."""
    start_ingest(spark, source, table, output, checkpoint, max_files_per_trigger, availableNow=True).awaitTermination()
    return stored_feed(spark, table, output)
