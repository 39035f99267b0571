"""Shared plumbing of the streaming jobs: sources, triggers, run folders and results.

State lives in Spark's own state store. A batch writes its results to a folder of its own,
``batch=<id>``, and a batch that runs again after a failure replaces just that folder. The
current rows of a key are those of the newest batch that wrote the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.latest import rows_at_latest

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("session_key", T.LongType()), T.StructField("poll_id", T.LongType()),
    T.StructField("feed", T.StringType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("body", T.StringType()),
])


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its checkpoint, state tables and sink."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files landing under ``source`` (a folder or glob), oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def newest_rows(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The rows that each key's newest batch wrote. Fails if no batch has ended yet."""
    return rows_at_latest(spark.read.parquet(folder), keys, "batch").drop("batch")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stateful(spark: SparkSession, writer, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    """As ``start``, for queries with a processor of their own, which Spark runs on RocksDB only.

    A query keeps the settings it starts with, so the session gets its own back at once.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return start(writer, checkpoint, processing_time)
    finally:
        spark.conf.set(STATE_STORE, before)


def start(writer, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    """Start with a processing-time trigger, or drain what is there (``availableNow``)."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def drain(query: StreamingQuery) -> None:
    """Waits for the end of a query that drains its source, however long it takes."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
