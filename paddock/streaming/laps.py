"""Streaming: the fastest lap of every race, kept current while lap rows stream in.

A native stateful aggregation: one state row per race holding the least
``(lap_time_ms, lap_number, race_entry_id)``. ``min`` is commutative and
associative, so the result depends neither on batch boundaries nor on arrival
order, and no watermark is needed because no row may be dropped as late.
Changed races are emitted in update mode to a folder for each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock import settings
from paddock.plans.laps import fastest_lap_per_race
from paddock.schemas import STORED_SCHEMAS
from paddock.sources.tables import Tables
from paddock.streaming.common import StreamFolders, drain, file_stream, newest_rows, start, write_batch
from paddock.streaming.replay import land_in_slices


def start_fastest_lap_stream(spark: SparkSession, source: str, folders: StreamFolders,
                             processing_time: str | None = None,
                             files_per_batch: int | None = 1) -> StreamingQuery:
    laps = file_stream(spark, source, STORED_SCHEMAS["lap_times"], files_per_batch)
    return start(fastest_lap_per_race(laps).writeStream.outputMode("update")
                 .foreachBatch(lambda df, batch_id: write_batch(df, folders.table("sink"), batch_id)),
                 folders.checkpoint, processing_time)


def fastest_lap_sink(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return newest_rows(spark, folders.table("sink"), ["race_id"])


def run_lap_stream_fastest(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Replay the lap table as a stream (in lap-id order) and return the drained sink."""
    root = settings.work_dir(spark, "lap_stream_fastest")
    width = land_in_slices(Tables(spark, data_dir).laps, F.col("lap_time_id"), f"{root}/landing",
                           slices)
    folders = StreamFolders(root)
    drain(start_fastest_lap_stream(spark, f"{root}/landing/*", folders, files_per_batch=width))
    return fastest_lap_sink(spark, folders)
