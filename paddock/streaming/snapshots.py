"""Streaming: every race's latest leaderboard, kept current while timing rows stream in.

Spark's state holds the rows of each race's latest capture. A later capture replaces them,
rows of the same capture join them, and rows of an older one change nothing. So the result
depends neither on the batches nor on the order of arrival, and no row is dropped for
arriving late.

Most rows that arrive together are replaced by later ones among them. Each task leaves those
out, many at a time, before the rows are dealt out by race and go through the state one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from paddock import settings
from paddock.plans.timing import BOARD_COLUMNS, decorate_board
from paddock.schemas import STORED_SCHEMAS
from paddock.sources.tables import Tables
from paddock.streaming.common import StreamFolders, drain, file_stream, newest_rows, start_stateful, write_batch
from paddock.streaming.replay import land_in_slices

# Times pass through the state as text, which orders like the times themselves.
SNAPSHOT_STATE = T.StructType([T.StructField(f.name, T.StringType() if f.name == "captured_at" else f.dataType)
                               for f in STORED_SCHEMAS["timing_snapshots"]])
ROWS_HELD = 200_000  # by a task that looks for later captures


def newest_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves out rows for which the batches hold a later capture of the same race.

    At most ``ROWS_HELD`` rows and a batch are held. Rows that are mostly current are passed on
    at that size, so some older ones may remain.
    """
    held, size = [], 0
    for rows in batches:
        held.append(rows)
        size += rows.num_rows
        if size >= ROWS_HELD:
            held = _newest(held)
            size = sum(r.num_rows for r in held)
            if size > ROWS_HELD // 2:
                yield from held
                held, size = [], 0
    yield from _newest(held)


def _newest(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not held:
        return []
    rows = pa.Table.from_batches(held).combine_chunks()
    races = rows["race_id"].combine_chunks().dictionary_encode("encode")
    race = races.indices.to_numpy()
    oldest = np.iinfo(np.int64).min
    time = rows["captured_at"].cast(pa.int64()).fill_null(oldest).to_numpy()
    latest = np.full(len(races.dictionary), oldest)
    np.maximum.at(latest, race, time)
    return rows.filter(pa.array(time == latest[race])).to_batches()


class LatestCapture(StatefulProcessor):
    """Keeps the rows of a race's latest capture, and returns them all when they change."""

    def init(self, handle) -> None:
        self.rows = handle.getListState("rows", SNAPSHOT_STATE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = list(self.rows.get()) if self.rows.exists() else []
        place = SNAPSHOT_STATE.names.index("captured_at")
        latest, changed = held[0][place] if held else "", False
        for row in rows:
            if row.captured_at > latest:
                held, latest = [], row.captured_at
            if row.captured_at == latest:
                held.append(tuple(row[c] for c in SNAPSHOT_STATE.names))
                changed = True
        if changed:
            self.rows.put([tuple(r) for r in held])
            yield from (Row(**dict(zip(SNAPSHOT_STATE.names, r))) for r in held)

    def close(self) -> None:
        pass


def start_snapshot_board_stream(spark: SparkSession, source: str, folders: StreamFolders,
                                entries: DataFrame, drivers: DataFrame, constructors: DataFrame,
                                processing_time: str | None = None,
                                files_per_batch: int | None = 1) -> StreamingQuery:
    def batch(rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("captured_at", F.col("captured_at").cast("timestamp_ntz")).persist()
        try:  # a race whose latest rows have no entry gets a row without an ordinal, which ends its older board
            board = decorate_board(rows, entries, drivers, constructors)
            without = rows.select("race_id").distinct().join(board.select("race_id"), "race_id", "left_anti")
            write_batch(board.unionByName(without, allowMissingColumns=True), folders.table("board"), batch_id)
        finally:
            rows.unpersist()

    stream = file_stream(spark, source, STORED_SCHEMAS["timing_snapshots"], files_per_batch)
    stream = stream.mapInArrow(newest_captures, stream.schema)
    latest = stream.withColumn("captured_at", F.col("captured_at").cast("string")).groupBy(
        "race_id").transformWithState(LatestCapture(), SNAPSHOT_STATE, "Update", "None")
    return start_stateful(spark, latest.writeStream.outputMode("update").foreachBatch(batch), folders.checkpoint,
                          processing_time)


def snapshot_board_sink(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    board = newest_rows(spark, folders.table("board"), ["race_id"])
    return board.where(F.col("ordinal").isNotNull()).select(*BOARD_COLUMNS)


def run_snapshot_stream_board(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Replay the timing table as a stream in arrival (snapshot_id) order; return the board."""
    t = Tables(spark, data_dir)
    root = settings.work_dir(spark, "snapshot_stream_board")
    width = land_in_slices(t.snapshots, F.col("snapshot_id"), f"{root}/landing", slices)
    folders = StreamFolders(root)
    drain(start_snapshot_board_stream(spark, f"{root}/landing/*", folders, t.entries, t.drivers,
                                      t.constructors, files_per_batch=width))
    return snapshot_board_sink(spark, folders)
