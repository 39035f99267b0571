"""Streaming jobs over landed feed payloads.

* ``live_board_refresh``: after every micro-batch (5-second trigger), each touched session
  shows the board of its newest complete poll, and never goes back to an older one.
* ``live_board_incremental``: one state row per driver and session, with the winning records
  of all complete polls.
* ``feed_records_stream``: every record of every first good payload once. Another stream puts
  failed and unreadable payloads into quarantine.

A poll's four feeds may arrive in different micro-batches, so Spark's state also keeps the
used records of a session's payloads. A payload may also arrive after a later landing of the
same feed and poll. It then takes that one's place, as if it had come first.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from paddock import settings
from paddock.functions.json_fields import as_array, typed_fields
from paddock.operators.latest import with_ordinal
from paddock.plans.live import BOARD_FIELDS, DRIVER_FIELDS
from paddock.schemas import FEED_FIELDS, FEEDS
from paddock.sources import feeds
from paddock.sources.tables import Tables
from paddock.streaming.common import (
    PAYLOAD_SCHEMA, StreamFolders, drain, file_stream, newest_rows, start, start_stateful, write_batch,
)
from paddock.streaming.replay import land_in_slices

BOARD_ROW = T.StructType([
    T.StructField("session_key", T.LongType()), T.StructField("driver_number", T.IntegerType()),
    T.StructField("position", T.IntegerType()), T.StructField("first_poll", T.LongType()),
    T.StructField("first_seq", T.IntegerType()), *(T.StructField(c, T.StringType()) for c in DRIVER_FIELDS),
    T.StructField("lap_number", T.IntegerType()), T.StructField("last_lap", T.DoubleType()),
])


def _used_records() -> Column:
    """The fields that a board needs of each record, as JSON. Sessions bodies only need to be there."""
    def fields(feed: str) -> Column:
        return F.transform(as_array(F.col("doc")), lambda r: F.to_json(F.struct(*typed_fields(r, FEED_FIELDS[feed]))))

    chosen = F.when(F.col("feed") == "position", fields("position")).when(F.col("feed") == "drivers", fields("drivers"))
    records = F.coalesce(chosen.when(F.col("feed") == "laps", fields("laps")), F.array().cast("array<string>"))
    return F.concat(F.lit("["), F.array_join(records, ","), F.lit("]"))


def merge_records(winners: dict[int, dict[str, list]], poll: int, feed: str, records: list[dict]) -> None:
    """Lets the records of one body compete with each driver's winners so far.

    The position record with the greatest date wins and the lap with the greatest number, the
    earliest of equal ones. The last drivers record wins. Each list begins with what decides.
    """
    for seq, record in enumerate(records):
        if (driver := record.get("driver_number")) is None:
            continue
        own = winners.setdefault(driver, {})
        if feed == "drivers":
            offers = {"driver": [poll, seq, *map(record.get, DRIVER_FIELDS)]}
        elif feed == "laps":
            lap = record.get("lap_number")
            offers = {"lap": [lap is not None, lap or 0, -poll, -seq, lap, record.get("lap_duration")]}
        else:
            date = record.get("date")
            offers = {"position": [date is not None, date or "", -poll, -seq, record.get("position")],
                      "first": [-poll, -seq]}
        for name, offer in offers.items():
            own[name] = max(own.get(name, offer), offer)


class SessionBoards(StatefulProcessor):
    """Keeps a session's board: from its newest complete poll, or from all of them (``every_poll``)."""

    def __init__(self, every_poll: bool) -> None:
        self.every_poll = every_poll

    def init(self, handle) -> None:
        self.payloads = handle.getMapState("payloads", "poll_id long, feed string", "landed_at long, records string")
        self.drivers = handle.getMapState("drivers", "driver_number int", "winners string")
        self.shown = handle.getValueState("shown", "poll_id long")

    def _complete(self, poll: int) -> bool:
        return all(self.payloads.containsKey((poll, feed)) for feed in FEEDS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        shown = self.shown.get()[0] if self.shown.exists() else None
        changed, anew = set(), not self.every_poll
        for row in rows:
            if not self.every_poll and shown is not None and row.poll_id < shown:
                continue
            place = (row.poll_id, row.feed)
            if self.payloads.containsKey(place):
                if self.payloads.getValue(place)[0] <= row.landed_at:
                    continue
                anew = anew or self._complete(row.poll_id)
            self.payloads.updateValue(place, (row.landed_at, row.records))
            changed.add(row.poll_id)
        done = [poll for poll in changed if self._complete(poll)]
        if not done:
            return
        self.shown.update((max(done),))
        if not self.every_poll:
            done = [max(done)]
            for poll, feed in [tuple(k) for k in self.payloads.keys()]:
                if poll < done[0]:
                    self.payloads.removeKey((poll, feed))
        elif anew:
            done = [poll for poll in {k[0] for k in self.payloads.keys()} if self._complete(poll)]
        if anew:
            self.drivers.clear()
        winners = {k[0]: json.loads(v[0]) for k, v in self.drivers.iterator()}
        for poll in done:
            for feed in ("position", "drivers", "laps"):
                merge_records(winners, poll, feed, json.loads(self.payloads.getValue((poll, feed))[1]))
        for driver, own in winners.items():
            self.drivers.updateValue((driver,), (json.dumps(own),))
        yield from self._board(key[0], winners)

    def _board(self, session: int, winners: dict[int, dict[str, list]]) -> Iterator[Row]:
        """The board's rows, or one without a driver that ends the session's older board."""
        shown = {driver: own for driver, own in winners.items() if "position" in own} or {None: {}}
        for driver, own in shown.items():
            poll, seq = own.get("first", (0, 0))
            details = own.get("driver", [None] * (2 + len(DRIVER_FIELDS)))[2:]
            lap = own.get("lap", [None] * 6)[4:]
            yield Row(**dict(zip(BOARD_ROW.names, [
                session, driver, own.get("position", [None])[-1], -poll, -seq, *details, *lap])))

    def close(self) -> None:
        pass


def _start_boards(spark: SparkSession, source: str, folders: StreamFolders, every_poll: bool,
                  processing_time: str | None, files_per_batch: int | None) -> StreamingQuery:
    def batch(rows: DataFrame, batch_id: int) -> None:
        order = [F.col("position").asc_nulls_last(), F.col("first_poll"), F.col("first_seq")]
        write_batch(with_ordinal(rows, ["session_key"], order), folders.table("board"), batch_id)

    stream = file_stream(spark, source, PAYLOAD_SCHEMA, files_per_batch)
    good = feeds.with_document(stream.where(F.col("feed").isin(*FEEDS))).where("good")
    boards = good.select("session_key", "poll_id", "feed", F.unix_micros("landed_at").alias("landed_at"),
                         _used_records().alias("records")).groupBy("session_key").transformWithState(
        SessionBoards(every_poll), BOARD_ROW, "Update", "None")
    return start_stateful(spark, boards.writeStream.outputMode("update").foreachBatch(batch), folders.checkpoint,
                          processing_time)


def board_sink(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The current boards of either stream."""
    board = newest_rows(spark, folders.table("board"), ["session_key"])
    return board.where(F.col("driver_number").isNotNull()).select("session_key", "ordinal", *BOARD_FIELDS)


def start_live_board_refresh(spark: SparkSession, source: str, folders: StreamFolders,
                             processing_time: str | None = "5 seconds",
                             files_per_batch: int | None = 1) -> StreamingQuery:
    """Boards of the newest complete polls. The state holds no payloads of polls older than these."""
    return _start_boards(spark, source, folders, False, processing_time, files_per_batch)


def start_live_board_incremental(spark: SparkSession, source: str, folders: StreamFolders,
                                 processing_time: str | None = None,
                                 files_per_batch: int | None = 1) -> StreamingQuery:
    """Boards over all complete polls."""
    return _start_boards(spark, source, folders, True, processing_time, files_per_batch)


# --- record ingest ------------------------------------------------------------------------

PAYLOAD = ["session_key", "poll_id", "feed"]


def start_feed_records_stream(spark: SparkSession, source: str, folders: StreamFolders,
                              processing_time: str | None = None,
                              files_per_batch: int | None = 1) -> StreamingQuery:
    """Writes the records of a payload in the batch in which its first landing arrives.

    All rows of a batch share one timestamp, also when the batch runs again. So a payload is
    new to its batch if the landing in use has the newest timestamp of all its landings.
    """
    def batch(rows: DataFrame, batch_id: int) -> None:
        fresh = feeds.with_document(rows.where(F.col("first.arrived") == F.col("arrived")).select(
            *PAYLOAD, F.lit(200).alias("http_status"), "first.body"))
        places = fresh.select(*PAYLOAD, F.lit(-1).alias("seq"), F.lit(None).cast("string").alias("record"))
        records = feeds.all_records(fresh.select(*PAYLOAD, "doc"))
        write_batch(records.unionByName(places), folders.table("records"), batch_id)  # a place replaces older records

    stream = feeds.with_document(file_stream(spark, source, PAYLOAD_SCHEMA, files_per_batch)).where("good")
    stream = stream.withColumn("arrived", F.current_timestamp())
    first = stream.groupBy(*PAYLOAD).agg(F.min(F.struct("landed_at", "arrived", "body")).alias("first"),
                                         F.max("arrived").alias("arrived"))
    return start(first.writeStream.outputMode("update").foreachBatch(batch), folders.checkpoint, processing_time)


def feed_records_sink(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    records = newest_rows(spark, folders.table("records"), PAYLOAD)
    return records.where(F.col("seq") >= 0).select(*PAYLOAD, "seq", "record")


def start_quarantine_stream(spark: SparkSession, source: str, folders: StreamFolders,
                            processing_time: str | None = None,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Appends every failed or unreadable payload to the quarantine, unchanged."""
    stream = feeds.with_document(file_stream(spark, source, PAYLOAD_SCHEMA, files_per_batch))
    bad = stream.where(~F.coalesce("good", F.lit(False))).drop("doc", "good")
    writer = bad.writeStream.format("parquet").option("path", folders.table("quarantine"))
    return start(writer, folders.table("quarantine-checkpoint"), processing_time)


# --- jobs over a data folder ----------------------------------------------------------

def _replayed(spark: SparkSession, data_dir: str, name: str,
              slices: int) -> tuple[str, StreamFolders, int]:
    root = settings.work_dir(spark, name)
    width = land_in_slices(Tables(spark, data_dir).payloads, F.col("landed_at").cast("double"),
                           f"{root}/landing", slices)
    return f"{root}/landing/*", StreamFolders(root), width


def run_live_board_refresh(spark: SparkSession, data_dir: str, slices: int = 2) -> DataFrame:
    """Replay landed payloads in landing order on the 5-second trigger; return the boards."""
    source, folders, width = _replayed(spark, data_dir, "live_board_refresh", slices)
    query = start_live_board_refresh(spark, source, folders, "5 seconds", width)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return board_sink(spark, folders)


def run_live_board_incremental(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    source, folders, width = _replayed(spark, data_dir, "live_board_incremental", slices)
    drain(start_live_board_incremental(spark, source, folders, files_per_batch=width))
    return board_sink(spark, folders)


def run_feed_records_stream(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    source, folders, width = _replayed(spark, data_dir, "feed_records_stream", slices)
    drain(start_feed_records_stream(spark, source, folders, files_per_batch=width))
    drain(start_quarantine_stream(spark, source, folders))
    return feed_records_sink(spark, folders)
