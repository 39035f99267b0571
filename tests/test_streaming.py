"""Streaming jobs drained in several micro-batches, with a stop and restart in between.

Each test lands part of a table, drains the stream, lands the rest, restarts
from the same checkpoint and compares the sink with the batch job.
"""

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import functions as F

from paddock import settings
from paddock.plans import laps as lap_plans
from paddock.plans import live, timing
from paddock.sources.tables import Tables
from paddock.streaming import feeds as feed_streams
from paddock.streaming import laps as lap_streams
from paddock.streaming import snapshots as snapshot_streams
from paddock.streaming.common import PAYLOAD_SCHEMA, StreamFolders, drain
from paddock.streaming.replay import land_in_slices
from tests.helpers import spark_rows


def _same(a, b):
    cols = a.columns
    assert spark_rows(a, cols) == spark_rows(b.select(*cols), cols)


def test_fastest_lap_stream_survives_restart(spark, sf0001):
    laps = Tables(spark, sf0001).laps
    root = settings.work_dir(spark, "test-laps")
    # arrival order unrelated to lap order: by a hash of the id
    order = F.abs(F.hash("lap_time_id"))
    land_in_slices(laps.where(order % 2 == 0), order, f"{root}/landing/a", 2)
    folders = StreamFolders(root)
    drain(lap_streams.start_fastest_lap_stream(spark, f"{root}/landing/*/*", folders))
    land_in_slices(laps.where(order % 2 == 1), order, f"{root}/landing/b", 2)
    drain(lap_streams.start_fastest_lap_stream(spark, f"{root}/landing/*/*", folders))
    _same(lap_streams.fastest_lap_sink(spark, folders), lap_plans.fastest_lap_per_race(laps))


def test_snapshot_board_stream_with_late_rows(spark, sf0001):
    t = Tables(spark, sf0001)
    root = settings.work_dir(spark, "test-snap")
    folders = StreamFolders(root)
    land_in_slices(t.snapshots.where(F.col("snapshot_id") % 3 != 0), F.col("snapshot_id"),
                   f"{root}/landing/a", 3)
    args = (t.entries, t.drivers, t.constructors)
    drain(snapshot_streams.start_snapshot_board_stream(spark, f"{root}/landing/*/*", folders, *args))
    land_in_slices(t.snapshots.where(F.col("snapshot_id") % 3 == 0), F.col("snapshot_id"),
                   f"{root}/landing/b", 2)
    drain(snapshot_streams.start_snapshot_board_stream(spark, f"{root}/landing/*/*", folders, *args))
    _same(snapshot_streams.snapshot_board_sink(spark, folders),
          timing.timing_board(t.snapshots, *args))


def test_incremental_board_any_order_and_restart(spark, data_root):
    payloads = Tables(spark, f"{data_root}/odd").payloads
    root = settings.work_dir(spark, "test-incr")
    folders = StreamFolders(root)
    # newest landings first: arrival order must not matter
    order = -F.col("landed_at").cast("double")
    land_in_slices(payloads.where(F.col("session_key") % 2 == 0), order, f"{root}/landing/a", 2)
    drain(feed_streams.start_live_board_incremental(spark, f"{root}/landing/*/*", folders))
    land_in_slices(payloads.where(F.col("session_key") % 2 == 1), order, f"{root}/landing/b", 2)
    drain(feed_streams.start_live_board_incremental(spark, f"{root}/landing/*/*", folders))
    _same(feed_streams.board_sink(spark, folders), live.live_board_incremental(payloads))


def test_refresh_equals_live_board(spark, data_root):
    payloads = Tables(spark, f"{data_root}/odd").payloads
    root = settings.work_dir(spark, "test-refresh")
    folders = StreamFolders(root)
    land_in_slices(payloads, F.col("landed_at").cast("double"), f"{root}/landing", 3)
    drain(feed_streams.start_live_board_refresh(spark, f"{root}/landing/*", folders, None))
    _same(feed_streams.board_sink(spark, folders), live.live_board(payloads))


def _payload(session, poll, feed, body, minute, status=200):
    return (session, poll, feed, status, datetime(2026, 1, 1, 12, 0) + timedelta(minutes=minute),
            json.dumps(body))


def _poll(session, poll, minute, drivers, status=200):
    # made-up feed payloads for the test
    return [
        _payload(session, poll, "position", [{"driver_number": d, "date": f"2026-01-01T12:{minute:02d}:00",
                                              "position": p} for d, p in drivers], minute),
        _payload(session, poll, "drivers", [{"driver_number": d, "team_name": "T"} for d, _ in drivers],
                 minute),
        _payload(session, poll, "laps", [{"driver_number": d, "lap_number": poll} for d, _ in drivers],
                 minute, status),
        _payload(session, poll, "sessions", {"session_name": "Race", "year": 2026}, minute),
    ]


def test_refresh_never_goes_back_to_an_older_poll(spark, tmp_path):
    root = str(tmp_path)
    folders = StreamFolders(root)
    newer = spark.createDataFrame(_poll(1, 2, 5, [(7, 1), (5, 2)]), PAYLOAD_SCHEMA)
    newer.write.parquet(f"{root}/landing/0")
    drain(feed_streams.start_live_board_refresh(spark, f"{root}/landing/*", folders, None))
    # poll 1 lands after poll 2, and poll 3 fails one feed: the board stays on poll 2
    older = spark.createDataFrame(_poll(1, 1, 1, [(7, 2), (5, 1)]) + _poll(1, 3, 9, [(9, 1)], 500),
                                  PAYLOAD_SCHEMA)
    older.write.parquet(f"{root}/landing/1")
    drain(feed_streams.start_live_board_refresh(spark, f"{root}/landing/*", folders, None))
    rows = feed_streams.board_sink(spark, folders).orderBy("ordinal").collect()
    assert [(r.driver_number, r.position, r.lap_number) for r in rows] == [(7, 1, 2), (5, 2, 2)]


def test_an_earlier_landing_that_arrives_late_takes_its_place(spark, tmp_path):
    # made-up payloads: poll 1 landed at minutes 1 and 5 with other cars, and the second landing arrives first
    early, late, next_poll = _poll(1, 1, 1, [(7, 1)]), _poll(1, 1, 5, [(5, 9), (7, 2)]), _poll(1, 2, 8, [(8, 3)])
    root = str(tmp_path)
    boards, records, shown = StreamFolders(f"{root}/a"), StreamFolders(f"{root}/b"), StreamFolders(f"{root}/c")
    for i, rows in enumerate([late, early, next_poll]):
        spark.createDataFrame(rows, PAYLOAD_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/{i}")
        drain(feed_streams.start_live_board_incremental(spark, f"{root}/landing/*", boards))
        drain(feed_streams.start_feed_records_stream(spark, f"{root}/landing/*", records))
        drain(feed_streams.start_live_board_refresh(spark, f"{root}/landing/*", shown, None))
        if i == 1:
            board = feed_streams.board_sink(spark, shown).collect()
            assert [(r.driver_number, r.position) for r in board] == [(7, 1)]
    board = feed_streams.board_sink(spark, boards).orderBy("ordinal").collect()
    assert [(r.driver_number, r.position) for r in board] == [(7, 1), (8, 3)]
    got = feed_streams.feed_records_sink(spark, records).where("feed = 'position'").orderBy("poll_id").collect()
    assert [(r.poll_id, json.loads(r.record)["driver_number"]) for r in got] == [(1, 7), (2, 8)]


def test_feed_records_exactly_once_with_quarantine(spark, data_root):
    payloads = Tables(spark, f"{data_root}/odd").payloads
    root = settings.work_dir(spark, "test-records")
    folders = StreamFolders(root)
    order = F.col("landed_at").cast("double")
    cut = payloads.agg(F.percentile_approx(order, 0.5)).first()[0]
    land_in_slices(payloads.where(order < cut), order, f"{root}/landing/a", 2)
    drain(feed_streams.start_feed_records_stream(spark, f"{root}/landing/*/*", folders))
    land_in_slices(payloads.where(order >= cut), order, f"{root}/landing/b", 2)
    drain(feed_streams.start_feed_records_stream(spark, f"{root}/landing/*/*", folders))
    got = feed_streams.feed_records_sink(spark, folders)
    from paddock.sources import feeds
    bodies = (feeds.with_document(payloads).where("good").groupBy("session_key", "poll_id", "feed")
              .agg(F.min_by("doc", "landed_at").alias("doc")))
    want = feeds.all_records(bodies)
    assert got.count() == want.count()
    assert got.select("session_key", "poll_id", "feed", "seq").distinct().count() == got.count()
    _same(got, want)
    drain(feed_streams.start_quarantine_stream(spark, f"{root}/landing/*/*", folders))
    quarantined = spark.read.parquet(folders.table("quarantine")).count()
    bad = feeds.with_document(payloads).where(~F.coalesce("good", F.lit(False))).count()
    assert quarantined == bad


def test_rows_replaced_among_their_own_batches_stay_out_of_the_state(monkeypatch):
    monkeypatch.setattr(snapshot_streams, "ROWS_HELD", 20)
    start = datetime(2020, 1, 1)
    rows = [(i, i % 3 or None, start + timedelta(seconds=i // 6)) for i in range(600)]
    batches = [pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows[i:i + 7]))], ["snapshot_id", "race_id", "captured_at"])
               for i in range(0, 600, 7)]
    left = [r for b in snapshot_streams.newest_captures(iter(batches)) for r in b.column(0).to_pylist()]
    assert left == list(range(594, 600))
