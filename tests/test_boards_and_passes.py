"""Small cases worked out by hand. All rows are invented for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from paddock.functions.columns import LAP_TIME_TEXT
from paddock.plans import captures, laps, live, maintenance, model, results, timing
from paddock.plans.captures import PIT_STOP_LOSSES_SQL
from paddock.plans.laps import OVERTAKES_SQL
from paddock.schemas import STORED_SCHEMAS
from paddock.sources.documents import iso_timestamp_text
from paddock.sources.feeds import complete_polls, with_document
from paddock.sources.tables import if_present
from tests.helpers import assert_same, duck

T0 = datetime(2024, 3, 1, 12, 0)
PAYLOAD = "session_key long, poll_id long, feed string, http_status int, landed_at timestamp, body string"


def snapshot(race, entry, minute, lap, position, stops=0, status="RUNNING", number=[0]):
    number[0] += 1
    return (number[0], race, entry, T0 + timedelta(minutes=minute), lap, position, None, None, None, None, stops, status)


def snapshots(spark, rows):
    return spark.createDataFrame(rows, STORED_SCHEMAS["timing_snapshots"])


def lap_rows(spark, times):
    rows = [(i, 1, entry, lap, ms, None, None, None) for i, (entry, lap, ms) in enumerate(times)]
    return spark.createDataFrame(rows, STORED_SCHEMAS["lap_times"])


def test_overtakes(spark):
    times = [(1, 1, 100), (2, 1, 110), (3, 1, 120), (1, 2, 150), (2, 2, 100), (3, 2, 100), (3, 3, 90), (2, 4, 1)]
    stops = snapshots(spark, [snapshot(1, 1, 1, 1, 1), snapshot(1, 1, 2, 2, 3, stops=1), snapshot(1, 2, 2, 2, 1)])
    got = {tuple(r) for r in laps.overtakes(lap_rows(spark, times), stops).collect()}
    assert got == {(1, 2, 2, 1, True), (1, 2, 3, 1, True)}


def test_a_repeated_lap_counts_in_overtakes_as_in_the_lap_chart(spark):
    rows = lap_rows(spark, [(1, 1, 100), (2, 1, 150), (1, 2, 100), (1, 2, 100), (2, 2, 100)])
    chart = {(r.race_entry_id, r.lap_number): r.cumulative_ms for r in laps.lap_chart(rows).collect()}
    assert chart == {(1, 1): 100, (2, 1): 150, (1, 2): 300, (2, 2): 250}
    got = [tuple(r) for r in laps.overtakes(rows, snapshots(spark, [snapshot(1, 1, 1, 1, 1)])).collect()]
    assert got == [(1, 2, 2, 1, None)]


def test_pit_stop_losses(spark):
    times = [(1, 1, 100), (1, 2, 130), (1, 3, 100), (1, 4, 104)]
    rows = [snapshot(1, 1, m, m, 1, stops=int(m >= 2) + int(m >= 5)) for m in range(1, 6)]
    got = {tuple(r) for r in captures.pit_stop_losses(snapshots(spark, rows), lap_rows(spark, times)).collect()}
    assert got == {(1, 1, 2, 2, 130, 30.0), (1, 1, 3, 5, None, None)}


@pytest.mark.parametrize("job,sql", [(laps.run_overtakes, OVERTAKES_SQL), (captures.run_pit_stop_losses, PIT_STOP_LOSSES_SQL)])
def test_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def payload(session, poll, minute, body="[]", feeds=("position", "drivers", "laps", "sessions")):
    return [(session, poll, feed, 200, T0 + timedelta(minutes=minute), body) for feed in feeds]


def test_latest_session_is_the_one_whose_current_poll_landed_last(spark):
    board = '[{"date": "2024-03-01T12:00:00", "driver_number": 4, "position": 1}]'
    rows = (payload(1, 1, 5, board) + payload(1, 1, 60, board) + payload(2, 1, 9, board)
            + payload(3, 1, 30, board, feeds=("position", "laps")))
    df = spark.createDataFrame(rows, PAYLOAD)
    assert [r.session_key for r in live.latest_session_board(df).collect()] == [2]
    assert [r.session_key for r in live.latest_session_board(df, 1).collect()] == [1]
    assert live.latest_session_board(df, 3).count() == 0
    assert live.latest_session_board(df.limit(0)).count() == 0


def test_a_body_is_good_only_as_a_whole(spark):
    bodies = {"[] trailing": False, "[1,2]]": False, '{"a":1}{"b":2}': False, "null": True, "[]": True, "": False,
              '[1],"x":[2]': False, "[1],[2]": False, "],[": False, ' {"a":1}\n': True, None: False}
    rows = [(i, 1, "laps", 200, T0, b) for i, b in enumerate(bodies)]
    got = {r.body: r.good for r in with_document(spark.createDataFrame(rows, PAYLOAD)).collect()}
    assert {k: bool(v) for k, v in got.items()} == bodies
    assert complete_polls(spark.createDataFrame(payload(1, 1, 0, "null"), PAYLOAD)).first().complete


def test_delete_entries_takes_their_rows_in_any_race(spark, tmp_path):
    entries = spark.createDataFrame([(1, 1, 1, 1, 1, 1), (2, 1, 2, 1, 2, 2)], STORED_SCHEMAS["race_entries"])
    timing_rows = snapshots(spark, [snapshot(1, 1, 0, 1, 1), snapshot(9, 1, 0, 1, 1), snapshot(1, 2, 0, 1, 2)])
    chosen = spark.createDataFrame([(1,), (1,), (77,)], "race_entry_id long")
    out = str(tmp_path / "pruned")
    got = maintenance.delete_entries(entries, timing_rows, lap_rows(spark, [(2, 1, 5)]), chosen, out).collect()
    assert [tuple(r) for r in got] == [(1, 2, 0)]
    assert [r.race_entry_id for r in spark.read.parquet(f"{out}/timing_snapshots").collect()] == [2]
    assert spark.read.parquet(f"{out}/lap_times").count() == 1


def test_board_as_of_and_hot_keys(spark):
    rows = [snapshot(1, 1, m, m, 1 + m % 2) for m in range(1, 40)]
    history = {r.captured_at.minute: r for r in captures.position_history(snapshots(spark, rows)).collect()}
    assert history[1].previous_position is None
    assert all(history[m].previous_position == 1 + (m - 1) % 2 for m in range(2, 40))
    races = spark.createDataFrame([(1, T0.date(), "12:00:00")], "raceId long, date date, time string")
    entries = spark.createDataFrame([(1, 1, 5, 6, 1, 1)], STORED_SCHEMAS["race_entries"])
    drivers = spark.createDataFrame([(5, "ABC", "A", "B")], "driverId long, code string, forename string, surname string")
    teams = spark.createDataFrame([(6, "Team")], "constructorId long, name string")
    board = timing.board_as_of(snapshots(spark, rows), races, entries, drivers, teams, "10 minutes").collect()
    assert [(r.lap, r.driver_code) for r in board] == [(10, "ABC")]


def test_standings_share_ranks(spark):
    rows = [(i, 1, d, d, "1" if d == 1 else None, p) for i, (d, p) in enumerate([(1, 9), (2, 9), (3, 5), (4, None)])]
    res = spark.createDataFrame(rows, "resultId long, raceId long, driverId long, constructorId long, position string, points int")
    races = spark.createDataFrame([(1, 2020, 1)], "raceId long, year int, round int")
    got = {r.driver_id: r["rank"] for r in results.championship_standings(
        res.withColumn("points", F.col("points").cast("decimal(38,18)")), races).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}


def test_early_timing_ignores_the_final_classification(spark):
    rows = [snapshot(1, 1, 5, 5, 7), snapshot(1, 1, 120, 6, 20, status="ENGINE")]
    assert [r.early_position for r in model.early_timing(snapshots(spark, rows)).collect()] == [7]


def test_document_times_do_not_follow_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        texts = spark.sql("SELECT timestamp_ntz'2024-03-31 01:30:00' AS a, timestamp_ntz'2024-03-31 01:30:00.5' AS b").select(
            iso_timestamp_text("a"), iso_timestamp_text("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(texts) == ("2024-03-31T01:30:00", "2024-03-31T01:30:00.500000")


def test_a_lap_time_has_no_line_break(spark):
    df = spark.createDataFrame([("1:30.5",), ("1:30.5\n",)], "t string")
    assert [r[0] for r in df.select(F.col("t").rlike(LAP_TIME_TEXT)).collect()] == [True, False]


def test_only_a_missing_path_is_no_table(spark, tmp_path):
    assert if_present(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    with pytest.raises(Exception, match="nosuch"):
        if_present(lambda: spark.range(1).select("nosuch"))
