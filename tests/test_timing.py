import pytest

from paddock.plans import timing
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_timing_board_matches_sql(spark, data_root, name):
    d = f"{data_root}/{name}"
    assert_same(timing.run_timing_board(spark, d), duck(d), timing.TIMING_BOARD_SQL)


def test_latest_capture_and_rows(spark, sf001):
    con = duck(sf001)
    assert_same(timing.run_latest_capture_time(spark, sf001), con, timing.LATEST_CAPTURE_TIME_SQL)
    assert_same(timing.run_latest_snapshot_rows(spark, sf001), con, timing.LATEST_SNAPSHOT_ROWS_SQL)


def test_races_without_timing_and_as_of(spark, sf001):
    con = duck(sf001)
    assert_same(timing.run_races_without_timing(spark, sf001), con, timing.RACES_WITHOUT_TIMING_SQL)
    assert_same(timing.run_board_as_of(spark, sf001), con, timing.BOARD_AS_OF_SQL)


def test_documents_round_trip(spark, sf001):
    import datetime as dt

    from tests.helpers import parse_docs
    board = timing.run_timing_board(spark, sf001)
    docs = parse_docs(timing.run_timing_board_documents(spark, sf001), "race_id")
    rows = {}
    for r in board.orderBy("race_id", "ordinal").collect():
        rows.setdefault(r.race_id, []).append(r)
    assert set(docs) == set(rows)
    for race_id, doc in docs.items():
        assert doc["race_id"] == race_id
        assert len(doc["drivers"]) == len(rows[race_id])
        for item, r in zip(doc["drivers"], rows[race_id]):
            assert set(item) == {"position", "driver_code", "driver_name", "constructor_name", "lap",
                                 "gap_to_leader_ms", "best_lap_ms", "status", "captured_at"}
            assert item["position"] == r.position and item["gap_to_leader_ms"] == r.gap_to_leader_ms
            assert dt.datetime.fromisoformat(item["captured_at"]) == r.captured_at


def test_latest_is_per_race_and_nulls_sort_last(spark):
    import datetime as dt
    from paddock.schemas import STORED_SCHEMAS
    t0 = dt.datetime(2020, 1, 1, 10, 0)
    t1 = t0 + dt.timedelta(minutes=5)
    snaps = spark.createDataFrame([
        (1, 1, 10, t0, 1, 1, None, None, None, None, 0, "RUNNING"),
        (2, 1, 11, t0, 1, 2, None, None, None, None, 0, "RUNNING"),
        (3, 1, 10, t1, 2, 2, None, None, None, None, 0, "RUNNING"),
        (4, 1, 12, t1, 2, None, None, None, None, None, 0, "RUNNING"),
        (5, 1, 13, t1, 2, 1, None, None, None, None, 0, "RUNNING"),
        # a row of race 1 pointing at an entry of race 2 stays on race 1's board
        (6, 1, 20, t1, 2, 3, None, None, None, None, 0, "RUNNING")],
        STORED_SCHEMAS["timing_snapshots"])
    entries = spark.createDataFrame(
        [(10, 1, 100, 1, None, None), (11, 1, 101, 1, None, None), (12, 1, 102, 1, None, None),
         (13, 1, 103, 1, None, None), (20, 2, 104, 1, None, None)], STORED_SCHEMAS["race_entries"])
    drivers = spark.createDataFrame([(i, "r", None, f"D{i}", "F", "S", None, None, None)
                                     for i in range(100, 105)],
                                    "driverId long, driverRef string, number string, code string, "
                                    "forename string, surname string, dob date, nationality string, url string")
    cons = spark.createDataFrame([(1, "team", "Team", None, None)],
                                 "constructorId long, constructorRef string, name string, "
                                 "nationality string, url string")
    rows = timing.timing_board(snaps, entries, drivers, cons).orderBy("ordinal").collect()
    assert [(r.ordinal, r.position, r.driver_code) for r in rows] == [
        (1, 1, "D103"), (2, 2, "D100"), (3, 3, "D104"), (4, None, "D102")]
