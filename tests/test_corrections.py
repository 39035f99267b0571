"""Corrected results reach stored rows. All rows are made up for the test."""

from datetime import date, datetime

import pytest

from paddock.plans import corrections
from paddock.schemas import STORED_SCHEMAS
from paddock.sources.tables import Tables

FINAL, EARLIER = datetime(2020, 5, 3, 15, 0), datetime(2020, 5, 3, 14, 0)


def _tables(spark, car_number="44"):
    entries = spark.createDataFrame(
        [(1, 10, 7, 100, 5, 3), (2, 10, 8, 100, 6, 4), (3, 10, 9, 100, 1, 1)],
        "race_entry_id long, race_id long, driver_id long, constructor_id long, car_number int, grid_position int")
    timing = {"race_id": 10, "captured_at": FINAL, "lap": 50, "position": 2, "pit_stops": 1, "status": "FINISHED"}
    schema = STORED_SCHEMAS["timing_snapshots"]
    rows = [timing | changed for changed in (
        {"snapshot_id": 1, "race_entry_id": 1}, {"snapshot_id": 2, "race_entry_id": 1, "captured_at": EARLIER},
        {"snapshot_id": 3, "race_entry_id": 1, "status": "RUNNING"},
        {"snapshot_id": 4, "race_entry_id": 2, "position": 1, "gap_to_leader_ms": 0},
        {"snapshot_id": 5, "race_entry_id": 3, "gap_to_leader_ms": 77})]
    snapshots = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    results = spark.createDataFrame(
        [(21, 10, 7, 200, car_number, None, 50, 1, "1:30.500", 1), (22, 10, 7, 300, "9", 9, 9, 9, None, 1),
         (23, 10, 8, 100, None, 4, 50, 2, None, 99)],
        "resultId long, raceId long, driverId long, constructorId long, number string, grid int, laps int, "
        "positionOrder int, fastestLapTime string, statusId long")
    races = spark.createDataFrame([(10, date(2020, 5, 3), "13:00:00")], "raceId long, date date, time string")
    status = spark.createDataFrame([(1, "Finished late")], "statusId long, status string")
    return entries, snapshots, results, races, status


def test_every_changed_value_is_listed_and_written(spark, tmp_path):
    entries, snapshots, *extracts = _tables(spark)
    changed = corrections.apply_result_corrections(entries, snapshots, *extracts, str(tmp_path / "a"))
    assert sorted(tuple(r) for r in changed.collect()) == [
        ("race_entries", 1, "car_number", "5", "44"),
        ("race_entries", 1, "constructor_id", "100", "200"),
        ("timing_snapshots", 1, "best_lap_ms", None, "90500"),
        ("timing_snapshots", 1, "gap_to_leader_ms", None, "0"),
        ("timing_snapshots", 1, "position", "2", "1"),
        ("timing_snapshots", 1, "status", "FINISHED", "FINISHED_LATE"),
        ("timing_snapshots", 4, "gap_to_leader_ms", "0", None),
        ("timing_snapshots", 4, "position", "1", "2")]
    written = [spark.read.parquet(str(tmp_path / "a" / name)) for name in ("race_entries", "timing_snapshots")]
    assert [w.count() for w in written] == [3, 5]
    assert [w.columns for w in written] == [entries.columns, snapshots.columns]
    assert corrections.apply_result_corrections(*written, *extracts, str(tmp_path / "b")).isEmpty()


def test_a_value_that_cannot_be_converted_fails_the_job(spark, tmp_path):
    with pytest.raises(Exception, match="not an integer"):
        corrections.apply_result_corrections(*_tables(spark, car_number="4x"), str(tmp_path / "c"))


def test_stored_tables_are_in_line_after_one_run(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    extracts = t.results, t.races, t.status
    corrections.apply_result_corrections(t.entries, t.snapshots, *extracts, str(tmp_path / "a"))
    written = [spark.read.parquet(str(tmp_path / "a" / name)) for name in ("race_entries", "timing_snapshots")]
    assert [w.count() for w in written] == [t.entries.count(), t.snapshots.count()]
    assert corrections.apply_result_corrections(*written, *extracts, str(tmp_path / "b")).isEmpty()
