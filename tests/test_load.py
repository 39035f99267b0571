import pytest
from pyspark.sql import functions as F

from paddock.plans import load, timing
from paddock.sources.extracts import Extracts, read_parquet_extracts
from paddock.sources.store import Store
from paddock.sources.tables import Tables, table_path
from tests.helpers import assert_same, duck, spark_rows, sql_rows

CASES = [
    ("run_load_seasons", "LOAD_SEASONS_SQL"),
    ("run_load_circuits", "LOAD_CIRCUITS_SQL"),
    ("run_load_constructors", "LOAD_CONSTRUCTORS_SQL"),
    ("run_load_drivers", "LOAD_DRIVERS_SQL"),
    ("run_load_races", "LOAD_RACES_SQL"),
    ("run_extract_bad_values", "EXTRACT_BAD_VALUES_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimension_loads_match_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(getattr(load, job)(spark, d), duck(d), getattr(load, sql))


ENTRIES_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) AS rn FROM csv_results)
SELECT raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       CAST(trim(number) AS INTEGER) AS car_number, grid AS grid_position
FROM c WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM race_entries e WHERE e.race_id = c.raceId AND e.driver_id = c.driverId)
"""


def test_entries_insert_only_absent_keys_with_fresh_ids(spark, sf001):
    added = load.run_load_race_entries(spark, sf001)
    cols = ["race_id", "driver_id", "constructor_id", "car_number", "grid_position"]
    assert spark_rows(added, cols) == sql_rows(duck(sf001), ENTRIES_SQL, cols)
    ids = [r.race_entry_id for r in added.collect()]
    floor = Tables(spark, sf001).entries.agg(F.max("race_entry_id")).first()[0]
    assert len(ids) == len(set(ids)) and min(ids) > floor


SNAPSHOTS_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) AS rn FROM csv_results),
added AS (SELECT raceId AS race_id, driverId AS driver_id FROM c WHERE rn = 1
          AND NOT EXISTS (SELECT 1 FROM race_entries e WHERE e.race_id = c.raceId AND e.driver_id = c.driverId)),
ent AS (SELECT race_id, driver_id, race_entry_id FROM race_entries
        UNION ALL SELECT race_id, driver_id, NULL FROM added)
SELECT r.raceId AS race_id, r.driverId AS driver_id,
       CAST(g.date AS TIMESTAMP) + CAST(coalesce(g.time, '00:00:00') AS INTERVAL) + INTERVAL 2 HOUR AS captured_at,
       r.laps AS lap, r.positionOrder AS position, CASE WHEN r.positionOrder = 1 THEN 0 END AS gap_to_leader_ms,
       CAST(split_part(fastestLapTime, ':', 1) AS INTEGER) * 60000
         + CAST(split_part(split_part(fastestLapTime, ':', 2), '.', 1) AS INTEGER) * 1000
         + CAST(split_part(fastestLapTime, '.', 2) AS INTEGER) AS best_lap_ms,
       0 AS pit_stops, upper(replace(coalesce(s.status, 'UNKNOWN'), ' ', '_')) AS status
FROM csv_results r JOIN ent ON ent.race_id = r.raceId AND ent.driver_id = r.driverId
JOIN csv_races g ON g.raceId = r.raceId LEFT JOIN csv_status s ON s.statusId = r.statusId
"""


def test_snapshot_load_appends_one_row_per_result(spark, sf001):
    rows = load.run_load_snapshots(spark, sf001)
    cols = ["race_id", "driver_id", "captured_at", "lap", "position", "gap_to_leader_ms",
            "best_lap_ms", "pit_stops", "status"]
    assert spark_rows(rows, cols) == sql_rows(duck(sf001), SNAPSHOTS_SQL, cols)
    ids = [r.snapshot_id for r in rows.select("snapshot_id").collect()]
    assert len(ids) == len(set(ids))


def test_reload_once_is_idempotent(spark, sf0001):
    x = read_parquet_extracts(spark, sf0001)
    t = Tables(spark, sf0001)
    entries = load.all_entries(t.entries, load.load_race_entries(x, t.entries))
    first = load.reload_snapshots_once(x, entries, t.snapshots)
    assert first.count() > 0
    pairs = first.select("race_entry_id", "captured_at").distinct().count()
    assert pairs == first.count()
    cols = [c for c in load.SNAPSHOT_COLUMNS]
    after = t.snapshots.unionByName(first.select(*cols))
    assert load.reload_snapshots_once(x, entries, after).count() == 0


def test_lap_load_adds_only_new_fastest_laps(spark, sf0001):
    added = load.run_load_lap_times(spark, sf0001)
    t = Tables(spark, sf0001)
    keys = ["race_id", "race_entry_id", "lap_number"]
    assert added.join(t.laps, keys, "left_semi").count() == 0
    assert added.select(*keys).distinct().count() == added.count()
    assert added.where(F.col("sector1_ms").isNotNull()).count() == 0


def test_store_holds_existing_and_added_rows_without_orphans(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    store = Store(spark, str(tmp_path / "store"))
    store.add({n: table_path(sf0001, n) for n in load.ID_COLUMNS})
    outcome = load.load_all(spark, read_parquet_extracts(spark, sf0001), store)
    assert outcome.written and outcome.violations.count() == 0
    snapshots, entries = store.read("timing_snapshots"), store.read("race_entries")
    assert entries.count() > t.entries.count() and snapshots.count() > t.snapshots.count()
    assert t.entries.select(*entries.columns).exceptAll(entries).count() == 0
    assert snapshots.join(entries, "race_entry_id", "left_anti").count() == 0


def test_second_load_adds_only_timing_rows(spark, tmp_path):
    x, store = _tiny_extracts(spark), Store(spark, str(tmp_path / "store"))
    outcome = load.load_all(spark, x, store)
    assert outcome.violations.count() == 0 and outcome.written
    before = {n: store.read(n).count() for n in load.LOAD_ORDER}
    assert before["race_entries"] == before["timing_snapshots"] == 3
    first_ids = {r.snapshot_id for r in store.read("timing_snapshots").collect()}
    board = timing.timing_board(store.read("timing_snapshots"), store.read("race_entries"), x.drivers, x.constructors).count()
    again = load.load_all(spark, x, store)
    assert again.written and again.violations.count() == 0
    assert {n: store.read(n).count() for n in load.LOAD_ORDER} == before | {"timing_snapshots": 6}
    ids = {r.snapshot_id for r in store.read("timing_snapshots").collect()}
    assert len(ids) == 6 and min(ids - first_ids) > max(first_ids)
    assert timing.timing_board(store.read("timing_snapshots"), store.read("race_entries"), x.drivers,
                               x.constructors).count() == 2 * board


def test_snapshots_reloaded_once_stay_once(spark, tmp_path):
    x, store = _tiny_extracts(spark), Store(spark, str(tmp_path / "store"))
    assert load.load_all(spark, x, store).written
    assert load.reload_snapshots_once(x, store.read("race_entries"), store.read("timing_snapshots")).count() == 0


def test_load_that_breaks_off_changes_nothing(spark, tmp_path, monkeypatch):
    x, store = _tiny_extracts(spark), Store(spark, str(tmp_path / "store"))
    assert load.load_all(spark, x, store).written

    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(load, "validate_increment", fail)
    with pytest.raises(RuntimeError):
        load.load_all(spark, x, store)
    assert store.read("timing_snapshots").count() == 3


@pytest.mark.parametrize("lap,number", [("59.123", None), ("1:30.5", "7a")])
def test_unfit_value_fails_the_load(spark, tmp_path, lap, number):
    x = _tiny_extracts(spark, lap=lap)
    # made-up driver without results
    idle = spark.createDataFrame([(50, "z", number, None, None, "Z", None, None, None)], x.drivers.schema)
    x = Extracts(x.races, x.drivers.unionByName(idle), x.constructors, x.circuits, x.results, x.status)
    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="cannot be converted"):
        load.load_all(spark, x, store)
    assert not store.paths("seasons")


def _tiny_extracts(spark, lap="1:30.5"):
    from datetime import date
    from decimal import Decimal

    from paddock.schemas import EXTRACT_SCHEMAS
    s = EXTRACT_SCHEMAS
    races = spark.createDataFrame([
        (1, 2020, 1, 10, "Opening", date(2020, 3, 1), "23:30:00", None, *[None] * 10),
        (2, 2020, 2, 10, "Second", date(2020, 3, 8), None, None, *[None] * 10)], s["races"])
    drivers = spark.createDataFrame([
        (7, "ada", "07", "ADA", "Ada", "Quill", date(1990, 1, 1), "X", "u"),
        (8, "bo", None, None, None, "Lane", None, "Y", "u"),
        (8, "bo", None, None, None, "Lane", None, "Y", "u"),
        (9, "cy", " 44 ", "CYX", "Cy", "Moss", None, "Z", "u")], s["drivers"])
    constructors = spark.createDataFrame([
        (1, "blue_arrow", "Blue", "X", "u"), (2, "blue_arrow_two", "Blue Two", "X", "u")],
        s["constructors"])
    circuits = spark.createDataFrame([
        (10, "ring", "Ring, North", "Here", None, Decimal("-33.5"), Decimal("151.25"), None, None)],
        s["circuits"])
    res = s["results"]
    results = spark.createDataFrame([
        (100, 1, 7, 1, "7", 1, "1", "1", 1, Decimal(25), 50, None, 5000000, 40, "1", lap, None, 1),
        (101, 1, 8, 2, None, 0, None, "R", 2, None, 3, None, None, None, None, None, None, 2),
        (102, 2, 9, 1, "44", 2, "1", "1", 1, Decimal(25), 50, None, 5000000, 12, "1", "1:31.013", None, 1)],
        res)
    status = spark.createDataFrame([(1, "Finished"), (2, "+1 Lap")], s["status"])
    return Extracts(races, drivers, constructors, circuits, results, status)


def test_csv_load_end_to_end_answers_the_board(spark, tmp_path):
    x = _tiny_extracts(spark)
    paths = {}
    for name in ("races", "drivers", "constructors", "circuits", "results", "status"):
        out = str(tmp_path / "csv" / name)
        df = getattr(x, name)
        df.coalesce(1).write.options(header="true", nullValue="\\N", escape='"').csv(out)
        paths[name] = out
    store = Store(spark, str(tmp_path / "store"))
    outcome = load.load_all_from_csv(spark, paths, store)
    assert outcome.written
    snaps, entries = store.read("timing_snapshots"), store.read("race_entries")
    board = timing.timing_board(snaps, entries, x.drivers, x.constructors).orderBy("race_id", "ordinal")
    got = [(r.race_id, r.ordinal, r.position, r.driver_name, r.gap_to_leader_ms, r.best_lap_ms, r.status)
           for r in board.collect()]
    assert got == [(1, 1, 1, "Ada Quill", 0, 90005, "FINISHED"), (1, 2, 2, None, None, None, "+1_LAP"),
                   (2, 1, 1, "Cy Moss", 0, 91013, "FINISHED")]


def test_new_constructor_id_with_an_existing_name_fails_the_load(spark, tmp_path):
    x = _tiny_extracts(spark)
    # made-up team rows: id 2 takes the name of id 1
    teams = spark.createDataFrame([(1, "blue_arrow", "Blue", "X", "u"), (2, "blue_two", "Blue", "X", "u")],
                                  x.constructors.schema)
    bad = Extracts(x.races, x.drivers, teams, x.circuits, x.results, x.status)
    store = Store(spark, str(tmp_path / "store"))
    outcome = load.load_all(spark, bad, store)
    rules = {(r.table_name, r.rule, r.row_key) for r in outcome.violations.collect()}
    assert ("constructors", "unique:name", "Blue") in rules
    assert not outcome.written and not store.paths("seasons")


def test_range_and_unique_rules_on_would_be_tables(spark):
    from datetime import datetime
    s = load.STORED_SCHEMAS
    t0 = datetime(2020, 1, 1)
    tables = {
        "seasons": spark.createDataFrame([(1949,), (2020,)], s["seasons"]),
        # two circuits with one name and a NULL country never conflict
        "circuits": spark.createDataFrame([(1, "Ring", None, None, None, None), (2, "Ring", None, None, None, None)],
                                          s["circuits"]),
        "constructors": spark.createDataFrame([(1, "T", None, "T")], s["constructors"]),
        "drivers": spark.createDataFrame([(7, None, None, None, None, None, None, None, None, None)], s["drivers"]),
        "races": spark.createDataFrame([(1, 2020, 1, "R", 1, t0)], s["races"]),
        "race_entries": spark.createDataFrame([(10, 1, 7, 1, None, None)], s["race_entries"]),
        "timing_snapshots": spark.createDataFrame([
            (100, 1, 10, t0, 0, 0, None, None, None, None, 0, "RUNNING"),
            (101, 1, 10, t0, 0, None, None, None, None, None, None, "RUNNING")], s["timing_snapshots"]),
        "lap_times": spark.createDataFrame([], s["lap_times"]),
    }
    found = {(r.table_name, r.rule, r.row_key) for r in load.validate(tables).collect()}
    assert found == {("seasons", "range:year", "1949"), ("timing_snapshots", "range:position", "100")}


def test_loading_one_race_loads_only_its_dimensions(spark, tmp_path):
    x = _tiny_extracts(spark)
    store = Store(spark, str(tmp_path / "store"))
    assert load.load_all(spark, x, store, races=[2]).written
    assert [r.race_id for r in store.read("races").collect()] == [2]
    assert [r.driver_id for r in store.read("drivers").collect()] == [9]
    assert [r.constructor_id for r in store.read("constructors").collect()] == [1]
    assert store.read("timing_snapshots").count() == 1


def test_incremental_checks_on_a_whole_store(spark, tmp_path):
    x = _tiny_extracts(spark)
    store = Store(spark, str(tmp_path / "store"))
    assert load.load_all(spark, x, store).written
    # made-up team row: a new id reusing a stored name breaks the unique name
    teams = x.constructors.unionByName(spark.createDataFrame([(3, "blue_3", "Blue", "X", "u")],
                                                             x.constructors.schema))
    results = x.results.unionByName(spark.createDataFrame(
        [(103, 2, 7, 3, "7", 3, None, "R", 3, None, 1, None, None, None, None, None, None, 2)],
        x.results.schema))
    bad = Extracts(x.races, x.drivers, teams, x.circuits, results, x.status)
    outcome = load.load_all(spark, bad, store)
    found = {(r.table_name, r.rule, r.row_key) for r in outcome.violations.collect()}
    assert ("constructors", "unique:name", "Blue") in found and not outcome.written
    # the increment check finds what a check of the whole would-be store finds
    stored = {n: store.read(n) for n in load.LOAD_ORDER}
    new = {n: spark.createDataFrame([], load.STORED_SCHEMAS[n]) for n in load.LOAD_ORDER}
    new["constructors"] = spark.createDataFrame([(3, "Blue", "X", "BLUE_3")], load.STORED_SCHEMAS["constructors"])
    new["race_entries"] = spark.createDataFrame([(99, 2, 7, 4, None, None)], load.STORED_SCHEMAS["race_entries"])
    inc = {(r.table_name, r.rule, r.row_key) for r in load.validate_increment(stored, new).collect()}
    whole = {(r.table_name, r.rule, r.row_key) for r in load.validate(
        {n: stored[n].unionByName(new[n]) for n in load.LOAD_ORDER}).collect()}
    assert inc == whole == {("constructors", "unique:name", "Blue"),
                            ("race_entries", "orphan:constructor_id", "99")}


def test_extract_bad_values_by_hand(spark):
    from datetime import date

    from paddock.schemas import EXTRACT_SCHEMAS as s
    x = _tiny_extracts(spark)
    # made-up extract rows for the test, each with one value the load cannot convert
    drivers = x.drivers.unionByName(spark.createDataFrame(
        [(50, "z", "7a", None, None, "Z", None, None, None), (51, "y", " -3 ", None, None, "Y", None, None, None)],
        s["drivers"]))
    res = [(200, 1, 7, 1, "x", 1, None, "R", 5, None, 1, None, None, 2, None, "59.123", None, 1),
           (201, 1, 7, 1, None, 1, None, "R", 6, None, 1, None, None, 2, None, "1:30", None, 1),
           (202, 1, 7, 1, None, 1, None, "R", 7, None, 1, None, None, 2, None, "1:34:50.616", None, 1),
           (203, 1, 7, 1, None, 1, None, "R", 8, None, 1, None, None, 2, None, "1:30.5", None, 1)]
    results = x.results.unionByName(spark.createDataFrame(res, s["results"]))
    races = x.races.unionByName(spark.createDataFrame(
        [(3, 2021, 1, 10, "Late", date(2021, 1, 1), "24:00:00", None, *[None] * 10)], s["races"]))
    got = {(r.table_name, r.column_name, r.row_id, r.value) for r in load.extract_bad_values(
        Extracts(races, drivers, x.constructors, x.circuits, results, x.status)).collect()}
    assert got == {("csv_drivers", "number", 50, "7a"), ("csv_results", "number", 200, "x"),
                   ("csv_results", "fastestLapTime", 200, "59.123"),
                   ("csv_results", "fastestLapTime", 201, "1:30"),
                   ("csv_results", "fastestLapTime", 202, "1:34:50.616"),
                   ("csv_races", "time", 3, "24:00:00")}
