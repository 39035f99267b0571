"""Loading race extracts into the eight stored tables.

Every builder takes the typed extracts and returns the rows a load adds to
one stored table. Dimension tables (seasons, circuits, constructors, drivers,
races) are built whole; entries, timing rows and laps are added to existing
tables, keyed so that a retry adds nothing twice, except the final-
classification timing rows, which are appended without a duplicate check
(a reload repeats them; ``reload_snapshots_once`` is the retry-safe variant).

Values the stored vocabulary needs converted (car numbers, lap times, start
times) fail the job when unconvertible; ``extract_bad_values`` lists them
beforehand. ``load_all`` writes every new row aside, validates the would-be
tables against all declared rules and adds the rows only when nothing is broken.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import settings
from paddock.functions.columns import (
    constructor_code, final_capture_time, full_name, integer_is_bad, lap_time_is_bad,
    lap_time_ms, leader_gap, race_start, status_code, strict_integer, time_of_day_is_bad,
)
from paddock.operators.filters import DEFAULTS, RaceSelection, conform, race_filter
from paddock.operators.keys import assign_ids, id_floor, insert_if_absent
from paddock.plans import quality
from paddock.schemas import (
    CODE_WIDTH, FOREIGN_KEYS, LOAD_ORDER, NOT_NULL, RANGES, STORED_SCHEMAS, UNIQUE,
)
from paddock.sources.extracts import (
    Extracts, materialise_extracts, read_csv_extracts, read_parquet_extracts,
)
from paddock.sources.store import Store
from paddock.sources.tables import Tables, table_path

SNAPSHOT_COLUMNS = [f.name for f in STORED_SCHEMAS["timing_snapshots"].fields]
LAP_COLUMNS = [f.name for f in STORED_SCHEMAS["lap_times"].fields]
ENTRY_COLUMNS = [f.name for f in STORED_SCHEMAS["race_entries"].fields]


def select_races(x: Extracts, races: RaceSelection) -> Extracts:
    """The extracts restricted to the selected races (and their results); None keeps all.

    Dimension tables built from the result follow the selection: the seasons,
    circuits, drivers and teams of those races only.
    """
    if races is None:
        return x
    return Extracts(race_filter(x.races, races, "raceId"), x.drivers, x.constructors, x.circuits,
                    race_filter(x.results, races, "raceId"), x.status)


# --- dimension tables --------------------------------------------------------------

def load_seasons(x: Extracts) -> DataFrame:
    return x.races.where(F.col("year").isNotNull()).select("year").distinct()


def load_circuits(x: Extracts) -> DataFrame:
    hosting = x.races.select("circuitId")
    return x.circuits.join(hosting, "circuitId", "left_semi").select(
        F.col("circuitId").alias("circuit_id"), "name", "country", "location", "lat", "lng")


def load_constructors(x: Extracts) -> DataFrame:
    used = x.results.select("constructorId")
    return x.constructors.join(used, "constructorId", "left_semi").select(
        F.col("constructorId").alias("constructor_id"), "name", "nationality",
        constructor_code("constructorRef").alias("code"))


def load_drivers(x: Extracts) -> DataFrame:
    used = x.results.select("driverId")
    d = x.drivers.dropDuplicates(["driverId"]).join(used, "driverId", "left_semi")
    return d.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"),
        strict_integer("number", "csv_drivers.number").alias("permanent_number"),
        "code", "forename", "surname", "dob", "nationality", F.col("url").alias("wiki_url"),
        full_name("forename", "surname").alias("full_name"))


def load_races(x: Extracts) -> DataFrame:
    return x.races.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("season_year"), "round",
        F.col("name").alias("race_name"), F.col("circuitId").alias("circuit_id"),
        race_start("date", "time").alias("race_datetime_utc"))


# --- entries, timing rows, laps ------------------------------------------------------

def entry_candidates(x: Extracts) -> DataFrame:
    """Entry rows from every result, values converted (junk fails the job)."""
    return x.results.select(
        "resultId", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        strict_integer("number", "csv_results.number").alias("car_number"),
        F.col("grid").alias("grid_position"))


def load_race_entries(x: Extracts, entries: DataFrame) -> DataFrame:
    """Entries for race/driver pairs not yet present; the lowest resultId wins a shared drive."""
    new = insert_if_absent(entry_candidates(x), entries, ["race_id", "driver_id"],
                           [F.col("resultId")]).drop("resultId")
    return assign_ids(new, "race_entry_id", id_floor(entries, "race_entry_id"))


def all_entries(entries: DataFrame, added: DataFrame) -> DataFrame:
    return entries.select(*ENTRY_COLUMNS).unionByName(added.select(*ENTRY_COLUMNS))


def snapshot_candidates(x: Extracts, entries: DataFrame) -> DataFrame:
    """One final-classification row per result having an entry and a known race."""
    st = x.status.select("statusId", F.col("status").alias("_text"))
    start = x.races.select(F.col("raceId"), race_start("date", "time").alias("_start"))
    ent = entries.select(F.col("race_id").alias("raceId"), F.col("driver_id").alias("driverId"),
                         "race_entry_id")
    r = x.results.join(ent, ["raceId", "driverId"]).join(start, "raceId").join(st, "statusId", "left")
    rows = r.select(
        "resultId", F.col("driverId").alias("driver_id"),
        F.col("raceId").alias("race_id"), "race_entry_id",
        final_capture_time("_start").alias("captured_at"), F.col("laps").alias("lap"),
        F.col("positionOrder").alias("position"),
        leader_gap("positionOrder").alias("gap_to_leader_ms"),
        lap_time_ms("fastestLapTime").alias("best_lap_ms"), status_code("_text").alias("status"))
    # interval, last lap and row id are omitted (NULL); pit_stops takes its default of 0
    shaped = conform(rows, STORED_SCHEMAS["timing_snapshots"], DEFAULTS["timing_snapshots"],
                     keep=["resultId", "driver_id"])
    return shaped.drop("snapshot_id")


def load_snapshots(x: Extracts, entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Final-classification rows to append, no duplicate check (a reload doubles them)."""
    rows = snapshot_candidates(x, entries).drop("resultId")
    return assign_ids(rows, "snapshot_id", id_floor(snapshots, "snapshot_id"))


def reload_snapshots_once(x: Extracts, entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Retry-safe variant: only entries with no timing row at that capture time yet."""
    rows = insert_if_absent(snapshot_candidates(x, entries), snapshots,
                            ["race_entry_id", "captured_at"], [F.col("resultId")]).drop("resultId")
    return assign_ids(rows, "snapshot_id", id_floor(snapshots, "snapshot_id"))


def load_lap_times(x: Extracts, entries: DataFrame, laps: DataFrame) -> DataFrame:
    """Only the fastest lap of each result, skipping laps already stored for that entry."""
    ent = entries.select(F.col("race_id").alias("raceId"), F.col("driver_id").alias("driverId"),
                         "race_entry_id")
    r = x.results.where(F.col("fastestLap").isNotNull() & F.col("fastestLapTime").isNotNull())
    picked = r.join(ent, ["raceId", "driverId"]).select(
        "resultId", F.col("driverId").alias("driver_id"), F.col("raceId").alias("race_id"),
        "race_entry_id", F.col("fastestLap").alias("lap_number"),
        lap_time_ms("fastestLapTime").alias("lap_time_ms"))
    cand = conform(picked, STORED_SCHEMAS["lap_times"], keep=["resultId", "driver_id"]).drop(
        "lap_time_id")
    new = insert_if_absent(cand, laps, ["race_id", "race_entry_id", "lap_number"],
                           [F.col("resultId")]).drop("resultId")
    return assign_ids(new, "lap_time_id", id_floor(laps, "lap_time_id"))


# --- validation and the all-or-nothing load ------------------------------------------

def extract_bad_values(x: Extracts) -> DataFrame:
    """Extract values a load must convert but cannot, one row per distinct failing value."""
    def bad(df: DataFrame, table: str, column: str, key: str, is_bad) -> DataFrame:
        return df.where(is_bad(column)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(key).alias("row_id"), F.col(column).alias("value"))

    return (bad(x.drivers, "csv_drivers", "number", "driverId", integer_is_bad)
            .unionByName(bad(x.results, "csv_results", "number", "resultId", integer_is_bad))
            .unionByName(bad(x.results, "csv_results", "fastestLapTime", "resultId", lap_time_is_bad))
            .unionByName(bad(x.races, "csv_races", "time", "raceId", time_of_day_is_bad))
            .distinct())


ID_COLUMNS = {"race_entries": "race_entry_id", "timing_snapshots": "snapshot_id",
              "lap_times": "lap_time_id"}


def build_tables(x: Extracts, entries: DataFrame, snapshots: DataFrame, laps: DataFrame) -> dict[str, DataFrame]:
    """New rows of all eight stored tables, columns in stored order."""
    added_entries = load_race_entries(x, entries)
    every_entry = all_entries(entries, added_entries)
    new = {
        "seasons": load_seasons(x), "circuits": load_circuits(x),
        "constructors": load_constructors(x), "drivers": load_drivers(x),
        "races": load_races(x), "race_entries": added_entries,
        "timing_snapshots": load_snapshots(x, every_entry, snapshots),
        "lap_times": load_lap_times(x, every_entry, laps),
    }
    return {k: v.select(*[f.name for f in STORED_SCHEMAS[k].fields]) for k, v in new.items()}


def validate(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of the declared rules in a set of would-be stored tables."""
    width = quality.width_violations(tables["constructors"].where(F.col("code").isNotNull()),
                                     "constructors", "constructor_id", F.col("code"), CODE_WIDTH)
    rows = quality.row_counts(tables)
    return reduce(DataFrame.unionByName, [
        quality.row_rule_violations(tables, NOT_NULL, RANGES, rows),
        quality.unique_violations(tables, UNIQUE, rows),
        quality.orphan_violations(tables, tables, FOREIGN_KEYS, rows),
        width,
    ])


def validate_increment(existing: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Violations that new rows bring into a store whose existing rows already hold.

    Row rules and code width are checked on the new rows; unique keys only for
    the key values the new rows carry; foreign keys for the new rows against
    existing plus new parents. Existing rows cannot become orphans, because a
    load only adds parents. Equals ``validate`` of the whole would-be store
    when the store was valid, at a cost that follows the size of the load.
    """
    would_be = {n: existing[n].unionByName(new[n]) for n in new}
    width = quality.width_violations(new["constructors"].where(F.col("code").isNotNull()),
                                     "constructors", "constructor_id", F.col("code"), CODE_WIDTH)
    return reduce(DataFrame.unionByName, [
        quality.row_rule_violations(new, NOT_NULL, RANGES),
        quality.unique_violations_among(existing, new, UNIQUE),
        quality.orphan_violations(new, would_be, FOREIGN_KEYS),
        width,
    ])


DIMENSION_KEYS = {"seasons": ["year"], "circuits": ["circuit_id"], "constructors": ["constructor_id"],
                  "drivers": ["driver_id"], "races": ["race_id"]}


@dataclass
class LoadOutcome:
    violations: DataFrame
    written: bool


def load_all(spark: SparkSession, x: Extracts, store: Store, races: RaceSelection = None) -> LoadOutcome:
    """Load every race of the extracts into a store, all or nothing.

    1. Fail if the extracts hold a value that the stored tables cannot take.
    2. Write the new rows of all eight tables to a folder that readers do not see yet.
    3. Validate the would-be tables (stored rows plus new ones). Once a store has its
       dimension tables, their rows with a present key are skipped, and only what new
       rows can break is checked (``validate_increment``).
    4. Add all eight tables to the store at once if no rule is broken.

    ``races`` limits the load to one, many or all (None) races.
    """
    x = select_races(x, races)
    if unfit := extract_bad_values(x).limit(10).collect():
        raise ValueError(f"the extracts hold values that cannot be converted, such as {unfit}")
    existing = {n: store.read(n) for n in LOAD_ORDER}
    built = build_tables(x, existing["race_entries"], existing["timing_snapshots"], existing["lap_times"])
    loaded_before = all(store.paths(n) for n in DIMENSION_KEYS)
    if loaded_before:
        # dimension rows whose key the store already holds are skipped, never updated;
        # their row rules still apply, so they are checked before being dropped
        candidates = {n: built[n] for n in DIMENSION_KEYS}
        for name, key in DIMENSION_KEYS.items():
            built[name] = built[name].join(existing[name].select(*key), key, "left_anti")
    folder = store.new_load()
    for name in LOAD_ORDER:
        rows = built[name]
        if name in ID_COLUMNS:
            # each file holds few races, so Parquet statistics let readers skip the others
            rows = rows.repartitionByRange("race_id", ID_COLUMNS[name]).sortWithinPartitions("race_id")
        rows.write.parquet(f"{folder}/{name}")
    added = {n: spark.read.parquet(f"{folder}/{n}").select(*existing[n].columns) for n in LOAD_ORDER}
    if loaded_before:
        found = quality.each_once(validate_increment(existing, added).unionByName(
            quality.row_rule_violations(candidates, {n: NOT_NULL[n] for n in candidates if n in NOT_NULL},
                                        {n: RANGES[n] for n in candidates if n in RANGES})),
            sum(quality.row_counts(added).values()))
    else:
        found = validate({n: existing[n].unionByName(added[n]) for n in LOAD_ORDER})
    found.write.parquet(f"{folder}/violations")
    violations = spark.read.parquet(f"{folder}/violations")
    ok = violations.isEmpty()
    if ok:
        store.add({n: f"{folder}/{n}" for n in LOAD_ORDER})
    return LoadOutcome(violations, ok)


def load_all_from_csv(spark: SparkSession, csv_paths: dict[str, str], store: Store) -> LoadOutcome:
    """Load CSV extracts: every column is materialised first, so a bad value anywhere in
    any file fails the job before a table is touched; then ``load_all``."""
    x = materialise_extracts(spark, read_csv_extracts(spark, csv_paths), f"{store.new_load()}/extracts")
    return load_all(spark, x, store)


# --- jobs over a data folder ----------------------------------------------------------

def _extracts(spark: SparkSession, data_dir: str) -> Extracts:
    return read_parquet_extracts(spark, data_dir)


def _new_store(spark: SparkSession, data_dir: str) -> Store:
    """A new store that begins with the timing tables of a data folder."""
    store = Store(spark, settings.work_dir(spark, "store"))
    store.add({n: table_path(data_dir, n) for n in ID_COLUMNS})
    return store


def _appended(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Adds rows to a table of a new store and returns them."""
    store = _new_store(spark, data_dir)
    path = f"{store.new_load()}/{name}"
    df.write.parquet(path)
    store.add({name: path})
    return spark.read.parquet(path)


def run_load_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, data_dir, load_seasons(_extracts(spark, data_dir)), "seasons")


def run_load_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, data_dir, load_circuits(_extracts(spark, data_dir)), "circuits")


def run_load_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, data_dir, load_constructors(_extracts(spark, data_dir)), "constructors")


def run_load_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, data_dir, load_drivers(_extracts(spark, data_dir)), "drivers")


def run_load_races(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, data_dir, load_races(_extracts(spark, data_dir)), "races")


def run_load_race_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    added = load_race_entries(_extracts(spark, data_dir), t.entries)
    return _appended(spark, data_dir, added.select("race_id", "driver_id", "constructor_id", "car_number",
                                        "grid_position", "race_entry_id"), "race_entries")


def _entries_after_load(spark: SparkSession, data_dir: str, x: Extracts) -> DataFrame:
    t = Tables(spark, data_dir)
    return all_entries(t.entries, load_race_entries(x, t.entries))


SNAPSHOT_OUTPUT = ["race_id", "race_entry_id", "driver_id", "captured_at", "lap", "position",
                   "gap_to_leader_ms", "interval_ahead_ms", "last_lap_ms", "best_lap_ms",
                   "pit_stops", "status", "snapshot_id"]
LAP_OUTPUT = ["race_id", "race_entry_id", "driver_id", "lap_number", "lap_time_ms", "sector1_ms",
              "sector2_ms", "sector3_ms", "lap_time_id"]


def run_load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _extracts(spark, data_dir)
    rows = load_snapshots(x, _entries_after_load(spark, data_dir, x), Tables(spark, data_dir).snapshots)
    return _appended(spark, data_dir, rows.select(*SNAPSHOT_OUTPUT), "timing_snapshots")


def run_reload_snapshots_once(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _extracts(spark, data_dir)
    rows = reload_snapshots_once(x, _entries_after_load(spark, data_dir, x),
                                 Tables(spark, data_dir).snapshots)
    return _appended(spark, data_dir, rows.select(*SNAPSHOT_OUTPUT), "timing_snapshots")


def run_load_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _extracts(spark, data_dir)
    rows = load_lap_times(x, _entries_after_load(spark, data_dir, x), Tables(spark, data_dir).laps)
    return _appended(spark, data_dir, rows.select(*LAP_OUTPUT), "lap_times")


def run_load_all_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every race of the data folder's extracts on top of its timing tables; return the violations."""
    return load_all(spark, _extracts(spark, data_dir), _new_store(spark, data_dir)).violations


def run_extract_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_bad_values(_extracts(spark, data_dir))


# --- the same results in plain SQL (DuckDB), checked by the tests -------------------

LOAD_SEASONS_SQL = "SELECT DISTINCT year FROM csv_races WHERE year IS NOT NULL"

LOAD_CIRCUITS_SQL = """
SELECT circuitId AS circuit_id, name, country, location, lat, lng FROM csv_circuits
WHERE circuitId IN (SELECT circuitId FROM csv_races)
"""

LOAD_CONSTRUCTORS_SQL = """
SELECT constructorId AS constructor_id, name, nationality, upper(substr(constructorRef, 1, 8)) AS code
FROM csv_constructors WHERE constructorId IN (SELECT constructorId FROM csv_results)
"""

LOAD_DRIVERS_SQL = """
SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, CAST(trim(number) AS INTEGER) AS permanent_number,
       code, forename, surname, dob, nationality, url AS wiki_url, forename || ' ' || surname AS full_name
FROM csv_drivers WHERE driverId IN (SELECT driverId FROM csv_results)
"""

LOAD_RACES_SQL = """
SELECT raceId AS race_id, year AS season_year, round, name AS race_name, circuitId AS circuit_id,
       CAST(date AS TIMESTAMP) + CAST(coalesce(time, '00:00:00') AS INTERVAL) AS race_datetime_utc
FROM csv_races
"""

EXTRACT_BAD_VALUES_SQL = """
SELECT DISTINCT 'csv_drivers' AS table_name, 'number' AS column_name, driverId AS row_id, number AS value
FROM csv_drivers WHERE number IS NOT NULL AND TRY_CAST(trim(number) AS INTEGER) IS NULL
UNION
SELECT 'csv_results', 'number', resultId, number FROM csv_results
WHERE number IS NOT NULL AND TRY_CAST(trim(number) AS INTEGER) IS NULL
UNION
SELECT 'csv_results', 'fastestLapTime', resultId, fastestLapTime FROM csv_results
WHERE fastestLapTime IS NOT NULL AND NOT regexp_full_match(fastestLapTime, '[0-9]+:[0-9]+\\.[0-9]+')
UNION
SELECT 'csv_races', 'time', raceId, time FROM csv_races
WHERE time IS NOT NULL AND NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
"""
