"""Race leaderboards from the stored timing captures.

A capture ("snapshot") of a race is every timing row sharing
``(race_id, captured_at)``. The board of a race is its latest capture: latest
per race, not per driver, so a car missing from that capture is missing from
the board. Rows are joined by ``race_entry_id`` alone to the entry, whose
driver and team give the names; the entry's own race is deliberately ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import settings
from paddock.functions.columns import full_name, race_start
from paddock.operators.filters import RaceSelection, race_filter
from paddock.operators.latest import rows_at_latest, with_ordinal
from paddock.sources.documents import iso_timestamp_text, ordered_array, to_document, write_documents
from paddock.sources.tables import Tables

BOARD_COLUMNS = [
    "race_id", "ordinal", "position", "driver_code", "driver_name", "constructor_name",
    "lap", "gap_to_leader_ms", "best_lap_ms", "status", "captured_at",
]


def latest_capture_time(snapshots: DataFrame) -> DataFrame:
    """Greatest ``captured_at`` per race (partial aggregation before the shuffle)."""
    return snapshots.groupBy("race_id").agg(F.max("captured_at").alias("captured_at"))


def latest_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Every timing row at its race's latest capture, unchanged (repeats included)."""
    return rows_at_latest(snapshots, ["race_id"], "captured_at")


def decorate_board(rows: DataFrame, entries: DataFrame, drivers: DataFrame,
                   constructors: DataFrame) -> DataFrame:
    """Attach driver and team names to capture rows and number them in board order.

    Inner joins: a row whose entry, driver or team is unknown is dropped.
    Identical repeated driver rows of the extract count once. The dimension
    sides are left to adaptive execution, which broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    ent = entries.select("race_entry_id", "driver_id", "constructor_id")
    drv = drivers.select(
        F.col("driverId").alias("driver_id"), F.col("code").alias("driver_code"),
        full_name("forename", "surname").alias("driver_name"),
    ).dropDuplicates(["driver_id"])
    con = constructors.select(
        F.col("constructorId").alias("constructor_id"), F.col("name").alias("constructor_name"),
    )
    joined = (rows.join(ent, "race_entry_id").join(drv, "driver_id").join(con, "constructor_id"))
    ordered = with_ordinal(joined, ["race_id"], [
        F.col("position").asc_nulls_last(), F.col("race_entry_id"), F.col("snapshot_id"),
    ])
    return ordered.select(*BOARD_COLUMNS)


def timing_board(snapshots: DataFrame, entries: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, races: RaceSelection = None) -> DataFrame:
    """Leaderboard of every race (or of the selected races) at its latest capture.

    The race selection is applied to the timing rows before anything else, so
    it reaches the Parquet scan as a pushed filter.
    """
    rows = latest_snapshot_rows(race_filter(snapshots, races))
    return decorate_board(rows, entries, drivers, constructors)


def board_as_of(snapshots: DataFrame, races: DataFrame, entries: DataFrame, drivers: DataFrame,
                constructors: DataFrame, after_start: str = "1 hour") -> DataFrame:
    """Leaderboard of every race as it stood a fixed time after the race start.

    Only captures at or before the cutoff count, whenever they arrived; races
    without a capture by then give no rows.
    """
    cutoff = races.select(
        F.col("raceId").alias("race_id"),
        (race_start("date", "time") + F.expr(f"INTERVAL {after_start}")).alias("_cutoff"),
    )
    captures = snapshots.select("race_id", "captured_at").distinct()
    shown = (captures.join(cutoff, "race_id").where(F.col("captured_at") <= F.col("_cutoff"))
             .groupBy("race_id").agg(F.max("captured_at").alias("captured_at")))
    rows = snapshots.join(shown, ["race_id", "captured_at"], "left_semi")
    return decorate_board(rows, entries, drivers, constructors)


def races_without_timing(requested: DataFrame, board: DataFrame) -> DataFrame:
    """Requested race ids for which the board has no row."""
    return requested.join(board.select("race_id"), "race_id", "left_anti")


def timing_board_documents(board: DataFrame) -> DataFrame:
    """One JSON document per race: ``{"race_id": ..., "drivers": [rows in board order]}``."""
    fields = ["position", "driver_code", "driver_name", "constructor_name", "lap",
              "gap_to_leader_ms", "best_lap_ms", "status",
              iso_timestamp_text("captured_at").alias("captured_at")]
    nested = board.groupBy("race_id").agg(ordered_array("ordinal", fields).alias("drivers"))
    return nested.select(
        "race_id", to_document(F.struct("race_id", "drivers")).alias("document"),
    )


# --- jobs over a data folder ----------------------------------------------------------

def run_timing_board(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return timing_board(t.snapshots, t.entries, t.drivers, t.constructors)


def run_latest_capture_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_capture_time(Tables(spark, data_dir).snapshots)


def run_latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_snapshot_rows(Tables(spark, data_dir).snapshots)


def run_races_without_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    requested = t.races.select(F.col("raceId").alias("race_id"))
    return races_without_timing(requested, run_timing_board(spark, data_dir))


def run_board_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return board_as_of(t.snapshots, t.races, t.entries, t.drivers, t.constructors)


def run_timing_board_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = timing_board_documents(run_timing_board(spark, data_dir))
    out = settings.work_dir(spark, "timing_board_documents")
    write_documents(docs, out)
    return spark.read.parquet(out)


# --- the same results in plain SQL (DuckDB), checked by the tests -------------------

LATEST_CAPTURE_TIME_SQL = """
SELECT race_id, max(captured_at) AS captured_at FROM timing_snapshots GROUP BY race_id
"""

LATEST_SNAPSHOT_ROWS_SQL = """
SELECT s.* FROM timing_snapshots s
WHERE s.captured_at = (SELECT max(x.captured_at) FROM timing_snapshots x WHERE x.race_id = s.race_id)
"""

TIMING_BOARD_SQL = """
WITH latest AS (SELECT race_id, max(captured_at) AS captured_at FROM timing_snapshots GROUP BY race_id),
rows AS (SELECT s.* FROM timing_snapshots s JOIN latest l
         ON s.race_id = l.race_id AND s.captured_at = l.captured_at),
d AS (SELECT DISTINCT driverId, code, forename, surname FROM csv_drivers)
SELECT r.race_id,
       CAST(row_number() OVER (PARTITION BY r.race_id
            ORDER BY r.position ASC NULLS LAST, r.race_entry_id, r.snapshot_id) AS INTEGER) AS ordinal,
       r.position, d.code AS driver_code, d.forename || ' ' || d.surname AS driver_name,
       c.name AS constructor_name, r.lap, r.gap_to_leader_ms, r.best_lap_ms, r.status, r.captured_at
FROM rows r
JOIN race_entries e ON e.race_entry_id = r.race_entry_id
JOIN d ON d.driverId = e.driver_id
JOIN csv_constructors c ON c.constructorId = e.constructor_id
"""

RACES_WITHOUT_TIMING_SQL = f"""
WITH board AS ({TIMING_BOARD_SQL})
SELECT DISTINCT raceId AS race_id FROM csv_races
WHERE raceId NOT IN (SELECT race_id FROM board)
"""

BOARD_AS_OF_SQL = """
WITH cut AS (SELECT raceId AS race_id,
                    CAST(date AS TIMESTAMP) + CAST(coalesce(time, '00:00:00') AS INTERVAL)
                      + INTERVAL 1 HOUR AS cutoff FROM csv_races),
early AS (SELECT s.* FROM timing_snapshots s JOIN cut ON cut.race_id = s.race_id
          WHERE s.captured_at <= cut.cutoff),
latest AS (SELECT race_id, max(captured_at) AS captured_at FROM early GROUP BY race_id),
rows AS (SELECT e.* FROM early e JOIN latest l ON e.race_id = l.race_id AND e.captured_at = l.captured_at),
d AS (SELECT DISTINCT driverId, code, forename, surname FROM csv_drivers)
SELECT r.race_id,
       CAST(row_number() OVER (PARTITION BY r.race_id
            ORDER BY r.position ASC NULLS LAST, r.race_entry_id, r.snapshot_id) AS INTEGER) AS ordinal,
       r.position, d.code AS driver_code, d.forename || ' ' || d.surname AS driver_name,
       c.name AS constructor_name, r.lap, r.gap_to_leader_ms, r.best_lap_ms, r.status, r.captured_at
FROM rows r
JOIN race_entries e ON e.race_entry_id = r.race_entry_id
JOIN d ON d.driverId = e.driver_id
JOIN csv_constructors c ON c.constructorId = e.constructor_id
"""
