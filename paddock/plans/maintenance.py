"""Table maintenance: repeated timing rows, cross-race references, cascading deletes.

Maintenance jobs never modify their input: they write cleaned or pruned
tables to a new location, which a caller can swap in once the write commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock import settings
from paddock.operators.keys import spread
from paddock.plans.quality import entry_result_mismatches
from paddock.sources.tables import Tables

SNAPSHOT_VALUE_COLUMNS = [
    "race_id", "race_entry_id", "captured_at", "lap", "position", "gap_to_leader_ms",
    "interval_ahead_ms", "last_lap_ms", "best_lap_ms", "pit_stops", "status",
]


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Groups of timing rows equal in every column but the id (NULL equals NULL)."""
    g = spread(snapshots, SNAPSHOT_VALUE_COLUMNS).groupBy(*SNAPSHOT_VALUE_COLUMNS).agg(
        F.min("snapshot_id").alias("first_snapshot_id"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1).select(
        "first_snapshot_id", "race_id", "race_entry_id", "captured_at", "lap", "position",
        "status", "copies")


def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the first copy (smallest id) of every group of repeated timing rows.

    Grouping by all value columns with ``min(snapshot_id)`` yields the kept rows
    directly, with no join back.
    """
    g = spread(snapshots, SNAPSHOT_VALUE_COLUMNS).groupBy(*SNAPSHOT_VALUE_COLUMNS).agg(F.min("snapshot_id").alias("snapshot_id"))
    return g.select("snapshot_id", *SNAPSHOT_VALUE_COLUMNS)


def cross_race_entries(snapshots: DataFrame, laps: DataFrame, entries: DataFrame) -> DataFrame:
    """Timing and lap rows whose race differs from the race of the entry they point at."""
    ent = entries.select("race_entry_id", F.col("race_id").alias("entry_race_id"))

    def find(df: DataFrame, name: str, id_col: str) -> DataFrame:
        j = df.select(id_col, "race_id", "race_entry_id").join(ent, "race_entry_id")
        return j.where(~F.col("race_id").eqNullSafe(F.col("entry_race_id"))).select(
            F.lit(name).alias("table_name"), F.col(id_col).alias("row_id"), "race_id",
            "entry_race_id", "race_entry_id")

    return find(snapshots, "timing_snapshots", "snapshot_id").unionByName(
        find(laps, "lap_times", "lap_time_id"))


def races_before(races: DataFrame, year: int) -> DataFrame:
    return races.where(F.col("year") < year).select(F.col("raceId").alias("race_id")).distinct()


def cascade_delete(entries: DataFrame, snapshots: DataFrame, laps: DataFrame,
                   deleted_races: DataFrame) -> dict[str, DataFrame]:
    """Flag rows removed by deleting races, following both the race and the entry path.

    Returns each table with a boolean ``_removed`` column. A timing or lap row
    goes when its own race is deleted or when its entry belongs to a deleted race.
    """
    dr = deleted_races.select("race_id").withColumn("_race_gone", F.lit(True))
    ent = entries.join(dr, "race_id", "left").withColumn(
        "_removed", F.coalesce(F.col("_race_gone"), F.lit(False))).drop("_race_gone")
    gone_entries = ent.where("_removed").select("race_entry_id").distinct().withColumn(
        "_entry_gone", F.lit(True))

    def facts(df: DataFrame) -> DataFrame:
        j = df.join(dr, "race_id", "left").join(gone_entries, "race_entry_id", "left")
        return j.withColumn("_removed", F.coalesce(F.col("_race_gone"), F.lit(False))
                            | F.coalesce(F.col("_entry_gone"), F.lit(False))
                            ).drop("_race_gone", "_entry_gone")

    return {"race_entries": ent.select(*entries.columns, "_removed"),
            "timing_snapshots": facts(snapshots).select(*snapshots.columns, "_removed"),
            "lap_times": facts(laps).select(*laps.columns, "_removed")}


def delete_entries(entries: DataFrame, snapshots: DataFrame, laps: DataFrame, chosen: DataFrame,
                   out_dir: str) -> DataFrame:
    """Delete the chosen entries with all their timing and lap rows, whichever race those name.

    Writes the three tables without them to ``out_dir/<table>`` and returns the rows
    removed with each entry. Ids in ``chosen`` that no entry has are ignored.
    """
    gone = entries.join(chosen.select("race_entry_id").distinct(), "race_entry_id", "left_semi").select("race_entry_id")
    result = gone
    for name, df, count in (("race_entries", entries, None), ("timing_snapshots", snapshots, "snapshots_removed"),
                            ("lap_times", laps, "laps_removed")):
        df.join(gone, "race_entry_id", "left_anti").select(*df.columns).write.parquet(f"{out_dir}/{name}")
        if count:
            removed = df.groupBy("race_entry_id").agg(F.count("*").alias(count))
            result = result.join(removed, "race_entry_id", "left").fillna(0, [count])
    return result


def write_pruned(spark: SparkSession, flagged: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the kept rows of each table to ``out_dir/<table>``; count removed and kept.

    The counts are observed during the write itself, so each table is read once.
    """
    rows = []
    for name, df in flagged.items():
        obs = Observation(f"prune_{name}")
        observed = df.observe(
            obs, F.count(F.when(F.col("_removed"), 1)).alias("removed"),
            F.count(F.when(~F.col("_removed"), 1)).alias("kept"))
        observed.where(~F.col("_removed")).drop("_removed").write.parquet(f"{out_dir}/{name}")
        m = obs.get
        rows.append((name, int(m["removed"]), int(m["kept"])))
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_kept bigint")


# --- jobs over a data folder ----------------------------------------------------------

def run_duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_snapshots(Tables(spark, data_dir).snapshots)


def run_dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    out = settings.work_dir(spark, "dedupe_snapshots")
    dedupe_snapshots(Tables(spark, data_dir).snapshots).write.parquet(out)
    return spark.read.parquet(out)


def run_cross_race_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cross_race_entries(t.snapshots, t.laps, t.entries)


def run_delete_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every race held before 1970 and all that depends on it."""
    t = Tables(spark, data_dir)
    flagged = cascade_delete(t.entries, t.snapshots, t.laps, races_before(t.races, 1970))
    return write_pruned(spark, flagged, settings.work_dir(spark, "delete_races"))


def run_delete_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every entry that disagrees with the results, so that a load can add it afresh."""
    t = Tables(spark, data_dir)
    wrong = entry_result_mismatches(t.entries, t.results)
    return delete_entries(t.entries, t.snapshots, t.laps, wrong, settings.work_dir(spark, "delete_entries"))


# --- the same results in plain SQL (DuckDB), checked by the tests -------------------

DUPLICATE_SNAPSHOTS_SQL = """
SELECT min(snapshot_id) AS first_snapshot_id, race_id, race_entry_id, captured_at, lap, position,
       status, count(*) AS copies
FROM timing_snapshots
GROUP BY race_id, race_entry_id, captured_at, lap, position, gap_to_leader_ms, interval_ahead_ms,
         last_lap_ms, best_lap_ms, pit_stops, status
HAVING count(*) > 1
"""

DEDUPE_SNAPSHOTS_SQL = """
SELECT * FROM timing_snapshots s WHERE NOT EXISTS (
  SELECT 1 FROM timing_snapshots o WHERE o.snapshot_id < s.snapshot_id
    AND o.race_id IS NOT DISTINCT FROM s.race_id AND o.race_entry_id IS NOT DISTINCT FROM s.race_entry_id
    AND o.captured_at IS NOT DISTINCT FROM s.captured_at AND o.lap IS NOT DISTINCT FROM s.lap
    AND o.position IS NOT DISTINCT FROM s.position
    AND o.gap_to_leader_ms IS NOT DISTINCT FROM s.gap_to_leader_ms
    AND o.interval_ahead_ms IS NOT DISTINCT FROM s.interval_ahead_ms
    AND o.last_lap_ms IS NOT DISTINCT FROM s.last_lap_ms AND o.best_lap_ms IS NOT DISTINCT FROM s.best_lap_ms
    AND o.pit_stops IS NOT DISTINCT FROM s.pit_stops AND o.status IS NOT DISTINCT FROM s.status)
"""

CROSS_RACE_ENTRIES_SQL = """
SELECT 'timing_snapshots' AS table_name, s.snapshot_id AS row_id, s.race_id, e.race_id AS entry_race_id,
       s.race_entry_id
FROM timing_snapshots s JOIN race_entries e ON e.race_entry_id = s.race_entry_id
WHERE s.race_id IS DISTINCT FROM e.race_id
UNION ALL
SELECT 'lap_times', l.lap_time_id, l.race_id, e.race_id, l.race_entry_id
FROM lap_times l JOIN race_entries e ON e.race_entry_id = l.race_entry_id
WHERE l.race_id IS DISTINCT FROM e.race_id
"""

DELETE_RACES_SQL = """
WITH dr AS (SELECT DISTINCT raceId AS race_id FROM csv_races WHERE year < 1970),
de AS (SELECT DISTINCT race_entry_id FROM race_entries WHERE race_id IN (SELECT race_id FROM dr))
SELECT 'race_entries' AS table_name,
       count(*) FILTER (WHERE race_id IN (SELECT race_id FROM dr)) AS rows_removed,
       count(*) FILTER (WHERE race_id NOT IN (SELECT race_id FROM dr)) AS rows_kept
FROM race_entries
UNION ALL
SELECT 'timing_snapshots',
       count(*) FILTER (WHERE race_id IN (SELECT race_id FROM dr) OR race_entry_id IN (SELECT race_entry_id FROM de)),
       count(*) FILTER (WHERE NOT (race_id IN (SELECT race_id FROM dr) OR race_entry_id IN (SELECT race_entry_id FROM de)))
FROM timing_snapshots
UNION ALL
SELECT 'lap_times',
       count(*) FILTER (WHERE race_id IN (SELECT race_id FROM dr) OR race_entry_id IN (SELECT race_entry_id FROM de)),
       count(*) FILTER (WHERE NOT (race_id IN (SELECT race_id FROM dr) OR race_entry_id IN (SELECT race_entry_id FROM de)))
FROM lap_times
"""
