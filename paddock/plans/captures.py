"""Analytics over the timing captures: pit stops, stints, position history, coverage.

Groupings include the entry wherever the question allows, so a densely
captured race spreads over as many tasks as it has cars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.prefix import max_of_earlier
from paddock.sources.tables import Tables


def pit_stop_summary(snapshots: DataFrame) -> DataFrame:
    """Greatest recorded pit-stop count, captures and last lap of each entry per race."""
    return snapshots.groupBy("race_id", "race_entry_id").agg(
        F.max("pit_stops").alias("pit_stops"), F.count(F.lit(1)).alias("captures"),
        F.max("lap").alias("last_lap"))


def stints(snapshots: DataFrame) -> DataFrame:
    """Laps covered on each set of tyres: one stint per pit-stop count of a running car."""
    running = snapshots.where(F.col("status").isin("RUNNING", "IN_PIT")
                              & F.col("pit_stops").isNotNull() & F.col("lap").isNotNull())
    agg = running.groupBy("race_id", "race_entry_id", "pit_stops").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("captures"))
    return agg.select("race_id", "race_entry_id", (F.col("pit_stops") + 1).alias("stint"),
                      "first_lap", "last_lap", "captures")


def pit_stop_losses(snapshots: DataFrame, laps: DataFrame) -> DataFrame:
    """What every pit stop cost: its lap's time against the entry's median lap without a stop.

    A lap recorded twice counts once, with its least time. Stops whose lap was not
    recorded stay, with NULLs.
    """
    stops = stints(snapshots).where(F.col("stint") >= 2).select(
        "race_id", "race_entry_id", "stint", F.col("first_lap").alias("lap_number"))
    times = laps.groupBy("race_id", "race_entry_id", "lap_number").agg(F.min("lap_time_ms").alias("lap_time_ms"))
    lap = ["race_id", "race_entry_id", "lap_number"]
    normal = (times.join(stops.select(*lap).distinct(), lap, "left_anti")
              .groupBy("race_id", "race_entry_id").agg(F.median("lap_time_ms").alias("normal_ms")))
    return (stops.join(times, lap, "left").join(normal, ["race_id", "race_entry_id"], "left")
            .select("race_id", "race_entry_id", "stint", "lap_number", "lap_time_ms",
                    (F.col("lap_time_ms") - F.col("normal_ms")).alias("loss_ms")))


def position_history(snapshots: DataFrame) -> DataFrame:
    """Each entry's position at every capture and places gained since its previous one.

    The previous position belongs to the greatest earlier capture. It is found in chunks,
    so that a car with very many captures is no single task.
    """
    per = (snapshots.where(F.col("position").isNotNull())
           .groupBy("race_id", "race_entry_id", "captured_at")
           .agg(F.min("position").alias("position")))
    per = per.select(F.struct("race_id", "race_entry_id").alias("car"), "captured_at", "position",
                     F.struct("captured_at", "position").alias("reading"))
    found = max_of_earlier(per, "car", "captured_at", "reading", "before")
    return found.select("car.*", "captured_at", "position",
                        F.col("before.position").alias("previous_position")).withColumn(
        "places_gained", F.col("previous_position") - F.col("position"))


def capture_coverage(snapshots: DataFrame) -> DataFrame:
    """Per race: captures, rows, entries, time span, empty positions, repeats, late rows.

    A row is late when an earlier-arrived row (smaller ``snapshot_id``) of the
    same race carries a later capture time: a running maximum in arrival
    order, computed in chunks so that a densely captured race is not one task.
    """
    rows = snapshots.select("race_id", "snapshot_id", "race_entry_id", "captured_at", "position")
    flagged = max_of_earlier(rows, "race_id", "snapshot_id", "captured_at", "_seen").withColumn(
        "late", F.col("captured_at") < F.col("_seen"))
    return flagged.groupBy("race_id").agg(
        F.countDistinct("captured_at").alias("captures"),
        F.count(F.lit(1)).alias("timing_rows"),
        F.countDistinct("race_entry_id").alias("entries"),
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
        F.count(F.when(F.col("position").isNull(), 1)).alias("null_positions"),
        (F.count(F.lit(1)) - F.countDistinct("race_entry_id", "captured_at")).alias("repeated_rows"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"))


def run_pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pit_stop_summary(Tables(spark, data_dir).snapshots)


def run_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return stints(Tables(spark, data_dir).snapshots)


def run_pit_stop_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pit_stop_losses(t.snapshots, t.laps)


def run_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_history(Tables(spark, data_dir).snapshots)


def run_capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_coverage(Tables(spark, data_dir).snapshots)


# --- the same results in plain SQL (DuckDB), checked by the tests -------------------

PIT_STOP_SUMMARY_SQL = """
SELECT race_id, race_entry_id, max(pit_stops) AS pit_stops, count(*) AS captures, max(lap) AS last_lap
FROM timing_snapshots GROUP BY 1, 2
"""

STINTS_SQL = """
SELECT race_id, race_entry_id, pit_stops + 1 AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS captures
FROM timing_snapshots
WHERE status IN ('RUNNING', 'IN_PIT') AND pit_stops IS NOT NULL AND lap IS NOT NULL
GROUP BY race_id, race_entry_id, pit_stops
"""

PIT_STOP_LOSSES_SQL = """
WITH stops AS (
  SELECT race_id, race_entry_id, pit_stops + 1 AS stint, min(lap) AS lap_number
  FROM timing_snapshots
  WHERE status IN ('RUNNING', 'IN_PIT') AND pit_stops >= 1 AND lap IS NOT NULL
  GROUP BY race_id, race_entry_id, pit_stops),
times AS (SELECT race_id, race_entry_id, lap_number, min(lap_time_ms) AS t FROM lap_times GROUP BY ALL),
normal AS (
  SELECT race_id, race_entry_id, median(t) AS usual FROM times
  WHERE (race_id, race_entry_id, lap_number) NOT IN (SELECT (race_id, race_entry_id, lap_number) FROM stops)
  GROUP BY ALL)
SELECT s.race_id, s.race_entry_id, s.stint, s.lap_number, t.t AS lap_time_ms, t.t - n.usual AS loss_ms
FROM stops s LEFT JOIN times t USING (race_id, race_entry_id, lap_number)
LEFT JOIN normal n USING (race_id, race_entry_id)
"""

POSITION_HISTORY_SQL = """
WITH p AS (SELECT race_id, race_entry_id, captured_at, min(position) AS position
           FROM timing_snapshots WHERE position IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, previous_position - position AS places_gained FROM (
  SELECT a.*, (SELECT b.position FROM p b WHERE b.race_id = a.race_id AND b.race_entry_id = a.race_entry_id
               AND b.captured_at < a.captured_at ORDER BY b.captured_at DESC LIMIT 1) AS previous_position
  FROM p a)
"""

CAPTURE_COVERAGE_SQL = """
SELECT race_id, count(DISTINCT captured_at) AS captures, count(*) AS timing_rows,
       count(DISTINCT race_entry_id) AS entries, min(captured_at) AS first_capture,
       max(captured_at) AS last_capture, count(*) FILTER (WHERE position IS NULL) AS null_positions,
       count(*) - count(DISTINCT (race_entry_id, captured_at)) AS repeated_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM timing_snapshots b WHERE b.race_id = a.race_id
                        AND b.snapshot_id < a.snapshot_id AND b.captured_at > a.captured_at)) AS late_rows
FROM timing_snapshots a GROUP BY race_id
"""
