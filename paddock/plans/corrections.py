"""Bringing stored entries and final classifications in line with corrected results.

A load only adds what is missing, so a result that was corrected later never reaches rows
already stored. This job writes both tables anew with the corrected values and lists
every value that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import settings
from paddock.functions.columns import (
    final_capture_time, lap_time_ms, leader_gap, race_start, status_code, strict_integer,
)
from paddock.sources.tables import Tables


def official_results(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """What counts for each driver of a race: the result with the lowest id, in stored values.

    A value that cannot be converted fails the job. ``final_at`` is NULL for an unknown race.
    """
    first = results.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.min_by(F.struct(
            F.col("constructorId").alias("constructor_id"),
            strict_integer("number", "csv_results.number").alias("car_number"), F.col("grid").alias("grid_position"),
            F.col("laps").alias("lap"), F.col("positionOrder").alias("position"),
            lap_time_ms("fastestLapTime").alias("best_lap_ms"), "statusId"), "resultId").alias("r"))
    finals = races.select(F.col("raceId").alias("race_id"), final_capture_time(race_start("date", "time")).alias("final_at"))
    codes = status.where(F.col("status").isNotNull()).select("statusId", status_code("status").alias("status"))
    return (first.select("race_id", "driver_id", "r.*").join(codes, "statusId", "left").drop("statusId")
            .join(finals, "race_id", "left"))


def _revised(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """The rows with new values, and the differences in ``changes``."""
    new = {c: v.cast(rows.schema[c].dataType) for c, v in values.items()}
    listed = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"),
                                v.cast("string").alias("new_value")) for c, v in new.items()))
    changes = F.filter(listed, lambda change: ~change.old_value.eqNullSafe(change.new_value))
    return rows.select("*", changes.alias("changes")).withColumns(new)


def _official(*columns: str) -> dict[str, Column]:
    """Official values of columns, or the stored one where the results have none."""
    return {c: F.coalesce(F.col(f"official.{c}"), F.col(c)) for c in columns}


def correct_entries(entries: DataFrame, official: DataFrame) -> DataFrame:
    """All entries with team, car number and grid slot as in the results, and their ``changes``."""
    values = ["constructor_id", "car_number", "grid_position"]
    known = official.select("race_id", "driver_id", F.struct(*values).alias("official"))
    return _revised(entries.join(known, ["race_id", "driver_id"], "left"), _official(*values)).select(
        *entries.columns, "changes")


def correct_snapshots(snapshots: DataFrame, entries: DataFrame, official: DataFrame) -> DataFrame:
    """All timing rows, those of the final classification as in the results, and their ``changes``.

    A final row was captured two hours after the start and does not show a car still racing.
    The capture time is part of the join, so a car with very many timing rows is spread out.
    """
    values = ["lap", "position", "best_lap_ms", "status"]
    known = entries.join(official.drop("constructor_id", "car_number", "grid_position"), ["race_id", "driver_id"]).select(
        "race_id", "race_entry_id", F.col("final_at").cast(snapshots.schema["captured_at"].dataType).alias("captured_at"),
        F.struct(*values).alias("found"))
    rows = snapshots.join(known, ["race_id", "race_entry_id", "captured_at"], "left").withColumn(
        "official", F.when(~F.col("status").isin("RUNNING", "IN_PIT"), F.col("found")))
    new = _official(*values)
    new["gap_to_leader_ms"] = F.when(F.col("official").isNull(), F.col("gap_to_leader_ms")).otherwise(
        leader_gap(new["position"]))
    return _revised(rows, new).select(*snapshots.columns, "changes")


def apply_result_corrections(entries: DataFrame, snapshots: DataFrame, results: DataFrame, races: DataFrame,
                             status: DataFrame, out_dir: str) -> DataFrame:
    """Writes both corrected tables to ``out_dir/<table>`` and returns a row for every changed value.

    The stored tables stay as they are, so a failed run changes nothing.
    """
    official = official_results(results, races, status)
    changed = []
    for name, key, rows in (("race_entries", "race_entry_id", correct_entries(entries, official)),
                            ("timing_snapshots", "snapshot_id", correct_snapshots(snapshots, entries, official))):
        rows.drop("changes").write.parquet(f"{out_dir}/{name}")
        changed.append(rows.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("row_id"),
                                   F.inline("changes")))
    return changed[0].unionByName(changed[1])


def run_apply_result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return apply_result_corrections(t.entries, t.snapshots, t.results, t.races, t.status,
                                    settings.work_dir(spark, "apply_result_corrections"))
