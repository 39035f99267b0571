"""A finishing-order model: predict where a car finishes from what is known early.

Features per race entry: grid slot, team, season, and early-race timing (the
position and pit-stop count at the car's latest capture by lap 10, with a
flag for races that have no timing). Label: the finishing order of the
entry's result. Training is Spark MLlib (a random forest), distributed like
any other job; races are split into training and held-out sets by a hash of
the race id, so no race contributes to both.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.tables import Tables

EARLY_LAP = 10
FEATURES = ["grid", "season_year", "early_position", "early_pit_stops", "has_timing"]


def early_timing(snapshots: DataFrame, by_lap: int = EARLY_LAP) -> DataFrame:
    """Per entry: position and pit stops at its latest capture with lap 1..by_lap.

    Only cars still racing count: the final classification of a car that retired early
    would give the finishing order away.
    """
    early = snapshots.where(F.col("lap").between(1, by_lap) & F.col("position").isNotNull()
                            & F.col("status").isin("RUNNING", "IN_PIT"))
    best = early.groupBy("race_entry_id").agg(
        F.max(F.struct("lap", "captured_at", "position", "pit_stops")).alias("e"))
    return best.select("race_entry_id", F.col("e.position").alias("early_position"),
                       F.col("e.pit_stops").alias("early_pit_stops"))


def training_rows(results: DataFrame, races: DataFrame, entries: DataFrame,
                  snapshots: DataFrame) -> DataFrame:
    """One row per race entry having a result: features and the finishing order."""
    first = (results.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
             .agg(F.min(F.struct("resultId", "positionOrder")).alias("r")))
    season = races.select(F.col("raceId").alias("race_id"), F.col("year").alias("season_year"))
    rows = (entries.join(first, ["race_id", "driver_id"]).join(season, "race_id")
            .join(early_timing(snapshots), "race_entry_id", "left"))
    return rows.select(
        "race_id", "race_entry_id", "driver_id",
        F.col("constructor_id").cast("string").alias("team"),
        F.coalesce(F.col("grid_position"), F.lit(0)).cast("double").alias("grid"),
        F.col("season_year").cast("double").alias("season_year"),
        F.col("early_position").isNotNull().cast("double").alias("has_timing"),
        F.coalesce(F.col("early_position"), F.col("grid_position"), F.lit(0)).cast("double")
        .alias("early_position"),
        F.coalesce(F.col("early_pit_stops"), F.lit(0)).cast("double").alias("early_pit_stops"),
        F.col("r.positionOrder").cast("double").alias("finish_position"),
    ).where(F.col("finish_position").isNotNull())


def held_out(rows: DataFrame, fraction_buckets: int = 5) -> F.Column:
    """True for the races kept out of training (one hash bucket of race ids)."""
    return F.pmod(F.xxhash64("race_id"), F.lit(fraction_buckets)) == 0


def finish_position_model(rows: DataFrame, seed: int = 7) -> DataFrame:
    """Train on most races, predict the held-out ones.

    Returns one row per held-out entry: the actual finishing order, the
    predicted value and the predicted rank within its race.
    """
    test_mask = held_out(rows)
    train, test = rows.where(~test_mask), rows.where(test_mask)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="team", outputCol="team_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["team_ix"], outputCols=["team_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*FEATURES, "team_vec"], outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="finish_position", numTrees=40,
                              maxDepth=6, seed=seed),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    w = Window.partitionBy("race_id").orderBy("prediction", "race_entry_id")
    return scored.select(
        "race_id", "race_entry_id", "driver_id",
        F.col("finish_position").cast("int").alias("finish_position"),
        F.col("prediction").alias("predicted_position"),
        F.row_number().over(w).alias("predicted_rank"))


def run_finish_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return finish_position_model(training_rows(t.results, t.races, t.entries, t.snapshots))
