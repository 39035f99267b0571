"""How good each driver is, apart from how good each season's car was.

A result's score is the share of the race's other cars that it beat. It is explained as the
sum of a driver's effect over all seasons and the effect of the car, one constructor in one
season: a least-squares problem with a penalty on large effects. Drivers who changed teams
link the cars of different teams, so no part of the data can be solved by itself.

The car effects follow from the driver effects, which leaves one linear equation a driver.
These are solved by conjugate gradients. Every step is a few joins and sums over the table of
(driver, car) pairs, and the vectors are tables too. Only three sums a step reach Spark's driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import settings
from paddock.sources.tables import Tables

PENALTY = 10.0
ACCURACY = 1e-6  # of every effect. No score is above 1
CAR = ["season_year", "constructor_id"]


def result_scores(results: DataFrame, races: DataFrame) -> DataFrame:
    """The share of the other cars that each result beat, half a car for each one level with it."""
    used = (results.where(F.col("positionOrder").isNotNull()).dropDuplicates(["resultId"])
            .join(races.select("raceId", F.col("year").alias("season_year")), "raceId"))
    race = Window.partitionBy("raceId")
    behind = F.rank().over(race.orderBy(F.col("positionOrder").desc())) - 1
    level = F.count("*").over(Window.partitionBy("raceId", "positionOrder")) - 1
    others = F.count("*").over(race) - 1
    return used.select(
        "season_year", F.col("constructorId").alias("constructor_id"), F.col("driverId").alias("driver_id"),
        others.alias("others"), ((behind + level / 2) / others).alias("score")).where(F.col("others") > 0)


def driver_car_strength(results: DataFrame, races: DataFrame) -> DataFrame:
    """Strengths of every driver and car that raced together; 0.5 is average."""
    settings.ensure_checkpoint_dir(results.sparkSession)
    pairs = result_scores(results, races).groupBy(*CAR, "driver_id").agg(
        F.count("*").alias("n"), F.sum(F.col("score") - 0.5).alias("total")).checkpoint()
    cars = pairs.groupBy(*CAR).agg((F.sum("n") + PENALTY).alias("weight"), F.sum("total").alias("car_total"))
    links = pairs.join(cars, CAR).checkpoint()

    def through_cars(value: F.Column, vector: DataFrame | None = None) -> DataFrame:
        """For each driver, the weighted mean over each of their cars' drivers, added up."""
        own = links if vector is None else links.join(vector.select("driver_id", "p"), "driver_id")
        mean = own.groupBy(*CAR).agg((F.sum(value) / F.first("weight")).alias("mean"))
        return links.join(mean, CAR).groupBy("driver_id").agg(F.sum(F.col("n") * F.col("mean")).alias("back"))

    known = links.groupBy("driver_id").agg((F.sum("n") + PENALTY).alias("own"), F.sum("total").alias("total"))
    start = known.join(through_cars(F.col("total")), "driver_id")
    vector = start.select("driver_id", "own", F.lit(0.0).alias("x"), (F.col("total") - F.col("back")).alias("r"))
    vector = vector.withColumn("p", F.col("r"))
    while True:
        vector = vector.checkpoint()
        now = vector.join(through_cars(F.col("n") * F.col("p"), vector), "driver_id")
        now = now.withColumn("q", F.col("own") * F.col("p") - F.col("back")).checkpoint()
        rr, pq, rq, qq = now.agg(*(F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a, b in
                                   ("rr", "pq", "rq", "qq"))).first()
        if math.sqrt(rr) <= PENALTY * ACCURACY:  # an effect is off by no more than this length over the penalty
            break
        step = rr / pq
        growth = max(0.0, rr - 2 * step * rq + step * step * qq) / rr
        rest = F.col("r") - step * F.col("q")
        vector = now.select("driver_id", "own", (F.col("x") + step * F.col("p")).alias("x"), rest.alias("r"),
                            (rest + growth * F.col("p")).alias("p"))
    solved = links.join(now.select("driver_id", "x"), "driver_id")
    effects = solved.groupBy(*CAR).agg(
        ((F.first("car_total") - F.sum(F.col("n") * F.col("x"))) / F.first("weight")).alias("car"))
    return solved.join(effects, CAR).select(
        *CAR, "driver_id", F.col("n").alias("results"), (F.col("x") + 0.5).alias("driver_strength"),
        (F.col("car") + 0.5).alias("car_strength"))


def run_driver_car_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return driver_car_strength(t.results, t.races)
