"""Championship and race analytics over the results extract.

Identical repeated result rows (same ``resultId``) count once. Season and
round come from the races extract; results of races missing from it are
dropped where a season is needed. Every aggregation is keyed by season,
race, driver or team and is planned with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import (
    full_name, lap_time_ms, race_start, status_code, strict_integer,
)
from paddock.sources.tables import Tables

POINTS = "decimal(38,18)"


def unique_results(results: DataFrame) -> DataFrame:
    """One row per ``resultId`` (rows sharing it are identical copies)."""
    return results.dropDuplicates(["resultId"])


def with_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Results of known races with ``season_year`` and ``round``."""
    r = races.select(F.col("raceId"), F.col("year").alias("season_year"), "round")
    return results.join(r, "raceId")


def _points() -> F.Column:
    return F.sum(F.coalesce(F.col("points"), F.lit(0).cast(POINTS))).cast(POINTS)


def race_classification(results, drivers, constructors, status) -> DataFrame:
    """Finishing order of every race with driver, team and status text; unknowns stay."""
    drv = drivers.select(F.col("driverId"), full_name("forename", "surname").alias("driver_name")
                         ).dropDuplicates(["driverId"])
    con = constructors.select("constructorId", F.col("name").alias("constructor_name"))
    st = status.select("statusId", F.col("status").alias("status_text"))
    r = unique_results(results)
    return (r.join(drv, "driverId", "left").join(con, "constructorId", "left")
            .join(st, "statusId", "left")
            .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                    F.col("positionOrder").alias("finish_position"),
                    F.col("position").isNotNull().alias("classified"),
                    F.col("driverId").alias("driver_id"), "driver_name", "constructor_name",
                    "laps", F.col("status_text").alias("status"), "points"))


def _standings(results, races, key: str, out_key: str) -> DataFrame:
    r = with_season(unique_results(results), races)
    agg = r.groupBy("season_year", key).agg(
        _points().alias("points"), F.count(F.when(F.col("position") == "1", 1)).alias("wins"))
    # Only distinct point totals are ranked, so a season with very many drivers is no single task.
    totals = agg.groupBy("season_year", "points").agg(F.count("*").alias("n"))
    above = (Window.partitionBy("season_year").orderBy(F.col("points").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = totals.select("season_year", "points",
                          (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return agg.join(ranks, ["season_year", "points"]).select(
        "season_year", F.col(key).alias(out_key), "points", "wins", "rank")


def championship_standings(results, races) -> DataFrame:
    """Drivers' table per season: points (NULL as 0), wins, rank (ties share)."""
    return _standings(results, races, "driverId", "driver_id")


def constructor_standings(results, races) -> DataFrame:
    """Constructors' table per season, unknown team ids grouped like any other."""
    return _standings(results, races, "constructorId", "constructor_id")


def season_points_progression(results, races) -> DataFrame:
    """Running points total of each driver after every race of a season."""
    r = with_season(unique_results(results), races)
    per_race = r.groupBy("season_year", "round", "raceId", "driverId").agg(_points().alias("p"))
    w = (Window.partitionBy("season_year", "driverId").orderBy("round")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return per_race.select(
        "season_year", "round", F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.sum("p").over(w).cast(POINTS).alias("cumulative_points"))


def driver_career_stats(results, races) -> DataFrame:
    """Starts, wins, podiums, unclassified finishes, points and active seasons per driver."""
    r = unique_results(results).join(
        races.select("raceId", F.col("year")), "raceId", "left")
    return r.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.countDistinct("raceId").alias("starts"),
        F.count(F.when(F.col("position") == "1", 1)).alias("wins"),
        F.count(F.when(F.col("position").isin("1", "2", "3"), 1)).alias("podiums"),
        F.count(F.when(F.col("position").isNull(), 1)).alias("not_classified"),
        _points().alias("points"),
        F.min("year").alias("first_season"), F.max("year").alias("last_season"))


def grid_vs_finish(results) -> DataFrame:
    """Places gained from grid slot to finishing order for classified grid starters."""
    r = unique_results(results).where((F.col("grid") > 0) & F.col("position").isNotNull())
    return r.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                    F.col("driverId").alias("driver_id"), "grid",
                    F.col("positionOrder").alias("finish_position"),
                    (F.col("grid") - F.col("positionOrder")).alias("places_gained"))


def retirement_reasons(results, races, status) -> DataFrame:
    """How often each reason for not being classified occurred per season."""
    r = with_season(unique_results(results).where(F.col("position").isNull()), races)
    r = r.join(status.select("statusId", F.col("status")), "statusId", "left")
    return r.groupBy("season_year", "status").agg(F.count(F.lit(1)).alias("results"))


def teammate_head_to_head(results, races) -> DataFrame:
    """Per season and team, how often each pair of teammates finished ahead of the other.

    The pairs are the output itself; they are formed by an equi-join on
    ``(race, team)``, whose groups are bounded by the cars a team enters.
    """
    r = with_season(unique_results(results), races)
    place = r.groupBy("season_year", "raceId", "constructorId", "driverId").agg(
        F.min("positionOrder").alias("place"))
    a = place.select("season_year", "raceId", "constructorId",
                     F.col("driverId").alias("driver_a"), F.col("place").alias("pa"))
    b = place.select("raceId", "constructorId",
                     F.col("driverId").alias("driver_b"), F.col("place").alias("pb"))
    pairs = a.join(b, ["raceId", "constructorId"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("season_year", F.col("constructorId").alias("constructor_id"),
                         "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count(F.when(F.col("pa") < F.col("pb"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("pb") < F.col("pa"), 1)).alias("b_ahead"))


def circuit_lap_records(results, races) -> DataFrame:
    """Fastest race lap ever set at each circuit; ties to the earliest race, then resultId."""
    r = results.where(F.col("fastestLapTime").isNotNull()).select(
        "resultId", "raceId", "driverId", lap_time_ms("fastestLapTime").alias("lap_ms"))
    rc = races.select("raceId", F.col("circuitId").alias("circuit_id"),
                      race_start("date", "time").alias("start"))
    best = r.join(rc, "raceId").groupBy("circuit_id").agg(
        F.min(F.struct("lap_ms", "start", "resultId", "raceId", "driverId")).alias("b"))
    return best.select("circuit_id", F.col("b.lap_ms").alias("lap_ms"),
                       F.col("b.raceId").alias("race_id"), F.col("b.driverId").alias("driver_id"))


def race_summary(results, races) -> DataFrame:
    """Winner, pole sitter, fastest-lap holder, starters and classified count per race."""
    r = unique_results(results)

    def holder(cond):
        return F.min(F.when(cond, F.struct("resultId", "driverId"))).getField("driverId")

    agg = r.groupBy("raceId").agg(
        holder(F.col("position") == "1").alias("winner_driver_id"),
        holder(F.col("grid") == 1).alias("pole_driver_id"),
        holder(F.col("rank") == "1").alias("fastest_lap_driver_id"),
        F.countDistinct("driverId").alias("starters"),
        F.count(F.when(F.col("position").isNotNull(), 1)).alias("classified"),
        F.count(F.when(F.col("position").isNull(), 1)).alias("not_classified"))
    rc = races.select("raceId", F.col("year").alias("season_year"), "round")
    return agg.join(rc, "raceId").select(
        F.col("raceId").alias("race_id"), "season_year", "round", "winner_driver_id",
        "pole_driver_id", "fastest_lap_driver_id", "starters", "classified", "not_classified")


def results_normalised(results, status) -> DataFrame:
    """Results in the stored vocabulary; any unconvertible value fails the job."""
    st = status.select("statusId", F.col("status").alias("_status"))
    r = unique_results(results).join(st, "statusId", "left")
    return r.select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        strict_integer("number", "csv_results.number").alias("car_number"),
        F.col("grid").alias("grid_position"), F.col("positionOrder").alias("finish_position"),
        "laps", F.col("milliseconds").alias("race_time_ms"),
        F.col("fastestLap").alias("fastest_lap_number"),
        lap_time_ms("fastestLapTime").alias("fastest_lap_ms"),
        status_code("_status").alias("status"))


def distinct_drivers_approx(results, races, rsd: float = 0.004) -> DataFrame:
    """Exact result count and HyperLogLog++ estimate of distinct drivers per season.

    Repeated results go first: a distinct count beside the sketch would send a sketch
    with every result through the shuffle.
    """
    r = with_season(unique_results(results), races)
    return r.groupBy("season_year").agg(
        F.count("resultId").alias("results"),
        F.approx_count_distinct("driverId", rsd).alias("drivers"))


def lap_time_quantiles(laps, races, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 lap time per circuit (mergeable sketch per circuit)."""
    rc = races.select(F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"))
    q = laps.select("race_id", "lap_time_ms").join(rc, "race_id").groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("lap_time_ms", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("circuit_id", "laps", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"))


# --- jobs over a data folder ----------------------------------------------------------

def run_race_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return race_classification(t.results, t.drivers, t.constructors, t.status)


def run_championship_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return championship_standings(t.results, t.races)


def run_constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return constructor_standings(t.results, t.races)


def run_season_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return season_points_progression(t.results, t.races)


def run_driver_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return driver_career_stats(t.results, t.races)


def run_grid_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_vs_finish(Tables(spark, data_dir).results)


def run_retirement_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return retirement_reasons(t.results, t.races, t.status)


def run_teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return teammate_head_to_head(t.results, t.races)


def run_circuit_lap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return circuit_lap_records(t.results, t.races)


def run_race_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return race_summary(t.results, t.races)


def run_results_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return results_normalised(t.results, t.status)


def run_distinct_drivers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return distinct_drivers_approx(t.results, t.races)


def run_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lap_time_quantiles(t.laps, t.races)


# --- the same results in plain SQL (DuckDB), checked by the tests -------------------

_R = "(SELECT DISTINCT * FROM csv_results)"
_RS = f"(SELECT r.*, c.year AS season_year, c.round FROM {_R} r JOIN csv_races c ON c.raceId = r.raceId)"

RACE_CLASSIFICATION_SQL = f"""
SELECT r.resultId AS result_id, r.raceId AS race_id, r.positionOrder AS finish_position,
       r.position IS NOT NULL AS classified, r.driverId AS driver_id,
       d.forename || ' ' || d.surname AS driver_name, c.name AS constructor_name, r.laps,
       s.status AS status, r.points
FROM {_R} r
LEFT JOIN (SELECT DISTINCT driverId, forename, surname FROM csv_drivers) d ON d.driverId = r.driverId
LEFT JOIN csv_constructors c ON c.constructorId = r.constructorId
LEFT JOIN csv_status s ON s.statusId = r.statusId
"""

CHAMPIONSHIP_STANDINGS_SQL = f"""
WITH t AS (SELECT season_year, driverId AS driver_id, sum(coalesce(points, 0)) AS points,
                  count(*) FILTER (WHERE position = '1') AS wins FROM {_RS} GROUP BY 1, 2)
SELECT season_year, driver_id, points, wins,
       CAST(1 + (SELECT count(*) FROM t u WHERE u.season_year = t.season_year AND u.points > t.points) AS INTEGER) AS rank
FROM t
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
WITH t AS (SELECT season_year, constructorId AS constructor_id, sum(coalesce(points, 0)) AS points,
                  count(*) FILTER (WHERE position = '1') AS wins FROM {_RS} GROUP BY 1, 2)
SELECT season_year, constructor_id, points, wins,
       CAST(1 + (SELECT count(*) FROM t u WHERE u.season_year = t.season_year AND u.points > t.points) AS INTEGER) AS rank
FROM t
"""

SEASON_POINTS_PROGRESSION_SQL = f"""
WITH p AS (SELECT season_year, round, raceId, driverId, sum(coalesce(points, 0)) AS pts FROM {_RS} GROUP BY ALL)
SELECT a.season_year, a.round, a.raceId AS race_id, a.driverId AS driver_id,
       (SELECT sum(b.pts) FROM p b WHERE b.season_year = a.season_year AND b.driverId = a.driverId
          AND b.round <= a.round) AS cumulative_points
FROM p a
"""

DRIVER_CAREER_STATS_SQL = f"""
SELECT r.driverId AS driver_id, count(DISTINCT r.raceId) AS starts,
       count(*) FILTER (WHERE position = '1') AS wins,
       count(*) FILTER (WHERE position IN ('1', '2', '3')) AS podiums,
       count(*) FILTER (WHERE position IS NULL) AS not_classified,
       sum(coalesce(points, 0)) AS points, min(c.year) AS first_season, max(c.year) AS last_season
FROM {_R} r LEFT JOIN csv_races c ON c.raceId = r.raceId GROUP BY r.driverId
"""

GRID_VS_FINISH_SQL = f"""
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid,
       positionOrder AS finish_position, grid - positionOrder AS places_gained
FROM {_R} WHERE grid > 0 AND position IS NOT NULL
"""

RETIREMENT_REASONS_SQL = f"""
SELECT r.season_year, s.status, count(*) AS results
FROM {_RS} r LEFT JOIN csv_status s ON s.statusId = r.statusId
WHERE r.position IS NULL GROUP BY 1, 2
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH p AS (SELECT season_year, raceId, constructorId, driverId, min(positionOrder) AS place
           FROM {_RS} GROUP BY ALL)
SELECT a.season_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races_together, count(*) FILTER (WHERE a.place < b.place) AS a_ahead,
       count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM p a JOIN p b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY 1, 2, 3, 4
"""

_LAP_MS = ("CAST(split_part(fastestLapTime, ':', 1) AS BIGINT) * 60000"
           " + CAST(split_part(split_part(fastestLapTime, ':', 2), '.', 1) AS BIGINT) * 1000"
           " + CAST(split_part(fastestLapTime, '.', 2) AS BIGINT)")

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH l AS (SELECT r.resultId, r.raceId, r.driverId, CAST({_LAP_MS} AS INTEGER) AS lap_ms,
                  c.circuitId, CAST(c.date AS TIMESTAMP) + CAST(coalesce(c.time, '00:00:00') AS INTERVAL) AS start
           FROM csv_results r JOIN csv_races c ON c.raceId = r.raceId WHERE fastestLapTime IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY lap_ms, start, resultId) AS rn FROM l)
SELECT circuitId AS circuit_id, lap_ms, raceId AS race_id, driverId AS driver_id FROM o WHERE rn = 1
"""

RACE_SUMMARY_SQL = f"""
SELECT c.raceId AS race_id, c.year AS season_year, c.round,
       arg_min(r.driverId, r.resultId) FILTER (WHERE r.position = '1') AS winner_driver_id,
       arg_min(r.driverId, r.resultId) FILTER (WHERE r.grid = 1) AS pole_driver_id,
       arg_min(r.driverId, r.resultId) FILTER (WHERE r.rank = '1') AS fastest_lap_driver_id,
       count(DISTINCT r.driverId) AS starters,
       count(*) FILTER (WHERE r.position IS NOT NULL) AS classified,
       count(*) FILTER (WHERE r.position IS NULL) AS not_classified
FROM csv_races c JOIN {_R} r ON r.raceId = c.raceId GROUP BY 1, 2, 3
"""

RESULTS_NORMALISED_SQL = f"""
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id,
       r.constructorId AS constructor_id, CAST(trim(r.number) AS INTEGER) AS car_number,
       r.grid AS grid_position, r.positionOrder AS finish_position, r.laps,
       r.milliseconds AS race_time_ms, r.fastestLap AS fastest_lap_number,
       CAST({_LAP_MS} AS INTEGER) AS fastest_lap_ms,
       upper(replace(coalesce(s.status, 'UNKNOWN'), ' ', '_')) AS status
FROM {_R} r LEFT JOIN csv_status s ON s.statusId = r.statusId
"""
