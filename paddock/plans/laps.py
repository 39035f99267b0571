"""Lap analytics over the stored lap times.

Every job groups by race and entry (or by race and lap), so even a race
holding a large share of all laps spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.tables import Tables


def lap_chart(laps: DataFrame) -> DataFrame:
    """Running race time, position and gap to the leader of every entry after each lap."""
    run = (Window.partitionBy("race_id", "race_entry_id").orderBy("lap_number")
           .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cum = laps.select("race_id", "race_entry_id", "lap_number",
                      F.sum(F.col("lap_time_ms").cast("long")).over(run).alias("cumulative_ms"))
    at_lap = Window.partitionBy("race_id", "lap_number")
    order = at_lap.orderBy("cumulative_ms", "race_entry_id")
    return cum.select(
        "race_id", "race_entry_id", "lap_number", "cumulative_ms",
        F.rank().over(order).alias("position"),
        (F.col("cumulative_ms") - F.min("cumulative_ms").over(at_lap)).alias("gap_to_leader_ms"))


def lap_gaps(laps: DataFrame) -> DataFrame:
    """Gap to the leader and interval to the car one place ahead after every lap.

    Built on the lap chart: the car ahead is the previous row in running-time
    order among the entries that completed that lap; the leader's interval is NULL.
    """
    chart = lap_chart(laps)
    ahead = Window.partitionBy("race_id", "lap_number").orderBy("position", "race_entry_id")
    return chart.select(
        "race_id", "race_entry_id", "lap_number", "position", "cumulative_ms", "gap_to_leader_ms",
        (F.col("cumulative_ms") - F.lag("cumulative_ms").over(ahead)).alias("interval_ahead_ms"))


def laps_led(laps: DataFrame) -> DataFrame:
    """Laps each entry completed in the lead (position 1 on the lap chart), per race."""
    chart = lap_chart(laps)
    return chart.groupBy("race_id", "race_entry_id").agg(
        F.count(F.when(F.col("position") == 1, 1)).alias("laps_led"),
        F.count(F.lit(1)).alias("laps"),
        F.min(F.when(F.col("position") == 1, F.col("lap_number"))).alias("first_lap_led"))


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Places each entry gained or lost on every lap, from the lap chart.

    ``previous_position`` is the entry's position at its previous recorded lap;
    the first recorded lap has none.
    """
    chart = lap_chart(laps)
    prev = F.lag("position").over(Window.partitionBy("race_id", "race_entry_id").orderBy("lap_number"))
    return chart.select("race_id", "race_entry_id", "lap_number", "position",
                        prev.alias("previous_position")).withColumn(
        "places_gained", F.col("previous_position") - F.col("position"))


def overtakes(laps: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Who passed whom on each lap: pairs that swapped order between two consecutive laps.

    Only entries with both laps are compared. ``passed_pitted`` tells whether the passed
    car's recorded pit stops rose on that lap; NULL if either count is missing. The order is
    that of the lap chart, where a repeated lap counts twice; it gives no repeated rows here.
    """
    chart = lap_chart(laps).dropDuplicates(["race_id", "race_entry_id", "lap_number"])
    by_entry = Window.partitionBy("race_id", "race_entry_id").orderBy("lap_number")
    moves = chart.select("race_id", "lap_number", "race_entry_id", "position",
                         F.lag("position").over(by_entry).alias("before"),
                         F.lag("lap_number").over(by_entry).alias("last")
                         ).where(F.col("last") == F.col("lap_number") - 1)
    passed = moves.select("race_id", "lap_number", F.col("race_entry_id").alias("passed_entry_id"),
                          F.col("position").alias("passed_position"), F.col("before").alias("passed_before"))
    pairs = moves.join(passed, ["race_id", "lap_number"]).where(
        (F.col("before") > F.col("passed_before")) & (F.col("position") < F.col("passed_position")))
    stops = (snapshots.where(F.col("status").isin("RUNNING", "IN_PIT"))
             .groupBy("race_id", F.col("race_entry_id").alias("passed_entry_id"), F.col("lap").alias("lap_number"))
             .agg(F.max("pit_stops").alias("stops")))
    earlier = stops.select("race_id", "passed_entry_id", (F.col("lap_number") + 1).alias("lap_number"),
                           F.col("stops").alias("stops_before"))
    key = ["race_id", "passed_entry_id", "lap_number"]
    return pairs.join(stops, key, "left").join(earlier, key, "left").select(
        "race_id", "lap_number", "race_entry_id", "passed_entry_id",
        (F.col("stops") > F.col("stops_before")).alias("passed_pitted"))


def race_sector_bests(laps: DataFrame) -> DataFrame:
    """Fastest time in each sector of every race and who set it.

    Ties go to the earlier lap, then the smaller entry id; a race with no time
    for a sector has NULLs for it.
    """
    def best(sector: str) -> F.Column:
        return F.min(F.when(F.col(sector).isNotNull(),
                            F.struct(sector, "lap_number", "race_entry_id")))

    agg = laps.groupBy("race_id").agg(*[best(f"sector{i}_ms").alias(f"s{i}") for i in (1, 2, 3)])
    cols = ["race_id"]
    for i in (1, 2, 3):
        cols += [F.col(f"s{i}.sector{i}_ms").alias(f"sector{i}_ms"),
                 F.col(f"s{i}.race_entry_id").alias(f"sector{i}_entry_id"),
                 F.col(f"s{i}.lap_number").alias(f"sector{i}_lap")]
    return agg.select(*cols)


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """Fastest lap of every race; ties to the earlier lap, then the smaller entry id."""
    best = laps.groupBy("race_id").agg(
        F.min(F.struct("lap_time_ms", "lap_number", "race_entry_id")).alias("b"))
    return best.select("race_id", F.col("b.lap_time_ms").alias("lap_time_ms"),
                       F.col("b.race_entry_id").alias("race_entry_id"),
                       F.col("b.lap_number").alias("lap_number"))


def personal_best_laps(laps: DataFrame) -> DataFrame:
    """Lap count and personal best (earliest lap at that time) of each entry per race."""
    agg = laps.groupBy("race_id", "race_entry_id").agg(
        F.count(F.lit(1)).alias("laps"), F.min(F.struct("lap_time_ms", "lap_number")).alias("b"))
    return agg.select("race_id", "race_entry_id", "laps",
                      F.col("b.lap_time_ms").alias("best_lap_ms"),
                      F.col("b.lap_number").alias("best_lap_number"))


def theoretical_best_laps(laps: DataFrame) -> DataFrame:
    """Sum of each entry's best three sectors against its actual best lap."""
    agg = laps.groupBy("race_id", "race_entry_id").agg(
        F.min("lap_time_ms").alias("best_lap_ms"),
        F.min("sector1_ms").alias("best_sector1_ms"),
        F.min("sector2_ms").alias("best_sector2_ms"),
        F.min("sector3_ms").alias("best_sector3_ms"))
    theo = (F.col("best_sector1_ms").cast("long") + F.col("best_sector2_ms")
            + F.col("best_sector3_ms"))
    return agg.withColumn("theoretical_ms", theo).withColumn(
        "improvement_ms", F.col("best_lap_ms") - F.col("theoretical_ms"))


def lap_time_consistency(laps: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each entry's lap times per race."""
    return laps.groupBy("race_id", "race_entry_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg(F.col("lap_time_ms").cast("double")).alias("mean_ms"),
        F.stddev_samp(F.col("lap_time_ms").cast("double")).alias("stddev_ms"))


def run_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return overtakes(t.laps, t.snapshots)


def run_lap_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_chart(Tables(spark, data_dir).laps)


def run_lap_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_gaps(Tables(spark, data_dir).laps)


def run_laps_led(spark: SparkSession, data_dir: str) -> DataFrame:
    return laps_led(Tables(spark, data_dir).laps)


def run_lap_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_position_changes(Tables(spark, data_dir).laps)


def run_race_sector_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_sector_bests(Tables(spark, data_dir).laps)


def run_fastest_lap_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return fastest_lap_per_race(Tables(spark, data_dir).laps)


def run_personal_best_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal_best_laps(Tables(spark, data_dir).laps)


def run_theoretical_best_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return theoretical_best_laps(Tables(spark, data_dir).laps)


def run_lap_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_time_consistency(Tables(spark, data_dir).laps)


# --- the same results in plain SQL (DuckDB), checked by the tests -------------------

LAP_CHART_SQL = """
WITH c AS (SELECT race_id, race_entry_id, lap_number,
                  (SELECT sum(CAST(b.lap_time_ms AS BIGINT)) FROM lap_times b
                   WHERE b.race_id = a.race_id AND b.race_entry_id = a.race_entry_id
                     AND b.lap_number <= a.lap_number) AS cumulative_ms
           FROM lap_times a)
SELECT x.race_id, x.race_entry_id, x.lap_number, x.cumulative_ms,
       CAST(1 + (SELECT count(*) FROM c y WHERE y.race_id = x.race_id AND y.lap_number = x.lap_number
                 AND y.race_entry_id <> x.race_entry_id
                 AND (y.cumulative_ms < x.cumulative_ms
                      OR (y.cumulative_ms = x.cumulative_ms AND y.race_entry_id < x.race_entry_id))) AS INTEGER) AS position,
       x.cumulative_ms - (SELECT min(z.cumulative_ms) FROM c z WHERE z.race_id = x.race_id
                          AND z.lap_number = x.lap_number) AS gap_to_leader_ms
FROM c x
"""

_CHART_WINDOWED = """
WITH c AS (SELECT race_id, race_entry_id, lap_number,
                  sum(CAST(lap_time_ms AS BIGINT)) OVER (PARTITION BY race_id, race_entry_id ORDER BY lap_number
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_ms
           FROM lap_times),
chart AS (SELECT *, CAST(rank() OVER (PARTITION BY race_id, lap_number ORDER BY cumulative_ms, race_entry_id)
                      AS INTEGER) AS position,
                 cumulative_ms - min(cumulative_ms) OVER (PARTITION BY race_id, lap_number) AS gap_to_leader_ms
          FROM c)"""

LAP_GAPS_SQL = _CHART_WINDOWED + """
SELECT a.race_id, a.race_entry_id, a.lap_number, a.position, a.cumulative_ms, a.gap_to_leader_ms,
       a.cumulative_ms - (SELECT b.cumulative_ms FROM chart b WHERE b.race_id = a.race_id
                          AND b.lap_number = a.lap_number AND (b.position, b.race_entry_id) < (a.position, a.race_entry_id)
                          ORDER BY b.position DESC, b.race_entry_id DESC LIMIT 1) AS interval_ahead_ms
FROM chart a
"""

LAPS_LED_SQL = _CHART_WINDOWED + """
SELECT race_id, race_entry_id, count(*) FILTER (WHERE position = 1) AS laps_led, count(*) AS laps,
       min(lap_number) FILTER (WHERE position = 1) AS first_lap_led
FROM chart GROUP BY 1, 2
"""

LAP_POSITION_CHANGES_SQL = _CHART_WINDOWED + """
SELECT *, previous_position - position AS places_gained FROM (
  SELECT a.race_id, a.race_entry_id, a.lap_number, a.position,
         (SELECT b.position FROM chart b WHERE b.race_id = a.race_id AND b.race_entry_id = a.race_entry_id
            AND b.lap_number < a.lap_number ORDER BY b.lap_number DESC LIMIT 1) AS previous_position
  FROM chart a)
"""

RACE_SECTOR_BESTS_SQL = "SELECT r.race_id" + "".join(f"""
  , (SELECT sector{i}_ms FROM lap_times x WHERE x.race_id = r.race_id AND sector{i}_ms IS NOT NULL
     ORDER BY sector{i}_ms, lap_number, race_entry_id LIMIT 1) AS sector{i}_ms
  , (SELECT race_entry_id FROM lap_times x WHERE x.race_id = r.race_id AND sector{i}_ms IS NOT NULL
     ORDER BY sector{i}_ms, lap_number, race_entry_id LIMIT 1) AS sector{i}_entry_id
  , (SELECT lap_number FROM lap_times x WHERE x.race_id = r.race_id AND sector{i}_ms IS NOT NULL
     ORDER BY sector{i}_ms, lap_number, race_entry_id LIMIT 1) AS sector{i}_lap""" for i in (1, 2, 3)
) + " FROM (SELECT DISTINCT race_id FROM lap_times) r"

FASTEST_LAP_PER_RACE_SQL = """
SELECT race_id, lap_time_ms, race_entry_id, lap_number FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY lap_time_ms, lap_number, race_entry_id) AS rn
  FROM lap_times) WHERE rn = 1
"""

PERSONAL_BEST_LAPS_SQL = """
SELECT race_id, race_entry_id, count(*) AS laps, min(lap_time_ms) AS best_lap_ms,
       arg_min(lap_number, (lap_time_ms, lap_number)) AS best_lap_number
FROM lap_times GROUP BY 1, 2
"""

THEORETICAL_BEST_LAPS_SQL = """
SELECT race_id, race_entry_id, min(lap_time_ms) AS best_lap_ms,
       min(sector1_ms) AS best_sector1_ms, min(sector2_ms) AS best_sector2_ms,
       min(sector3_ms) AS best_sector3_ms,
       CAST(min(sector1_ms) AS BIGINT) + min(sector2_ms) + min(sector3_ms) AS theoretical_ms,
       min(lap_time_ms) - (CAST(min(sector1_ms) AS BIGINT) + min(sector2_ms) + min(sector3_ms)) AS improvement_ms
FROM lap_times GROUP BY 1, 2
"""

LAP_TIME_CONSISTENCY_SQL = """
SELECT race_id, race_entry_id, count(*) AS laps, avg(lap_time_ms) AS mean_ms,
       stddev_samp(lap_time_ms) AS stddev_ms
FROM lap_times GROUP BY 1, 2
"""

OVERTAKES_SQL = """
WITH run AS (
  SELECT race_id, race_entry_id, lap_number, sum(lap_time_ms) OVER (
    PARTITION BY race_id, race_entry_id ORDER BY lap_number) AS total
  FROM lap_times),
chart AS (SELECT *, rank() OVER (PARTITION BY race_id, lap_number ORDER BY total, race_entry_id) AS pos FROM run),
moves AS (
  SELECT n.race_id, n.lap_number, n.race_entry_id, n.pos, b.pos AS before
  FROM chart n JOIN chart b ON b.race_id = n.race_id AND b.race_entry_id = n.race_entry_id
    AND b.lap_number = n.lap_number - 1),
stops AS (
  SELECT race_id, race_entry_id, lap, max(pit_stops) AS n FROM timing_snapshots
  WHERE status IN ('RUNNING', 'IN_PIT') GROUP BY ALL)
SELECT a.race_id, a.lap_number, a.race_entry_id, p.race_entry_id AS passed_entry_id, s.n > e.n AS passed_pitted
FROM moves a JOIN moves p ON p.race_id = a.race_id AND p.lap_number = a.lap_number
  AND a.before > p.before AND a.pos < p.pos
LEFT JOIN stops s ON s.race_id = p.race_id AND s.race_entry_id = p.race_entry_id AND s.lap = p.lap_number
LEFT JOIN stops e ON e.race_id = p.race_id AND e.race_entry_id = p.race_entry_id AND e.lap = p.lap_number - 1
"""
