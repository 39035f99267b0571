import math

import pytest
from paddock.plans import results
from tests.helpers import assert_same, duck

CASES = [
    ("run_race_classification", "RACE_CLASSIFICATION_SQL"),
    ("run_championship_standings", "CHAMPIONSHIP_STANDINGS_SQL"),
    ("run_constructor_standings", "CONSTRUCTOR_STANDINGS_SQL"),
    ("run_season_points_progression", "SEASON_POINTS_PROGRESSION_SQL"),
    ("run_driver_career_stats", "DRIVER_CAREER_STATS_SQL"),
    ("run_grid_vs_finish", "GRID_VS_FINISH_SQL"),
    ("run_retirement_reasons", "RETIREMENT_REASONS_SQL"),
    ("run_teammate_head_to_head", "TEAMMATE_HEAD_TO_HEAD_SQL"),
    ("run_circuit_lap_records", "CIRCUIT_LAP_RECORDS_SQL"),
    ("run_race_summary", "RACE_SUMMARY_SQL"),
    ("run_results_normalised", "RESULTS_NORMALISED_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_results_jobs_match_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(getattr(results, job)(spark, d), duck(d), getattr(results, sql))


def test_distinct_drivers_within_bound(spark, sf001):
    got = {r.season_year: (r.results, r.drivers)
           for r in results.run_distinct_drivers_approx(spark, sf001).collect()}
    con = duck(sf001)
    want = con.execute("""SELECT year, count(DISTINCT resultId), count(DISTINCT driverId)
        FROM csv_results r JOIN csv_races c ON c.raceId = r.raceId GROUP BY 1""").fetchall()
    assert len(got) == len(want)
    for year, n_res, n_drv in want:
        assert got[year][0] == n_res
        assert abs(got[year][1] - n_drv) <= math.ceil(0.02 * n_drv)


def test_lap_time_quantiles_within_rank_bound(spark, sf001):
    got = results.run_lap_time_quantiles(spark, sf001).collect()
    con = duck(sf001)
    laps = {}
    for cid, ms in con.execute("""SELECT c.circuitId, l.lap_time_ms FROM lap_times l
            JOIN csv_races c ON c.raceId = l.race_id""").fetchall():
        laps.setdefault(cid, []).append(ms)
    assert len(got) == len(laps)
    for row in got:
        values = sorted(laps[row.circuit_id])
        n = len(values)
        assert row.laps == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_lap_time_rule_and_status_code(spark):
    from paddock.functions.columns import lap_time_ms, status_code
    df = spark.createDataFrame(
        [("1:30.013",), ("2:03.562",), ("1:30.5",), ("1:75.000",), (None,)], "t string")
    assert [r[0] for r in df.select(lap_time_ms("t")).collect()] == [90013, 123562, 90005, 135000, None]
    for bad in ("59.123", "1:30", "1:34:50.616"):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "t string").select(lap_time_ms("t")).collect()
    st = spark.createDataFrame([("Finished",), ("+1 Lap",), ("107% Rule",), (None,)], "s string")
    assert [r[0] for r in st.select(status_code("s")).collect()] == ["FINISHED", "+1_LAP", "107%_RULE", "UNKNOWN"]


def test_summary_and_circuit_records_tie_rules(spark):
    from datetime import date

    from paddock.schemas import EXTRACT_SCHEMAS as s
    races = spark.createDataFrame([(1, 2020, 1, 9, "A", date(2020, 5, 1), "14:00:00", None, *[None] * 10),
                                   (2, 2019, 1, 9, "B", date(2019, 5, 1), None, None, *[None] * 10)], s["races"])
    # made-up results for the test: two winners listed in race 1, equal fastest laps in both races
    res = [(11, 1, 7, 1, None, 1, "1", "1", 1, None, 5, None, None, 3, "1", "1:20.000", None, 1),
           (10, 1, 8, 1, None, 2, "1", "1", 2, None, 5, None, None, 3, None, "1:21.000", None, 1),
           (12, 1, 9, 1, None, 0, None, "R", 3, None, 0, None, None, None, None, None, None, 2),
           (20, 2, 5, 1, None, 1, "1", "1", 1, None, 5, None, None, 2, "1", "1:20.000", None, 1)]
    df = spark.createDataFrame(res, s["results"])
    row = [r for r in results.race_summary(df, races).collect() if r.race_id == 1][0]
    assert (row.winner_driver_id, row.pole_driver_id, row.fastest_lap_driver_id,
            row.starters, row.classified, row.not_classified) == (8, 7, 7, 3, 2, 1)
    rec = results.circuit_lap_records(df, races).first()
    assert (rec.circuit_id, rec.lap_ms, rec.race_id, rec.driver_id) == (9, 80000, 2, 5)


def test_teammates_and_retirements_by_hand(spark):
    from paddock.schemas import EXTRACT_SCHEMAS as s
    races = spark.createDataFrame([(1, 2020, 1, 9, "A", None, None, None, *[None] * 10),
                                   (2, 2020, 2, 9, "B", None, None, None, *[None] * 10)], s["races"])
    status = spark.createDataFrame([(1, "Finished"), (2, "Spun off"), (3, None)], s["status"])
    # made-up results for the test: three cars of team 1 in race 1, two in race 2
    res = [(1, 1, 7, 1, None, 1, "1", "1", 1, None, 5, None, None, None, None, None, None, 1),
           (2, 1, 8, 1, None, 2, "2", "2", 2, None, 5, None, None, None, None, None, None, 1),
           (3, 1, 9, 1, None, 3, None, "R", 3, None, 1, None, None, None, None, None, None, 2),
           (4, 2, 8, 1, None, 1, "1", "1", 1, None, 5, None, None, None, None, None, None, 1),
           (5, 2, 7, 1, None, 2, None, "R", 2, None, 1, None, None, None, None, None, None, 3),
           (6, 2, 9, 2, None, 3, None, "R", 3, None, 1, None, None, None, None, None, None, 77)]
    df = spark.createDataFrame(res, s["results"])
    h2h = {(r.driver_a, r.driver_b): (r.races_together, r.a_ahead, r.b_ahead)
           for r in results.teammate_head_to_head(df, races).collect()}
    assert h2h == {(7, 8): (2, 1, 1), (7, 9): (1, 1, 0), (8, 9): (1, 1, 0)}
    why = {(r.status): r.results for r in results.retirement_reasons(df, races, status).collect()}
    assert why == {"Spun off": 1, None: 2}
