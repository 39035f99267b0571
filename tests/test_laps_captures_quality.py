import re

import pytest
from paddock.plans import captures, laps, maintenance
from tests.helpers import assert_same, duck


def test_capture_analytics_by_hand(spark):
    from datetime import datetime, timedelta

    from paddock.schemas import STORED_SCHEMAS
    t = datetime(2020, 1, 1, 12, 0)

    def at(m):
        return t + timedelta(minutes=m)

    # made-up timing rows for the test: (id, race, entry, captured_at, lap, position, pit_stops, status)
    raw = [
        (1, 7, 70, at(1), 1, 1, 0, "RUNNING"), (2, 7, 71, at(1), 1, 2, 0, "RUNNING"),
        (3, 7, 70, at(2), 2, 1, 1, "IN_PIT"), (5, 7, 70, at(3), 3, None, 1, "RUNNING"),
        (4, 7, 71, at(2), 2, 2, 0, "RUNNING"),   # arrived before row 5, captured earlier: not late
        (6, 7, 71, at(1), 1, 2, 0, "RUNNING"),   # arrives after a later capture: late, and a repeat
        (8, 7, 70, at(120), 3, 1, 0, "FINISHED"),
    ]
    rows = [(i, r, e, c, lap, pos, None, None, None, None, pit, st) for i, r, e, c, lap, pos, pit, st in raw]
    snaps = spark.createDataFrame(rows, STORED_SCHEMAS["timing_snapshots"])
    cov = captures.capture_coverage(snaps).first()
    assert (cov.captures, cov.timing_rows, cov.entries, cov.null_positions, cov.repeated_rows,
            cov.late_rows) == (4, 7, 2, 1, 1, 1)
    st = {(r.race_entry_id, r.stint): (r.first_lap, r.last_lap, r.captures)
          for r in captures.stints(snaps).collect()}
    assert st == {(70, 1): (1, 1, 1), (70, 2): (2, 3, 2), (71, 1): (1, 2, 3)}
    pits = {r.race_entry_id: (r.pit_stops, r.captures, r.last_lap)
            for r in captures.pit_stop_summary(snaps).collect()}
    assert pits == {70: (1, 4, 3), 71: (0, 3, 2)}


def test_lap_chart_by_hand(spark):
    from paddock.schemas import STORED_SCHEMAS
    # made-up lap rows for the test: (id, race, entry, lap, ms); entry 12 misses lap 2
    raw = [(1, 5, 10, 1, 1000), (2, 5, 11, 1, 1000), (3, 5, 12, 1, 900),
           (4, 5, 10, 2, 1000), (5, 5, 11, 2, 1100), (6, 5, 12, 3, 1000)]
    df = spark.createDataFrame([(*r, None, None, None) for r in raw], STORED_SCHEMAS["lap_times"])
    chart = {(r.race_entry_id, r.lap_number): (r.cumulative_ms, r.position, r.gap_to_leader_ms)
             for r in laps.lap_chart(df).collect()}
    assert chart == {(12, 1): (900, 1, 0), (10, 1): (1000, 2, 100), (11, 1): (1000, 3, 100),
                     (10, 2): (2000, 1, 0), (11, 2): (2100, 2, 100), (12, 3): (1900, 1, 0)}
    gaps = {(r.race_entry_id, r.lap_number): r.interval_ahead_ms for r in laps.lap_gaps(df).collect()}
    assert gaps[(12, 1)] is None and gaps[(10, 1)] == 100 and gaps[(11, 1)] == 0
    led = {r.race_entry_id: (r.laps_led, r.first_lap_led) for r in laps.laps_led(df).collect()}
    assert led == {10: (1, 2), 11: (0, None), 12: (2, 1)}


def test_standings_by_hand(spark):
    from decimal import Decimal

    from paddock.plans import results
    from paddock.schemas import EXTRACT_SCHEMAS as s
    races = spark.createDataFrame([(1, 2020, 1, 1, "A", None, None, None, *[None] * 10),
                                   (2, 2020, 2, 1, "B", None, None, None, *[None] * 10)], s["races"])
    # made-up results for the test: drivers 7 and 8 tie on points; a NULL counts as 0
    res = [(1, 1, 7, 1, None, 1, "1", "1", 1, Decimal(10), 5, None, None, None, None, None, None, 1),
           (2, 1, 8, 2, None, 2, "2", "2", 2, Decimal(6), 5, None, None, None, None, None, None, 1),
           (3, 2, 8, 2, None, 1, "1", "1", 1, Decimal(4), 5, None, None, None, None, None, None, 1),
           (4, 2, 9, 1, None, 2, None, "R", 2, None, 1, None, None, None, None, None, None, 2),
           (4, 2, 9, 1, None, 2, None, "R", 2, None, 1, None, None, None, None, None, None, 2)]
    results_df = spark.createDataFrame(res, s["results"])
    table = {r.driver_id: (float(r.points), r.wins, r.rank)
             for r in results.championship_standings(results_df, races).collect()}
    assert table == {7: (10.0, 1, 1), 8: (10.0, 1, 1), 9: (0.0, 0, 3)}
    prog = {(r.race_id, r.driver_id): float(r.cumulative_points)
            for r in results.season_points_progression(results_df, races).collect()}
    assert prog == {(1, 7): 10.0, (1, 8): 6.0, (2, 8): 10.0, (2, 9): 0.0}


def test_history_and_dedupe_by_hand(spark):
    from datetime import datetime, timedelta

    from paddock.schemas import STORED_SCHEMAS
    t = datetime(2020, 1, 1, 12, 0)
    # made-up timing rows for the test: (id, entry, minute, position, status)
    raw = [(1, 70, 1, 3, "RUNNING"), (2, 70, 2, None, "RUNNING"), (3, 70, 3, 1, "RUNNING"),
           (9, 70, 3, 1, "RUNNING"), (4, 70, 3, 2, "RUNNING"), (5, 71, 1, 2, "RUNNING")]
    rows = [(i, 7, e, t + timedelta(minutes=m), 1, p, None, None, None, None, None, st)
            for i, e, m, p, st in raw]
    snaps = spark.createDataFrame(rows, STORED_SCHEMAS["timing_snapshots"])
    hist = {(r.race_entry_id, r.captured_at.minute): (r.position, r.previous_position, r.places_gained)
            for r in captures.position_history(snaps).collect()}
    assert hist == {(70, 1): (3, None, None), (70, 3): (1, 3, 2), (71, 1): (2, None, None)}
    dup = [(r.first_snapshot_id, r.copies) for r in maintenance.duplicate_snapshots(snaps).collect()]
    assert dup == [(3, 2)]
    kept = sorted(r.snapshot_id for r in maintenance.dedupe_snapshots(snaps).collect())
    assert kept == [1, 2, 3, 4, 5]
