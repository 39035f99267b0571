"""Properties that hold for any input: partitioning, deletes and split loads."""

import pytest
from pyspark.sql import functions as F

from paddock.plans import live, load, maintenance, timing
from paddock.sources.extracts import Extracts, read_parquet_extracts
from paddock.sources.tables import Tables
from tests.helpers import spark_rows


@pytest.mark.parametrize("parts", [1, 13])
def test_boards_do_not_depend_on_partitioning(spark, data_root, parts):
    d = f"{data_root}/odd"
    t = Tables(spark, d)
    shuffled = t.snapshots.repartition(parts, F.rand(parts))
    a = timing.timing_board(shuffled, t.entries.repartition(parts), t.drivers, t.constructors)
    b = timing.timing_board(t.snapshots, t.entries, t.drivers, t.constructors)
    assert spark_rows(a) == spark_rows(b)
    p = t.payloads.repartition(parts, F.rand(parts + 1))
    assert spark_rows(live.live_board(p)) == spark_rows(live.live_board(t.payloads))


def test_no_kept_row_points_at_a_deleted_race_or_entry(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    t = Tables(spark, d)
    deleted = maintenance.races_before(t.races, 1990)
    flagged = maintenance.cascade_delete(t.entries, t.snapshots, t.laps, deleted)
    counts = maintenance.write_pruned(spark, flagged, str(tmp_path))
    kept = {n: spark.read.parquet(str(tmp_path / n)) for n in ("race_entries", "timing_snapshots", "lap_times")}
    gone_entries = t.entries.join(deleted, "race_id", "left_semi").select("race_entry_id")
    for name in ("race_entries", "timing_snapshots", "lap_times"):
        assert kept[name].join(deleted, "race_id", "left_semi").count() == 0
    for name in ("timing_snapshots", "lap_times"):
        assert kept[name].join(gone_entries, "race_entry_id", "left_semi").count() == 0
    total = {r.table_name: r.rows_removed + r.rows_kept for r in counts.collect()}
    assert total == {"race_entries": t.entries.count(), "timing_snapshots": t.snapshots.count(),
                     "lap_times": t.laps.count()}


def _subset(x: Extracts, races) -> Extracts:
    return Extracts(x.races.join(races, "raceId", "left_semi"), x.drivers, x.constructors,
                    x.circuits, x.results.join(races, "raceId", "left_semi"), x.status)


def test_loading_races_together_or_apart_gives_the_same_entries(spark, sf0001):
    x = read_parquet_extracts(spark, sf0001)
    t = Tables(spark, sf0001)
    ids = x.races.select("raceId")
    first, second = ids.where(F.col("raceId") % 2 == 0), ids.where(F.col("raceId") % 2 == 1)
    together = load.load_race_entries(x, t.entries)
    a = load.load_race_entries(_subset(x, first), t.entries)
    b = load.load_race_entries(_subset(x, second), load.all_entries(t.entries, a))
    cols = ["race_id", "driver_id", "constructor_id", "car_number", "grid_position"]
    assert spark_rows(together, cols) == spark_rows(a.unionByName(b), cols)
    both = a.unionByName(b)
    assert both.select("race_entry_id").distinct().count() == both.count()


def test_cascade_follows_both_paths_by_hand(spark, tmp_path):
    from datetime import datetime

    from paddock.schemas import STORED_SCHEMAS
    t = datetime(1965, 5, 1)
    entries = spark.createDataFrame([(10, 1, 7, 1, None, None), (20, 2, 8, 1, None, None)],
                                    STORED_SCHEMAS["race_entries"])
    # made-up timing rows for the test: row 2 belongs to race 2 but points at race 1's entry
    snaps = spark.createDataFrame([
        (1, 1, 10, t, 1, 1, None, None, None, None, 0, "RUNNING"),
        (2, 2, 10, t, 1, 1, None, None, None, None, 0, "RUNNING"),
        (3, 2, 20, t, 1, 2, None, None, None, None, 0, "RUNNING"),
        (4, 1, 20, t, 1, 2, None, None, None, None, 0, "RUNNING")], STORED_SCHEMAS["timing_snapshots"])
    laps_df = spark.createDataFrame([(1, 2, 20, 1, 90000, None, None, None)], STORED_SCHEMAS["lap_times"])
    deleted = spark.createDataFrame([(1,)], "race_id long")
    flagged = maintenance.cascade_delete(entries, snaps, laps_df, deleted)
    counts = {r.table_name: (r.rows_removed, r.rows_kept)
              for r in maintenance.write_pruned(spark, flagged, str(tmp_path)).collect()}
    assert counts == {"race_entries": (1, 1), "timing_snapshots": (3, 1), "lap_times": (0, 1)}
    assert [r.snapshot_id for r in spark.read.parquet(str(tmp_path / "timing_snapshots")).collect()] == [3]
