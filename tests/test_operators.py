import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from paddock.operators.prefix import max_of_earlier


def test_max_of_earlier_matches_window_with_a_hot_group(spark):
    rng = random.Random(3)
    # one group holds most rows, others are small; seq unique per group
    rows = [(0 if i % 4 else rng.randint(1, 30), i * 7 + rng.randint(0, 6), rng.randint(0, 1000))
            for i in range(4000)]
    rows.append((99, 1, None))
    df = spark.createDataFrame(rows, "g int, s long, v int")
    got = max_of_earlier(df, "g", "s", "v", "m", partitions=7)
    w = Window.partitionBy("g").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_race_filter_reaches_the_scan(spark, sf001):
    from paddock.operators.filters import race_filter
    from paddock.plans import timing
    from paddock.sources.tables import Tables
    t = Tables(spark, sf001)
    board = timing.timing_board(t.snapshots, t.entries, t.drivers, t.constructors, races=[3, 5])
    assert {r.race_id for r in board.select("race_id").distinct().collect()} <= {3, 5}
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        race_filter(t.snapshots, [3, 5]).explain("formatted")
    assert "PushedFilters: [In(race_id, [3,5])]" in out.getvalue()
    ids = spark.createDataFrame([(3,)], "race_id long")
    assert race_filter(t.snapshots, ids).select("race_id").distinct().count() <= 1


def test_conform_fills_defaults_but_keeps_explicit_nulls(spark):
    from paddock.operators.filters import DEFAULTS, conform
    from paddock.schemas import STORED_SCHEMAS
    schema = STORED_SCHEMAS["timing_snapshots"]
    omitted = spark.createDataFrame([(1, 2)], "race_id long, race_entry_id long")
    row = conform(omitted, schema, DEFAULTS["timing_snapshots"]).first()
    assert row.pit_stops == 0 and row.lap is None and row.status is None
    explicit = spark.createDataFrame([(1, None)], "race_id long, pit_stops int")
    assert conform(explicit, schema, DEFAULTS["timing_snapshots"]).first().pit_stops is None


def test_csv_extract_reads_nulls_quotes_and_fails_fast(spark, tmp_path):
    from paddock.sources.extracts import read_csv_extract
    # made-up extract rows for the test: a quoted comma, unicode, \N nulls, negative coordinates
    good = tmp_path / "circuits.csv"
    good.write_text('circuitId,circuitRef,name,location,country,lat,lng,alt,url\n'
                    '1,ring,"Ring, North",Zürich,\\N,-33.5,151.25,\\N,http://x\n', encoding="utf-8")
    row = read_csv_extract(spark, str(good), "circuits").first()
    assert row.name == "Ring, North" and row.location == "Zürich" and row.country is None
    assert float(row.lat) == -33.5
    bad = tmp_path / "status.csv"
    bad.write_text("statusId,status\nx,Finished\n", encoding="utf-8")
    import pytest
    with pytest.raises(Exception):
        read_csv_extract(spark, str(bad), "status").collect()


def test_bad_value_in_an_unused_column_rejects_the_extracts(spark, tmp_path):
    import pytest

    from paddock.sources.extracts import materialise_extracts, read_csv_extracts
    # made-up extract files for the test; the drivers file has junk in an unused date column
    files = {
        "races": "raceId,year,round,circuitId,name,date,time,url,fp1_date,fp1_time,fp2_date,fp2_time,"
                 "fp3_date,fp3_time,quali_date,quali_time,sprint_date,sprint_time\n"
                 "1,2020,1,1,A,2020-03-01,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N\n",
        "drivers": "driverId,driverRef,number,code,forename,surname,dob,nationality,url\n"
                   "7,ada,\\N,ADA,Ada,Quill,not-a-date,X,u\n",
        "constructors": "constructorId,constructorRef,name,nationality,url\n1,t,T,X,u\n",
        "circuits": "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n1,c,C,L,K,1.5,2.5,\\N,u\n",
        "results": "resultId,raceId,driverId,constructorId,number,grid,position,positionText,positionOrder,"
                   "points,laps,time,milliseconds,fastestLap,rank,fastestLapTime,fastestLapSpeed,statusId\n"
                   "1,1,7,1,7,1,1,1,1,25,50,\\N,\\N,\\N,\\N,\\N,\\N,1\n",
        "status": "statusId,status\n1,Finished\n",
    }
    paths = {}
    for name, text in files.items():
        path = tmp_path / f"{name}.csv"
        path.write_text(text, encoding="utf-8")
        paths[name] = str(path)
    x = read_csv_extracts(spark, paths)
    assert x.results.select("driverId").count() == 1  # a pruned read does not notice the junk
    with pytest.raises(Exception):
        materialise_extracts(spark, x, str(tmp_path / "staged"))


def test_replay_slices_follow_the_order_and_keep_every_row(spark, tmp_path):
    from paddock.streaming.replay import land_in_slices
    rows = [(i, float(i * 7 % 101)) for i in range(500)] + [(999, None)]
    df = spark.createDataFrame(rows, "id int, o double")
    width = land_in_slices(df, F.col("o"), str(tmp_path), 4)
    assert width >= 1
    slices = sorted(p.name for p in tmp_path.iterdir() if p.name.startswith("slice-"))
    parts = [spark.read.parquet(str(tmp_path / s)) for s in slices]
    assert sum(p.count() for p in parts) == len(rows)
    assert parts[0].where(F.col("o").isNull()).count() == 1
    bounds = [(p.agg(F.min("o")).first()[0], p.agg(F.max("o")).first()[0]) for p in parts]
    for (_, hi), (lo, _) in zip(bounds, bounds[1:]):
        assert hi < lo
