"""Scalar column rules, one case table each."""

from datetime import date, datetime

import pytest

from paddock.functions import columns as C


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_constructor_code_takes_eight_characters_upper_cased(spark):
    got = _one(spark, C.constructor_code("r"), [("blue_arrow",), ("blue_arrow_two",), ("abc",), (None,)],
               "r string")
    assert got == ["BLUE_ARR", "BLUE_ARR", "ABC", None]


def test_car_numbers_parse_or_fail(spark):
    got = _one(spark, C.strict_integer("n", "number"), [("44",), ("07",), (None,), (" 5 ",), ("+3",)],
               "n string")
    assert got == [44, 7, None, 5, 3]
    for bad in ("x", "4.0", "99999999999"):
        with pytest.raises(Exception):
            _one(spark, C.strict_integer("n", "number"), [(bad,)], "n string")


def test_full_name_is_null_when_a_part_is_null(spark):
    got = _one(spark, C.full_name("a", "b"), [("Ada", "Quill"), (None, "Quill")], "a string, b string")
    assert got == ["Ada Quill", None]


def test_race_start_and_final_capture(spark):
    rows = [(date(2020, 1, 1), "23:30:00"), (date(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "d date, t string")
    starts = [r[0] for r in df.select(C.race_start("d", "t")).collect()]
    assert starts == [datetime(2020, 1, 1, 23, 30), datetime(2020, 1, 1, 0, 0)]
    finals = [r[0] for r in df.select(C.final_capture_time(C.race_start("d", "t"))).collect()]
    assert finals[0] == datetime(2020, 1, 2, 1, 30)
    with pytest.raises(Exception):
        spark.createDataFrame([(date(2020, 1, 1), "24:00:00")], "d date, t string").select(
            C.race_start("d", "t")).collect()


def test_leader_gap_and_display_columns(spark):
    assert _one(spark, C.leader_gap("p"), [(1,), (2,), (None,)], "p int") == [0, None, None]
    # made-up driver labels for the test
    labels = _one(spark, C.driver_label("a", "n"), [("ANB", "Ann Bee"), (None, "Solo"), (None, None)],
                  "a string, n string")
    assert labels == ["ANB — Ann Bee", " — Solo", " — "]
    assert _one(spark, C.colour_code("c"), [("3671C6",), (None,)], "c string") == ["#3671C6", None]


def test_document_timestamps_show_microseconds_only_when_present(spark):
    from paddock.sources.documents import iso_timestamp_text
    rows = [(datetime(2024, 1, 5, 2, 0),), (datetime(2024, 1, 5, 2, 0, 0, 1500),), (None,)]
    got = _one(spark, iso_timestamp_text("t"), rows, "t timestamp_ntz")
    assert got == ["2024-01-05T02:00:00", "2024-01-05T02:00:00.001500", None]
