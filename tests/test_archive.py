"""The lap archive and the field profile, on made-up feed payloads with results worked out by hand."""

from datetime import datetime

from paddock.plans import archive
from paddock.streaming.common import PAYLOAD_SCHEMA


def _landed(spark, *rows):
    return spark.createDataFrame([(1, poll, feed, status, datetime(2026, 1, 1, 12, minute), body)
                                  for poll, feed, status, minute, body in rows], PAYLOAD_SCHEMA)


def test_newest_poll_decides_a_lap(spark):
    payloads = _landed(
        spark,
        (1, "laps", 200, 1, '[{"driver_number":7,"lap_number":1,"lap_duration":91.2345,"duration_sector_1":30.1},'
                            '{"driver_number":7,"lap_number":2,"lap_duration":90}]'),
        (2, "laps", 200, 2, '[{"driver_number":7,"lap_number":1,"lap_duration":91.3,"duration_sector_1":"30",'
                            '"duration_sector_2":29.9996},{"driver_number":7,"lap_number":1,"lap_duration":80},'
                            '{"driver_number":7,"lap_number":2,"lap_duration":null}]'),
        (3, "laps", 500, 3, '[{"driver_number":7,"lap_number":1,"lap_duration":70}]'),
        (4, "laps", 200, 4, '[{"lap_number":1,"lap_duration":70},{"driver_number":7,"lap_number":0,"lap_duration":70},'
                            '{"driver_number":7,"lap_number":1,"lap_duration":0.0001},'
                            '{"driver_number":7,"lap_number":1,"lap_duration":1e300}]'))
    rows = sorted(tuple(r) for r in archive.archive_live_laps(payloads).collect())
    assert rows == [(1, 7, 1, 91300, None, 30000, None), (1, 7, 2, 90000, None, None, None)]


def test_profile_counts_types_of_fields(spark):
    payloads = _landed(
        spark,
        (1, "laps", 200, 5, '[{"a":1,"A":"x","a":null},{"a":2.5},{"b":{"c":1}},3,null]'),
        (1, "laps", 200, 9, '[{"late":1}]'),
        (2, "laps", 200, 7, '[{"a":[1]},{"a":true},{}]'),
        (3, "laps", 200, 8, '[{"a":1}] and more'),
        (1, "weather", 200, 1, '{"a b":1e99}'))
    rows = {(r.feed, r.field): (*r[2:10], r.first_seen.minute, r.last_seen.minute)
            for r in archive.feed_field_profile(payloads).collect()}
    assert rows == {("laps", "a"): (6, 4, 1, 0, 1, 1, 1, 0, 5, 7),
                    ("laps", "A"): (6, 1, 0, 1, 0, 0, 0, 0, 5, 5),
                    ("laps", "b"): (6, 1, 0, 0, 0, 0, 0, 1, 5, 5),
                    ("weather", "a b"): (1, 1, 0, 0, 1, 0, 0, 0, 1, 1)}
