import pytest

from paddock.plans import live
from tests.helpers import assert_same, duck, parse_docs

CASES = [
    ("run_position_records", "POSITION_RECORDS_SQL"),
    ("run_driver_records", "DRIVER_RECORDS_SQL"),
    ("run_lap_records", "LAP_RECORDS_SQL"),
    ("run_session_records", "SESSION_RECORDS_SQL"),
    ("run_complete_polls", "COMPLETE_POLLS_SQL"),
    ("run_latest_complete_poll", "LATEST_COMPLETE_POLL_SQL"),
    ("run_latest_positions", "LATEST_POSITIONS_SQL"),
    ("run_latest_laps", "LATEST_LAPS_SQL"),
    ("run_driver_directory", "DRIVER_DIRECTORY_SQL"),
    ("run_live_board", "LIVE_BOARD_SQL"),
    ("run_live_board_replay", "LIVE_BOARD_REPLAY_SQL"),
    ("run_live_board_display", "LIVE_BOARD_DISPLAY_SQL"),
    ("run_session_headers", "SESSION_HEADERS_SQL"),
    ("run_poll_health", "POLL_HEALTH_SQL"),
    ("run_live_position_timeline", "LIVE_POSITION_TIMELINE_SQL"),
    ("run_session_best_laps", "SESSION_BEST_LAPS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_jobs_match_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(getattr(live, job)(spark, d), duck(d), getattr(live, sql))


def test_incremental_board_matches_sql(spark, data_root):
    d = f"{data_root}/odd"
    df = live.live_board_incremental(live._payloads(spark, d))
    assert_same(df, duck(d), live.LIVE_BOARD_INCREMENTAL_SQL)


def test_documents_round_trip(spark, sf001):
    docs = parse_docs(live.run_live_board_documents(spark, sf001), "session_key")
    board = {}
    for r in live.run_live_board(spark, sf001).orderBy("session_key", "ordinal").collect():
        board.setdefault(r.session_key, []).append(
            {k: r[k] for k in live.BOARD_FIELDS})
    heads = {r.session_key: r for r in live.run_session_headers(spark, sf001).collect()}
    assert set(docs) == set(heads)
    for key, doc in docs.items():
        assert set(doc) == {"session", "drivers"}
        assert doc["drivers"] == board.get(key, [])
        h = heads[key]
        assert doc["session"] == {"name": h.name, "circuit": h.circuit, "country": h.country, "year": h.year}


def _payload_rows(records_by_feed, session=1, poll=1):
    import json
    from datetime import datetime
    return [(session, poll, feed, 200, datetime(2026, 1, 1, 12, 0), json.dumps(body))
            for feed, body in records_by_feed.items()]


def test_tie_rules_and_first_appearance_order(spark):
    # made-up feed payloads for the test; t1 < t2 as text
    t1, t2 = "2026-01-01T12:00:01Z", "2026-01-01T12:00:02Z"
    feeds_ = {
        "position": [{"driver_number": 7, "date": t1, "position": 3},
                     {"driver_number": 5, "date": t2, "position": 2},
                     {"driver_number": 7, "date": t2, "position": 2},
                     {"driver_number": 7, "date": t2, "position": 9},
                     {"driver_number": 8, "date": t2, "position": 1},
                     {"driver_number": 8, "date": t1, "position": 4}],
        "drivers": [{"driver_number": 7, "team_name": "Old"}, {"driver_number": 7, "team_name": "New"},
                    {"driver_number": 5, "team_name": "Blue"}, {"driver_number": 99, "team_name": "Ghost"}],
        "laps": [{"driver_number": 7, "lap_number": 1, "lap_duration": 91.2},
                 {"driver_number": 7, "lap_number": 2, "lap_duration": None},
                 {"driver_number": 5, "lap_number": 3, "lap_duration": 90.1},
                 {"driver_number": 5, "lap_number": 3, "lap_duration": 88.0},
                 {"driver_number": 99, "lap_number": 1, "lap_duration": 95.0}],
        "sessions": {"session_name": "Race", "circuit_short_name": "Ring", "country_name": "X", "year": 2026},
    }
    from paddock.streaming.common import PAYLOAD_SCHEMA
    payloads = spark.createDataFrame(_payload_rows(feeds_), PAYLOAD_SCHEMA)
    rows = live.live_board(payloads).orderBy("ordinal").collect()
    got = [(r.ordinal, r.position, r.driver_number, r.team_name, r.lap_number, r.last_lap) for r in rows]
    assert got == [(1, 1, 8, None, None, None), (2, 2, 7, "New", 2, None), (3, 2, 5, "Blue", 3, 90.1)]
    doc = parse_docs(live.live_board_documents(payloads), "session_key")[1]
    assert doc["session"] == {"name": "Race", "circuit": "Ring", "country": "X", "year": 2026}
    assert doc["drivers"][1]["last_lap"] is None and "headshot_url" in doc["drivers"][1]


def test_dates_compare_as_text_and_headers_take_first_object(spark):
    from paddock.streaming.common import PAYLOAD_SCHEMA
    # made-up payloads: ':01Z' sorts after ':01.5Z' as text
    base = {"drivers": [], "laps": []}
    one = dict(base, position=[{"driver_number": 1, "date": "2026-01-01T12:00:01.5Z", "position": 4},
                               {"driver_number": 1, "date": "2026-01-01T12:00:01Z", "position": 6}],
               sessions=[{"session_name": "A"}, {"session_name": "B"}])
    two = dict(base, position=[], sessions=7)
    three = dict(base, position=[{"driver_number": 2, "date": None, "position": 1}], sessions=[])
    rows = (_payload_rows(one, 1) + _payload_rows(two, 2) + _payload_rows(three, 3))
    payloads = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    board = {r.session_key: r for r in live.live_board(payloads).collect()}
    assert board[1].position == 6 and 2 not in board and board[3].position == 1
    heads = {r.session_key: (r.name, r.year) for r in live.session_headers(payloads).collect()}
    assert heads == {1: ("A", None), 2: (None, None), 3: (None, None)}
    docs = parse_docs(live.live_board_documents(payloads), "session_key")
    assert docs[2] == {"session": {"name": None, "circuit": None, "country": None, "year": None},
                       "drivers": []}


def test_poll_health_counts_by_hand(spark):
    from datetime import datetime

    from paddock.streaming.common import PAYLOAD_SCHEMA
    t = datetime(2026, 1, 1, 12, 0)
    # made-up landed payloads for the test
    rows = [
        # poll 1: all four feeds good, position landed twice (identical)
        (1, 1, "position", 200, t, "[]"), (1, 1, "position", 200, t, "[]"),
        (1, 1, "drivers", 200, t, "[]"), (1, 1, "laps", 200, t, "[]"), (1, 1, "sessions", 200, t, "{}"),
        # poll 2: laps failed, sessions truncated, drivers missing
        (1, 2, "position", 200, t, "[]"), (1, 2, "laps", 503, t, None), (1, 2, "sessions", 200, t, "[{"),
        # poll 3: an unknown feed name only
        (1, 3, "weather", 200, t, "[]"),
    ]
    got = live.poll_health(spark.createDataFrame(rows, PAYLOAD_SCHEMA)).first()
    assert (got.polls, got.complete_polls, got.failed_rows, got.unreadable_rows,
            got.missing_feeds, got.repeated_rows) == (3, 1, 1, 1, 1 + 4, 1)


def test_a_failed_feed_keeps_the_previous_poll(spark):
    import json
    from datetime import datetime

    from paddock.sources import feeds
    from paddock.streaming.common import PAYLOAD_SCHEMA
    t = datetime(2026, 1, 1, 12, 0)

    def poll(n, position, laps_status=200):
        # made-up landed payloads for the test
        pos = json.dumps([{"driver_number": 4, "date": "2026-01-01T12:00:00Z", "position": position}])
        return [(1, n, "position", 200, t, pos), (1, n, "drivers", 200, t, "[]"),
                (1, n, "laps", laps_status, t, "[]"), (1, n, "sessions", 200, t, "[]")]

    payloads = spark.createDataFrame(poll(1, 3) + poll(2, 1, laps_status=500), PAYLOAD_SCHEMA)
    assert [(r.poll_id, r.good_feeds, r.complete) for r in
            feeds.complete_polls(payloads).orderBy("poll_id").collect()] == [(1, 4, True), (2, 3, False)]
    assert [(r.session_key, r.poll_id) for r in feeds.newest_complete_polls(payloads).collect()] == [(1, 1)]
    assert [r.position for r in live.live_board(payloads).collect()] == [3]


def test_best_laps_and_timeline_merge_polls(spark):
    import json
    from datetime import datetime

    from paddock.streaming.common import PAYLOAD_SCHEMA
    t = datetime(2026, 1, 1, 12, 0)
    d1, d2 = "2026-01-01T12:00:01Z", "2026-01-01T12:00:02Z"

    def body(x):
        return json.dumps(x)

    # made-up landed payloads for the test: the same lap and reading appear in two polls
    rows = [
        (1, 1, "laps", 200, t, body([{"driver_number": 4, "lap_number": 2, "lap_duration": 80.5},
                                     {"driver_number": 4, "lap_number": 1, "lap_duration": 81.0}])),
        (1, 2, "laps", 200, t, body([{"driver_number": 4, "lap_number": 2, "lap_duration": 80.5},
                                     {"driver_number": 4, "lap_number": 3, "lap_duration": 80.5},
                                     {"driver_number": 4, "lap_number": None, "lap_duration": 79.0}])),
        (1, 1, "position", 200, t, body([{"driver_number": 4, "date": d1, "position": 2}])),
        (1, 2, "position", 200, t, body([{"driver_number": 4, "date": d1, "position": 5},
                                         {"driver_number": 4, "date": d2, "position": None}])),
    ]
    payloads = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    best = live.session_best_laps(payloads).first()
    assert (best.laps_seen, best.best_lap, best.best_lap_number) == (3, 79.0, None)
    line = {r.date: (r.position, r.polls, r.conflicting)
            for r in live.live_position_timeline(payloads).collect()}
    assert line == {d1: (2, 2, True), d2: (None, 1, False)}


def test_typed_fields_unicode_and_wrong_types(spark):
    from datetime import datetime

    from paddock.sources import feeds
    from paddock.streaming.common import PAYLOAD_SCHEMA
    t = datetime(2026, 1, 1, 12, 0)
    # made-up payloads for the test: escaped and raw Unicode, extra fields, a string year
    drivers = ('[{"driver_number": 3, "full_name": "Ulm\\u00f6n Kess", "first_name": "x"},'
               ' {"driver_number": "4", "full_name": "Ulmön Kess", "team_colour": 123}]')
    sessions = '{"session_name": "Race", "year": "2026", "circuit_short_name": null}'
    rows = [(1, 1, "drivers", 200, t, drivers), (1, 1, "sessions", 200, t, sessions)]
    bodies = feeds.good_bodies(spark.createDataFrame(rows, PAYLOAD_SCHEMA))
    drv = [(r.seq, r.driver_number, r.full_name, r.team_colour)
           for r in feeds.feed_records(bodies, "drivers").orderBy("seq").collect()]
    assert drv == [(0, 3, "Ulmön Kess", None), (1, None, "Ulmön Kess", None)]
    ses = feeds.feed_records(bodies, "sessions").first()
    assert (ses.seq, ses.session_name, ses.year, ses.circuit_short_name) == (0, "Race", None, None)
