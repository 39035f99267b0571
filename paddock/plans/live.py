"""Live leaderboards from landed feed payloads.

Per session the board uses one poll: the newest complete one. From it, per
driver: the position record with the greatest date (compared as text, NULL
lowest; the first listed wins a tie), the last-listed drivers record and the
laps record with the greatest lap number (NULL lowest; first listed wins).
Every "winning record" rule is an aggregate ``max`` over a struct whose leading
fields encode the rule, so it runs as a partial aggregation keyed by
``(scope, driver_number)`` and does not depend on how rows are partitioned.

The same reduction serves three scopes: the current poll per session (the
live board), every complete poll (the replay), and all complete polls of a
session taken together in ``(poll_id, seq)`` order (the incremental board).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import settings
from paddock.functions.columns import colour_code, driver_label
from paddock.functions.json_fields import int_field, number_field, string_field
from paddock.operators.latest import with_ordinal
from paddock.schemas import FEEDS
from paddock.sources import feeds
from paddock.sources.documents import ordered_array, to_document, write_documents
from paddock.sources.tables import Tables

DRIVER_FIELDS = ["name_acronym", "full_name", "team_name", "team_colour", "headshot_url"]
BOARD_FIELDS = ["position", "driver_number", *DRIVER_FIELDS, "lap_number", "last_lap"]


def _later_first(order: Sequence[str]) -> list[Column]:
    """Struct fields that make an earlier record compare greater (ties to the first)."""
    return [(-F.col(c)).alias(f"_neg_{c}") for c in order]


def record_winners(bodies: DataFrame, scope: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per ``(scope, driver_number)`` the winning records of the three driver feeds.

    One explode of the position, drivers and laps bodies and one aggregation:

    * ``pos``: the position record with the greatest date (text order, NULL
      lowest), the first record in ``order`` on a tie;
    * ``first``: the driver's earliest position record in ``order``;
    * ``drv``: the last drivers record in ``order``;
    * ``lap``: the laps record with the greatest lap number (NULL lowest), first
      on a tie; the whole record wins, so a NULL duration stays NULL.

    Each is a max or min over a struct whose leading fields encode the rule, so
    the aggregation is partial (map-side) and mergeable across batches.
    """
    rec = feeds.board_records(bodies)
    r = F.col("rec")
    feed = F.col("feed")
    is_pos, is_drv, is_lap = feed == "position", feed == "drivers", feed == "laps"
    date = string_field(r, "date")
    lap_number = int_field(r, "lap_number")
    cols = rec.select(
        *scope, int_field(r, "driver_number").alias("driver_number"),
        F.when(is_pos, F.struct(date.isNotNull().alias("_has"), date.alias("_d"),
                                *_later_first(order), date.alias("date"),
                                int_field(r, "position").alias("position"))).alias("pos"),
        F.when(is_pos, F.struct(*order)).alias("first"),
        F.when(is_drv, F.struct(*[F.col(c).alias(f"_o_{c}") for c in order],
                                *[string_field(r, c).alias(c) for c in DRIVER_FIELDS])).alias("drv"),
        F.when(is_lap, F.struct(lap_number.isNotNull().alias("_has"), lap_number.alias("_n"),
                                *_later_first(order), lap_number.alias("lap_number"),
                                number_field(r, "lap_duration").alias("lap_duration"))).alias("lap"),
    ).where(F.col("driver_number").isNotNull())
    return merge_winners(cols, scope)


def merge_winners(parts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Merge partial winners (idempotent and order-free: struct max and min)."""
    return parts.groupBy(*scope, "driver_number").agg(
        F.max("pos").alias("pos"), F.min("first").alias("first"),
        F.max("drv").alias("drv"), F.max("lap").alias("lap"))


def board_from_winners(winners: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Board rows: drivers having a position record, numbered by position (NULL last),
    then first appearance in the position feed."""
    rows = winners.where(F.col("pos").isNotNull()).select(
        *scope, "driver_number", F.col("pos.position").alias("position"), "first",
        *[F.col(f"drv.{c}").alias(c) for c in DRIVER_FIELDS],
        F.col("lap.lap_number").alias("lap_number"), F.col("lap.lap_duration").alias("last_lap"))
    ordered = with_ordinal(rows, scope, [F.col("position").asc_nulls_last(), F.col("first")])
    return ordered.select(*scope, "ordinal", *BOARD_FIELDS)


def latest_positions(winners: DataFrame, scope: Sequence[str]) -> DataFrame:
    return winners.where(F.col("pos").isNotNull()).select(
        *scope, "driver_number", "pos.date", "pos.position", F.col("first.seq").alias("first_seq"))


def latest_laps(winners: DataFrame, scope: Sequence[str]) -> DataFrame:
    return winners.where(F.col("lap").isNotNull()).select(
        *scope, "driver_number", "lap.lap_number", "lap.lap_duration")


def driver_directory(winners: DataFrame, scope: Sequence[str]) -> DataFrame:
    return winners.where(F.col("drv").isNotNull()).select(
        *scope, "driver_number", *[F.col(f"drv.{c}").alias(c) for c in DRIVER_FIELDS])


def current_bodies(payloads: DataFrame) -> DataFrame:
    """Good bodies of each session's newest complete poll.

    Poll status comes from flags alone; only the chosen polls' rows are then
    parsed again and their first-landed good body kept.
    """
    chosen = payloads.join(feeds.newest_complete_polls(payloads), feeds.POLL, "left_semi")
    return feeds.good_bodies(chosen)


def live_board(payloads: DataFrame) -> DataFrame:
    """Live leaderboard of every session from its newest complete poll."""
    scope = ["session_key"]
    return board_from_winners(record_winners(current_bodies(payloads), scope, ["seq"]), scope)


def latest_session_board(payloads: DataFrame, session_key: int | None = None) -> DataFrame:
    """Live leaderboard of one session: the chosen one, or the one whose current poll landed last.

    A poll lands with the last of its four bodies, and landing again does not make it later.
    Among sessions that landed at once, the greatest key is the latest. Only one key passes
    through the driver, and it reaches the scan as a filter.
    """
    if session_key is None:
        good = feeds.with_document(payloads.where(F.col("feed").isin(*FEEDS))).where("good")
        landed = (good.groupBy(*feeds.POLL, "feed").agg(F.min("landed_at").alias("landed_at"))
                  .groupBy(*feeds.POLL).agg(F.count("*").alias("n"), F.max("landed_at").alias("landed_at"))
                  .where(F.col("n") == len(FEEDS)))
        current = landed.groupBy("session_key").agg(F.max_by("landed_at", "poll_id").alias("landed_at"))
        latest = current.agg(F.max(F.struct("landed_at", "session_key")).alias("s")).first().s
        session_key = latest.session_key if latest else None
    return live_board(payloads.where(F.col("session_key") == F.lit(session_key)))


def live_board_replay(payloads: DataFrame) -> DataFrame:
    """The board every complete poll would have shown had it been the newest."""
    bodies = feeds.complete_good_bodies(feeds.good_bodies(payloads))
    return board_from_winners(record_winners(bodies, feeds.POLL, ["seq"]), feeds.POLL)


def live_board_incremental(payloads: DataFrame) -> DataFrame:
    """Board per session over the records of all complete polls, in (poll_id, seq) order."""
    scope = ["session_key"]
    bodies = feeds.complete_good_bodies(feeds.good_bodies(payloads))
    return board_from_winners(record_winners(bodies, scope, ["poll_id", "seq"]), scope)


def session_headers(payloads: DataFrame) -> DataFrame:
    """Header of every session from its newest complete poll's sessions body.

    The first element of an array, or a bare object; anything else gives NULLs.
    """
    chosen = payloads.where(F.col("feed") == "sessions").join(
        feeds.newest_complete_polls(payloads), feeds.POLL, "left_semi")
    return headers_from_bodies(feeds.good_bodies(chosen))


def headers_from_bodies(bodies: DataFrame) -> DataFrame:
    """The header in each sessions body."""
    sessions = bodies.where(F.col("feed") == "sessions")
    recs = feeds.feed_records(sessions, "sessions").where(F.col("seq") == 0)
    return sessions.select(*feeds.POLL).join(recs, feeds.POLL, "left").select(
        "session_key", F.col("session_name").alias("name"),
        F.col("circuit_short_name").alias("circuit"), F.col("country_name").alias("country"),
        "year")


_BOARD_ROW = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("driver_number", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in DRIVER_FIELDS],
    T.StructField("lap_number", T.IntegerType()), T.StructField("last_lap", T.DoubleType()),
])


def live_board_documents(payloads: DataFrame) -> DataFrame:
    """One JSON document per session: ``{"session": header, "drivers": [board rows]}``.

    Boards and headers share the bodies of the current polls, which are checkpointed.
    """
    settings.ensure_checkpoint_dir(payloads.sparkSession)
    bodies = current_bodies(payloads).checkpoint()
    board = board_from_winners(record_winners(bodies, ["session_key"], ["seq"]), ["session_key"])
    nested = board.groupBy("session_key").agg(ordered_array("ordinal", BOARD_FIELDS).alias("drivers"))
    heads = headers_from_bodies(bodies)
    empty = F.array().cast(T.ArrayType(_BOARD_ROW))
    doc = F.struct(F.struct("name", "circuit", "country", "year").alias("session"),
                   F.coalesce(F.col("drivers"), empty).alias("drivers"))
    return heads.join(nested, "session_key", "left").select(
        "session_key", to_document(doc).alias("document"))


def live_board_display(board: DataFrame) -> DataFrame:
    """Display columns: position, ``ACR — Full Name`` label, team and ``#colour``."""
    return board.select("session_key", "ordinal", "position",
                        driver_label("name_acronym", "full_name").alias("label"), "team_name",
                        colour_code("team_colour").alias("colour"))


def poll_health(payloads: DataFrame) -> DataFrame:
    """Per session: polls, complete polls, failed, unreadable, missing and repeated payloads."""
    p = feeds.with_document(payloads)
    known = F.col("feed").isin(*FEEDS)
    per_poll = p.groupBy(*feeds.POLL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("feed").alias("pairs"),
        F.count_distinct(F.when(known, F.col("feed"))).alias("present"),
        F.count_distinct(F.when(known & F.col("good"), F.col("feed"))).alias("good_feeds"),
        F.count(F.when(~feeds.is_success(), 1)).alias("failed"),
        F.count(F.when(feeds.is_success() & F.col("doc").isNull(), 1)).alias("unreadable"))
    return per_poll.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("good_feeds") == len(FEEDS), 1)).alias("complete_polls"),
        F.sum("failed").alias("failed_rows"),
        F.sum("unreadable").alias("unreadable_rows"),
        F.sum(len(FEEDS) - F.col("present")).alias("missing_feeds"),
        F.sum(F.col("rows") - F.col("pairs")).alias("repeated_rows"))


def live_position_timeline(payloads: DataFrame) -> DataFrame:
    """Every distinct (session, driver, date) position reading, merged over all polls."""
    pos = feeds.feed_records(feeds.good_bodies(payloads), "position").where(
        F.col("driver_number").isNotNull() & F.col("date").isNotNull())
    agg = pos.groupBy("session_key", "driver_number", "date").agg(
        F.min(F.struct("poll_id", "seq", "position")).alias("first"),
        F.count_distinct("poll_id").alias("polls"),
        F.count_distinct("position").alias("_positions"))
    return agg.select("session_key", "driver_number", "date", F.col("first.position").alias("position"),
                      "polls", (F.col("_positions") >= 2).alias("conflicting"))


def session_best_laps(payloads: DataFrame) -> DataFrame:
    """Best lap of every driver per session over all polls, each lap counted once."""
    laps = feeds.feed_records(feeds.good_bodies(payloads), "laps").where(
        F.col("driver_number").isNotNull())
    best = F.min(F.when(F.col("lap_duration").isNotNull(), F.struct(
        "lap_duration", F.col("lap_number").isNull().alias("_no_lap"), "lap_number")))
    agg = laps.groupBy("session_key", "driver_number").agg(
        F.count_distinct("lap_number").alias("laps_seen"), best.alias("b"))
    return agg.select("session_key", "driver_number", "laps_seen",
                      F.col("b.lap_duration").alias("best_lap"),
                      F.col("b.lap_number").alias("best_lap_number"))


# --- jobs over a data folder ----------------------------------------------------------

def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).payloads


def _records_job(feed: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return feeds.feed_records(feeds.good_bodies(_payloads(spark, data_dir)), feed)
    job.__name__ = f"run_{feed}_records"
    job.__doc__ = f"Typed {feed} records of every poll whose {feed} feed is good."
    return job


run_position_records = _records_job("position")
run_driver_records = _records_job("drivers")
run_lap_records = _records_job("laps")
run_session_records = _records_job("sessions")


def run_complete_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.complete_polls(_payloads(spark, data_dir))


def run_latest_complete_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.newest_complete_polls(_payloads(spark, data_dir))


def _current_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_winners(current_bodies(_payloads(spark, data_dir)), ["session_key"], ["seq"])


def run_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_positions(_current_winners(spark, data_dir), ["session_key"])


def run_latest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_laps(_current_winners(spark, data_dir), ["session_key"])


def run_driver_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_directory(_current_winners(spark, data_dir), ["session_key"])


def run_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_board(_payloads(spark, data_dir))


def run_latest_session_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_session_board(_payloads(spark, data_dir))


def run_live_board_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_board_replay(_payloads(spark, data_dir))


def run_session_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_headers(_payloads(spark, data_dir))


def run_live_board_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_board_display(live_board(_payloads(spark, data_dir)))


def run_live_board_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    out = settings.work_dir(spark, "live_board_documents")
    write_documents(live_board_documents(_payloads(spark, data_dir)), out)
    return spark.read.parquet(out)


def run_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_health(_payloads(spark, data_dir))


def run_live_position_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_position_timeline(_payloads(spark, data_dir))


def run_session_best_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_best_laps(_payloads(spark, data_dir))


# --- the same results in plain SQL (DuckDB), checked by the tests -------------------
# Written independently of the Spark plans above: DuckDB's JSON functions, window
# functions instead of struct maxima.

_GOOD = """good AS (
  SELECT session_key, poll_id, feed, arg_min(body, landed_at) AS body FROM feed_payloads
  WHERE http_status BETWEEN 200 AND 299 AND json_valid(body)
    AND feed IN ('position', 'drivers', 'laps', 'sessions')
  GROUP BY session_key, poll_id, feed)"""

_COMPLETE = """complete AS (SELECT session_key, poll_id FROM good GROUP BY ALL HAVING count(*) = 4),
cur AS (SELECT session_key, max(poll_id) AS poll_id FROM complete GROUP BY session_key)"""


def _sql_int(f: str) -> str:
    return (f"CASE WHEN json_type(rec, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(rec, '$.{f}') AS INTEGER) END AS {f}")


def _sql_str(f: str) -> str:
    return f"CASE WHEN json_type(rec, '$.{f}') = 'VARCHAR' THEN json_extract_string(rec, '$.{f}') END AS {f}"


def _sql_num(f: str) -> str:
    return (f"CASE WHEN json_type(rec, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(rec, '$.{f}') AS DOUBLE) END AS {f}")


_SQL_FIELD = {"int": _sql_int, "string": _sql_str, "number": _sql_num}


def _records_cte(name: str, feed: str, source: str = "good") -> str:
    from paddock.schemas import FEED_FIELDS
    fields = ", ".join(_SQL_FIELD[k](f) for f, k in FEED_FIELDS[feed])
    if feed == "sessions":
        elements = (f"(SELECT session_key, poll_id, 0 AS seq, body AS rec FROM {source} "
                    f"WHERE feed = 'sessions' AND json_type(body) = 'OBJECT' "
                    f"UNION ALL SELECT session_key, poll_id, i AS seq, json_extract(body, '$[' || i || ']') AS rec "
                    f"FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM {source} "
                    f"WHERE feed = 'sessions' AND json_type(body) = 'ARRAY'))")
    else:
        elements = (f"(SELECT session_key, poll_id, i AS seq, json_extract(body, '$[' || i || ']') AS rec "
                    f"FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM {source} "
                    f"WHERE feed = '{feed}' AND json_type(body) = 'ARRAY'))")
    return (f"{name} AS (SELECT session_key, poll_id, CAST(seq AS INTEGER) AS seq, {fields} "
            f"FROM {elements})")


POSITION_RECORDS_SQL = f"WITH {_GOOD}, {_records_cte('r', 'position')} SELECT * FROM r"
DRIVER_RECORDS_SQL = f"WITH {_GOOD}, {_records_cte('r', 'drivers')} SELECT * FROM r"
LAP_RECORDS_SQL = f"WITH {_GOOD}, {_records_cte('r', 'laps')} SELECT * FROM r"
SESSION_RECORDS_SQL = f"WITH {_GOOD}, {_records_cte('r', 'sessions')} SELECT * FROM r"

COMPLETE_POLLS_SQL = """
SELECT session_key, poll_id,
       CAST(count(DISTINCT feed) FILTER (WHERE http_status BETWEEN 200 AND 299 AND json_valid(body)
             AND feed IN ('position', 'drivers', 'laps', 'sessions')) AS INTEGER) AS good_feeds,
       count(DISTINCT feed) FILTER (WHERE http_status BETWEEN 200 AND 299 AND json_valid(body)
             AND feed IN ('position', 'drivers', 'laps', 'sessions')) = 4 AS complete
FROM feed_payloads GROUP BY session_key, poll_id
"""

LATEST_COMPLETE_POLL_SQL = f"WITH {_GOOD}, {_COMPLETE} SELECT * FROM cur"

_CUR_GOOD = "cgood AS (SELECT g.* FROM good g JOIN cur USING (session_key, poll_id))"

_BOARD_PARTS = """
pw AS (SELECT *, row_number() OVER (PARTITION BY {scope}, driver_number
                 ORDER BY date DESC NULLS LAST, {order}) AS rn,
              min(({order})) OVER (PARTITION BY {scope}, driver_number) AS first
       FROM pos WHERE driver_number IS NOT NULL),
p AS (SELECT * EXCLUDE (rn) FROM pw WHERE rn = 1),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {scope}, driver_number
                     ORDER BY {order_desc}) AS rn FROM drv WHERE driver_number IS NOT NULL) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {scope}, driver_number
                     ORDER BY lap_number DESC NULLS LAST, {order}) AS rn
                     FROM lap WHERE driver_number IS NOT NULL) WHERE rn = 1),
board AS (
  SELECT {p_scope}, CAST(row_number() OVER (PARTITION BY {p_scope}
              ORDER BY p.position ASC NULLS LAST, p.first) AS INTEGER) AS ordinal,
         p.position, p.driver_number, d.name_acronym, d.full_name, d.team_name, d.team_colour,
         d.headshot_url, l.lap_number, l.lap_duration AS last_lap
  FROM p
  LEFT JOIN d ON {d_join} AND d.driver_number = p.driver_number
  LEFT JOIN l ON {l_join} AND l.driver_number = p.driver_number)"""


def _board_sql(source: str, scope: list[str], order: list[str]) -> str:
    return (
        f"{_records_cte('pos', 'position', source)}, {_records_cte('drv', 'drivers', source)}, "
        f"{_records_cte('lap', 'laps', source)}, "
        + _BOARD_PARTS.format(
            scope=", ".join(scope), order=", ".join(order),
            order_desc=", ".join(f"{c} DESC" for c in order),
            p_scope=", ".join(f"p.{c}" for c in scope),
            d_join=" AND ".join(f"d.{c} = p.{c}" for c in scope),
            l_join=" AND ".join(f"l.{c} = p.{c}" for c in scope)))


LIVE_BOARD_SQL = (f"WITH {_GOOD}, {_COMPLETE}, {_CUR_GOOD}, "
                  f"{_board_sql('cgood', ['session_key'], ['seq'])} SELECT * FROM board")

LIVE_BOARD_REPLAY_SQL = (
    f"WITH {_GOOD}, {_COMPLETE}, "
    "allc AS (SELECT g.* FROM good g JOIN complete USING (session_key, poll_id)), "
    f"{_board_sql('allc', ['session_key', 'poll_id'], ['seq'])} SELECT * FROM board")

LIVE_BOARD_INCREMENTAL_SQL = (
    f"WITH {_GOOD}, {_COMPLETE}, "
    "allc AS (SELECT g.* FROM good g JOIN complete USING (session_key, poll_id)), "
    + _records_cte("pos0", "position", "allc") + ", "
    + _records_cte("drv0", "drivers", "allc") + ", "
    + _records_cte("lap0", "laps", "allc") + ", "
    "pos AS (SELECT * FROM pos0), drv AS (SELECT * FROM drv0), lap AS (SELECT * FROM lap0), "
    + _BOARD_PARTS.format(scope="session_key", order="poll_id, seq",
                          order_desc="poll_id DESC, seq DESC", p_scope="p.session_key",
                          d_join="d.session_key = p.session_key",
                          l_join="l.session_key = p.session_key")[1:]
    + " SELECT * FROM board")

LIVE_BOARD_DISPLAY_SQL = (
    LIVE_BOARD_SQL.replace(
        "SELECT * FROM board",
        "SELECT session_key, ordinal, position, coalesce(name_acronym, '') || ' — ' || "
        "coalesce(full_name, '') AS label, team_name, '#' || team_colour AS colour FROM board"))

LATEST_POSITIONS_SQL = (
    f"WITH {_GOOD}, {_COMPLETE}, {_CUR_GOOD}, {_records_cte('pos', 'position', 'cgood')}, "
    "w AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number "
    "ORDER BY date DESC NULLS LAST, seq) AS rn, "
    "min(seq) OVER (PARTITION BY session_key, driver_number) AS first_seq "
    "FROM pos WHERE driver_number IS NOT NULL) "
    "SELECT session_key, driver_number, date, position, first_seq FROM w WHERE rn = 1")

LATEST_LAPS_SQL = (
    f"WITH {_GOOD}, {_COMPLETE}, {_CUR_GOOD}, {_records_cte('lap', 'laps', 'cgood')}, "
    "w AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number "
    "ORDER BY lap_number DESC NULLS LAST, seq) AS rn FROM lap WHERE driver_number IS NOT NULL) "
    "SELECT session_key, driver_number, lap_number, lap_duration FROM w WHERE rn = 1")

DRIVER_DIRECTORY_SQL = (
    f"WITH {_GOOD}, {_COMPLETE}, {_CUR_GOOD}, {_records_cte('drv', 'drivers', 'cgood')}, "
    "w AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number ORDER BY seq DESC) AS rn "
    "FROM drv WHERE driver_number IS NOT NULL) "
    "SELECT session_key, driver_number, name_acronym, full_name, team_name, team_colour, headshot_url "
    "FROM w WHERE rn = 1")

SESSION_HEADERS_SQL = (
    f"WITH {_GOOD}, {_COMPLETE}, {_CUR_GOOD}, {_records_cte('s', 'sessions', 'cgood')} "
    "SELECT cur.session_key, s.session_name AS name, s.circuit_short_name AS circuit, "
    "s.country_name AS country, s.year FROM cur LEFT JOIN s "
    "ON s.session_key = cur.session_key AND s.poll_id = cur.poll_id AND s.seq = 0")

POLL_HEALTH_SQL = """
WITH p AS (
  SELECT session_key, poll_id, count(*) AS n, count(DISTINCT feed) AS pairs,
         count(DISTINCT feed) FILTER (WHERE feed IN ('position', 'drivers', 'laps', 'sessions')) AS present,
         count(DISTINCT feed) FILTER (WHERE feed IN ('position', 'drivers', 'laps', 'sessions')
               AND http_status BETWEEN 200 AND 299 AND json_valid(body)) AS good,
         count(*) FILTER (WHERE NOT (http_status BETWEEN 200 AND 299)) AS failed,
         count(*) FILTER (WHERE http_status BETWEEN 200 AND 299
               AND (body IS NULL OR NOT json_valid(body))) AS unreadable
  FROM feed_payloads GROUP BY session_key, poll_id)
SELECT session_key, count(*) AS polls, count(*) FILTER (WHERE good = 4) AS complete_polls,
       sum(failed) AS failed_rows, sum(unreadable) AS unreadable_rows,
       sum(4 - present) AS missing_feeds, sum(n - pairs) AS repeated_rows
FROM p GROUP BY session_key
"""

LIVE_POSITION_TIMELINE_SQL = (
    f"WITH {_GOOD}, {_records_cte('pos', 'position')} "
    "SELECT session_key, driver_number, date, arg_min(position, (poll_id, seq)) AS position, "
    "count(DISTINCT poll_id) AS polls, count(DISTINCT position) >= 2 AS conflicting "
    "FROM pos WHERE driver_number IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3")

SESSION_BEST_LAPS_SQL = (
    f"WITH {_GOOD}, {_records_cte('lap', 'laps')}, "
    "b AS (SELECT session_key, driver_number, count(DISTINCT lap_number) AS laps_seen, "
    "min(lap_duration) AS best_lap FROM lap WHERE driver_number IS NOT NULL GROUP BY 1, 2) "
    "SELECT b.*, (SELECT min(l.lap_number) FROM lap l WHERE l.session_key = b.session_key "
    "AND l.driver_number = b.driver_number AND l.lap_duration = b.best_lap) AS best_lap_number FROM b")
