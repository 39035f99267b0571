"""Landed live-feed payloads: which payloads are usable and the records inside them.

A landed payload is one row ``(session_key, poll_id, feed, http_status,
landed_at, body)``. A feed of a poll is *good* when one of its rows has a 2xx
status and a body that parses as JSON; the poll uses the good row that landed
first (rows landed at the same instant are identical copies). A poll is
*complete* when all four feeds (position, drivers, laps, sessions) are good.

Bodies are parsed once, with ``try_parse_json`` into VARIANT, and records are
the array elements with their 0-based index as ``seq`` (``posexplode``), so
array order survives every shuffle that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.json_fields import array_or_object, as_array, typed_fields
from paddock.schemas import FEED_FIELDS, FEEDS

POLL = ["session_key", "poll_id"]


def is_success(status: str = "http_status") -> F.Column:
    return F.col(status).between(200, 299)


def with_document(payloads: DataFrame) -> DataFrame:
    """Adds ``doc`` (parsed body, NULL when unreadable) and ``good``.

    Spark's parser stops after the first value and ignores what follows. So the body is put
    into an array and into an object: only a single whole value fits both. Where an object
    repeats a key, its last value counts. Spark takes that from a setting of the session,
    which this turns on.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit(',"_end":0}')))
    element = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(",0]")))
    doc = F.when(field.isNotNull(), F.variant_get(element, "$[0]", "variant"))
    return payloads.withColumn("doc", doc).withColumn(
        "good", is_success() & F.col("doc").isNotNull())


def first_good(parsed: DataFrame) -> DataFrame:
    """One row per good ``(session_key, poll_id, feed)``: the good body that landed first, and when."""
    return parsed.where("good").groupBy(*POLL, "feed").agg(
        F.min_by("doc", "landed_at").alias("doc"), F.min("landed_at").alias("landed_at"))


def good_bodies(payloads: DataFrame) -> DataFrame:
    """The first-landed good bodies of the four feeds that a board needs."""
    return first_good(with_document(payloads.where(F.col("feed").isin(*FEEDS) & is_success()))).drop("landed_at")


def complete_polls(payloads: DataFrame) -> DataFrame:
    """Every landed poll with its number of good feeds and whether all four are good."""
    p = with_document(payloads)
    good_feed = F.when(F.col("good") & F.col("feed").isin(*FEEDS), F.col("feed"))
    agg = p.groupBy(*POLL).agg(F.count_distinct(good_feed).cast("int").alias("good_feeds"))
    return agg.withColumn("complete", F.col("good_feeds") == len(FEEDS))


def newest_complete_polls(payloads: DataFrame) -> DataFrame:
    """Per session, the greatest complete poll, from status flags alone (no bodies shuffled)."""
    polls = complete_polls(payloads).where("complete")
    return polls.groupBy("session_key").agg(F.max("poll_id").alias("poll_id"))


def complete_good_bodies(bodies: DataFrame) -> DataFrame:
    """Good bodies of complete polls only (derived from the good bodies themselves)."""
    complete = (bodies.groupBy(*POLL).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") == len(FEEDS)).select(*POLL))
    return bodies.join(complete, POLL, "left_semi")


def feed_records(bodies: DataFrame, feed: str) -> DataFrame:
    """Typed records of one feed: one row per array element, ``seq`` = array index.

    Position, drivers and laps bodies must be arrays; a sessions body may also
    be one bare object (seq 0). Other bodies give no rows.
    """
    b = bodies.where(F.col("feed") == feed)
    elements = array_or_object(F.col("doc")) if feed == "sessions" else as_array(F.col("doc"))
    exploded = b.select(*POLL, F.posexplode(elements).alias("seq", "rec"))
    return exploded.select(*POLL, "seq", *typed_fields(F.col("rec"), FEED_FIELDS[feed]))


def board_records(bodies: DataFrame) -> DataFrame:
    """Position, drivers and laps records of the given bodies in one explode.

    Each row keeps its ``feed``; fields of the other feeds stay unevaluated.
    """
    b = bodies.where(F.col("feed").isin("position", "drivers", "laps"))
    return b.select(*POLL, "feed", F.posexplode(as_array(F.col("doc"))).alias("seq", "rec"))


def all_records(bodies: DataFrame) -> DataFrame:
    """Every record of every good body as JSON text: arrays by element, a bare object as one.

    Other columns of ``bodies`` are kept.
    """
    kept = [c for c in bodies.columns if c != "doc"]
    exploded = bodies.select(*kept, F.posexplode(array_or_object(F.col("doc"))).alias("seq", "rec"))
    return exploded.select(*kept, "seq", F.to_json(F.col("rec")).alias("record"))
