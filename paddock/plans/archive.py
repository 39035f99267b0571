"""What lasts of the live feeds: an archive of laps, and a profile of the fields that were sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import settings
from paddock.functions.json_fields import array_or_object, as_array, as_map, int_field, json_type, number_field
from paddock.sources import feeds
from paddock.sources.tables import Tables

SECTORS = {f"sector{i}_ms": f"duration_sector_{i}" for i in (1, 2, 3)}
JSON_TYPES = ("null", "string", "number", "boolean", "array", "object")


def _milliseconds(record: Column, field: str) -> Column:
    return F.round(number_field(record, field) * 1000).try_cast("int")


def archive_live_laps(payloads: DataFrame) -> DataFrame:
    """Every lap seen in any poll, complete or not, once and in the units of the stored lap table.

    The feed repeats and revises laps, so the newest poll's record of a lap counts, and the
    first one within that poll. Records that the stored lap table would refuse are left out:
    those without a driver, a lap number above 0 and a lap time above 0.
    """
    bodies = feeds.good_bodies(payloads.where(F.col("feed") == "laps"))
    record = F.col("rec")
    laps = bodies.select(*feeds.POLL, F.posexplode(as_array(F.col("doc"))).alias("seq", "rec")).select(
        *feeds.POLL, "seq", int_field(record, "driver_number").alias("driver_number"),
        int_field(record, "lap_number").alias("lap_number"),
        _milliseconds(record, "lap_duration").alias("lap_time_ms"),
        *(_milliseconds(record, field).alias(name) for name, field in SECTORS.items()))
    stored = laps.where(F.col("driver_number").isNotNull() & (F.col("lap_number") > 0) & (F.col("lap_time_ms") > 0))
    newest = F.max_by(F.struct("lap_time_ms", *SECTORS), F.struct("poll_id", -F.col("seq")))
    return (stored.groupBy("session_key", "driver_number", "lap_number").agg(newest.alias("lap"))
            .select("session_key", "driver_number", "lap_number", "lap.*"))


def feed_field_profile(payloads: DataFrame) -> DataFrame:
    """Every top-level field of every feed: how many records have it, and with which JSON types.

    A change of the provider's format shows up here as a new field, a missing one or another
    type. ``records`` counts all records of the feed that are objects.
    """
    bodies = feeds.first_good(feeds.with_document(payloads))
    records = bodies.select("feed", "landed_at", F.explode(array_or_object(F.col("doc"))).alias("rec"))
    fields = as_map(F.col("rec"))
    # each record also gives one row without a field, which counts the record itself
    listed = records.where(fields.isNotNull()).select("feed", "landed_at", F.explode(F.concat(
        F.map_entries(fields), F.array(F.lit(None).cast("struct<key:string,value:variant>")))).alias("f"))
    typed = listed.select("feed", "landed_at", F.col("f.key").alias("field"), json_type(F.col("f.value")).alias("type"))
    counts = typed.groupBy("feed", "field").agg(
        F.count("*").alias("present"), *(F.count_if(F.col("type") == t).alias(f"{t}s") for t in JSON_TYPES),
        F.min("landed_at").alias("first_seen"), F.max("landed_at").alias("last_seen"))
    of_feed = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy("feed"))
    return counts.withColumn("records", of_feed).where(F.col("field").isNotNull()).select(
        "feed", "field", "records", "present", *(f"{t}s" for t in JSON_TYPES), "first_seen", "last_seen")


def run_archive_live_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the lap archive and returns it as stored."""
    out = settings.work_dir(spark, "archive_live_laps")
    archive_live_laps(Tables(spark, data_dir).payloads).write.parquet(out)
    return spark.read.parquet(out)


def run_feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_field_profile(Tables(spark, data_dir).payloads)
