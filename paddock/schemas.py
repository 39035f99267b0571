"""Schemas of the race extracts, the eight stored tables and the live feeds.

Plain data only: StructTypes, keys and declared rules. Ids are 64-bit
throughout; timestamps carry no zone and are UTC by convention.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- extracts (the load's inputs) -----------------------------------------------

_SESSION_PAIRS = [
    (f"{s}_{p}", _S) for s in ("fp1", "fp2", "fp3", "quali", "sprint") for p in ("date", "time")
]

EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "races": _struct(
        ("raceId", _L), ("year", _I), ("round", _I), ("circuitId", _L), ("name", _S),
        ("date", _D), ("time", _S), ("url", _S), *_SESSION_PAIRS,
    ),
    "drivers": _struct(
        ("driverId", _L), ("driverRef", _S), ("number", _S), ("code", _S), ("forename", _S),
        ("surname", _S), ("dob", _D), ("nationality", _S), ("url", _S),
    ),
    "constructors": _struct(
        ("constructorId", _L), ("constructorRef", _S), ("name", _S), ("nationality", _S),
        ("url", _S),
    ),
    "circuits": _struct(
        ("circuitId", _L), ("circuitRef", _S), ("name", _S), ("location", _S), ("country", _S),
        ("lat", T.DecimalType(9, 6)), ("lng", T.DecimalType(9, 6)), ("alt", _S), ("url", _S),
    ),
    "results": _struct(
        ("resultId", _L), ("raceId", _L), ("driverId", _L), ("constructorId", _L),
        ("number", _S), ("grid", _I), ("position", _S), ("positionText", _S),
        ("positionOrder", _I), ("points", T.DecimalType(38, 18)), ("laps", _I), ("time", _S),
        ("milliseconds", _I), ("fastestLap", _I), ("rank", _S), ("fastestLapTime", _S),
        ("fastestLapSpeed", _S), ("statusId", _L),
    ),
    "status": _struct(("statusId", _L), ("status", _S)),
}

# Bundled layouts that no load reads, declared so that they can be read and checked too.
EXTRA_EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "sprint_results": T.StructType([f for f in EXTRACT_SCHEMAS["results"].fields
                                    if f.name not in ("rank", "fastestLapSpeed")]),
    "seasons": _struct(("year", _I), ("url", _S)),
}

# --- stored tables ----------------------------------------------------------------

STORED_SCHEMAS: dict[str, T.StructType] = {
    "seasons": _struct(("year", _I)),
    "circuits": _struct(
        ("circuit_id", _L), ("name", _S), ("country", _S), ("location", _S),
        ("lat", T.DecimalType(9, 6)), ("lng", T.DecimalType(9, 6)),
    ),
    "constructors": _struct(
        ("constructor_id", _L), ("name", _S), ("nationality", _S), ("code", _S),
    ),
    "drivers": _struct(
        ("driver_id", _L), ("driver_ref", _S), ("permanent_number", _I), ("code", _S),
        ("forename", _S), ("surname", _S), ("dob", _D), ("nationality", _S), ("wiki_url", _S),
        ("full_name", _S),
    ),
    "races": _struct(
        ("race_id", _L), ("season_year", _I), ("round", _I), ("race_name", _S),
        ("circuit_id", _L), ("race_datetime_utc", _TS),
    ),
    "race_entries": _struct(
        ("race_entry_id", _L), ("race_id", _L), ("driver_id", _L), ("constructor_id", _L),
        ("car_number", _I), ("grid_position", _I),
    ),
    "timing_snapshots": _struct(
        ("snapshot_id", _L), ("race_id", _L), ("race_entry_id", _L), ("captured_at", _TS),
        ("lap", _I), ("position", _I), ("gap_to_leader_ms", _I), ("interval_ahead_ms", _I),
        ("last_lap_ms", _I), ("best_lap_ms", _I), ("pit_stops", _I), ("status", _S),
    ),
    "lap_times": _struct(
        ("lap_time_id", _L), ("race_id", _L), ("race_entry_id", _L), ("lap_number", _I),
        ("lap_time_ms", _I), ("sector1_ms", _I), ("sector2_ms", _I), ("sector3_ms", _I),
    ),
}

# Parents before children: the order in which a load writes the stored tables.
LOAD_ORDER = (
    "seasons", "circuits", "constructors", "drivers", "races",
    "race_entries", "lap_times", "timing_snapshots",
)

# Declared rules of the stored tables.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "seasons": ("year",),
    "circuits": ("circuit_id", "name"),
    "constructors": ("constructor_id", "name"),
    "drivers": ("driver_id",),
    "races": ("race_id", "season_year", "round", "race_name", "circuit_id", "race_datetime_utc"),
    "race_entries": ("race_entry_id", "race_id", "driver_id", "constructor_id"),
    "timing_snapshots": ("snapshot_id", "race_id", "race_entry_id", "captured_at", "status"),
    "lap_times": ("lap_time_id", "race_id", "race_entry_id", "lap_number", "lap_time_ms"),
}

# (column, SQL predicate that must hold; NULL passes)
RANGES: dict[str, tuple[tuple[str, str], ...]] = {
    "seasons": (("year", "year >= 1950"),),
    "races": (("round", "round > 0"),),
    "timing_snapshots": (
        ("lap", "lap >= 0"), ("position", "position > 0"), ("pit_stops", "pit_stops >= 0"),
    ),
    "lap_times": (("lap_number", "lap_number > 0"), ("lap_time_ms", "lap_time_ms > 0")),
}

UNIQUE: dict[str, tuple[tuple[str, ...], ...]] = {
    "seasons": (("year",),),
    "circuits": (("circuit_id",), ("name", "country")),
    "constructors": (("constructor_id",), ("name",)),
    "drivers": (("driver_id",),),
    "races": (("race_id",), ("season_year", "round")),
    "race_entries": (("race_entry_id",), ("race_id", "driver_id")),
    "timing_snapshots": (("snapshot_id",),),
    "lap_times": (("lap_time_id",), ("race_id", "race_entry_id", "lap_number")),
}

# child table -> (child column, parent table, parent column)
FOREIGN_KEYS: dict[str, tuple[tuple[str, str, str], ...]] = {
    "races": (("season_year", "seasons", "year"), ("circuit_id", "circuits", "circuit_id")),
    "race_entries": (
        ("race_id", "races", "race_id"), ("driver_id", "drivers", "driver_id"),
        ("constructor_id", "constructors", "constructor_id"),
    ),
    "timing_snapshots": (
        ("race_id", "races", "race_id"), ("race_entry_id", "race_entries", "race_entry_id"),
    ),
    "lap_times": (
        ("race_id", "races", "race_id"), ("race_entry_id", "race_entries", "race_entry_id"),
    ),
}

# Width of the constructor code column (varchar(8)).
CODE_WIDTH = 8

# --- live feeds ---------------------------------------------------------------------

FEEDS = ("position", "drivers", "laps", "sessions")

# Per feed: (field, kind) with kind one of "int", "string", "number".
FEED_FIELDS: dict[str, tuple[tuple[str, str], ...]] = {
    "position": (("driver_number", "int"), ("date", "string"), ("position", "int")),
    "drivers": (
        ("driver_number", "int"), ("name_acronym", "string"), ("full_name", "string"),
        ("team_name", "string"), ("team_colour", "string"), ("headshot_url", "string"),
    ),
    "laps": (("driver_number", "int"), ("lap_number", "int"), ("lap_duration", "number")),
    "sessions": (
        ("session_name", "string"), ("circuit_short_name", "string"),
        ("country_name", "string"), ("year", "int"),
    ),
}
