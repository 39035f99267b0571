"""Scalar column rules of the load and the boards.

Each function returns a Column; all are built-in expressions that stay inside
whole-stage code generation. Values that a load must convert but cannot raise
an error at execution time (``raise_error``), which fails the job before
anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional surrounding white space, optional sign, ASCII digits.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# A lap time M:S.F: digits, one colon, digits, one dot, digits.
LAP_TIME_TEXT = r"^([0-9]+):([0-9]+)\.([0-9]+)\z"
# A time of day HH:MM:SS.
TIME_OF_DAY_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_integer(text: str | Column) -> Column:
    """Integer value of integer text, NULL when the text is not a 32-bit integer."""
    core = F.regexp_extract(_c(text), INTEGER_TEXT, 1)
    return F.when(core != "", core.try_cast("int"))


def integer_is_bad(text: str | Column) -> Column:
    """True for non-NULL text that is not a 32-bit integer."""
    t = _c(text)
    return t.isNotNull() & try_integer(t).isNull()


def strict_integer(text: str | Column, what: str) -> Column:
    """Integer value of the text; NULL stays NULL; anything else fails the job."""
    t = _c(text)
    return F.when(t.isNull(), F.lit(None).cast("int")).when(
        ~integer_is_bad(t), try_integer(t)
    ).otherwise(F.raise_error(F.concat(F.lit(f"not an integer in {what}: "), t)))


def _lap_parts(text: Column) -> tuple[Column, Column, Column]:
    return tuple(  # type: ignore[return-value]
        F.regexp_extract(text, LAP_TIME_TEXT, i).try_cast("int") for i in (1, 2, 3)
    )


def lap_time_is_bad(text: str | Column) -> Column:
    """True for non-NULL lap-time text that is not M:S.F with 32-bit parts."""
    t = _c(text)
    m, s, f = _lap_parts(t)
    shaped = t.rlike(LAP_TIME_TEXT)
    return t.isNotNull() & ~(shaped & m.isNotNull() & s.isNotNull() & f.isNotNull())


def lap_time_ms(text: str | Column, what: str = "fastestLapTime") -> Column:
    """M:S.F as M*60000 + S*1000 + F, F read as a plain integer (1:30.5 gives 90005).

    NULL stays NULL; any other shape fails the job.
    """
    t = _c(text)
    m, s, f = _lap_parts(t)
    value = (m.cast("long") * 60000 + s.cast("long") * 1000 + f.cast("long")).cast("int")
    return F.when(t.isNull(), F.lit(None).cast("int")).when(
        ~lap_time_is_bad(t), value
    ).otherwise(F.raise_error(F.concat(F.lit(f"not a lap time in {what}: "), t)))


def time_of_day_is_bad(text: str | Column) -> Column:
    t = _c(text)
    return t.isNotNull() & ~t.rlike(TIME_OF_DAY_TEXT)


def race_start(date: str | Column, time: str | Column) -> Column:
    """Race date at its time of day, midnight when the time is NULL, as TIMESTAMP_NTZ.

    A time that is not a valid HH:MM:SS fails the job.
    """
    d, t = _c(date), _c(time)
    stamp = F.concat(d.cast("string"), F.lit(" "), F.coalesce(t, F.lit("00:00:00")))
    return F.when(~time_of_day_is_bad(t), F.to_timestamp_ntz(stamp, F.lit("yyyy-MM-dd HH:mm:ss"))
                  ).otherwise(F.raise_error(F.concat(F.lit("not a time of day: "), t)))


def final_capture_time(start: str | Column) -> Column:
    """The final-classification capture: race start plus two hours."""
    return _c(start) + F.expr("INTERVAL 2 HOURS")


def constructor_code(ref: str | Column) -> Column:
    """First eight characters of the constructor ref, upper-cased (full Unicode rules)."""
    return F.upper(F.substring(_c(ref), 1, 8))


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one space, surname; NULL when either part is NULL."""
    return F.concat(_c(forename), F.lit(" "), _c(surname))


def status_code(status: str | Column) -> Column:
    """Status text as a code: NULL becomes UNKNOWN, spaces become underscores, upper case."""
    return F.upper(F.replace(F.coalesce(_c(status), F.lit("UNKNOWN")), F.lit(" "), F.lit("_")))


def leader_gap(position: str | Column) -> Column:
    """0 for the leader, NULL for everyone else (gaps are not computed from race time)."""
    return F.when(_c(position) == 1, F.lit(0)).otherwise(F.lit(None).cast("int"))


def driver_label(acronym: str | Column, name: str | Column) -> Column:
    """Display label ``ACR — Full Name``; a missing part is empty text, never NULL."""
    return F.concat(
        F.coalesce(_c(acronym), F.lit("")), F.lit(" — "), F.coalesce(_c(name), F.lit(""))
    )


def colour_code(colour: str | Column) -> Column:
    """``#`` followed by the team colour; NULL when the colour is NULL."""
    return F.concat(F.lit("#"), _c(colour))
