"""JSON response documents and their writers.

``to_json`` drops NULL fields unless told otherwise, and formats zoneless
timestamps to milliseconds by default, so documents are built with
``ignoreNullFields=false`` and timestamps are rendered as text first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def iso_timestamp_text(ts: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` only when the microseconds are not zero."""
    t = F.col(ts) if isinstance(ts, str) else ts
    text = F.replace(t.cast("string"), F.lit(" "), F.lit("T"))  # unlike date_format, blind to the session's time zone
    return F.when(F.instr(text, ".") == 0, text).otherwise(F.rpad(text, 26, "0"))


def ordered_array(ordinal: str, fields: list[Column | str]) -> Column:
    """Aggregate: the group's rows as an array of structs, sorted by ``ordinal``.

    ``collect_list`` keeps no order, so rows are collected with their ordinal
    as the leading struct field, sorted, and the ordinal projected away.
    """
    packed = F.sort_array(F.collect_list(F.struct(F.col(ordinal).alias("_o"),
                                                  F.struct(*fields).alias("_r"))))
    return F.transform(packed, lambda x: x.getField("_r"))


def to_document(struct_col: Column) -> Column:
    return F.to_json(struct_col, JSON_OPTIONS)


def write_documents(df: DataFrame, path: str) -> None:
    """Write one document per row (key columns plus ``document``) as Parquet."""
    df.write.mode("errorifexists").parquet(path)
