"""Race selection and table conformance.

``race_filter`` restricts any race-keyed table to one, many or all races. A
list of ids becomes an ``IN`` predicate that Spark pushes into the Parquet
scan (and uses for partition pruning when the table is partitioned by race);
a DataFrame of ids becomes a left-semi join, for selections too large to
inline.

``conform`` shapes rows for a stored table: columns the rows omit get the
table's default (``pit_stops`` 0) or a typed NULL, while a NULL the rows carry
stays NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column defaults of the stored tables.
DEFAULTS: dict[str, dict[str, object]] = {"timing_snapshots": {"pit_stops": 0}}

RaceSelection = Sequence[int] | DataFrame | None


def race_filter(df: DataFrame, races: RaceSelection, column: str = "race_id") -> DataFrame:
    """Rows of the selected races; ``None`` keeps every race."""
    if races is None:
        return df
    if isinstance(races, DataFrame):
        ids = races.select(F.col(races.columns[0]).alias(column))
        return df.join(ids, column, "left_semi")
    return df.where(F.col(column).isin(list(races)))


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None,
            keep: Sequence[str] = ()) -> DataFrame:
    """Select the table's columns in order, filling omitted ones with defaults or NULL.

    Columns named in ``keep`` are passed through after the table's columns.
    """
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)
