"""Latest-row selection per group.

``rows_at_latest`` keeps every row at a group's greatest value of an ordering
column (ties all stay). It is written as ``rank() == 1`` so that Spark plans a
``WindowGroupLimit`` on both sides of the shuffle: each map task forwards only
its local top rows, so a group holding a large share of the rows (a densely
captured race) costs one pre-reduced partition, not a hot shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_at_latest(df: DataFrame, group_cols: Sequence[str], order_col: str) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def with_ordinal(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 name: str = "ordinal") -> DataFrame:
    """Number rows 1, 2, ... within each group in the given order."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
