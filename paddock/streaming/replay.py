"""Replay a stored table through a streaming job, as arrival files in a chosen order.

Backfills and tests feed a stream from a table that already exists: the table
is split into ``slices`` ranges of an ordering column (bounds from
``approxQuantile``, computed distributedly) and each range is written as its
own set of files, one write after another, so a file source with
``maxFilesPerTrigger`` reads the slices in order. Rows are written unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def land_in_slices(df: DataFrame, order: Column, folder: str, slices: int = 4) -> int:
    """Write ``df`` to ``folder/slice-<i>`` in ``slices`` ascending ranges of ``order``.

    Stream the result from the glob ``folder/*``. Returns the largest number of
    files in one slice, a ``maxFilesPerTrigger`` that makes batches follow slices.
    """
    keyed = df.withColumn("_order", order.cast("double"))
    probs = [i / slices for i in range(1, slices)]
    bounds = keyed.approxQuantile("_order", probs, 0.01) if probs else []
    edges = [None, *sorted(set(bounds)), None]
    widest = 1
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_order") >= lo)
        if hi is not None:
            cond = cond & (F.col("_order") < hi)
        if i == 0:
            cond = cond | F.col("_order").isNull()
        path = f"{folder}/slice-{i:05d}"
        keyed.where(cond).drop("_order").write.parquet(path)
        widest = max(widest, len(df.sparkSession.read.parquet(path).inputFiles()))
    return widest
