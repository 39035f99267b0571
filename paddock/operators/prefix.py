"""Running maximum of earlier rows in a group, without one task per group.

``max(value) over (partition by group order by seq rows unbounded preceding
to 1 preceding)`` puts a whole group in one task, which is what a group
holding a large share of all rows cannot afford. Here the rows are
range-partitioned on ``(group, seq)`` and checkpointed, so a large group spans
many partitions whose contents no longer change on re-read. Each
(group, partition) chunk computes its own running maximum; a chunk's carry-in
is the maximum of the same group's earlier chunks, read from a summary with
one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock import settings


def max_of_earlier(df: DataFrame, group: str, seq: str, value: str, out: str,
                   partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = greatest ``value`` among rows of the same ``group`` with a smaller ``seq``.

    ``seq`` must be unique within a group. NULL when no earlier row has a value.
    """
    spark = df.sparkSession
    settings.ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, seq).checkpoint(eager=True)
    tagged = ranged.withColumn("_chunk", F.spark_partition_id())
    local = (Window.partitionBy(group, "_chunk").orderBy(seq)
             .rowsBetween(Window.unboundedPreceding, -1))
    with_local = tagged.withColumn("_local", F.max(value).over(local))
    chunks = tagged.groupBy(group, "_chunk").agg(F.min(seq).alias("_first"),
                                                 F.max(value).alias("_chunk_max"))
    before = (Window.partitionBy(group).orderBy("_first")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = chunks.select(group, "_chunk", F.max("_chunk_max").over(before).alias("_carry"))
    return (with_local.join(carry, [group, "_chunk"])
            .withColumn(out, F.greatest("_local", "_carry"))
            .drop("_chunk", "_local", "_carry"))
