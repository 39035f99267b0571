"""Small helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def type_of(df: DataFrame, column: str) -> str:
    return _written(df.schema[column].dataType)


def _written(kind: T.DataType) -> str:
    """A type as Spark reads it, also where fields have unusual names."""
    if isinstance(kind, T.StructType):
        return "struct<" + ", ".join(f"`{f.name.replace('`', '``')}`: {_written(f.dataType)}" for f in kind) + ">"
    if isinstance(kind, T.ArrayType):
        return f"array<{_written(kind.elementType)}>"
    if isinstance(kind, T.MapType):
        return f"map<{_written(kind.keyType)}, {_written(kind.valueType)}>"
    return kind.simpleString()


def batch(names: list[str], columns: list) -> pa.RecordBatch:
    """An Arrow batch of columns that are Arrow arrays already or plain Python lists."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c) for c in columns], names=names)


def texts(column: pa.Array) -> list[str]:
    """The column's strings, null as empty text."""
    return [t or "" for t in column.to_pylist()]


def training_rows(id_column: str = "doc_id") -> Column:
    """The three quarters of all documents that models may learn from, chosen by a hash of the id.

    The last quarter is held out for measuring accuracy. A null id is never trained on.
    """
    return ~held_out(id_column)


def held_out(id_column: str = "doc_id") -> Column:
    remainder = F.crc32(F.col(id_column).cast("string")) % 4
    return F.coalesce(remainder == 2, F.lit(True))


def class_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Up to ``per_class`` texts of each label value, chosen by a hash of the id.

    Returns ``text`` and ``label``. Rows with a null id, label or text are left out.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).distinct()
              .where(F.col("id").isNotNull() & F.col("label").isNotNull())
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class))
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    return known.join(F.broadcast(chosen), "id").select("text", "label")  # per_class rows a label at most
