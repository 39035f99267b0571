"""Race extracts read with their declared schemas.

The extracts arrive as headed CSV files (``\\N`` is NULL, text double-quoted)
or as typed Parquet copies of them (``csv_<layout>.parquet``). Both are read
with an explicit schema, never inferred; a CSV value that does not fit its
declared type fails the read (``FAILFAST``). Spark checks values only when a
column is actually materialised, so a load stages all columns before it
writes anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paddock.schemas import EXTRA_EXTRACT_SCHEMAS, EXTRACT_SCHEMAS
from paddock.sources.tables import table_path

LAYOUTS = {**EXTRACT_SCHEMAS, **EXTRA_EXTRACT_SCHEMAS}

CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "escape": '"', "mode": "FAILFAST",
               "encoding": "UTF-8"}


@dataclass(frozen=True)
class Extracts:
    races: DataFrame
    drivers: DataFrame
    constructors: DataFrame
    circuits: DataFrame
    results: DataFrame
    status: DataFrame


def read_csv_extract(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """One CSV extract in a declared layout (the six load inputs, sprint_results, seasons)."""
    return spark.read.schema(LAYOUTS[layout]).options(**CSV_OPTIONS).csv(path)


def read_csv_extracts(spark: SparkSession, paths: dict[str, str]) -> Extracts:
    """CSV files by layout name (races, drivers, constructors, circuits, results, status)."""
    return Extracts(**{k: read_csv_extract(spark, paths[k], k) for k in EXTRACT_SCHEMAS})


def materialise_extracts(spark: SparkSession, extracts: Extracts, folder: str) -> Extracts:
    """Write every column of every extract to Parquet and read it back.

    A CSV value that does not fit its declared type fails here, even in a
    column or row that no later step reads, so a bad file is rejected whole
    before anything is loaded.
    """
    for name in EXTRACT_SCHEMAS:
        getattr(extracts, name).write.parquet(f"{folder}/{name}")
    return Extracts(**{n: spark.read.parquet(f"{folder}/{n}") for n in EXTRACT_SCHEMAS})


def read_parquet_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    """Typed Parquet extracts ``csv_<layout>.parquet`` of a data folder, schemas enforced."""
    return Extracts(**{
        k: spark.read.schema(s).parquet(table_path(data_dir, f"csv_{k}"))
        for k, s in EXTRACT_SCHEMAS.items()})
