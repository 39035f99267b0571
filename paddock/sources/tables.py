"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``:
the six race extracts (``csv_races``, ``csv_drivers``, ...), the stored timing
tables (``race_entries``, ``timing_snapshots``, ``lap_times``) and the landed
live-feed payloads (``feed_payloads``). Reads are lazy; Catalyst pushes column
pruning and filters down into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist. Other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for every table of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def races(self) -> DataFrame:
        return self._t("csv_races")

    @property
    def drivers(self) -> DataFrame:
        return self._t("csv_drivers")

    @property
    def constructors(self) -> DataFrame:
        return self._t("csv_constructors")

    @property
    def circuits(self) -> DataFrame:
        return self._t("csv_circuits")

    @property
    def results(self) -> DataFrame:
        return self._t("csv_results")

    @property
    def status(self) -> DataFrame:
        return self._t("csv_status")

    @property
    def entries(self) -> DataFrame:
        return self._t("race_entries")

    @property
    def snapshots(self) -> DataFrame:
        return self._t("timing_snapshots")

    @property
    def laps(self) -> DataFrame:
        return self._t("lap_times")

    @property
    def payloads(self) -> DataFrame:
        return self._t("feed_payloads")
