"""A store of tables that grows load by load.

Every load writes its rows to a folder of its own. One row file in ``_loads`` then lists
the folders of all its tables, and readers take only listed ones: they see a whole load or
nothing of it, however it ended. Tables kept elsewhere join a store by their path, uncopied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.schemas import STORED_SCHEMAS
from paddock.sources.tables import if_present


class Store:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def paths(self, name: str) -> list[str]:
        """Folders that hold the table's rows, one for each load that is listed."""
        loads = if_present(lambda: self.spark.read.parquet(f"{self.folder}/_loads"))
        return [] if loads is None else sorted(r.path for r in loads.where(F.col("table_name") == name).collect())

    def read(self, name: str) -> DataFrame:
        """All rows of a table; none if nothing was loaded into it."""
        schema, paths = STORED_SCHEMAS[name], self.paths(name)
        rows = self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return rows.select(*schema.names)

    def new_load(self) -> str:
        """The folder of a new load, which readers do not see yet."""
        return f"{self.folder}/load-{uuid.uuid4().hex[:12]}"

    def add(self, paths: dict[str, str]) -> None:
        """Makes rows part of the store: table names and the folders that hold them, all at once."""
        listed = self.spark.createDataFrame(list(paths.items()), "table_name string, path string")
        listed.coalesce(1).write.mode("append").parquet(f"{self.folder}/_loads")
