"""Intermediate tables of one run, in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.session import remove_own_folder, run_folder


class RunTables:
    """Writes frames as Parquet and reads them back, which cuts their lineage.

    A lost executor never replays the stages before a table, and Parquet takes a
    fraction of a checkpoint's disk. Tables no longer read are dropped by name.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder = spark, run_folder(spark, job)
        self._held: set[str] = set()

    def keep(self, name: str, frame: DataFrame) -> DataFrame:
        """Compute a frame once, as the table `name`."""
        path, schema = f"{self._folder}/{name}", frame.schema
        frame.write.parquet(path)
        self._held.add(name)
        return self._spark.read.schema(schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote."""
        for name in names:
            self._held.remove(name)
            remove_own_folder(self._spark, f"{self._folder}/{name}")
