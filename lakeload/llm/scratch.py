"""Intermediate tables of one run, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload import fsutil
from lakeload.session import new_run_dir


class Scratch:
    """A fresh folder for the tables of one run.

    A written table cuts the lineage and survives the loss of any executor.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the stored table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that ``keep`` wrote and that nothing reads any more."""
        filesystem, path = fsutil.resolve(f"{self.root}/{name}")
        filesystem.delete_dir(path)
