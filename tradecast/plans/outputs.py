"""Side outputs of jobs: quarantine tables, written training tables, snapshots.

Each run writes into its own new folder under the shared work root, so a
rerun never overwrites an earlier output and never a table it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradecast.session import new_work_dir


class RunFolder:
    """A fresh folder for one run of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_work_dir(spark, job)

    def child(self, name: str) -> str:
        return os.path.join(self.path, name)

    def write(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as Parquet under ``name``; returns its path."""
        path = self.child(name)
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_and_read(self, df: DataFrame, name: str) -> DataFrame:
        """Write, then continue from the written table (cuts the lineage)."""
        return self.spark.read.parquet(self.write(df, name))
