"""Reading the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder`` (one Parquet dataset per table)."""
    return os.path.join(folder, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A table stored as a single row group scans as one task, which leaves
    every later narrow step single-threaded.  Such scans are spread
    round-robin over the cluster's default parallelism; a scan that already
    has enough splits (any large table) is returned unchanged, so this adds
    no shuffle at scale.  Filters and column pruning still reach the scan.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters."""
    return spread(spark.read.parquet(table_path(folder, name)))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files under ``path``, or None where nothing has been written yet.

    Anything else that keeps them from being read is an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
