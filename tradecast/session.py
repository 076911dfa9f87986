"""Session helpers: building a session and finding the shared work folder.

Jobs that write side outputs, snapshots or checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``.  On a local master with
no such setting a fresh folder is made so that tests and laptop runs work;
on a cluster the setting is required, because a machine-local folder is not
visible to the other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tradecast", driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    On a local master the driver JVM also runs the tasks, so its heap is the
    memory of the whole run.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; set to a new folder only on a local master where
    it is unset.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "snapshots and checkpoints")
    root = tempfile.mkdtemp(prefix="tradecast-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    base = checkpoint_root(spark)
    path = os.path.join(base, "work", job, uuid.uuid4().hex)
    return path


def cut_lineage(df):
    """Reliable checkpoint into the shared folder: survives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
