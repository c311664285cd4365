"""Session helpers: the shared work folder and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and intermediate tables.

    The folder comes from ``spark.checkpoint.dir``. On a cluster it must be set to
    a shared file system; only a local session without the setting gets a fresh
    folder of its own under the system temp directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="chartframe-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return f"{base}/chartframe/{purpose}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over all task slots when it arrives in fewer partitions.

    Wide unpivots multiply rows by the number of columns; a table stored in one or
    two row groups would leave most cores idle. Large inputs already have more
    partitions than slots and pass through unchanged (no extra shuffle).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def settle(df: DataFrame, purpose: str = "settled") -> DataFrame:
    """Write a small, reused result to the shared folder and read it back.

    Profiles and other per-column tables are tiny but carry the whole plan that
    computed them; every later rule would re-analyze that plan. The written table
    is a leaf that later plans start from, it is computed exactly once, and it
    survives the loss of an executor.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
