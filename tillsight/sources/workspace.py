"""Where runs write their intermediate and output folders.

Jobs write under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``), so that every executor sees the files and
a lost executor cannot lose them. Only when no such folder is configured, as
in a local session, is one made for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, configured on first use when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="tillsight-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return (sc.getCheckpointDir() or current).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh run folder as Parquet and read back, so that its later uses don't compute it again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
