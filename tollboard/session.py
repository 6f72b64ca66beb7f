"""Session helpers: where jobs put the files they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and sink output below it, never to a machine-local folder.
    The setting must be present; on a cluster it points at shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tollboard/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/Dataset checkpoints at the shared folder when the session has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/tollboard/rdd")


def materialize(df):
    """Write a small intermediate table to the shared checkpoint folder and read from it after.

    Later plans start from the stored rows instead of recomputing (or re-optimising) the work
    that produced them, and the lineage is cut, so a lost executor does not replay it. The
    placement of the rows (their partitioning) is kept.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
