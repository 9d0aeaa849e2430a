"""Where jobs put what they materialise: the session's checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    A cluster must name one (``spark.checkpoint.dir``). Only a local-mode session
    without one, where every task runs on this machine, gets a temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root and spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="motionkit-checkpoint-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint directory and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint directory for one run of a job."""
    return f"{checkpoint_root(spark)}/motionkit/{name}-{uuid.uuid4().hex[:12]}"
