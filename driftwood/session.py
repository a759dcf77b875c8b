"""Session helpers: scratch locations for checkpoints and streaming state.

Lineage is cut with reliable checkpoints or written tables under the folder named by ``spark.checkpoint.dir`` (a
shared file system on a cluster). Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a temporary one only for local-mode sessions without one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints and streaming state")
        root = tempfile.mkdtemp(prefix="driftwood-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/driftwood/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an iterative intermediate with a reliable checkpoint so a lost executor does not replay rounds."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
