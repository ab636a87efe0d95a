"""Where jobs keep reliable intermediate data: the session's checkpoint folder.

On a cluster the checkpoint folder (`spark.checkpoint.dir`) is shared storage
that survives the loss of any executor, so lineage cuts and job-owned scratch
tables go there. A folder is only created when the session has none and runs
in local mode, where the local disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder, making one only for a local session without it."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="cartwheel-checkpoints-")
        sc.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable in this session."""
    checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the checkpoint root for a job's own tables."""
    return f"{checkpoint_root(spark)}/cartwheel/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a folder of its own and read it back.

    A join whose side ends in an aggregate or a window inherits that side's
    partitioning, and adaptive execution then cannot split a hot key. Reading
    the side from a table lets it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
