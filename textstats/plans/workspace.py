"""Where jobs put their output when the caller names no folder.

Jobs that must write (reports, quarantine tables, merged totals, stream sinks
and checkpoints) use a fresh folder under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``. It is read from the session and never
invented here: a machine-local temporary folder would not survive the loss of
an executor on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, applying ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        named = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
        if named:
            sc.setCheckpointDir(named)
            root = sc.getCheckpointDir()
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = configured_checkpoint_dir(spark)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` (not created yet)."""
    return f"{checkpoint_root(spark)}/textstats-out/{name}-{uuid.uuid4().hex[:12]}"
