"""Where jobs that write keep their tables: a fresh folder below the cluster's shared folder.

The shared folder is the session's ``spark.checkpoint.dir`` (the checkpoint directory the
cluster names), so every executor sees the same files. Each run takes a new sub-folder;
nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder; fails loudly when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or a checkpoint directory) to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a writing job."""
    return f"{shared_root(spark)}/eventmart/{name}-{uuid.uuid4().hex}"
