"""Where jobs keep the tables they write: a shared folder named by the session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The folder for saved stages, stream checkpoints and lineage cuts.

    It is ``spark.checkpoint.dir`` (or the folder given to ``setCheckpointDir``),
    which on a cluster must be shared storage. Only a local-mode session without
    one gets a fresh private folder, so that tests and single-machine runs work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="pixelwords-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh path under the work root for one run of one job.

    Nothing is created here: Spark's writers make the folders they write to,
    in whatever store the work root names.
    """
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
