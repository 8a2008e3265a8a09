"""Where jobs keep their outputs and lineage cuts.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage. Only a local session without one gets a fresh
temporary folder; a cluster session without one is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="shiptally-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at shared storage "
        "(for example an HDFS or object-store folder) before running jobs"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the checkpoint folder, which is set up if need be."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for ``job`` over the given input locations, so that
    re-running a job over the same inputs replaces its earlier output."""
    tag = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/shiptally/{job}/{tag}"
