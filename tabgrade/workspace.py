"""Where jobs keep what they write: models, tables and streaming progress.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, the same folder ``DataFrame.checkpoint`` uses, so
every executor can reach them. The library never invents a machine-local
folder; a session without that setting is refused with a clear error.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also makes sure
    RDD checkpoints of this session go there."""
    sc = spark.sparkContext
    root = sc.getConf().get(SETTING, None) or spark.conf.get(SETTING, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        raise RuntimeError(
            f"set {SETTING} to a folder that all executors share (for example on HDFS or "
            "object storage); jobs write models, tables and checkpoints under it")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_key(*inputs: str) -> str:
    """A short stable name for a set of inputs, so that rerunning a job on the
    same inputs replaces its earlier outputs instead of adding new ones."""
    return hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Output folder of a job for the given inputs."""
    return f"{shared_root(spark)}/tabgrade/{job}/{run_key(*inputs)}"
