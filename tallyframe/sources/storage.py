"""Where jobs keep their tables, exports and streaming progress.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read what another wrote and a
restarted job finds its progress.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``); it must be set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root for one job's outputs, e.g. ``job_folder(spark, 'marts')``."""
    return "/".join([shared_root(spark), "tallyframe", *parts])
