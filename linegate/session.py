"""Session helpers: where work tables go, and settings that suit the jobs.

Jobs that write (landing, processed CSV, load targets, stream checkpoints) put their
folders under the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a fresh temporary folder, so tests run
anywhere while cluster runs never write to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for work tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When neither is set
    and the master is local, a new temporary folder is created and registered as the
    checkpoint dir; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for work tables on a cluster"
            )
        root = tempfile.mkdtemp(prefix="linegate-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root (not created)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffles, split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions sized by data, not by a fixed count.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits that fit comfortably in executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Dates and timestamps are compared in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the mark pushdown and column pruning reaching Parquet.
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the settings above on a session (runtime-settable ones only)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
