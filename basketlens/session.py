"""Session settings the jobs rely on, and the shared folder for written tables.

The library never creates or reconfigures a session on its own.  Callers
build the session (``recommended_conf`` lists the settings the jobs are tuned
for) and pass it in.  Jobs that write tables or cut lineage put them under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings the jobs are tuned for.  Size shuffle partitions to roughly 128 MB of shuffle data each."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write, taken from ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode (one
    machine, so a local folder is reachable by every task), a new temporary
    folder is created and recorded as the checkpoint directory.  On a cluster
    a missing setting is an error: a machine-local folder would lose data when
    an executor is lost.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name shared storage on a cluster")
    folder = tempfile.mkdtemp(prefix="basketlens-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a result feeds several passes (model fitting, scoring): later
    passes read the files instead of recomputing the plan, and a lost
    executor costs a re-read, not a recomputation from the raw tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
