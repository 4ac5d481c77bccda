"""Where jobs keep the tables they write: a shared folder named by the Spark session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach for checkpoints and intermediate tables.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder). A local session
    without one gets a fresh temporary folder, registered as its checkpoint folder; on a
    cluster the setting is required, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="furrow-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job `name`."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
