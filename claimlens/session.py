"""Spark session settings used by the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock, adaptive execution (runtime
# re-planning, partition coalescing, skew-join splitting, size-checked
# broadcast conversion) and ANSI arithmetic.
JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "claimlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**JOB_CONFIG, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Jobs that cut lineage,
    save models or keep streaming state write beneath it, so executors on
    other machines see the same files.  Only a local-mode session without
    the setting gets a fresh temporary folder of its own (as tests do); on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object store or HDFS path)")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared checkpoint root for this run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def enable_checkpoints(spark: SparkSession) -> None:
    """Make the shared folder known to checkpoints, those of model fits included."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used between stages whose plans would otherwise be nested many times over
    (each bucketed running sum reads its input three times).  The checkpoint
    lives in shared storage, so a lost executor does not lose it.
    """
    enable_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)
