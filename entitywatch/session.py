"""Session helpers: the shared work folder and a session for command-line use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs put checkpoints, stream progress and default warehouse folders under
    it, so that every executor sees the same files. It must be set; a
    machine-local folder is never chosen silently.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/entitywatch/{purpose}-{uuid.uuid4().hex[:12]}"


def build_session(
    app_name: str = "entitywatch",
    master: str | None = None,
    shuffle_partitions: int = 2000,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins (a small side becomes a broadcast once
    measured), splits skewed join partitions and coalesces shuffle partitions
    to about 256 MB at run time, so ``shuffle_partitions`` is an upper bound
    sized for the largest shuffle (the exact distinct counts over every
    property value). The session time zone is pinned so results do not
    depend on where the job runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 << 20))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", str(256 << 20))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
