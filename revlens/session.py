"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings a review-analytics application wants regardless of cluster size.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of intermediate tables are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "revlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and job output.

    It is the folder named by ``spark.checkpoint.dir`` (or the checkpoint
    folder set on the SparkContext). Every executor must be able to read it,
    so a machine-local temporary folder is never chosen here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs write their tables and checkpoints there")
    return path.rstrip("/")


# Session setting naming where jobs put the tables and files they produce.
OUTPUT_DIR_CONF = "revlens.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where jobs write their products: ``revlens.output.dir`` if set, else the shared folder."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    return path.rstrip("/") if path else f"{shared_dir(spark)}/revlens"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext checkpoints at the shared folder, once."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "revlens", "rdd-checkpoints"))
