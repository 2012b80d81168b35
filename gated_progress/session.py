"""Session settings and the shared folder where jobs write their outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from runtime
# sizes, splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "gated_progress", checkpoints: str | None = None
) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings.

    ``checkpoints`` is the folder for intermediate tables and default outputs.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    if checkpoints:
        builder = builder.config("spark.checkpoint.dir", checkpoints)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, from spark.checkpoint.dir or the context's own setting."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def work_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the cluster's shared checkpoint folder.

    Each call returns a new path, so a job never overwrites what it reads.
    """
    return f"{checkpoint_root(spark)}/gated_progress/{job}/{uuid.uuid4().hex}"
