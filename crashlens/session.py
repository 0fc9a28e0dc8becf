"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the library expects: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName("crashlens")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Only a local-mode session without one gets a private folder; on a
    cluster the setting is required, since state written to one machine's
    disk would be lost with that machine.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        elif spark.sparkContext.master.startswith("local"):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-ckpt-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one job's state."""
    return f"{shared_dir(spark)}/crashlens/{job}-{uuid.uuid4().hex[:12]}"


def stage_small(df: DataFrame, name: str) -> DataFrame:
    """Write a small result once under the shared folder and read it back.

    Used for per-run results (release lists, fix map, per-name performance
    figures) that many sub-plans read: they are computed from large tables
    once, and later plans read a small table whose file size Spark knows, so
    joins to it become broadcasts.  The rebalance hint gives a small result few
    files, and one that turns out large as many as it needs.
    """
    spark = df.sparkSession
    path = new_run_root(spark, name)
    df.hint("rebalance").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
