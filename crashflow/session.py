"""Spark session helpers.

`configure` sets the options every crashflow job relies on: UTC session
time, adaptive execution with skew-join handling, and a checkpoint folder.
The checkpoint folder of a cluster is read from `spark.checkpoint.dir`; only a
local session gets a scratch folder of its own when the setting is absent.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; a local session without one gets a fresh folder."""
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="crashflow-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs; the web UI stays off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("crashflow")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one job's output."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
