"""Spark session settings and the shared scratch area.

Jobs that must cut lineage or publish intermediate tables write below the
checkpoint folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is absent (a laptop or a test run) does :func:`checkpoint_root` pick a
fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "dwellstat",
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for the indicator jobs: adaptive execution, UTC, no UI.

    Input splits of up to 256 MB and a 128 MB target for post-shuffle
    partitions keep tasks well inside executor memory at any scale; adaptive
    execution coalesces the ``shuffle_partitions`` down for small inputs and
    splits skewed ones. On a cluster, set ``shuffle_partitions`` to the total
    shuffle volume divided by that target.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a local one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"a cluster needs {CHECKPOINT_CONF}: a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="dwellstat-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
