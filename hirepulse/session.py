"""Session settings and the shared folder jobs write their tables to.

Jobs that stage, load or checkpoint data write below one shared folder: the
directory the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``). Executors may be lost at any time, so every
persisted intermediate lives there rather than on a machine-local disk. Only a
``local[...]`` session without any setting gets a fresh temporary folder.
"""

from __future__ import annotations

import logging
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("hirepulse")


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: dates, hours and text renderings are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for persisted intermediates and staged tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirepulse-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, reusing the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name under the shared folder that no earlier run has used."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/hirepulse/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def cluster_settings(target_partition_mb: int = 256) -> dict[str, str]:
    """Spark settings the jobs are designed around for large event volumes.

    Adaptive execution sizes shuffle partitions from runtime statistics and
    splits skewed partitions (a hot job or all-zero key), so the static
    partition count only needs to be large enough for the biggest stage.
    Apply with ``SparkSession.builder.config(map=cluster_settings())``.
    """
    size = f"{target_partition_mb}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": "4000",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # streaming state (one row per fact key or event id) lives in RocksDB, off the JVM heap
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
