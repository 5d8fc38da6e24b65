"""Synthetic tracking traffic drawn from the job and publisher dimensions.

Sizes default to the number of job rows, so generated volume grows with the
dimension tables. Output is reproducible for a given seed on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.operators import synth
from hirepulse.session import use_utc
from hirepulse.sources.tables import read_dimension

DEFAULT_SEED = 42


def _size(job: DataFrame, n: int | None) -> int:
    return job.count() if n is None else n


def assign_weighted_category(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One synthetic row per job row: event type by the 70/10/10/10 mix and a bid of 0 or 1."""
    job = read_dimension(spark, data_dir, "job").select(F.col("id").alias("row_id"))
    return synth.assign_weighted_category(job, seed).select("row_id", "custom_track", "bid")


def sample_dimension_keys(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, n: int | None = None) -> DataFrame:
    """Job, campaign, group and publisher keys drawn independently, with replacement."""
    job = read_dimension(spark, data_dir, "job")
    pubs = read_dimension(spark, data_dir, "master_publisher")
    rows = spark.range(_size(job, n)).withColumnRenamed("id", "row_id")
    return synth.sample_dimension_keys(rows, job, pubs, seed).select(
        "row_id", "job_id", "campaign_id", "group_id", "publisher_id"
    )


def generate_tracking_events(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED,
    start: str = "2026-03-31 00:00:00", span_seconds: int = 300,
) -> DataFrame:
    """``n`` complete tracking rows (default: one per job row) within ``span_seconds`` of ``start``."""
    use_utc(spark)
    job = read_dimension(spark, data_dir, "job")
    pubs = read_dimension(spark, data_dir, "master_publisher")
    return synth.generate_tracking_events(spark, job, pubs, _size(job, n), seed, start, span_seconds)
