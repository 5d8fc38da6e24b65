"""Approximate distinct counts, quantiles and heavy hitters for dashboards at scale.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
partial sketches combine map-side, a group never holds its distinct set, and
small groups are counted exactly because the sketch keeps individual hashes
until it fills. Quantiles use ``percentile_approx`` with a rank error far
below what the reports need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.functions.text import is_form_template
from hirepulse.plans.reports import decoded, with_date, zero
from hirepulse.schemas import EVENT_TYPES
from hirepulse.sources.tables import read_dimension, read_tracking

# log2 of the sketch's register count: relative standard error about 0.4%.
HLL_LG_K = 16
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))


def approx_distinct_jobs_per_publisher_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct jobs and exact events per publisher and day."""
    ev = with_date(decoded(spark, data_dir, EVENT_TYPES)).withColumn("publisher_id", zero("publisher_id"))
    return ev.groupBy("publisher_id", "Date").agg(
        approx_distinct("job_id").alias("jobs_estimate"), F.count(F.lit(1)).alias("events")
    )


def approx_distinct_candidates_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and estimated distinct candidates per job, templates left out."""
    apps = read_dimension(spark, data_dir, "application").where(
        F.col("job_id").isNotNull() & ~is_form_template()
    )
    return apps.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("applications"), approx_distinct("user_id").alias("candidates_estimate")
    )


def approx_click_bid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click count, approximate median and 95th-percentile click bid per publisher."""
    clicks = (
        read_tracking(spark, data_dir)
        .where((F.col("custom_track") == "click") & F.col("bid").isNotNull())
        .withColumn("publisher_id", zero("publisher_id"))
    )
    q = F.percentile_approx("bid", [0.5, 0.95], QUANTILE_ACCURACY)
    out = clicks.groupBy("publisher_id").agg(F.count(F.lit(1)).alias("clicks"), q.alias("q"))
    return out.select(
        "publisher_id", "clicks", F.col("q")[0].alias("median_bid"), F.col("q")[1].alias("p95_bid")
    )


def approx_heavy_hitter_jobs(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Jobs taking at least ``min_share`` of all clicks, with their click counts.

    Per-job counts combine map-side, so a hot job costs one partial row per
    task; the total is a single scalar brought to the driver for the cut-off.
    """
    clicks = read_tracking(spark, data_dir).where(
        (F.col("custom_track") == "click") & F.col("job_id").isNotNull()
    )
    per_job = clicks.groupBy("job_id").agg(F.count(F.lit(1)).alias("clicks_estimate"))
    total = per_job.agg(F.sum("clicks_estimate")).first()[0] or 0
    return per_job.where(F.col("clicks_estimate") >= F.lit(min_share * total)).select(
        "job_id", "clicks_estimate", (F.col("clicks_estimate") / F.lit(float(max(total, 1)))).alias("share_estimate")
    )
