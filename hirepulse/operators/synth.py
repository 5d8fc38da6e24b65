"""Seeded synthesis of tracking events from the dimension tables.

Every random choice is a hash of (seed, row id, field), so the output depends
only on the seed and the requested size, never on partitioning or task
retries. Key pools are indexed densely by content and sampled with an
equi-join on the drawn index, so nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirepulse.functions.timeuuid import timestamp_to_timeuuid

# Event mix of generated traffic: type -> weight.
EVENT_MIX = {"click": 70, "conversion": 10, "qualified": 10, "unqualified": 10}

_TWO32 = 1 << 32
# Target rows per bucket when numbering a pool.
_BUCKET_ROWS = 1_000_000


def uniform(seed: int, field: str, row: str = "row_id") -> Column:
    """A uniform draw in [0, 1) from the hash of (seed, row id, field)."""
    h = F.xxhash64(F.lit(seed), F.col(row), F.lit(field))
    return F.pmod(h, F.lit(_TWO32)).cast("double") / F.lit(float(_TWO32))


def draw_index(seed: int, field: str, size: int, row: str = "row_id") -> Column:
    """A uniform integer in [0, size) from the hash of (seed, row id, field)."""
    h = F.xxhash64(F.lit(seed), F.col(row), F.lit(field))
    return F.pmod(h, F.lit(max(size, 1)))


def assign_weighted_category(
    df: DataFrame, seed: int, weights: Mapping[str, int] = EVENT_MIX, bid_values: int = 2
) -> DataFrame:
    """Add ``custom_track`` drawn with ``weights`` and a uniform integer ``bid`` in [0, bid_values)."""
    total = float(sum(weights.values()))
    u = uniform(seed, "custom_track")
    choice, upper = None, 0.0
    for name, w in weights.items():
        upper += w / total
        cond = u < F.lit(upper)
        choice = F.when(cond, F.lit(name)) if choice is None else choice.when(cond, F.lit(name))
    choice = choice.otherwise(F.lit(list(weights)[-1]))
    bid = F.pmod(F.xxhash64(F.lit(seed), F.col("row_id"), F.lit("bid")), F.lit(bid_values)).cast("double")
    return df.withColumn("custom_track", choice).withColumn("bid", bid)


def index_pool(pool: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Number a pool 0..n-1 by content order; returns ``(pool with idx, n)``.

    Rows are spread over hash buckets of about a million rows; each bucket is
    numbered by a window and shifted by the sizes of the buckets before it, so
    no window holds the whole pool.
    """
    n = pool.count()
    buckets = max(1, n // _BUCKET_ROWS + 1)
    b = pool.withColumn("_b", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_b", "_off")
    numbered = b.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(*order)) - 1)
    out = numbered.join(F.broadcast(offsets), "_b").withColumn("idx", F.col("_off") + F.col("_r"))
    return out.drop("_b", "_off", "_r"), n


def sample_from_pool(df: DataFrame, pool: DataFrame, value: str, out: str, seed: int, order: list[str]) -> DataFrame:
    """Draw ``out`` for each row of ``df`` uniformly, with replacement, from ``pool[value]``."""
    indexed, n = index_pool(pool, order)
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("long"))
    keyed = df.withColumn("_idx", draw_index(seed, out, n))
    side = indexed.select(F.col("idx").alias("_idx"), F.col(value).alias(out))
    return keyed.join(side, "_idx").drop("_idx")


def job_key_pools(job: DataFrame) -> dict[str, DataFrame]:
    """Pools of job, campaign and group keys, repeats kept; each row carries its source job id."""
    return {
        "job": job.select(F.col("id").alias("value"), F.col("id").alias("src")),
        "campaign": job.where(F.col("campaign_id").isNotNull()).select(
            F.col("campaign_id").alias("value"), F.col("id").alias("src")
        ),
        "group": job.where(F.col("group_id").isNotNull()).select(
            F.col("group_id").cast("long").alias("value"), F.col("id").alias("src")
        ),
    }


def sample_dimension_keys(rows: DataFrame, job: DataFrame, publishers: DataFrame, seed: int) -> DataFrame:
    """Draw job, campaign, group and publisher keys independently for each row."""
    pools = job_key_pools(job)
    out = rows
    for name, column in (("job", "job_id"), ("campaign", "campaign_id"), ("group", "group_id")):
        out = sample_from_pool(out, pools[name], "value", column, seed, ["src", "value"])
    pubs = publishers.select(F.col("id").alias("value")).distinct()
    return sample_from_pool(out, pubs, "value", "publisher_id", seed, ["value"])


def generate_tracking_events(
    spark: SparkSession, job: DataFrame, publishers: DataFrame, n: int, seed: int,
    start: str, span_seconds: int, node_offset: int = 0,
) -> DataFrame:
    """``n`` tracking rows with seeded types, bids, keys and times in ``[start, start + span)``.

    Each event gets a version-1 UUID of its time with ``row_id + node_offset``
    in the node field, and a stored ``ts`` equal to its time cut to the second.
    """
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    rows = assign_weighted_category(rows, seed)
    rows = sample_dimension_keys(rows, job, publishers, seed)
    offset_us = (uniform(seed, "time") * F.lit(span_seconds * 1_000_000.0)).cast("long")
    event_ts = F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + offset_us)
    rows = rows.withColumn("event_ts", event_ts)
    return rows.select(
        timestamp_to_timeuuid("event_ts", F.col("row_id") + F.lit(node_offset)).alias("create_time"),
        F.date_trunc("second", "event_ts").alias("ts"),
        "bid", "job_id", "campaign_id", "custom_track", "group_id", "publisher_id",
    )
