"""Data-quality jobs: what the hourly fact drops, zeroes or double counts.

Each check aggregates the raw events first and joins dimensions afterwards,
so joins see one row per job or publisher instead of one row per event and a
hot job never concentrates raw events in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirepulse.functions.timeuuid import (
    date_of_seconds,
    floor_div,
    hour_of_seconds,
    is_timeuuid,
    timeuuid_unix_seconds_unchecked,
)
from hirepulse.operators.events import is_recognised_type, quarantine_reason
from hirepulse.schemas import TRACKING, TRACKING_COLUMNS
from hirepulse.session import new_folder
from hirepulse.sources.staging import write_tagged
from hirepulse.sources.tables import read_dimension, read_tracking

# Issues counted by the quality report, in report order.
QUALITY_ISSUES = (
    "bad_create_time", "null_ts", "null_bid", "negative_bid", "null_job_id",
    "null_publisher_id", "null_campaign_id", "null_group_id", "unrecognised_type",
)


def _valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a version-1 UUID and their whole event second ``event_secs``."""
    return read_tracking(spark, data_dir).where(is_timeuuid("create_time")).withColumn(
        "event_secs", timeuuid_unix_seconds_unchecked("create_time")
    )


def _bid0() -> F.Column:
    return F.coalesce(F.col("bid"), F.lit(0.0))


def _click_spend() -> F.Column:
    return F.sum(F.when(F.col("custom_track") == "click", _bid0()).otherwise(F.lit(0.0)))


def tracking_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine rows: how many events have each defect, and their share of all events."""
    t = read_tracking(spark, data_dir)
    checks = {
        "bad_create_time": ~is_timeuuid("create_time"),
        "null_ts": F.col("ts").isNull(),
        "null_bid": F.col("bid").isNull(),
        "negative_bid": F.coalesce(F.col("bid") < 0, F.lit(False)),
        "null_job_id": F.col("job_id").isNull(),
        "null_publisher_id": F.col("publisher_id").isNull(),
        "null_campaign_id": F.col("campaign_id").isNull(),
        "null_group_id": F.col("group_id").isNull(),
        "unrecognised_type": ~is_recognised_type(),
    }
    counts = t.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(checks[k]).alias(k) for k in QUALITY_ISSUES])
    long = counts.unpivot("_all", list(QUALITY_ISSUES), "issue", "rows")
    return long.select(
        "issue", "rows", F.try_divide(F.col("rows").cast("double"), F.col("_all")).alias("share")
    )


def quarantine_bad_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every event with the first rule it breaks and route it in one pass.

    The events are written once, split by route: ``route=quarantine`` holds
    the bad rows with their reason, ``route=clean`` the clean event table.
    Returns every row with its reason (null when clean).
    """
    out_dir = out_dir or new_folder(spark, "tables/quarantine_split")
    tagged = quarantine_reason(read_tracking(spark, data_dir)).withColumn(
        "route", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    write_tagged(tagged, out_dir, "route")
    schema = T.StructType(TRACKING.fields + [T.StructField("reason", T.StringType()), T.StructField("route", T.StringType())])
    return spark.read.schema(schema).parquet(out_dir).select(*TRACKING_COLUMNS, "reason")


def _min_by_arrival(c: str) -> F.Column:
    """Least value of ``c`` among the rows with the earliest non-null ts (nulls last)."""
    ordered = F.struct(
        F.col("ts").isNull().alias("a"), F.col("ts").alias("b"), F.col(c).isNull().alias("c"), F.col(c).alias("d")
    )
    return F.min(ordered).getField("d").alias(c)


def dedupe_tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event (``create_time`` compared in lower case), its first arrival.

    A single aggregation: each column is the minimum of (ts missing, ts, value
    missing, value), so partial aggregation collapses copies map-side however
    many copies one event has.
    """
    t = read_tracking(spark, data_dir).withColumn("create_time", F.lower("create_time"))
    others = [c for c in TRACKING_COLUMNS if c not in ("create_time", "ts")]
    out = t.groupBy("create_time").agg(
        F.min("ts").alias("ts"), *[_min_by_arrival(c) for c in others], F.count(F.lit(1)).alias("copies")
    )
    return out.select(*TRACKING_COLUMNS, "copies")


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once: copies, distinct versions and arrival spread.

    Exact copies are first collapsed by grouping on all eight columns (map-side
    combine), then grouped by ``create_time``.
    """
    t = read_tracking(spark, data_dir)
    versions = t.groupBy(*TRACKING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    out = versions.groupBy("create_time").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    spread = floor_div(F.unix_micros("last_ts") - F.unix_micros("first_ts"), 1_000_000)
    return out.where(F.col("copies") >= 2).select(
        "create_time", "copies", "distinct_versions", "first_ts", "last_ts", spread.alias("spread_seconds")
    )


def orphan_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events naming a job id that the job table does not have."""
    per_job = (
        read_tracking(spark, data_dir)
        .where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _click_spend().alias("spend"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    jobs = read_dimension(spark, data_dir, "job").select(F.col("id").alias("job_id"))
    return per_job.join(jobs, "job_id", "left_anti")


def dimension_mismatch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, events whose campaign or group differs from the job's current ones."""
    combos = read_tracking(spark, data_dir).where(F.col("job_id").isNotNull()).groupBy(
        "job_id", "campaign_id", "group_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    jobs = read_dimension(spark, data_dir, "job").select(
        F.col("id").alias("job_id"), F.col("campaign_id").alias("j_campaign"), F.col("group_id").alias("j_group")
    )
    joined = combos.join(jobs, "job_id")
    campaign_off = F.col("campaign_id").isNotNull() & ~F.col("campaign_id").eqNullSafe(F.col("j_campaign"))
    group_off = ~F.col("group_id").eqNullSafe(F.col("j_group"))
    out = joined.groupBy("job_id").agg(
        F.sum("n").alias("events"),
        F.sum(F.when(campaign_off, F.col("n")).otherwise(F.lit(0))).alias("campaign_mismatch"),
        F.sum(F.when(group_off, F.col("n")).otherwise(F.lit(0))).alias("group_mismatch"),
    )
    return out.where((F.col("campaign_mismatch") > 0) | (F.col("group_mismatch") > 0))


def unknown_publisher_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic from publishers that are unknown, inactive or not live."""
    daily = (
        _valid_events(spark, data_dir)
        .where(F.col("publisher_id").isNotNull())
        .withColumn("Date", date_of_seconds(F.col("event_secs")))
        .groupBy("publisher_id", "Date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("custom_track") == "click").alias("clicks"),
            _click_spend().alias("spend"),
        )
    )
    pubs = read_dimension(spark, data_dir, "master_publisher").select(
        F.col("id").alias("publisher_id"), "is_active", "publisher_status", F.lit(True).alias("known")
    )
    joined = daily.join(pubs, "publisher_id", "left")
    status = (
        F.when(F.col("known").isNull(), F.lit("unknown"))
        .when(F.col("is_active") == 0, F.lit("inactive"))
        .when((F.col("is_active") == 1) & ~F.col("publisher_status").eqNullSafe(F.lit(1)), F.lit("not_live"))
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "publisher_id", "Date", "status", "events", "clicks", "spend"
    )


def bid_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher, clicks bid below its minimum or above its maximum bid.

    Clicks are first counted per (publisher, bid value), so the join with the
    publisher table sees a handful of rows per publisher.
    """
    per_bid = (
        read_tracking(spark, data_dir)
        .where((F.col("custom_track") == "click") & F.col("bid").isNotNull())
        .groupBy("publisher_id", "bid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pubs = read_dimension(spark, data_dir, "master_publisher").select(
        F.col("id").alias("publisher_id"), "min_bid", "max_bid"
    )
    joined = per_bid.join(pubs, "publisher_id")
    return joined.groupBy("publisher_id").agg(
        F.first("min_bid").alias("min_bid"),
        F.first("max_bid").alias("max_bid"),
        F.sum("n").alias("clicks"),
        F.sum(F.when(F.col("bid") < F.col("min_bid"), F.col("n")).otherwise(F.lit(0))).alias("below"),
        F.sum(F.when(F.col("bid") > F.col("max_bid"), F.col("n")).otherwise(F.lit(0))).alias("above"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_seconds: int = 300) -> DataFrame:
    """Per event day: events, late arrivals, late share, greatest lag, day crossings."""
    ev = _valid_events(spark, data_dir).where(F.col("ts").isNotNull())
    ts_secs = floor_div(F.unix_micros("ts"), 1_000_000)
    ev = ev.withColumn("lag", ts_secs - F.col("event_secs")).withColumn(
        "Date", date_of_seconds(F.col("event_secs"))
    )
    out = ev.groupBy("Date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(date_of_seconds(ts_secs) > F.col("Date")).alias("crossed_day"),
    )
    return out.select(
        "Date", "events", "late", (F.col("late") / F.col("events")).alias("late_share"),
        "max_lag_seconds", "crossed_day",
    )


def event_hour_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: events, and those stored in a different hour than they happened."""
    ev = _valid_events(spark, data_dir).where(F.col("ts").isNotNull())
    ts_hour = floor_div(floor_div(F.unix_micros("ts"), 1_000_000), 3600)
    shifted = ts_hour != floor_div(F.col("event_secs"), 3600)
    return (
        ev.withColumn("Date", date_of_seconds(F.col("event_secs")))
        .withColumn("Hour", hour_of_seconds(F.col("event_secs")))
        .groupBy("Date", "Hour")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(shifted).alias("shifted"))
    )


def publisher_latency_profile(spark: SparkSession, data_dir: str, late_after_seconds: int = 300) -> DataFrame:
    """Per publisher: how long its events take to reach the store.

    Over events with a version-1 UUID and a stored ``ts`` (null publisher as
    0): the count, the median and 95th-percentile lag in whole seconds
    (approximate, rank error at most 1/10000 of the count), the greatest lag
    and the share arriving more than ``late_after_seconds`` late. Feeds that
    deliver late are the ones whose hours keep changing after a batch ran.
    """
    ev = _valid_events(spark, data_dir).where(F.col("ts").isNotNull())
    lag = floor_div(F.unix_micros("ts"), 1_000_000) - F.col("event_secs")
    per_pub = ev.select(
        F.coalesce(F.col("publisher_id"), F.lit(0).cast("long")).alias("publisher_id"), lag.alias("lag")
    ).groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag", [0.5, 0.95], 10_000).alias("q"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late"),
    )
    return per_pub.select(
        "publisher_id", "events",
        F.col("q")[0].alias("median_lag_seconds"), F.col("q")[1].alias("p95_lag_seconds"),
        "max_lag_seconds", (F.col("late") / F.col("events")).alias("late_share"),
    )
