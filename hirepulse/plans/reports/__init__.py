"""Dashboard reports over events and the hiring dimensions.

Events are aggregated to the report's grain (or to a job/publisher grain)
before any dimension join, so a join handles one row per job and day rather
than one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirepulse.functions.text import text_key
from hirepulse.functions.timeuuid import (
    date_of_seconds,
    floor_div,
    hour_of_seconds,
    is_timeuuid,
    timeuuid_unix_seconds_unchecked,
)
from hirepulse.schemas import EVENT_TYPES
from hirepulse.session import use_utc
from hirepulse.sources.tables import read_dimension, read_tracking


def decoded(spark: SparkSession, data_dir: str, types=None) -> DataFrame:
    """Events with a version-1 UUID (optionally of given types), plus ``event_secs``."""
    t = read_tracking(spark, data_dir)
    cond = is_timeuuid("create_time")
    if types is not None:
        cond = F.col("custom_track").isin(list(types)) & cond
    return t.where(cond).withColumn("event_secs", timeuuid_unix_seconds_unchecked("create_time"))


def zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)


def bid0() -> F.Column:
    return F.coalesce(F.col("bid"), F.lit(0.0))


def funnel_aggs() -> list[F.Column]:
    """Click spend and the four per-type counts."""
    click = F.col("custom_track") == "click"
    return [
        F.sum(F.when(click, bid0()).otherwise(F.lit(0.0))).alias("spend"),
        F.count_if(click).alias("clicks"),
        F.count_if(F.col("custom_track") == "conversion").alias("conversion"),
        F.count_if(F.col("custom_track") == "qualified").alias("qualified"),
        F.count_if(F.col("custom_track") == "unqualified").alias("unqualified"),
    ]


def sum_funnel() -> list[F.Column]:
    return [F.sum(c).alias(c) for c in ("spend", "clicks", "conversion", "qualified", "unqualified")]


def with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("Date", date_of_seconds(F.col("event_secs")))


def _jobs(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_dimension(spark, data_dir, "job").select(F.col("id").alias("job_id"), *cols)


def inactive_job_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clicks and spend still tracked for jobs marked inactive."""
    daily = with_date(decoded(spark, data_dir, ["click"])).groupBy("job_id", "Date").agg(
        F.count(F.lit(1)).alias("clicks"), F.sum(bid0()).alias("spend")
    )
    inactive = _jobs(spark, data_dir, "is_active", "last_modified_date").where(F.col("is_active") == 0)
    return daily.join(inactive, "job_id").select(
        "job_id", "Date", "clicks", "spend", "last_modified_date"
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher's clicks and spend by UTC hour of day, with its share of clicks."""
    per_hour = (
        decoded(spark, data_dir, ["click"])
        .select(zero("publisher_id"), hour_of_seconds(F.col("event_secs")).alias("hour_of_day"), "bid")
        .groupBy("publisher_id", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("clicks"), F.sum(bid0()).alias("spend"))
    )
    total = F.sum("clicks").over(Window.partitionBy("publisher_id"))
    return per_hour.withColumn("share", F.col("clicks") / total)


def event_type_daily_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per recognised type, other types and missing types."""
    ev = with_date(decoded(spark, data_dir))
    known = F.col("custom_track").isin(list(EVENT_TYPES))
    return ev.groupBy("Date").agg(
        *[F.count_if(F.col("custom_track") == t).alias(t) for t in EVENT_TYPES],
        F.count_if(F.col("custom_track").isNotNull() & ~known).alias("other"),
        F.count_if(F.col("custom_track").isNull()).alias("missing"),
    )


def spend_rollup_publisher_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click spend per publisher and campaign, publisher subtotals and a grand total.

    Clicks are reduced to (publisher, campaign) pairs first, so the rollup
    expands pair rows rather than raw events.
    """
    pairs = (
        decoded(spark, data_dir, ["click"])
        .select(zero("publisher_id"), zero("campaign_id"), "bid")
        .groupBy("publisher_id", "campaign_id")
        .agg(F.sum(bid0()).alias("spend"), F.count(F.lit(1)).alias("clicks"))
    )
    rolled = pairs.rollup("publisher_id", "campaign_id").agg(
        F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "publisher_id", "campaign_id", "spend", "clicks")


def job_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per job over the whole period, with conversion rate and qualified share."""
    per_job = (
        decoded(spark, data_dir, EVENT_TYPES)
        .withColumn("job_id", zero("job_id"))
        .groupBy("job_id")
        .agg(*funnel_aggs()[1:])
    )
    return per_job.select(
        "job_id", "clicks", "conversion", "qualified", "unqualified",
        F.when(F.col("clicks") > 0, F.col("conversion") / F.col("clicks")).alias("conversion_rate"),
        F.when(
            F.col("qualified") + F.col("unqualified") > 0,
            F.col("qualified") / (F.col("qualified") + F.col("unqualified")),
        ).alias("qualified_share"),
    )


def job_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: first and last event time, events, distinct active hours, known job or not."""
    per_hour = (
        decoded(spark, data_dir)
        .where(F.col("job_id").isNotNull())
        .withColumn("hour_idx", floor_div(F.col("event_secs"), 3600))
        .groupBy("job_id", "hour_idx")
        .agg(F.count(F.lit(1)).alias("n"), F.min("event_secs").alias("lo"), F.max("event_secs").alias("hi"))
    )
    per_job = per_hour.groupBy("job_id").agg(
        F.timestamp_seconds(F.min("lo")).alias("first_event"),
        F.timestamp_seconds(F.max("hi")).alias("last_event"),
        F.sum("n").alias("events"),
        F.count(F.lit(1)).alias("active_hours"),
    )
    known = _jobs(spark, data_dir).withColumn("in_job_table", F.lit(True)).dropDuplicates(["job_id"])
    return per_job.join(known, "job_id", "left").select(
        "job_id", "first_event", "last_event", "events", "active_hours",
        F.coalesce(F.col("in_job_table"), F.lit(False)).alias("in_job_table"),
    )


def active_jobs_per_publisher_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct jobs and events per publisher and day, counted exactly.

    Two-level aggregation: (publisher, day, job) first, then (publisher, day);
    each level combines map-side, so no exact distinct set is held per group.
    """
    per_job = (
        with_date(decoded(spark, data_dir, EVENT_TYPES))
        .withColumn("publisher_id", zero("publisher_id"))
        .groupBy("publisher_id", "Date", "job_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_job.groupBy("publisher_id", "Date").agg(
        F.count("job_id").alias("jobs"), F.sum("n").alias("events")
    )


def publisher_company_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click spend and funnel counts per publisher and owning company, with names."""
    per_job = decoded(spark, data_dir, EVENT_TYPES).groupBy("publisher_id", "job_id").agg(*funnel_aggs())
    owners = _jobs(spark, data_dir, "company_id")
    by_company = (
        per_job.join(owners, "job_id", "left")
        .groupBy("publisher_id", "company_id")
        .agg(*sum_funnel())
    )
    pubs = read_dimension(spark, data_dir, "master_publisher").select(
        F.col("id").alias("publisher_id"), "publisher_name"
    )
    companies = read_dimension(spark, data_dir, "company").select(
        F.col("id").alias("company_id"), F.col("name").alias("company_name")
    )
    out = by_company.join(pubs, "publisher_id", "left").join(
        companies, "company_id", "left"
    )
    return out.select(
        "publisher_id", "company_id", "publisher_name", "company_name",
        "spend", "clicks", "conversion", "qualified", "unqualified",
    )


def publisher_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend, funnel counts, cost per click and conversion rate per publisher."""
    daily = (
        with_date(decoded(spark, data_dir, EVENT_TYPES))
        .withColumn("publisher_id", zero("publisher_id"))
        .groupBy("publisher_id", "Date")
        .agg(*funnel_aggs())
    )
    pubs = read_dimension(spark, data_dir, "master_publisher").select(
        F.col("id").alias("publisher_id"), "publisher_name"
    )
    has_clicks = F.col("clicks") > 0
    return daily.join(pubs, "publisher_id", "left").select(
        "publisher_id", "Date", "publisher_name", "spend", "clicks", "conversion", "qualified", "unqualified",
        F.when(has_clicks, F.col("spend") / F.col("clicks")).alias("cpc"),
        F.when(has_clicks, F.col("conversion") / F.col("clicks")).alias("conversion_rate"),
    )


def company_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend and funnel counts per owning company, with its active jobs."""
    per_job = with_date(decoded(spark, data_dir, EVENT_TYPES)).groupBy("job_id", "Date").agg(*funnel_aggs())
    owners = _jobs(spark, data_dir, "company_id")
    return (
        per_job.join(owners, "job_id", "left")
        .groupBy("company_id", "Date")
        .agg(*sum_funnel(), F.count("job_id").alias("jobs"))
    )


def publisher_share_of_job_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each job's clicks split across publishers."""
    pairs = (
        decoded(spark, data_dir, ["click"])
        .select(zero("job_id"), zero("publisher_id"))
        .groupBy("job_id", "publisher_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    job_clicks = F.sum("clicks").over(Window.partitionBy("job_id"))
    return pairs.withColumn("job_clicks", job_clicks).withColumn(
        "share", F.col("clicks") / F.col("job_clicks")
    )


def applications_vs_tracked_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and day: recorded applications against tracked qualified / unqualified events."""
    use_utc(spark)
    apps = (
        read_dimension(spark, data_dir, "application")
        .where(F.col("job_id").isNotNull())
        .groupBy("job_id", F.to_date("created_date").alias("Date"))
        .agg(F.count(F.lit(1)).alias("applications"))
    )
    tracked = (
        with_date(decoded(spark, data_dir, ["qualified", "unqualified"]))
        .where(F.col("job_id").isNotNull())
        .groupBy("job_id", "Date")
        .agg(
            F.count_if(F.col("custom_track") == "qualified").alias("tracked_qualified"),
            F.count_if(F.col("custom_track") == "unqualified").alias("tracked_unqualified"),
        )
    )
    joined = apps.join(tracked, ["job_id", "Date"], "full").fillna(
        0, ["applications", "tracked_qualified", "tracked_unqualified"]
    )
    gap = F.col("applications") - F.col("tracked_qualified") - F.col("tracked_unqualified")
    return joined.select(
        "job_id", "Date", "applications", "tracked_qualified", "tracked_unqualified", gap.alias("gap")
    )


def company_application_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications by status per company, through the job each one is for."""
    per_job = (
        read_dimension(spark, data_dir, "application")
        .groupBy("job_id", "status")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_if(F.col("is_match") == 1).alias("matched"),
            F.count_if(F.col("is_rejected") == 1).alias("rejected"),
            F.sum("score").alias("score_sum"),
            F.count("score").alias("score_n"),
        )
    )
    owners = _jobs(spark, data_dir, "company_id").where(F.col("job_id").isNotNull())
    out = (
        per_job.join(owners, "job_id", "left")
        .groupBy("company_id", "status")
        .agg(
            F.sum("applications").alias("applications"), F.sum("matched").alias("matched"),
            F.sum("rejected").alias("rejected"), F.sum("score_sum").alias("score_sum"),
            F.sum("score_n").alias("score_n"),
        )
    )
    mean = F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n"))
    return out.select("company_id", "status", "applications", "matched", "rejected", mean.alias("mean_score"))


def company_job_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: its jobs, active jobs, jobs without a group, groups and group budget."""
    jobs = read_dimension(spark, data_dir, "job").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("is_active") == 1).alias("active_jobs"),
        F.count_if(F.col("group_id").isNull()).alias("jobs_without_group"),
    )
    groups = read_dimension(spark, data_dir, "job_group").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("budget_group").alias("total_budget")
    )
    companies = read_dimension(spark, data_dir, "company").select(F.col("id").alias("company_id"), "name")
    out = companies.join(jobs, "company_id", "left").join(groups, "company_id", "left")
    return out.select(
        "company_id", "name",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("jobs", "active_jobs", "jobs_without_group", "groups")],
        "total_budget",
    )


def title_demand_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and applications per normalised job title and country."""
    jobs = read_dimension(spark, data_dir, "job").select(F.col("id").alias("job_id"), "title", "country")
    # Titles repeat across jobs: normalise each distinct title once, then join the keys back.
    keys = jobs.select("title").distinct().withColumn("title_key", text_key("title"))
    jobs = jobs.join(keys, jobs["title"].eqNullSafe(keys["title"])).select(
        "job_id", "title_key", "country"
    )
    clicks = (
        read_tracking(spark, data_dir)
        .where(F.col("custom_track") == "click")
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    apps = read_dimension(spark, data_dir, "application").groupBy("job_id").agg(
        F.count(F.lit(1)).alias("applications")
    )
    per_job = jobs.join(clicks, "job_id", "left").join(apps, "job_id", "left")
    return per_job.groupBy("title_key", "country").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(F.sum("clicks"), F.lit(0).cast("long")).alias("clicks"),
        F.coalesce(F.sum("applications"), F.lit(0).cast("long")).alias("applications"),
    )


__all__ = [
    "inactive_job_traffic", "hour_of_day_profile", "event_type_daily_pivot",
    "spend_rollup_publisher_campaign", "job_funnel", "job_activity_span",
    "active_jobs_per_publisher_daily", "publisher_company_spend", "publisher_daily_summary",
    "company_daily_spend", "publisher_share_of_job_clicks", "applications_vs_tracked_funnel",
    "company_application_status", "company_job_inventory", "title_demand_by_country",
]


def job_group_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job group and UTC day, each job's clicks, spend and share of the group's clicks.

    Over click events with a version-1 UUID and a non-null group and job;
    repeats count and null bids count 0. A job taking most of a shared
    group's clicks is the one draining the group's budget. The share window
    runs over (group, day, job) rows, bounded by the jobs of one group.
    """
    per_job = (
        with_date(decoded(spark, data_dir, ["click"]))
        .where(F.col("group_id").isNotNull() & F.col("job_id").isNotNull())
        .groupBy("group_id", "Date", "job_id")
        .agg(F.count(F.lit(1)).alias("clicks"), F.sum(bid0()).alias("spend"))
    )
    group_clicks = F.sum("clicks").over(Window.partitionBy("group_id", "Date"))
    return per_job.withColumn("group_clicks", group_clicks).withColumn(
        "share", F.col("clicks") / F.col("group_clicks")
    )
