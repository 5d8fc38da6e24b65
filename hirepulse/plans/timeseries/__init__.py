"""Running totals, rolling windows, spikes, rankings and budget tracking.

Window functions run over pre-aggregated rows (one per key and hour or day),
so a window partition is bounded by the number of time buckets, never by the
number of raw events of a hot job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirepulse.functions.timeuuid import (
    date_of_seconds,
    floor_div,
    timeuuid_ticks,
)
from hirepulse.plans.reports import bid0, decoded, zero
from hirepulse.session import new_folder, use_utc
from hirepulse.sources.tables import read_dimension

_UNBOUNDED = Window.unboundedPreceding


def _hour_index() -> F.Column:
    return floor_div(F.col("event_secs"), 3600)


def _hour_start(idx: str = "hour_idx") -> F.Column:
    return F.timestamp_seconds(F.col(idx) * F.lit(3600))


def campaign_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly click spend per campaign and its running total, for pacing charts."""
    hourly = (
        decoded(spark, data_dir, ["click"])
        .select(zero("campaign_id"), _hour_index().alias("hour_idx"), "bid")
        .groupBy("campaign_id", "hour_idx")
        .agg(F.sum(bid0()).alias("spend"), F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("campaign_id").orderBy("hour_idx").rowsBetween(_UNBOUNDED, 0)
    return hourly.select(
        "campaign_id", _hour_start().alias("hour_start"), "spend", "clicks",
        F.sum("spend").over(w).alias("running_spend"),
    )


def rolling_24h_job_spend(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Per job and clicked hour: that hour's spend and the trailing ``hours`` spend and clicks."""
    hourly = (
        decoded(spark, data_dir, ["click"])
        .select(zero("job_id"), _hour_index().alias("hour_idx"), "bid")
        .groupBy("job_id", "hour_idx")
        .agg(F.sum(bid0()).alias("spend"), F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("job_id").orderBy("hour_idx").rangeBetween(-(hours - 1), 0)
    return hourly.select(
        "job_id", _hour_start().alias("hour_start"), "spend",
        F.sum("spend").over(w).alias("spend_24h"), F.sum("clicks").over(w).alias("clicks_24h"),
    )


def job_click_spikes(
    spark: SparkSession, data_dir: str, min_clicks: int = 10, lookback_hours: int = 24, factor: float = 3.0
) -> DataFrame:
    """Hours where a job's clicks reach ``min_clicks`` and ``factor`` times its recent mean.

    The baseline is the mean over the ``lookback_hours`` hours before, with
    hours without clicks counting as 0.
    """
    hourly = (
        decoded(spark, data_dir, ["click"])
        .where(F.col("job_id").isNotNull())
        .groupBy("job_id", _hour_index().alias("hour_idx"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("job_id").orderBy("hour_idx").rangeBetween(-lookback_hours, -1)
    baseline = F.coalesce(F.sum("clicks").over(w), F.lit(0)) / F.lit(float(lookback_hours))
    out = hourly.withColumn("baseline", baseline)
    return out.where(
        (F.col("clicks") >= min_clicks) & (F.col("clicks") >= F.lit(factor) * F.col("baseline"))
    ).select("job_id", _hour_start().alias("hour_start"), "clicks", "baseline")


def top_k_per_group(
    df: DataFrame, group: str, order: list[F.Column], k: int, spread_by: str, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order`` (a total order), ranked 1..k.

    Two rounds: the top ``k`` within each (group, hash bucket of ``spread_by``),
    then the top ``k`` of those per group. Rank windows never hold more than
    ``buckets * k`` rows of one group, however many rows the group has.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    pre = df.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).drop("_bucket", "_r")


def money(amount: F.Column) -> F.Column:
    """An amount as a decimal, so that sums are exact and equal sums tie."""
    return amount.cast("decimal(20,6)")


def top_jobs_daily_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` jobs with the highest click spend on each day."""
    daily = (
        decoded(spark, data_dir, ["click"])
        .select(zero("job_id"), date_of_seconds(F.col("event_secs")).alias("Date"), "bid")
        .groupBy("Date", "job_id")
        .agg(F.sum(money(bid0())).alias("spend"), F.count(F.lit(1)).alias("clicks"))
    )
    order = [F.desc("spend"), F.desc("clicks"), F.asc("job_id")]
    top = top_k_per_group(daily, "Date", order, k, "job_id")
    return top.select("Date", "rank", "job_id", F.col("spend").cast("double").alias("spend"), "clicks")


def company_weekly_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week click spend per owning company (weeks start on Monday, UTC)."""
    use_utc(spark)
    week = F.to_date(F.date_trunc("week", F.timestamp_seconds("event_secs")))
    per_job = (
        decoded(spark, data_dir, ["click"])
        .where(F.col("job_id").isNotNull())
        .groupBy("job_id", week.alias("week_start"))
        .agg(F.sum(bid0()).alias("spend"), F.count(F.lit(1)).alias("clicks"))
    )
    owners = read_dimension(spark, data_dir, "job").select(F.col("id").alias("job_id"), "company_id")
    weekly = (
        per_job.join(owners, "job_id")
        .where(F.col("company_id").isNotNull())
        .groupBy("company_id", "week_start")
        .agg(F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"))
    )
    w = Window.partitionBy("company_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub("week_start", 7), F.lag("spend").over(w)).otherwise(F.lit(0.0))
    return weekly.withColumn("prev_spend", prev).select(
        "company_id", "week_start", "spend", "clicks", "prev_spend",
        (F.col("spend") - F.col("prev_spend")).alias("change"),
    )


def group_budget_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job group's budget against the click spend tracked for it."""
    spent = (
        decoded(spark, data_dir, ["click"])
        .where(F.col("group_id").isNotNull())
        .groupBy("group_id")
        .agg(F.sum(bid0()).alias("spend"), F.count(F.lit(1)).alias("clicks"))
    )
    groups = read_dimension(spark, data_dir, "job_group").select(
        F.col("id").alias("group_id"), "company_id", "campaign_id", "budget_group"
    )
    out = groups.join(spent, "group_id", "left").fillna({"spend": 0.0, "clicks": 0})
    budget = F.col("budget_group")
    return out.select(
        "group_id", "company_id", "campaign_id", "budget_group", "spend", "clicks",
        (budget - F.col("spend")).alias("remaining"),
        F.when(budget.isNotNull(), F.col("spend") > budget).alias("over_budget"),
    )


def group_budget_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each group whose total click spend exceeds its budget, the click that first took it over.

    Clicks are ordered per group by 100 ns event time, then lower-cased
    ``create_time``, then stored ``ts`` (nulls last). The crossing is located
    top-down so that no window ever spans a whole group's history: hourly
    totals and running maxima find the hour, per-second totals inside that hour
    find the second, and only that second's clicks are ordered individually.
    Running maxima (not just totals) keep the search exact when negative bids
    make the running spend dip.
    """
    ticks = timeuuid_ticks("create_time")
    groups = (
        read_dimension(spark, data_dir, "job_group")
        .where(F.col("budget_group").isNotNull())
        .select(F.col("id").alias("group_id"), money(F.col("budget_group")).alias("budget_group"))
        .dropDuplicates(["group_id"])
    )
    clicks = (
        decoded(spark, data_dir, ["click"])
        .join(groups, "group_id")
        .select(
            "group_id", "budget_group", F.col("event_secs").alias("sec"),
            floor_div(F.col("event_secs"), 3600).alias("hour"),
            ticks.alias("ticks"), F.lower("create_time").alias("ct"), "ts", money(bid0()).alias("bid"),
        )
    )
    # Level 1: order clicks within one second of one group.
    in_sec = Window.partitionBy("group_id", "sec").orderBy(
        "ticks", "ct", F.asc_nulls_last("ts"), "bid"
    ).rowsBetween(_UNBOUNDED, 0)
    clicks = clicks.withColumn("run_sec", F.sum("bid").over(in_sec)).withColumn(
        "n_sec", F.count(F.lit(1)).over(in_sec)
    )
    # Both later levels read these rows: write them once to the shared folder.
    staged = new_folder(spark, "staging/budget_clicks")
    clicks.write.parquet(staged)
    clicks = spark.read.parquet(staged)
    secs = clicks.groupBy("group_id", "budget_group", "hour", "sec").agg(
        F.sum("bid").alias("sec_total"), F.max("run_sec").alias("sec_peak"), F.count(F.lit(1)).alias("sec_n")
    )
    # Level 2: seconds within one hour.
    before = Window.partitionBy("group_id", "hour").orderBy("sec").rowsBetween(_UNBOUNDED, -1)
    secs = secs.withColumn("pre_sec", F.coalesce(F.sum("sec_total").over(before), F.lit(0))).withColumn(
        "pre_sec_n", F.coalesce(F.sum("sec_n").over(before), F.lit(0))
    )
    hours = secs.groupBy("group_id", "budget_group", "hour").agg(
        F.sum("sec_total").alias("hour_total"),
        F.max(F.col("pre_sec") + F.col("sec_peak")).alias("hour_peak"),
        F.sum("sec_n").alias("hour_n"),
    )
    # Level 3: hours within the group.
    before_h = Window.partitionBy("group_id").orderBy("hour").rowsBetween(_UNBOUNDED, -1)
    hours = hours.withColumn("pre_hour", F.coalesce(F.sum("hour_total").over(before_h), F.lit(0))).withColumn(
        "pre_hour_n", F.coalesce(F.sum("hour_n").over(before_h), F.lit(0))
    )
    spent = Window.partitionBy("group_id")
    crossing_hour = (
        hours.withColumn("total", F.sum("hour_total").over(spent))
        .where(F.col("total") > F.col("budget_group"))
        .where(F.col("pre_hour") + F.col("hour_peak") > F.col("budget_group"))
        .groupBy("group_id")
        .agg(F.min(F.struct("hour", "pre_hour", "pre_hour_n")).alias("h"))
        .select("group_id", "h.hour", "h.pre_hour", "h.pre_hour_n")
    )
    crossing_sec = (
        secs.join(crossing_hour, ["group_id", "hour"])
        .where(F.col("pre_hour") + F.col("pre_sec") + F.col("sec_peak") > F.col("budget_group"))
        .groupBy("group_id")
        .agg(F.min(F.struct("sec", "pre_hour", "pre_hour_n", "pre_sec", "pre_sec_n")).alias("s"))
        .select("group_id", "s.*")
    )
    spend_at = F.col("pre_hour") + F.col("pre_sec") + F.col("run_sec")
    first = (
        clicks.join(crossing_sec, ["group_id", "sec"])
        .where(spend_at > F.col("budget_group"))
        .groupBy("group_id", "budget_group")
        .agg(F.min(F.struct("n_sec", spend_at.alias("spend"), "sec", "pre_hour_n", "pre_sec_n")).alias("c"))
    )
    return first.select(
        "group_id", F.col("budget_group").cast("double").alias("budget_group"),
        F.timestamp_seconds("c.sec").alias("exhausted_at"),
        F.col("c.spend").cast("double").alias("spend_at_exhaustion"),
        (F.col("c.pre_hour_n") + F.col("c.pre_sec_n") + F.col("c.n_sec") - 1).alias("clicks_before"),
    )


__all__ = [
    "campaign_cumulative_spend", "rolling_24h_job_spend", "job_click_spikes", "top_jobs_daily_spend",
    "company_weekly_spend_change", "group_budget_utilization", "group_budget_exhaustion",
]


def group_budget_pacing(spark: SparkSession, data_dir: str, trailing_days: int = 7) -> DataFrame:
    """Each job group's spend so far, recent daily run rate and projected budget exhaustion.

    Clicks are version-1 UUID events of type ``click`` (null bids as 0),
    attributed by tracked ``group_id``. ``as_of`` is the latest click date in
    the data. ``run_rate`` is the group's click spend over the ``trailing_days``
    days ending at ``as_of``, per day. ``days_left`` is the remaining budget
    over the run rate (0 once the budget is spent; null without a budget or
    without recent spend), and ``projected_exhaustion`` is ``as_of`` plus
    ``days_left`` rounded up (after rounding to 9 decimals). One row per job group.
    """
    daily = (
        decoded(spark, data_dir, ["click"])
        .where(F.col("group_id").isNotNull())
        .select("group_id", date_of_seconds(F.col("event_secs")).alias("Date"), bid0().alias("bid"))
        .groupBy("group_id", "Date")
        .agg(F.sum("bid").alias("spend"))
    )
    as_of = daily.agg(F.max("Date")).first()[0]
    recent = F.col("Date") > F.date_sub(F.lit(as_of), trailing_days) if as_of else F.lit(False)
    per_group = daily.groupBy("group_id").agg(
        F.sum("spend").alias("spend_to_date"),
        F.sum(F.when(recent, F.col("spend")).otherwise(F.lit(0))).alias("recent_spend"),
    )
    groups = read_dimension(spark, data_dir, "job_group").select(F.col("id").alias("group_id"), "budget_group")
    out = groups.join(per_group, "group_id", "left").fillna({"spend_to_date": 0.0, "recent_spend": 0.0})
    run_rate = F.col("recent_spend") / F.lit(float(trailing_days))
    remaining = F.col("budget_group") - F.col("spend_to_date")
    days_left = (
        F.when(F.col("budget_group").isNull(), F.lit(None))
        .when(remaining <= 0, F.lit(0))
        .when(run_rate > 0, remaining / run_rate)
    )
    out = out.select(
        "group_id", "budget_group", "spend_to_date", run_rate.alias("run_rate"),
        remaining.alias("remaining"), days_left.cast("double").alias("days_left"),
    )
    # rounded first, so a float sum landing a hair above a whole day does not add a day
    whole_days = F.ceil(F.round("days_left", 9)).cast("int")
    exhaustion = F.date_add(F.lit(as_of).cast("date"), whole_days) if as_of else F.lit(None)
    return out.withColumn("as_of", F.lit(as_of).cast("date")).withColumn(
        "projected_exhaustion", F.when(F.col("days_left").isNotNull(), exhaustion).cast("date")
    )


def publisher_feed_outages(spark: SparkSession, data_dir: str, min_expected: float = 5) -> DataFrame:
    """Stretches without any event of a publisher in which it usually sends at least ``min_expected``.

    What is usual is the publisher's average for each hour of the day, from its first event to
    the latest of any publisher. Hours in which it never sends add nothing, so a quiet night is
    no outage. ``ongoing`` outages last until the latest event. A silence costs one row and 24
    hours of the day, however long it is.
    """
    use_utc(spark)
    stage = new_folder(spark, "stages/publisher_hours")
    events = decoded(spark, data_dir).where(F.col("publisher_id").isNotNull())
    events.groupBy("publisher_id", _hour_index().alias("hour_idx")).agg(F.count(F.lit(1)).alias("events")).write.parquet(stage)
    hourly = spark.read.parquet(stage)
    end = (hourly.agg(F.max("hour_idx")).first()[0] or 0) + 1

    daytime = F.pmod("hour_idx", F.lit(24))
    usual = hourly.groupBy("publisher_id", daytime.alias("daytime")).agg(F.sum("events").alias("events"), F.min("hour_idx").alias("first")).groupBy("publisher_id").agg(
        F.min("first").alias("first"), F.collect_list(F.struct("daytime", "events")).alias("usual")
    )
    following = F.lead("hour_idx", 1, end).over(Window.partitionBy("publisher_id").orderBy("hour_idx"))
    silences = hourly.select("publisher_id", (F.col("hour_idx") + 1).alias("start"), following.alias("stop")).where("start < stop")
    # hours from a to b that fall on one hour of the day
    among = lambda a, b, hour: floor_div(b - 1 - hour, 24) - floor_div(a - 1 - hour, 24)
    expected = F.aggregate("usual", F.lit(0.0), lambda total, u: total + u["events"] * among(F.col("start"), F.col("stop"), u["daytime"]) / among(F.col("first"), F.lit(end), u["daytime"]))
    return (
        silences.join(usual, "publisher_id")
        .select(
            "publisher_id", _hour_start("start").alias("started_at"), (F.col("stop") - F.col("start")).alias("hours"),
            expected.alias("expected_events"), (F.col("stop") == end).alias("ongoing"),
        )
        .where(F.round("expected_events", 3) >= min_expected)
    )
