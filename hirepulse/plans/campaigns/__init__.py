"""Campaign pacing and results, the clicks behind applications, and click forecasts.

Clicks are reduced to one row per key and hour before anything is joined or sorted, so a
hot campaign, job or publisher costs as many rows as it has hours, not as it has clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirepulse.functions.text import is_form_template
from hirepulse.functions.timeuuid import GREGORIAN_OFFSET_TICKS, floor_div, timeuuid_ticks
from hirepulse.plans.reports import bid0, decoded, zero
from hirepulse.session import new_folder, use_utc
from hirepulse.sources.tables import read_dimension

#: A week of history counts for this much of the week after it.
FADING = 0.8
#: Weeks of history that the common weekly profile counts for beside a publisher's own hours.
PROFILE_WEEKS = 4
WEEK_HOURS = 168
HOUR_MICROS = 3_600_000_000


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows computed once and read back."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _hourly(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Click count and spend per key and hour; clicks without the key are left out."""
    clicks = decoded(spark, data_dir, ["click"]).where(F.col(key).isNotNull())
    return clicks.groupBy(key, floor_div(F.col("event_secs"), 3600).alias("hour_idx")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum(bid0()).alias("spend")
    )


def _day(idx: str = "day_idx") -> F.Column:
    return F.date_from_unix_date(F.col(idx).cast("int"))


def campaign_pacing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected end-of-day click spend of each campaign after every hour, against its budget for the day.

    A campaign's budget is spread evenly over its dates. A day's rows begin at its first
    clicked hour; the latest day ends with the hour of the latest click.
    """
    use_utc(spark)
    campaign = read_dimension(spark, data_dir, "campaign").select(
        F.col("id").alias("campaign_id"), "budget", F.to_date("start_date").alias("first_date"), F.to_date("end_date").alias("last_date")
    )
    hourly = _written(_hourly(spark, data_dir, "campaign_id").join(campaign, "campaign_id"), "stages/campaign_hours")
    latest = hourly.agg(F.max("hour_idx")).first()[0] or 0
    days = hourly.groupBy("campaign_id", "budget", "first_date", "last_date", floor_div(F.col("hour_idx"), 24).alias("day_idx")).agg(
        F.array_sort(F.collect_list(F.struct(F.pmod("hour_idx", F.lit(24)).cast("int").alias("hour"), "spend"))).alias("hours")
    )
    last_hour = F.least(F.lit(23), F.lit(latest) - F.col("day_idx") * 24).cast("int")
    rows = days.withColumn("Date", _day()).withColumn("Hour", F.explode(F.sequence(F.col("hours")[0]["hour"], last_hour)))
    so_far = F.aggregate(F.filter("hours", lambda h: h["hour"] <= F.col("Hour")), F.lit(0.0), lambda total, h: total + h["spend"])
    day_budget = F.when(
        F.col("Date").between(F.col("first_date"), F.col("last_date")), F.col("budget") / (F.datediff("last_date", "first_date") + 1)
    )
    return (
        rows.select("campaign_id", "Date", "Hour", so_far.alias("spend_so_far"), day_budget.alias("day_budget"))
        .withColumn("run_rate", F.col("spend_so_far") / (F.col("Hour") + 1))
        .withColumn("projected_spend", 24 * F.col("run_rate"))
        .select(
            "campaign_id", "Date", "Hour", "spend_so_far", "run_rate", "projected_spend", "day_budget",
            F.when(F.col("day_budget") != 0, F.col("projected_spend") / F.col("day_budget")).alias("budget_use"),
        )
    )


def campaign_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each campaign's budget bought: spend, spend outside its dates, clicks, applicants and their cost."""
    use_utc(spark)
    campaign = read_dimension(spark, data_dir, "campaign")
    dates = campaign.select(F.col("id").alias("campaign_id"), F.to_date("start_date").alias("first_date"), F.to_date("end_date").alias("last_date"))
    date = F.date_from_unix_date(floor_div(F.col("hour_idx"), 24).cast("int"))
    outside = F.coalesce(date < F.col("first_date"), F.lit(False)) | F.coalesce(date > F.col("last_date"), F.lit(False))
    bought = _hourly(spark, data_dir, "campaign_id").join(dates, "campaign_id").groupBy("campaign_id").agg(
        F.sum("spend").alias("spend"), F.sum(F.when(outside, F.col("spend")).otherwise(0.0)).alias("outside"), F.sum("clicks").alias("clicks")
    )
    jobs = read_dimension(spark, data_dir, "job").select(F.col("id").alias("job_id"), "campaign_id")
    applications = read_dimension(spark, data_dir, "application").where(~is_form_template()).select("job_id", "user_id").distinct()
    applicants = applications.join(jobs, "job_id").groupBy("campaign_id").agg(F.count_distinct("user_id").alias("applicants"))
    names = read_dimension(spark, data_dir, "company").select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    spend, applied = F.coalesce("spend", F.lit(0.0)), F.coalesce("applicants", F.lit(0).cast("long"))
    return (
        campaign.select(F.col("id").alias("campaign_id"), "company_id", "budget")
        .join(names, "company_id", "left").join(bought, "campaign_id", "left").join(applicants, "campaign_id", "left")
        .select(
            "campaign_id", "company_id", "company_name", "budget", spend.alias("spend"),
            F.coalesce("outside", F.lit(0.0)).alias("spend_outside_dates"), F.coalesce("clicks", F.lit(0).cast("long")).alias("clicks"),
            applied.alias("applicants"), F.when(F.col("budget") != 0, spend / F.col("budget")).alias("budget_used"),
            F.when(applied != 0, spend / applied).alias("cost_per_applicant"),
        )
    )


def application_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with the latest click on its job at or before it.

    Clicks and applications are lined up by time within one hour of one job. What the hour
    itself doesn't answer is carried over from the job's earlier hours, one click for each.
    So no window holds more than an hour of a job's clicks or one row per hour.
    """
    use_utc(spark)
    at = floor_div(timeuuid_ticks("create_time") - F.lit(GREGORIAN_OFFSET_TICKS), 10)
    clicks = (
        decoded(spark, data_dir, ["click"]).where(F.col("job_id").isNotNull())
        .groupBy("job_id", at.alias("at"))
        .agg(F.min(F.struct(zero("publisher_id"), bid0().alias("bid"))).alias("c"))
        .select("job_id", "at", F.struct("at", "c.publisher_id", "c.bid").alias("click"))
        .withColumn("hour_idx", floor_div(F.col("at"), HOUR_MICROS))
    )
    applications = (
        read_dimension(spark, data_dir, "application").where(~is_form_template() & F.col("job_id").isNotNull())
        .select("id", "job_id", "publisher_id", F.unix_micros("created_date").alias("at"))
        .withColumn("hour_idx", floor_div(F.col("at"), HOUR_MICROS))
    )
    both = clicks.withColumn("application", F.lit(False)).unionByName(applications.withColumn("application", F.lit(True)), allowMissingColumns=True)
    both = _written(both, "stages/clicks_and_applications")
    in_hour = Window.partitionBy("job_id", "hour_idx").orderBy("at", "application").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("job_id").orderBy("hour_idx").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("job_id", "hour_idx").agg(F.max("click").alias("latest")).select(
        "job_id", "hour_idx", F.last("latest", ignorenulls=True).over(earlier).alias("carried")
    )
    found = both.withColumn("near", F.last("click", ignorenulls=True).over(in_hour)).where("application").join(carried, ["job_id", "hour_idx"], "left")
    return found.withColumn("credited", F.coalesce("near", "carried")).select(
        "id", "job_id", "publisher_id", F.col("credited.publisher_id").alias("click_publisher_id"),
        F.timestamp_micros("credited.at").alias("click_time"), F.col("credited.bid").alias("click_bid"),
        floor_div(F.col("at") - F.col("credited.at"), 1_000_000).alias("seconds_to_apply"),
    )


def expected_clicks(hourly: DataFrame, first_day: int, history_start: int) -> DataFrame:
    """Expected clicks of every publisher for the 168 hours from a day on, learned from the hours before it.

    An hour's expectation is the publisher's mean for that hour of the week, drawn towards its
    weekly level spread by the common profile of all publishers. All of the history counts, but
    each week less than the one after it.
    """
    start = first_day * 24
    past = hourly.where(F.col("hour_idx") < start).withColumn("slot", F.pmod(F.col("hour_idx") - start, F.lit(WEEK_HOURS)))
    weeks_ago = floor_div(F.lit(start - 1) - F.col("hour_idx"), WEEK_HOURS)
    times = F.greatest(F.lit(1), floor_div(F.col("slot") + F.lit(start - history_start), WEEK_HOURS))  # that the history has this hour of the week
    weight = (1 - F.pow(F.lit(FADING), times)) / (1 - FADING)
    own = past.groupBy("publisher_id", "slot").agg(F.sum(F.col("clicks") * F.pow(F.lit(FADING), weeks_ago)).alias("own")).withColumn("own", F.col("own") / weight)
    level = own.groupBy("publisher_id").agg(F.sum("own").alias("level"))
    common = own.groupBy("slot").agg(F.sum("own").alias("n"))
    profile = common.select("slot", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("part"))  # at most 168 rows
    slots = past.select("publisher_id").distinct().select("publisher_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(WEEK_HOURS - 1).cast("long"))).alias("slot"))
    usual = F.coalesce("level", F.lit(0.0)) * F.coalesce("part", F.lit(0.0))
    return (
        slots.join(own, ["publisher_id", "slot"], "left").join(level, "publisher_id", "left").join(F.broadcast(profile), "slot", "left")
        .select(
            "publisher_id", (F.col("slot") + start).alias("hour_idx"),
            ((F.coalesce("own", F.lit(0)) * weight + PROFILE_WEEKS * usual) / (weight + PROFILE_WEEKS)).alias("forecast"),
        )
    )


def publisher_click_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test of the hourly click forecast on the latest seven days; the coming week's is written to ``out_dir``.

    Returns clicks and forecast for each publisher and hour of the test week. The written
    table has the columns publisher_id, hour_start and forecast for the seven dates after it.
    """
    use_utc(spark)
    hourly = _written(_hourly(spark, data_dir, "publisher_id").drop("spend"), "stages/publisher_hours")
    span = hourly.agg(F.min("hour_idx").alias("first"), F.max("hour_idx").alias("last")).first()
    first, next_day = span["first"] or 0, (span["last"] or 0) // 24 + 1
    hour_start = F.timestamp_seconds(F.col("hour_idx") * 3600).alias("hour_start")
    coming = expected_clicks(hourly, next_day, first).select("publisher_id", hour_start, "forecast")
    coming.write.mode("overwrite").parquet(out_dir or new_folder(spark, "tables/click_forecast"))
    tested = expected_clicks(hourly, next_day - 7, first).join(hourly, ["publisher_id", "hour_idx"], "left")
    return tested.select("publisher_id", hour_start, F.coalesce("clicks", F.lit(0).cast("long")).alias("clicks"), "forecast")


def publisher_budget_split(spark: SparkSession, data_dir: str, most: float = 2.0, prior_spend: float = 50.0) -> DataFrame:
    """Each campaign's spend of the latest seven days, dealt anew to its publishers for the most qualified applications.

    A publisher's ``rate`` is what its clicks on the campaign brought per unit of spend. Its
    average over all campaigns counts as ``prior_spend`` more, so that a few clicks don't decide.
    No publisher gets more than ``most`` times what it got; so the best plan fills them up by
    falling rate until the money is used up. ``campaign_expected`` is what the plan should bring.
    """
    use_utc(spark)
    events = decoded(spark, data_dir, ["click", "qualified"]).where("campaign_id is not null and publisher_id is not null")
    click = F.col("custom_track") == "click"
    daily = _written(
        events.groupBy("campaign_id", "publisher_id", floor_div(F.col("event_secs"), 86_400).alias("day_idx")).agg(
            F.sum(F.when(click, F.greatest(bid0(), F.lit(0.0))).otherwise(0.0)).alias("spend"), F.count_if(click).alias("clicks"), F.count_if(~click).alias("qualified")
        ),
        "stages/campaign_publisher_days",
    )
    latest = daily.where("clicks > 0").agg(F.max("day_idx")).first()[0] or 0
    pairs = daily.groupBy("campaign_id", "publisher_id").agg(
        F.sum("spend").alias("spend"), F.sum("qualified").alias("qualified"), F.sum(F.when(F.col("day_idx") > latest - 7, F.col("spend")).otherwise(0.0)).alias("week_spend")
    )
    usual = daily.groupBy("publisher_id").agg(F.sum("spend").alias("s"), F.sum("qualified").alias("q")).where("s > 0").select("publisher_id", (F.col("q") / F.col("s")).alias("usual"))
    rate = (F.col("qualified") + prior_spend * F.col("usual")) / (F.col("spend") + prior_spend)
    campaign = Window.partitionBy("campaign_id")
    better = campaign.orderBy(F.round("rate", 12).desc(), "publisher_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("week_spend").over(campaign) - F.coalesce(F.sum(most * F.col("week_spend")).over(better), F.lit(0.0))
    return (
        pairs.where("week_spend > 0").join(usual, "publisher_id")
        .select("campaign_id", "publisher_id", "week_spend", rate.alias("rate"))
        .withColumn("planned_spend", F.greatest(F.lit(0.0), F.least(most * F.col("week_spend"), left)))
        .withColumn("campaign_expected", F.sum(F.col("rate") * F.col("planned_spend")).over(campaign))
    )
