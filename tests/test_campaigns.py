"""The click forecast beats repeating last week."""

from pyspark.sql import functions as F

from hirepulse.plans import campaigns
from hirepulse.plans.reports import decoded


def test_forecast_beats_repeating_last_week(spark, sf001, tmp_path):
    tested = campaigns.publisher_click_forecast(spark, sf001, f"{tmp_path}/coming").cache()
    week_ago = decoded(spark, sf001, ["click"]).groupBy(
        "publisher_id", F.timestamp_seconds((F.floor(F.col("event_secs") / 3600) + 168) * 3600).alias("hour_start")
    ).agg(F.count("*").alias("naive"))
    errors = tested.join(week_ago, ["publisher_id", "hour_start"], "left").agg(
        F.sum(F.pow(F.col("forecast") - F.col("clicks"), 2)).alias("ours"),
        F.sum(F.pow(F.coalesce("naive", F.lit(0)) - F.col("clicks"), 2)).alias("naive"),
    ).first()
    assert errors["ours"] <= 0.9 * errors["naive"]
    assert tested.where("forecast is null or forecast < 0").isEmpty()
    coming = spark.read.parquet(f"{tmp_path}/coming")
    last = tested.agg(F.max("hour_start")).first()[0]
    assert coming.count() == 168 * coming.select("publisher_id").distinct().count()
    assert (coming.agg(F.min("hour_start")).first()[0] - last).total_seconds() == 3600
