"""The hourly fact and the per-type aggregates it is made of.

``hourly_performance`` is the central job: every raw event becomes part of one
row per job, publisher, campaign, group, date and hour with click spend, click
count, average click bid and conversion / qualified / unqualified counts. Event
time comes from the version-1 UUID in ``create_time``, never from the stored
``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirepulse.functions.timeuuid import is_timeuuid
from hirepulse.operators import metrics
from hirepulse.operators.enrich import company_key_projection as _company_keys
from hirepulse.operators.enrich import job_lookup as _job_lookup
from hirepulse.operators.events import counted_events
from hirepulse.schemas import EVENT_TYPES, IDS, KEY
from hirepulse.session import log, new_folder, use_utc
from hirepulse.sources.staging import read_staged_csv, write_staged_csv
from hirepulse.sources.tables import read_dimension, read_table, read_tracking


def build_hourly_fact(tracking: DataFrame, company_lookup: DataFrame | None) -> DataFrame:
    """The 14-column hourly fact from raw events and a ``(job_id, company_id)`` lookup."""
    return metrics.finish_fact(metrics.hourly_measures(counted_events(tracking)), company_lookup)


def observe_malformed(tracking: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count scanned rows and malformed ``create_time`` values during the next action."""
    obs = Observation(name)
    observed = tracking.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_timeuuid("create_time")).alias("malformed_create_time"),
    )
    return observed, obs


def observed_metrics(obs: Observation) -> dict:
    """The observation's metrics, or an empty dict when the executed plan dropped them.

    Adaptive execution can replace a plan whose result is empty by an empty
    relation, and the observed scan then reports nothing.
    """
    try:
        return obs.get
    except Exception as exc:  # the metrics only feed a log line
        log.info("observed metrics unavailable: %s", exc)
        return {}


def hourly_performance(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Raw events to the hourly fact, staged as headered CSV and read back.

    The company is matched by id: a fact row gets ``company_id = job_id`` when
    a company with that id exists (``hourly_performance_by_job_company`` uses
    the job's owning company instead). The number
    of rows skipped for a malformed ``create_time`` is counted during the same
    scan, logged, and kept as a one-row table beside the staging folder.
    """
    use_utc(spark)
    tracking, obs = observe_malformed(read_tracking(spark, data_dir), "hourly_performance")
    fact = build_hourly_fact(tracking, _company_keys(read_table(spark, data_dir, "company")))
    staging_dir = staging_dir or new_folder(spark, "staging/hourly_performance")
    write_staged_csv(fact, staging_dir, "full")
    seen = observed_metrics(obs)
    if seen.get("rows") is None:  # no valid row, so the scan was planned away
        malformed = F.count_if(~is_timeuuid("create_time")).alias("malformed_create_time")
        seen = read_tracking(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"), malformed).first().asDict()
    report_scan(spark, seen, f"{staging_dir.rstrip('/')}__report")
    return read_staged_csv(spark, staging_dir, batch_id="full")


def report_scan(spark: SparkSession, seen: dict, report_dir: str) -> None:
    """Log the scan's row and malformed-UUID counts and keep them as a one-row table."""
    rows, malformed = seen.get("rows"), seen.get("malformed_create_time")
    log.warning("hourly fact: %s rows scanned, %s with a malformed create_time left out", rows, malformed)
    spark.createDataFrame(
        [(rows, malformed)], "rows_scanned long, malformed_create_time long"
    ).write.mode("overwrite").parquet(report_dir)


def staged_fact_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fact to an empty staging folder under one batch id and read it back."""
    use_utc(spark)
    fact = build_hourly_fact(
        read_tracking(spark, data_dir), _company_keys(read_table(spark, data_dir, "company"))
    )
    staging_dir = new_folder(spark, "staging/roundtrip")
    write_staged_csv(fact, staging_dir, "run-1")
    return read_staged_csv(spark, staging_dir)


def hourly_performance_by_job_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact with the company that owns each job, from the job table."""
    use_utc(spark)
    return build_hourly_fact(
        read_tracking(spark, data_dir), _job_lookup(read_dimension(spark, data_dir, "job"))
    )


def hourly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly key: click spend, click count and mean click bid."""
    use_utc(spark)
    return metrics.hourly_clicks(counted_events(read_tracking(spark, data_dir), ("click",)))


def hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly key and non-click event type, the number of events."""
    use_utc(spark)
    events = counted_events(read_tracking(spark, data_dir), EVENT_TYPES[1:])
    return metrics.hourly_type_counts(events).select(*KEY, "custom_track", "events")


def merge_metrics_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four per-type aggregates merged on the key, measures of absent types missing."""
    use_utc(spark)
    return metrics.merge_type_metrics(counted_events(read_tracking(spark, data_dir)))


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly measures rolled up to one row per ids and day, as dashboards read them."""
    use_utc(spark)
    hourly = metrics.hourly_measures(counted_events(read_tracking(spark, data_dir)))
    daily = metrics.rollup_fact(
        hourly, IDS + ["Date"], [F.count(F.lit(1)).cast("int").alias("active_hours")]
    )
    return daily.select(
        *IDS, "Date", F.col("spend_hour").alias("spend"), "clicks", "bid_set",
        "conversion", "qualified", "unqualified", "active_hours",
    )


def company_key_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company lookup keyed by company id, emitted as both job_id and company_id."""
    return _company_keys(read_table(spark, data_dir, "company").select("id"))


def job_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job with its campaign, group and owning company."""
    return _job_lookup(
        read_table(spark, data_dir, "job").select("id", "campaign_id", "group_id", "company_id")
    )



def _type_count_job(event_type: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        use_utc(spark)
        events = counted_events(read_tracking(spark, data_dir), (event_type,))
        return metrics.hourly_type_count(events, event_type)

    return job


def hourly_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly key, the number of ``conversion`` events."""
    return _type_count_job("conversion")(spark, data_dir)


def hourly_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly key, the number of ``qualified`` events."""
    return _type_count_job("qualified")(spark, data_dir)


def hourly_unqualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly key, the number of ``unqualified`` events."""
    return _type_count_job("unqualified")(spark, data_dir)
