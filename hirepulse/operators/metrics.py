"""Hourly aggregations behind the fact table.

The fact is one conditional aggregation over the counted events: a single
scan and a single shuffle on the six key columns. Partial aggregation runs
map-side, so a hot key (the all-zero ids, a job with a tenth of the traffic)
reaches the shuffle as one partial row per task, not as raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirepulse.schemas import ADDITIVE, EVENT_TYPES, FACT_COLUMNS, KEY, SOURCE_LABEL

def _is_click() -> Column:
    return F.col("custom_track") == "click"


def bid_set(spend: str = "spend_hour", clicks: str = "clicks") -> Column:
    """Average click bid recomputed from additive measures; 0 without clicks."""
    return F.when(F.col(clicks) > 0, F.col(spend) / F.col(clicks)).otherwise(F.lit(0.0))


def measure_aggs() -> list[Column]:
    """The fact's additive measures as aggregate expressions over counted events."""
    return [
        F.sum(F.when(_is_click(), F.col("bid")).otherwise(F.lit(0.0))).alias("spend_hour"),
        F.count_if(_is_click()).alias("clicks"),
        F.count_if(F.col("custom_track") == "conversion").alias("conversion"),
        F.count_if(F.col("custom_track") == "qualified").alias("qualified"),
        F.count_if(F.col("custom_track") == "unqualified").alias("unqualified"),
    ]


def hourly_measures(events: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Additive measures per key from ``counted_events`` rows, in one aggregation."""
    return events.groupBy(*keys).agg(*measure_aggs())


def finish_fact(measures: DataFrame, company_lookup: DataFrame | None, label: str = SOURCE_LABEL) -> DataFrame:
    """Add ``bid_set``, ``sources`` and ``company_id`` and order the 14 fact columns."""
    from hirepulse.operators.enrich import attach_company

    fact = measures.withColumn("bid_set", bid_set()).withColumn("sources", F.lit(label))
    if company_lookup is None:
        fact = fact.withColumn("company_id", F.lit(None).cast("long"))
    else:
        fact = attach_company(fact, company_lookup)
    return fact.select(FACT_COLUMNS)


def rollup_fact(rows: DataFrame, keys: list[str] = KEY, extra: list[Column] | None = None) -> DataFrame:
    """Roll repeated keys up: sum the additive measures, recompute ``bid_set``.

    Never averages averages, so batches of any size roll up to the one-batch result.
    """
    aggs = [F.sum(c).alias(c) for c in ADDITIVE] + list(extra or [])
    out = rows.groupBy(*keys).agg(*aggs)
    return out.withColumn("bid_set", bid_set())


def hourly_clicks(events: DataFrame) -> DataFrame:
    """Per key over clicks: spend, click count and mean bid (null bids already 0)."""
    return events.where(_is_click()).groupBy(*KEY).agg(
        F.sum("bid").alias("spend_hour"),
        F.count(F.lit(1)).alias("clicks"),
        F.avg("bid").alias("bid_set"),
    )


def hourly_type_count(events: DataFrame, event_type: str) -> DataFrame:
    """Per key, the number of events of one type, in a column named after it."""
    return events.where(F.col("custom_track") == event_type).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias(event_type)
    )


def hourly_type_counts(events: DataFrame) -> DataFrame:
    """Per key and non-click type, the number of events (long format)."""
    return (
        events.where(F.col("custom_track").isin(list(EVENT_TYPES[1:])))
        .groupBy(*KEY, "custom_track")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def merge_type_metrics(events: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """The click, conversion and application aggregates side by side; a type without events in a key leaves nulls.

    The types are told apart within one aggregation, so the events are read and shuffled once
    and nothing is joined.
    """
    click_bid = F.when(_is_click(), F.col("bid"))
    present = lambda event_type: F.nullif(F.count_if(F.col("custom_track") == event_type), F.lit(0))
    return events.groupBy(*keys).agg(
        F.sum(click_bid).alias("spend_hour"), present("click").alias("clicks"), F.avg(click_bid).alias("bid_set"),
        *[present(t).alias(t) for t in EVENT_TYPES[1:]],
    )
