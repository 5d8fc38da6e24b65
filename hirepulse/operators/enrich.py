"""Dimension lookups and the joins that attach them to events and facts.

The joins carry no hints: Spark broadcasts a lookup when its size in bytes is
below the session's threshold, and adaptive execution decides again at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def company_key_projection(company: DataFrame) -> DataFrame:
    """Each company id twice, as ``job_id`` and ``company_id``.

    Joined on ``job_id`` it matches company ids to job ids, so a fact row gets
    ``company_id = job_id`` when such a company exists. ``job_lookup`` gives
    the owning company instead.
    """
    return company.select(F.col("id").alias("job_id"), F.col("id").alias("company_id"))


def job_lookup(job: DataFrame) -> DataFrame:
    """Job id with its campaign, group and owning company (nulls kept)."""
    return job.select(
        F.col("id").alias("job_id"), "campaign_id", "group_id", "company_id"
    )


def attach_company(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join a ``(job_id, company_id)`` lookup onto fact rows by ``job_id``.

    The lookup is reduced to one row per job id first, so a repeated lookup key
    can never duplicate fact rows. Rows without a match keep a null company.
    """
    one_per_job = lookup.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.max("company_id").alias("company_id")
    )
    return fact.join(one_per_job, "job_id", "left")
