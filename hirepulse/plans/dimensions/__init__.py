"""Jobs over the hiring dimension tables: key pools, lists, JSON fields, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirepulse.functions.text import text_key
from hirepulse.schemas import DIMENSIONS
from hirepulse.sources.tables import read_dimension

# Shape of master_publisher.data_sharing: a JSON array of shared companies.
DATA_SHARING = T.ArrayType(
    T.StructType([T.StructField("id", T.LongType()), T.StructField("companyName", T.StringType())])
)


def strip_ws(c: F.Column) -> F.Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def distinct_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct publisher id, inactive and non-live publishers included."""
    return read_dimension(spark, data_dir, "master_publisher").select(F.col("id").alias("publisher_id")).distinct()


def job_key_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job, campaign and group key pools, repeats kept so frequent keys weigh more."""
    job = read_dimension(spark, data_dir, "job")
    return (
        job.select(F.lit("job").alias("pool"), F.col("id").alias("value"))
        .unionByName(
            job.where(F.col("campaign_id").isNotNull()).select(
                F.lit("campaign").alias("pool"), F.col("campaign_id").alias("value")
            )
        )
        .unionByName(
            job.where(F.col("group_id").isNotNull()).select(
                F.lit("group").alias("pool"), F.col("group_id").cast("long").alias("value")
            )
        )
    )


def publisher_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per publisher and country from its comma-separated country list."""
    pubs = read_dimension(spark, data_dir, "master_publisher")
    exploded = pubs.select(
        F.col("id").alias("publisher_id"),
        F.explode(F.split("countries", ",")).alias("piece"),
        "is_active",
        "publisher_status",
    ).select("publisher_id", F.upper(strip_ws(F.col("piece"))).alias("country"), "is_active", "publisher_status")
    return exploded.where(F.col("country") != "").dropDuplicates(["publisher_id", "country"])


def publisher_data_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shared-company entry in each publisher's data-sharing JSON array."""
    pubs = read_dimension(spark, data_dir, "master_publisher").select(
        F.col("id").alias("publisher_id"),
        F.from_json("data_sharing", DATA_SHARING, {"allowSingleQuotes": "false"}).alias("shared"),
    )
    return pubs.select("publisher_id", F.posexplode("shared").alias("position", "entry")).select(
        "publisher_id",
        F.col("position").cast("int").alias("position"),
        F.col("entry.id").alias("shared_id"),
        F.col("entry.companyName").alias("company_name"),
    )


def company_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies registered more than once under names equal after normalisation.

    Names are compared after NFKC normalisation, full case folding and white
    space trimming and collapsing. The row to keep is the earliest registration.
    """
    companies = read_dimension(spark, data_dir, "company").select(
        "id", "created_date", text_key("name").alias("name_key")
    )
    groups = companies.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("companies"),
        F.array_sort(F.collect_list("id")).alias("company_ids"),
        F.min_by("id", F.struct("created_date", "id")).alias("keep_id"),
    )
    return groups.where(F.col("companies") >= 2)


def scan_company_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension exported as headered CSV and read back typed.

    The CSV is what an object-store hand-off looks like: quoted fields with
    doubled quotes, empty fields for nulls, microsecond timestamps, edge
    spaces kept. Reading it back with the declared schema gives the stored rows.
    """
    from hirepulse.session import new_folder, use_utc
    from hirepulse.sources.staging import csv_writer
    from hirepulse.sources.tables import read_csv_dimension

    use_utc(spark)
    folder = new_folder(spark, "exports/company_csv")
    csv_writer(read_dimension(spark, data_dir, "company").write).csv(folder)
    return read_csv_dimension(spark, folder, DIMENSIONS["company"])
