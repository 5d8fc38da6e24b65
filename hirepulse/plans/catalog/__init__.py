"""Loading the hiring dimensions and the event log into managed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirepulse.functions.timeuuid import is_timeuuid
from hirepulse.schemas import DIMENSIONS, TRACKING, TRACKING_COLUMNS
from hirepulse.session import new_folder, shared_dir, use_utc
from hirepulse.sources.keyed import KeyedTable, event_date_partition
from hirepulse.sources.manifest import FileTable, landed_files
from hirepulse.sources.tables import conform, read_csv_dimension, read_dimension, table_path

SEED_TABLES = ("job", "company", "master_publisher", "job_group", "application")

def read_seed(spark: SparkSession, data_dir: str, name: str, source_format: str) -> DataFrame:
    """One seed table: ``<name>.parquet``, or a headered ``<name>.csv`` parsed with the declared schema."""
    if source_format == "csv":
        return read_csv_dimension(spark, f"{data_dir.rstrip('/')}/{name}.csv", DIMENSIONS[name])
    return read_dimension(spark, data_dir, name)


def import_seed_tables(
    spark: SparkSession, data_dir: str, database: str = "hiring", source_format: str = "parquet"
) -> DataFrame:
    """Write each hiring dimension to a typed catalog table of the same name.

    Sources are the Parquet tables in ``data_dir`` or, with
    ``source_format="csv"``, headered CSV exports (keys such as ``1430.0``
    parse to integers). Tables are replaced on a rerun, never appended to. A database created here
    lives in a folder named after the application, so a session with a
    throw-away catalog never meets files left by an earlier one. Returns one row per table
    with the number of rows the written table holds.
    """
    use_utc(spark)
    location = f"{shared_dir(spark)}/hirepulse/catalog/{spark.sparkContext.applicationId}/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name in SEED_TABLES:
        read_seed(spark, data_dir, name, source_format).write.mode("overwrite").format("parquet").saveAsTable(
            f"{database}.{name}"
        )
    counts = [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in SEED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def latest_write_wins(rows: DataFrame) -> DataFrame:
    """One row per lower-cased ``create_time``: the row with the latest ``ts``.

    Rows tied on that ts give each column its greatest value (nulls lowest).
    One aggregation: each column is the maximum of (ts, value), which combines
    map-side however many copies one event has.
    """
    keyed = rows.withColumn("create_time", F.lower("create_time"))
    others = [c for c in TRACKING_COLUMNS if c not in ("create_time", "ts")]
    out = keyed.groupBy("create_time").agg(
        F.max("ts").alias("ts"),
        *[F.max(F.struct(F.col("ts").alias("a"), F.col(c).alias("b"))).getField("b").alias(c) for c in others],
    )
    return out.select(TRACKING_COLUMNS)


QUARANTINED = T.StructType([*TRACKING.fields, T.StructField("reason", T.StringType())])


def quarantine_table(spark: SparkSession, root: str) -> FileTable:
    """Rows that ingestion couldn't use, each with its reason."""
    return FileTable(spark, f"{root}/quarantine", QUARANTINED, F.col("reason"))


def ingest_tracking(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Conform raw events, quarantine unusable rows, upsert the rest keyed by ``create_time``.

    Rows whose ``create_time`` is not a version-1 UUID, or whose ``ts`` is
    null, go to the quarantine table with their reason. Good rows go into an event table
    in which a later write replaces an earlier one. A run with the same ``root`` reads only
    files that came since the last one, and each table notes the files it has, so every row
    of every file gets there once, also after a crash.
    """
    use_utc(spark)
    root = root or new_folder(spark, "tables/ingest")
    quarantine = quarantine_table(spark, root)
    events = KeyedTable(spark, f"{root}/events", TRACKING, ["create_time"], event_date_partition(), latest_write_wins)
    files = landed_files(spark, table_path(data_dir, "tracking"))
    reason = F.when(~is_timeuuid("create_time"), F.lit("bad_create_time")).when(F.col("ts").isNull(), F.lit("null_ts"))

    def tagged(notes: dict[str, int]) -> tuple[DataFrame | None, dict[str, None]]:
        new = {name: path for name, path in files.items() if name not in notes}
        rows = conform(spark.read.parquet(*new.values()), TRACKING).withColumn("reason", reason) if new else None
        return rows, dict.fromkeys(new)

    rows, names = tagged(quarantine.state.notes)
    if names:
        quarantine.add(rows.where("reason is not null"), names)
    rows, names = tagged(events.files.state.notes)
    if names:
        events.write(latest_write_wins(rows.where("reason is null").select(TRACKING_COLUMNS)), names)
    return events.read()
