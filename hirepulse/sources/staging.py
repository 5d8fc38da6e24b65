"""Staging area and append-only event table writers.

The staging area holds the hourly fact as headered CSV, one sub-folder per
batch id (``batch_id=<id>``). Writing a batch overwrites only its own folder,
so a retried batch replaces its earlier output instead of appending twice.
Files are written in parallel, one per task; nothing funnels through one
writer.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from hirepulse.schemas import FACT, TRACKING
from hirepulse.sources.eventlog import EventLog
from hirepulse.sources.tables import conform


def csv_writer(writer: DataFrameWriter) -> DataFrameWriter:
    """Headered CSV that keeps text exactly: quotes doubled, edge spaces kept.

    Spark's CSV writer trims leading and trailing white space unless told
    otherwise; a name stored as ``" Acme"`` must read back as written.
    """
    return (
        writer.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )


def batch_folder(staging_dir: str, batch_id: str) -> str:
    """The folder of one batch, ``<staging_dir>/batch_id=<id>`` (id made file-name safe)."""
    safe = re.sub(r"[^0-9A-Za-z_.-]", "_", batch_id)
    return f"{staging_dir.rstrip('/')}/batch_id={safe}"


def write_staged_csv(df: DataFrame, staging_dir: str, batch_id: str) -> str:
    """Write one batch as headered CSV under its own id; a rerun replaces it."""
    folder = batch_folder(staging_dir, batch_id)
    csv_writer(df.write.mode("overwrite")).csv(folder)
    return folder


def read_staged_csv(
    spark: SparkSession, staging_dir: str, schema: T.StructType = FACT, batch_id: str | None = None
) -> DataFrame:
    """Read staged batches back, typed by position with ``schema``; headers skipped."""
    path = batch_folder(staging_dir, batch_id) if batch_id else staging_dir
    df = spark.read.schema(schema).option("header", True).option("enforceSchema", True).csv(path)
    return df.select([f.name for f in schema.fields])


def append_events(df: DataFrame, table_dir: str) -> None:
    """Append rows to an event table. Readers see all of them or none; earlier files stay untouched."""
    EventLog(df.sparkSession, table_dir).add(conform(df, TRACKING))


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """An event table written by ``append_events``, with the declared schema."""
    return EventLog(spark, table_dir).read()


def write_tagged(df: DataFrame, folder: str, tag_column: str) -> None:
    """Write rows once, split into one sub-table per value of ``tag_column``.

    One scan feeds every sub-table (for example clean and quarantined events)
    instead of one scan per destination.
    """
    df.write.mode("overwrite").partitionBy(tag_column).parquet(folder)
