"""Structured Streaming jobs over the tracking event log.

The source is a folder of Parquet event files (new files are new events).
Each micro-batch is aggregated alone, and ``foreachBatch`` appends the result to a
keyed table, which puts it together with what earlier ones brought. So the table is the
only running state, on disk, and a micro-batch costs as much as it has events. The table
notes which micro-batch it has, so one replayed after a failure changes nothing,
and a restart resumes from the checkpoint's source offsets.
No watermark is used where the result must include arbitrarily late events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirepulse.functions.timeuuid import date_of_seconds, floor_div, is_timeuuid, timeuuid_unix_seconds_unchecked
from hirepulse.operators import metrics
from hirepulse.operators.enrich import company_key_projection
from hirepulse.operators.events import counted_events, quarantine_reason
from hirepulse.schemas import ADDITIVE, EVENT_TYPES, FACT, FACT_COLUMNS, KEY, TRACKING, TRACKING_COLUMNS
from hirepulse.session import new_folder, use_utc
from hirepulse.sources.keyed import KeyedTable, event_date_partition, table_exists
from hirepulse.sources.manifest import FileTable
from hirepulse.sources.tables import read_table, read_tracking, table_path


#: Size of the files that a micro-batch takes up together, however many they are.
BATCH_BYTES = 1 << 30

WINDOW_COUNTS = T.StructType(
    [
        T.StructField("publisher_id", T.LongType()), T.StructField("window_start", T.TimestampType()), T.StructField("custom_track", T.StringType()),
        T.StructField("events", T.LongType()), T.StructField("spend", T.DoubleType()),
    ]
)


def event_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the event files of ``source_dir`` matching ``glob``, with the declared schema."""
    reader = spark.readStream.schema(TRACKING).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source_dir).select(TRACKING_COLUMNS)


def tracking_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and name pattern of the event log's files, whether it is stored as one file or as a folder of parts."""
    path = table_path(data_dir, "tracking")
    single = any(f.endswith("/tracking.parquet") for f in spark.read.schema(TRACKING).parquet(path).inputFiles())
    return (data_dir, "tracking.parquet") if single else (path, "*.parquet")


def intake(spark: SparkSession, data_dir: str, source_dir: str | None) -> DataFrame:
    """Events that land in ``source_dir``, or those of the stored event log without one.

    Jobs that also get a ``root`` keep their checkpoint and tables there, so the next run
    with the same two folders takes up only new files.
    """
    return event_stream(spark, source_dir) if source_dir else event_stream(spark, *tracking_files(spark, data_dir))


def run_to_end(query_builder, checkpoint_dir: str, sink: Callable[[DataFrame, int], None], mode: str) -> None:
    """Process everything available now (``availableNow``), then stop."""
    q = (
        query_builder.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def hourly_fact_upserts(events: DataFrame) -> DataFrame:
    """The events of a stream that count in the hourly fact; its sink adds up those of each micro-batch."""
    return counted_events(events)


def _add_up_fact(rows: DataFrame) -> DataFrame:
    """One fact row for each key: measures added up, the company as the latest change has it."""
    latest = [F.max_by(F.struct("sources", "company_id"), "change").alias("latest")]
    return metrics.rollup_fact(rows, extra=latest).select("*", "latest.*").select(FACT_COLUMNS)


def fact_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The hourly fact with one row for each key, whatever micro-batches had events of it."""
    return KeyedTable(spark, table_dir, FACT, KEY, F.col("Date"), _add_up_fact)


def fact_sink(spark: SparkSession, table_dir: str, company: DataFrame, stream: str = "stream") -> Callable[[DataFrame, int], None]:
    """Append the hourly measures of each micro-batch's events to the fact table."""
    table = fact_table(spark, table_dir)

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.write_epoch(metrics.finish_fact(metrics.hourly_measures(batch), company_key_projection(company)), stream, epoch_id)

    return write


def run_streaming_fact(
    spark: SparkSession, source_dir: str, company: DataFrame, table_dir: str, checkpoint_dir: str,
    glob: str = "*.parquet", max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
) -> None:
    """Fold all newly arrived events into the keyed hourly fact table."""
    use_utc(spark)
    stream = hourly_fact_upserts(event_stream(spark, source_dir, glob, max_files_per_trigger, max_bytes_per_trigger))
    run_to_end(stream, checkpoint_dir, fact_sink(spark, table_dir, company, checkpoint_dir), "update")


def read_fact_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed fact table as 14 typed columns (empty when nothing was written yet)."""
    return fact_table(spark, table_dir).read()


def streaming_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact maintained by a stream over the event log, read after it caught up."""
    root = new_folder(spark, "streams/hourly_fact")
    folder, glob = tracking_files(spark, data_dir)
    run_streaming_fact(spark, folder, read_table(spark, data_dir, "company"), f"{root}/fact", f"{root}/checkpoint", glob=glob)
    return read_fact_table(spark, f"{root}/fact")


def streaming_restart_resume(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """The streaming fact over a log that arrives in slices, stopped after each and resumed from its checkpoint.

    Events land in the order in which they were stored. Every run reads new files from the committed
    offsets on, up to ``BATCH_BYTES`` per micro-batch; the final table equals the uninterrupted result.
    """
    root = new_folder(spark, "streams/restart")
    company, tracking = read_table(spark, data_dir, "company"), read_tracking(spark, data_dir)
    stored = F.coalesce(F.unix_seconds("ts"), F.lit(0))
    cuts = tracking.select(stored.alias("s")).approxQuantile("s", [i / slices for i in range(1, slices)], 0.01)
    for lo, hi in zip([None, *cuts], [*cuts, None]):
        part = tracking if lo is None else tracking.where(stored > lo)
        (part if hi is None else part.where(stored <= hi)).write.mode("append").parquet(f"{root}/landing")
        run_streaming_fact(spark, f"{root}/landing", company, f"{root}/fact", f"{root}/checkpoint", max_bytes_per_trigger=BATCH_BYTES)
    return read_fact_table(spark, f"{root}/fact")


def _first_arrival(c: str) -> F.Column:
    ordered = F.struct(
        F.col("ts").isNull().alias("a"), F.col("ts").alias("b"), F.col(c).isNull().alias("c"), F.col(c).alias("d")
    )
    return F.min(ordered).getField("d").alias(c)


def streaming_dedup_events(
    spark: SparkSession, data_dir: str, source_dir: str | None = None, root: str | None = None
) -> DataFrame:
    """Each event's earliest arrival, keyed by ``create_time`` as stored, kept across restarts.

    The event table holds every ``create_time`` seen so far. Each micro-batch appends the first
    of its own arrivals, and the table keeps the earliest of all.
    """
    use_utc(spark)
    root = root or new_folder(spark, "streams/dedup")
    table = KeyedTable(spark, f"{root}/events", TRACKING, ["create_time"], event_date_partition(), _first_arrivals)
    stream = intake(spark, data_dir, source_dir)
    run_to_end(stream, f"{root}/checkpoint", lambda batch, epoch: table.write_epoch(_first_arrivals(batch), "stream", epoch), "append")
    return table.read().select(TRACKING_COLUMNS)


def streaming_quarantine(
    spark: SparkSession, data_dir: str, source_dir: str | None = None, root: str | None = None
) -> DataFrame:
    """Route bad events to a quarantine sink and clean events to a clean sink as they arrive.

    Each micro-batch is written once, split by route, under its own epoch
    folder; a replayed epoch overwrites its own folder. Returns the quarantine sink.
    """
    root = root or new_folder(spark, "streams/quarantine")
    sink_dir = f"{root}/routed"
    stream = quarantine_reason(intake(spark, data_dir, source_dir)).withColumn(
        "route", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("route").parquet(f"{sink_dir}/epoch={epoch_id}")

    run_to_end(stream, f"{root}/checkpoint", write, "append")
    if not table_exists(spark, sink_dir):
        return spark.createDataFrame([], TRACKING).withColumn("reason", F.lit(None).cast("string"))
    routed = spark.read.parquet(sink_dir)
    return routed.where(F.col("route") == "quarantine").select(*TRACKING_COLUMNS, "reason")


def _add_up_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*WINDOW_COUNTS.fieldNames()[:3]).agg(F.sum("events").alias("events"), F.sum("spend").alias("spend"))


def window_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Events and spend by publisher, window and type, which micro-batches add to."""
    return KeyedTable(
        spark, table_dir, WINDOW_COUNTS, WINDOW_COUNTS.fieldNames()[:3], date_of_seconds(F.unix_seconds("window_start")), _add_up_windows
    )


def streaming_publisher_window_counts(
    spark: SparkSession, data_dir: str, minutes: int = 5, source_dir: str | None = None, root: str | None = None
) -> DataFrame:
    """Events and spend per publisher, five-minute event-time window and type; nothing dropped as late."""
    use_utc(spark)
    root = root or new_folder(spark, "streams/publisher_windows")
    table = window_table(spark, f"{root}/counts")
    width = minutes * 60
    ev = intake(spark, data_dir, source_dir).where(
        F.col("custom_track").isin(list(EVENT_TYPES)) & is_timeuuid("create_time")
    )
    start = floor_div(timeuuid_unix_seconds_unchecked("create_time"), width) * F.lit(width)
    events = ev.select(
        F.coalesce(F.col("publisher_id"), F.lit(0).cast("long")).alias("publisher_id"),
        F.timestamp_seconds(start).alias("window_start"), "custom_track", F.lit(1).cast("long").alias("events"),
        F.coalesce(F.col("bid"), F.lit(0.0)).alias("spend"),
    )
    run_to_end(events, f"{root}/checkpoint", lambda batch, epoch: table.write_epoch(_add_up_windows(batch), "stream", epoch), "append")
    return table.read()


def run_watermarked_fact(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, delay: str = "2 hours",
    glob: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> None:
    """Emit each finished hour of the fact once, to an append-only Parquet sink.

    The watermark trails the greatest event time seen by ``delay``; an hour is
    final (written, and its state dropped) once the watermark passes its end,
    and events for a final hour are dropped as late.
    """
    use_utc(spark)
    events = counted_events(event_stream(spark, source_dir, glob, max_files_per_trigger)).withColumn(
        "event_time", F.timestamp_seconds("event_secs")
    )
    hourly = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "job_id", "publisher_id", "campaign_id", "group_id")
        .agg(*metrics.measure_aggs())
    )
    q = (
        hourly.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_watermarked_fact(spark: SparkSession, out_dir: str, company: DataFrame) -> DataFrame:
    """The finished hours written by ``run_watermarked_fact`` as fact rows."""
    if not table_exists(spark, out_dir):
        return spark.createDataFrame([], FACT)
    final = spark.read.parquet(out_dir)
    secs = F.unix_seconds(F.col("w.start"))
    measures = final.select(
        "job_id", "publisher_id", "campaign_id", "group_id",
        date_of_seconds(secs).alias("Date"), (F.pmod(secs, F.lit(86400)) / 3600).cast("int").alias("Hour"),
        *ADDITIVE,
    )
    return metrics.finish_fact(measures, company_key_projection(company))


def streaming_late_watermark(spark: SparkSession, data_dir: str, delay: str = "2 hours") -> DataFrame:
    """The streaming hourly fact with a watermark: an hour is final once the watermark passes it.

    Events whose hour is already final when they arrive are dropped, and each
    hour is emitted once (append mode) to a file sink. Hours not yet final
    when the stream stops stay in state.
    """
    root = new_folder(spark, "streams/late_watermark")
    folder, glob = tracking_files(spark, data_dir)
    run_watermarked_fact(spark, folder, f"{root}/hours", f"{root}/checkpoint", delay, glob=glob)
    return read_watermarked_fact(spark, f"{root}/hours", read_table(spark, data_dir, "company"))


def _first_arrivals(rows: DataFrame) -> DataFrame:
    """One row for each ``create_time``: its earliest arrival; of rows stored at the same time, each column's least value."""
    return rows.groupBy("create_time").agg(*[_first_arrival(c) for c in TRACKING_COLUMNS if c != "create_time"]).select(TRACKING_COLUMNS)


class FolderIntake:
    """Takes up event files as they land in a folder, in repeated runs from one checkpoint below ``root``.

    Bad rows go to quarantine with the first rule that they break. Other rows become events,
    repeat deliveries (compared in lower case) of an event one. Events and spend are counted for each
    publisher, window of some minutes and type. How the rows are spread over files, runs and
    micro-batches makes no difference: when an earlier delivery of a counted event turns up, the
    counts are corrected by the difference. Each table notes the micro-batches that it has.
    """

    def __init__(self, spark: SparkSession, root: str, minutes: int = 5):
        use_utc(spark)
        self.spark, self.root, self.width = spark, root, minutes * 60
        routed = T.StructType([*TRACKING.fields, T.StructField("reason", T.StringType())])
        self.routed = FileTable(spark, f"{root}/routed", routed, F.coalesce("reason", F.lit("clean")))
        self.events = KeyedTable(spark, f"{root}/events", TRACKING, ["create_time"], event_date_partition(), _first_arrivals)
        self.counts = window_table(spark, f"{root}/counts")

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> None:
        """Take up the files that have landed since the last run."""
        run_to_end(event_stream(self.spark, source_dir, max_files_per_trigger=max_files_per_trigger), f"{self.root}/checkpoint", self._take, "append")

    def _take(self, batch: DataFrame, epoch: int) -> None:
        if self.routed.state.notes.get("stream", -1) < epoch:
            done = [f for f in self.routed.state.files if f.parts == ["clean"]]  # those of the last micro-batch are events by now
            self.routed.add(quarantine_reason(batch), {"stream": epoch, "rows": None}, instead_of=done)
        clean = self.routed.added_by("rows").where("reason is null").withColumn("create_time", F.lower("create_time"))
        arrived = _first_arrivals(clean.select(TRACKING_COLUMNS))
        dates = {str(r[0]) for r in clean.select(event_date_partition()).distinct().collect()}
        known = self.events.read(dates).join(clean.select("create_time").distinct(), "create_time", "left_semi").select(TRACKING_COLUMNS)
        now = _first_arrivals(known.union(arrived))
        # counts go first: until the events are written, a repeated try finds the same difference
        self.counts.write_epoch(self._count(now.withColumn("n", F.lit(1)).union(known.withColumn("n", F.lit(-1)))), "stream", epoch)
        self.events.write_epoch(arrived, "stream", epoch)

    def _count(self, rows: DataFrame) -> DataFrame:
        start = F.timestamp_seconds(floor_div(timeuuid_unix_seconds_unchecked("create_time"), self.width) * F.lit(self.width))
        grouped = rows.groupBy(F.coalesce("publisher_id", F.lit(0).cast("long")).alias("publisher_id"), start.alias("window_start"), "custom_track")
        changed = grouped.agg(F.sum("n").cast("long").alias("events"), F.sum(F.col("n") * F.coalesce("bid", F.lit(0.0))).alias("spend"))
        return changed.where("events <> 0 or spend <> 0")

    def quarantine(self) -> DataFrame:
        """Every bad row once, with its reason."""
        return self.routed.read(f for f in self.routed.state.files if f.parts != ["clean"])

    def window_counts(self) -> DataFrame:
        """publisher_id (0 without one), window_start, custom_track, events and spend of all windows with events."""
        return self.counts.read().where("events <> 0")
