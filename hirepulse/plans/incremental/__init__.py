"""Incremental runs: cursor batches, staging, upserts, backfills and warehouse loads.

Every batch is defined on the stored ``ts`` (the clock the extraction sees),
filtered before decoding, and written under its own batch id so that a retry
replaces its own output. Hours that span batches are rolled up by summing the
additive measures and recomputing ``bid_set``, never by averaging averages.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirepulse.functions.formatting import integer_text, plain_decimal_text
from hirepulse.functions.timeuuid import floor_div, is_timeuuid, timeuuid_unix_seconds_unchecked
from hirepulse.operators import metrics
from hirepulse.operators.enrich import company_key_projection
from hirepulse.operators.events import counted_events, extract_since
from hirepulse.plans.fact import build_hourly_fact
from hirepulse.schemas import DEFAULT_CURSOR, FACT, FACT_COLUMNS, KEY
from hirepulse.session import new_folder, shared_dir, use_utc
from hirepulse.sources.eventlog import EventLog
from hirepulse.sources.keyed import KeyedTable, table_exists
from hirepulse.sources.staging import read_staged_csv, write_staged_csv
from hirepulse.sources.tables import read_table, read_tracking, table_path

STAGED_BATCH = T.StructType(FACT.fields + [T.StructField("next_cursor", T.TimestampType())])


def latest_stored_ts(tracking: DataFrame) -> str | None:
    """Greatest stored ``ts`` as UTC text (one scalar), or None for an empty table."""
    return tracking.agg(F.date_format(F.max("ts"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]


def batch_id(lo, hi) -> str:
    """A file-name-safe id naming the stored-time range ``(lo, hi]``."""
    return re.sub(r"[^0-9A-Za-z]", "", f"{lo}") + "_" + re.sub(r"[^0-9A-Za-z]", "", f"{hi}")


def run_batch(
    spark: SparkSession, tracking: DataFrame, company: DataFrame, staging_dir: str, lo, hi
) -> tuple[DataFrame, str]:
    """Aggregate events stored in ``(lo, hi]``, stage them under the batch id, return ``(rows, hi)``.

    The stored-``ts`` filter runs before any decoding and reaches the scan.
    Staging overwrites the batch's own folder, so rerunning a batch leaves the
    staging area as after one run.
    """
    bid = batch_id(lo, hi)
    stage_events(extract_since(tracking, lo, hi), company, staging_dir, bid, hi)
    return read_staged_csv(spark, staging_dir, STAGED_BATCH, bid), str(hi)


def stage_events(events: DataFrame, company: DataFrame, staging_dir: str, bid: str, next_cursor) -> None:
    """Aggregate extracted events and stage their fact rows under a batch id, replacing an earlier try."""
    fact = build_hourly_fact(events, company_key_projection(company))
    write_staged_csv(fact.withColumn("next_cursor", F.lit(str(next_cursor)).cast("timestamp")), staging_dir, bid)


def incremental_batch(
    spark: SparkSession, data_dir: str, lo: str = DEFAULT_CURSOR, hi: str = "2026-03-16 00:00:00",
    staging_dir: str | None = None,
) -> DataFrame:
    """Fact rows of the events stored in ``(lo, hi]``, staged, each carrying ``next_cursor = hi``."""
    use_utc(spark)
    staging_dir = staging_dir or new_folder(spark, "staging/incremental")
    rows, _ = run_batch(
        spark, read_tracking(spark, data_dir), read_table(spark, data_dir, "company"), staging_dir, lo, hi
    )
    return rows


def _window_start_micros(minutes: int) -> F.Column:
    """Start of the ``(start, start + minutes]`` window holding stored ``ts``."""
    width = minutes * 60 * 1_000_000
    return floor_div(F.unix_micros("ts") - F.lit(1), width) * F.lit(width)


def batch_windows(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """The five-minute extraction batches over stored time: rows, bounds, late rows, cursor."""
    use_utc(spark)
    width = minutes * 60 * 1_000_000
    t = read_tracking(spark, data_dir).where(F.col("ts").isNotNull())
    start = _window_start_micros(minutes)
    event_micros = F.when(
        is_timeuuid("create_time"), timeuuid_unix_seconds_unchecked("create_time") * F.lit(1_000_000)
    )
    late = F.coalesce(event_micros < F.col("start") - F.lit(width), F.lit(False))
    out = t.withColumn("start", start).groupBy("start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(late).alias("late_rows"),
    )
    return out.select(
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + F.lit(width)).alias("next_cursor"),
        "rows", "first_ts", "last_ts", "late_rows",
    )


def rollup_staged_batches(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Hourly fact rows of many five-minute batches rolled up to one row per key.

    Each batch is aggregated on its own (key plus batch), then batches are
    summed per key with ``bid_set`` recomputed; ``batches`` counts the batches
    that staged the key.
    """
    use_utc(spark)
    t = read_tracking(spark, data_dir).where(F.col("ts").isNotNull()).withColumn(
        "batch", _window_start_micros(minutes)
    )
    per_batch = metrics.hourly_measures(counted_events(t, keep=["batch"]), KEY + ["batch"])
    rolled = metrics.rollup_fact(per_batch, KEY, [F.count(F.lit(1)).cast("int").alias("batches")])
    return rolled.select(
        *KEY, "spend_hour", "clicks", "bid_set", "conversion", "qualified", "unqualified", "batches"
    )


def merged_fact(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The keyed fact that batches are merged into: additive measures of one key are summed, ``bid_set`` recomputed."""

    def add_up(rows: DataFrame) -> DataFrame:
        return metrics.rollup_fact(rows, KEY, [F.max("sources").alias("sources"), F.max("company_id").alias("company_id")]).select(FACT_COLUMNS)

    return KeyedTable(spark, table_dir, FACT, KEY, F.col("Date"), add_up)


def daily_batches(first_lo: str, first_hi: str, last_hi: dt.datetime) -> list[tuple[str, str]]:
    """``(lo, hi]`` ranges: one opening range, then one per UTC day up to ``last_hi``."""
    ranges = [(first_lo, first_hi)]
    lo = dt.datetime.fromisoformat(first_hi)
    while lo < last_hi:
        hi = min(lo + dt.timedelta(days=1), last_hi)
        ranges.append((lo.isoformat(sep=" "), hi.isoformat(sep=" ")))
        lo = hi
    return ranges


def merge_batches(
    tracking: DataFrame, company: DataFrame, table: KeyedTable, batches: list[tuple[str, str]], at_once: int = 400,
) -> list[str]:
    """Merge the stored-time batches ``(lo, hi]`` not merged before into the keyed fact; returns their ids.

    The first pending batch is taken alone and the others ``at_once`` at a time: one scan reads them (an OR of their ``ts``
    ranges, pushed to the source), one aggregation makes fact rows of them, and one append adds
    these to the table. The same commit notes the batches' ids, so a crash at any point neither
    loses nor doubles a batch.
    """
    pending = [(lo, hi) for lo, hi in batches if not table.noted(batch_id(lo, hi))]
    for group in [pending[:1], *(pending[at : at + at_once] for at in range(1, len(pending), at_once))]:
        if not group:
            continue
        ranges = [(F.col("ts") > F.lit(lo).cast("timestamp")) & (F.col("ts") <= F.lit(hi).cast("timestamp")) for lo, hi in group]
        fact = build_hourly_fact(tracking.where(reduce(or_, ranges)), company_key_projection(company))
        table.write(fact, dict.fromkeys(batch_id(lo, hi) for lo, hi in group))
    return [batch_id(lo, hi) for lo, hi in pending]


def merge_fact_upsert(
    spark: SparkSession, data_dir: str, table_dir: str | None = None,
    first_lo: str = DEFAULT_CURSOR, first_hi: str = "2026-03-03 00:00:00",
) -> DataFrame:
    """Merge the daily stored-time batches into a keyed fact table, adding to existing keys.

    Batches are an opening range ``(first_lo, first_hi]`` and then one per UTC
    day up to the latest stored ``ts``; rows with a null ``ts`` belong to none.
    """
    use_utc(spark)
    table = merged_fact(spark, table_dir or new_folder(spark, "tables/fact_upsert"))
    tracking = read_tracking(spark, data_dir)
    last = latest_stored_ts(tracking) or first_hi
    batches = daily_batches(first_lo, first_hi, dt.datetime.fromisoformat(last))
    merge_batches(tracking, read_table(spark, data_dir, "company"), table, batches)
    return table.read()


def backfill_date_range(
    spark: SparkSession, data_dir: str, first_date: str = "2026-03-09", last_date: str = "2026-03-15",
    table_dir: str | None = None,
) -> DataFrame:
    """Recompute the fact for event dates in ``[first_date, last_date]`` and replace those partitions.

    Only the partitions of the range are rewritten (dynamic partition
    overwrite); the others stay as they were. Dates of the range that no longer
    have events lose their old rows. Running it twice gives the same table.
    """
    use_utc(spark)
    table_dir = table_dir or new_folder(spark, "tables/fact_by_date")
    in_range = F.col("Date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    fact = build_hourly_fact(
        read_tracking(spark, data_dir), company_key_projection(read_table(spark, data_dir, "company"))
    ).where(in_range)
    if table_exists(spark, table_dir):
        staged = new_folder(spark, "staging/backfill")
        fact.write.parquet(staged)
        fact = spark.read.schema(FACT).parquet(staged)
        stored = spark.read.schema(FACT).parquet(table_dir).where(in_range).select("Date").distinct()
        for (date,) in stored.join(fact.select("Date").distinct(), "Date", "left_anti").collect():
            fact.limit(0).drop("Date").write.mode("overwrite").parquet(f"{table_dir}/Date={date}")
    (
        fact.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Date")
        .parquet(table_dir)
    )
    return spark.read.schema(FACT).parquet(table_dir).where(in_range).select(FACT_COLUMNS)


def fact_as_text(fact: DataFrame) -> DataFrame:
    """The 14 fact columns as warehouse text: integers plain, dates ISO, doubles plain decimal."""
    cols = []
    for f in FACT.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            c = integer_text(c)
        elif isinstance(f.dataType, T.DoubleType):
            c = plain_decimal_text(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return fact.select(cols)


def create_warehouse(spark: SparkSession, database: str, location: str) -> None:
    """Create the text-typed ``result`` table and its load ledger unless they exist.

    ``result`` reads every folder below its own, one for each loaded batch.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    columns = ", ".join(f"`{c}` STRING" for c in FACT_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.result ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}/result'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.result_loads (batch_id STRING, loaded_at TIMESTAMP) USING parquet"
    )


def load_staged_batches(
    spark: SparkSession, staging_dir: str, database: str, batch_ids: list[str] | None = None
) -> list[str]:
    """Load staged batches not loaded before into ``result``, by position; returns loaded ids.

    Without ``batch_ids`` all staged batches are considered. Each batch has a folder of its own in the table,
    so a load repeated after a crash replaces its rows and never doubles them.
    """
    if batch_ids is None:
        staged = spark.read.schema(STAGED_BATCH).option("header", True).csv(staging_dir)
        batch_ids = [r[0] for r in staged.select("batch_id").distinct().collect()]
    ledger = spark.table(f"{database}.result_loads").where(F.col("batch_id").isin(batch_ids))
    pending = sorted(set(batch_ids) - {r[0] for r in ledger.select("batch_id").collect()})
    location = spark.catalog.getDatabase(database).locationUri
    for bid in pending:
        batch = read_staged_csv(spark, staging_dir, STAGED_BATCH, bid).select(FACT_COLUMNS)
        fact_as_text(batch).write.mode("overwrite").parquet(f"{location}/result/{bid}")
        spark.catalog.refreshTable(f"{database}.result")
        spark.createDataFrame(
            [(bid, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], "batch_id string, loaded_at timestamp"
        ).write.insertInto(f"{database}.result_loads")
    return pending


def warehouse_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Stage the whole table as one incremental batch and load it into the text warehouse once."""
    use_utc(spark)
    database = database or "warehouse_" + uuid.uuid4().hex[:12]
    create_warehouse(spark, database, f"{shared_dir(spark)}/hirepulse/warehouse/{database}")
    tracking = read_tracking(spark, data_dir)
    hi = latest_stored_ts(tracking) or DEFAULT_CURSOR
    staging_dir = new_folder(spark, "staging/warehouse")
    run_batch(spark, tracking, read_table(spark, data_dir, "company"), staging_dir, DEFAULT_CURSOR, hi)
    load_staged_batches(spark, staging_dir, database)
    return spark.table(f"{database}.result")


def _shift(ts_text: str, seconds: int, spark: SparkSession) -> str:
    """UTC text of ``ts_text`` moved by ``seconds`` (computed by Spark, zone-independent)."""
    return spark.range(1).select(
        F.date_format(
            F.timestamp_micros(F.unix_micros(F.lit(ts_text).cast("timestamp")) + F.lit(seconds * 1_000_000)),
            "yyyy-MM-dd HH:mm:ss",
        )
    ).first()[0]


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    n_events: int | None = None,
    seed: int = 42,
    window_seconds: int = 300,
    overlap_seconds: int = 3600,
) -> DataFrame:
    """One scheduled run over a persistent state folder.

    Generates events from the dimensions and appends them to the run's event
    log, extracts what the source event log got since the last run, aggregates
    and stages both as CSV, loads the batch into the text warehouse once, and
    saves the new cursor. Returns the rows of the warehouse table.

    Stored times alone can't tell which source events were taken: another one may
    be stored later with the same ``ts``. So a run reads the last ``overlap_seconds``
    before its cursor again and leaves out the events that it remembers from there,
    each as often as it was taken. Files that can't hold events of that time aren't opened.

    A run writes down its bounds first, and one that died is repeated with the
    same bounds. What it had already noted, it takes from there, and its other
    writes replace those of the first try. New events are stamped in the
    ``window_seconds`` after all earlier ones.
    """
    from hirepulse.operators.synth import generate_tracking_events
    from hirepulse.sources.tables import read_dimension

    use_utc(spark)
    state_dir = state_dir.rstrip("/")
    cursor_dir, plan_dir = f"{state_dir}/cursor", f"{state_dir}/planned"
    source, appended, recent = (EventLog(spark, f"{state_dir}/{name}") for name in ("source_files", "tracking_appended", "recently_taken"))
    source.follow(table_path(data_dir, "tracking"))
    job = read_dimension(spark, data_dir, "job")
    pubs = read_dimension(spark, data_dir, "master_publisher")
    done, plan = _latest_run(spark, cursor_dir), _latest_run(spark, plan_dir)
    if plan is None or (done is not None and done["hi"] == plan["hi"]):
        lo, source_lo = (done["hi"], done["source_hi"]) if done else (DEFAULT_CURSOR, DEFAULT_CURSOR)
        last = source.greatest("last_ts")
        source_hi = max(source_lo, source_lo if last is None else utc_text(last))
        window_start = _shift(max(source_hi, lo), 1, spark)
        known_from = done["remembered_from"] if done else source_lo
        plan = {
            "lo": lo, "hi": _shift(window_start, window_seconds - 1, spark), "source_lo": source_lo,
            "source_hi": source_hi, "window_start": window_start, "window_seconds": window_seconds,
            "n_events": job.count() if n_events is None else n_events, "seed": seed,
            "known_from": known_from, "remembered_from": max(known_from, _shift(source_hi, -overlap_seconds, spark)),
        }
        _save_run(spark, plan, plan_dir)
    bid = batch_id(plan["lo"], plan["hi"])
    if bid not in appended.state.notes:
        node_offset = zlib.crc32(f"{plan['hi']}|{plan['seed']}".encode()) << 8
        appended.add(generate_tracking_events(
            spark, job, pubs, plan["n_events"], plan["seed"], plan["window_start"], plan["window_seconds"], node_offset
        ), {bid: None})
    batch = _source_events(spark, source, recent, plan, done, bid).unionByName(appended.added_by(bid))
    database = "warehouse_" + hashlib.sha256(state_dir.encode()).hexdigest()[:24]
    create_warehouse(spark, database, f"{state_dir}/warehouse")
    stage_events(batch, read_table(spark, data_dir, "company"), f"{state_dir}/staging", bid, plan["hi"])
    load_staged_batches(spark, f"{state_dir}/staging", database, [bid])
    _save_run(spark, plan, cursor_dir)
    return spark.table(f"{database}.result")


def _source_events(spark: SparkSession, source: EventLog, recent: EventLog, plan: dict, done: dict | None, bid: str) -> DataFrame:
    """The source events up to a run's upper bound that no earlier run took.

    ``recent`` remembers, for each run, all events of the overlap before its upper bound. A run
    looks back as far as the one before it remembers.
    """
    if bid not in recent.state.notes:
        outdated = [f for f in recent.state.files if f.commit < recent.state.latest]
        recent.add(source.since(plan["remembered_from"], plan["source_hi"]), {bid: None}, instead_of=outdated)
    events = source.since(plan["known_from"], plan["remembered_from"]).unionByName(recent.added_by(bid))
    last_bid = done and batch_id(done["lo"], done["hi"])
    if not last_bid:
        return events
    before = F.col("ts") <= F.lit(plan["source_lo"]).cast("timestamp")
    return events.where(~before).unionByName(events.where(before).exceptAll(recent.added_by(last_bid)))


def utc_text(micros: int) -> str:
    """UTC text of a number of microseconds since 1970."""
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).strftime("%Y-%m-%d %H:%M:%S.%f")


RUN = (
    "lo string, hi string, source_lo string, source_hi string, window_start string, window_seconds int, "
    "n_events bigint, seed bigint, known_from string, remembered_from string"
)


def _latest_run(spark: SparkSession, folder: str) -> dict | None:
    """The bounds of the latest run written down in a folder, or None."""
    if not table_exists(spark, folder):
        return None
    row = spark.read.schema(RUN).parquet(folder).orderBy(F.desc("hi")).first()
    return row and row.asDict()


def _save_run(spark: SparkSession, run: dict, folder: str) -> None:
    spark.createDataFrame([run], RUN).write.mode("append").parquet(folder)


def end_to_end_run(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One scheduled run from a fresh state folder: generate, append, extract, aggregate, stage, load."""
    return scheduled_run(spark, data_dir, new_folder(spark, "runs/scheduled"), seed=seed)
