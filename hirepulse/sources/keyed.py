"""Keyed tables that take changes as they come and put them together when read.

A write appends the changed rows alone, so it costs as much as there are changes, however
large the table is. A reader puts the versions of each key together; parts of the table (days,
as a rule) that a single write has filled need no such step. A part that has gathered many
writes is written anew, once for so many, and takes their place in one commit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from hirepulse.functions.timeuuid import date_of_seconds, timeuuid_unix_seconds
from hirepulse.sources.manifest import FileTable

#: Writes that a part gathers before it is written anew.
WRITES = 16


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    """True when a Parquet table with at least one data file exists at ``table_dir``."""
    try:
        spark.read.parquet(table_dir).schema
    except AnalysisException:
        return False
    return True


class KeyedTable:
    """One row for each ``key`` below ``root``; a key always falls into the same ``part``.

    Without ``merge`` the latest version of a row counts. ``merge(rows)`` may instead put
    versions together, for example by adding measures; it must give the same result in
    whatever order and groups it gets them.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, key: list[str], part: Column,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.columns, self.key, self.merge = [f.name for f in schema.fields], key, merge or self._latest
        self.files = FileTable(spark, root, T.StructType([*schema.fields, T.StructField("change", T.LongType())]), part)

    def _latest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in self.columns if c not in self.key]
        return rows.groupBy(*self.key).agg(F.max_by(F.struct(*others), "change").alias("row")).select(*self.key, "row.*")

    def noted(self, note: str) -> bool:
        return note in self.files.state.notes

    def write(self, rows: DataFrame, notes: dict[str, int | None] | None = None) -> None:
        """Append changed rows, at most one for each key, together with notes; then renew parts that gathered many writes."""
        self._add(rows, notes)
        self.compact(WRITES)

    def write_epoch(self, rows: DataFrame, stream: str, epoch: int) -> None:
        """Append what one micro-batch of a stream changed. Doing it again changes nothing."""
        last = self.files.state.notes.get(stream, -1)
        if epoch < last:
            raise ValueError(f"{stream} starts anew at micro-batch {epoch}, but {self.files.root} has its changes up to {last}; give it a new table")
        if epoch > last:
            self.write(rows, {stream: epoch})
        else:  # Spark keeps the stream's state only if the micro-batch is computed
            rows.write.format("noop").mode("overwrite").save()

    def _add(self, rows: DataFrame, notes=None, instead_of=()) -> None:
        change = F.lit(self.files.state.latest + 1).cast("bigint").alias("change")
        self.files.add(rows.select(*self.columns, change), notes, instead_of)

    def _parts(self) -> list[list[Row]]:
        parts = defaultdict(list)
        for f in self.files.state.files:
            parts[f.parts[0]].append(f)
        return list(parts.values())

    def compact(self, writes: int = 2) -> None:
        """Write parts anew that hold the changes of at least so many writes."""
        full = [f for part in self._parts() if len({f.commit for f in part}) >= max(2, writes) for f in part]
        if full:
            self._add(self.merge(self.files.read(full)), instead_of=full)

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """The table as it is now, or only some parts of it."""
        chosen = [p for p in self._parts() if parts is None or p[0].parts[0] in parts]
        single = [f for part in chosen if len({f.commit for f in part}) == 1 for f in part]
        several = [f for part in chosen if len({f.commit for f in part}) > 1 for f in part]
        rows = self.files.read(single).select(self.columns)
        return rows.unionByName(self.merge(self.files.read(several)).select(self.columns)) if several else rows


def event_date_partition(create_time: str = "create_time") -> F.Column:
    """The part of an event keyed by its UUID: the UTC date of the UUID time.

    A key always maps to the same part, and newly arriving events fall into recent dates.
    Values that are not version-1 UUIDs share the null part.
    """
    return date_of_seconds(timeuuid_unix_seconds(F.col(create_time)))
