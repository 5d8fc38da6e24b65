"""Tables made of files that are never changed, with a manifest that names the live ones.

A writer puts its rows into new files and then adds a single small file to the manifest.
That file appears whole or not at all, and so does everything it says: which files are live
from now on, which others they replace, and notes such as the batch that was loaded. Readers
see the table as it was before or after, and a crashed writer leaves nothing but files that
no one reads.

The manifest keeps the numbers of each file that a reader can use to leave it out. After some
commits its live lines are written to a new generation, and earlier ones aren't read again.
One writer at a time may work on a table; there may be any number of readers.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One line for every file added, for every file taken out (``number`` says by which commit it came), and for every note.
LINE = "commit bigint, live boolean, path string, parts array<string>, rows bigint, bytes bigint, stats map<string,bigint>, note string, number bigint"
#: Commits in one generation of a manifest.
GENERATION = 100


@dataclass
class State:
    """What a manifest says: its live files, its notes with the commit that made each, and its latest commit."""

    generation: int = 0
    commits: int = 0
    latest: int = 0
    files: list[Row] = field(default_factory=list)
    notes: dict[str, int] = field(default_factory=dict)


class FileTable:
    """A table below ``root``. Every file that it writes holds rows of one ``part`` only, in the given order.

    ``stats`` are aggregates to whole numbers, kept in the manifest for each file.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: Column, stats: dict[str, Column] | None = None, order: tuple[str, ...] = ()):
        self.spark, self.root, self.schema, self.part, self.stats, self.order = spark, root.rstrip("/"), schema, part.cast("string"), stats or {}, order
        self.state = self.load()

    def _lines(self, generation: int) -> DataFrame | None:
        try:
            return self.spark.read.schema(LINE).parquet(f"{self.root}/manifest/{generation}")
        except AnalysisException:
            return None

    def load(self) -> State:
        """Read the manifest's latest generation."""
        beyond = 1
        while self._lines(beyond - 1) is not None:
            beyond *= 2
        generation = bisect_left(range(beyond), True, key=lambda g: self._lines(g) is None) - 1
        lines = self._lines(generation).collect() if generation >= 0 else []
        if not lines and generation > 0:  # its first file was never finished
            generation -= 1
            lines = self._lines(generation).collect()
        state = State(max(0, generation), len({r.commit for r in lines}), max((r.commit for r in lines), default=0))
        gone = {(r.path, r.number) for r in lines if not r.live}
        state.files = [r for r in lines if r.live and r.path is not None and (r.path, r.commit) not in gone]
        for r in lines:
            if r.note is not None:
                state.notes[r.note] = max(r.number, state.notes.get(r.note, r.number))
        return state

    def describe(self, *paths: str) -> list[Row]:
        """The manifest's lines for all files with rows at some paths."""
        stats = [x for name, value in {**self.stats, "modified": F.unix_micros(F.max("_metadata.file_modification_time"))}.items() for x in (F.lit(name), value.cast("bigint"))]
        found = self.spark.read.schema(self.schema).parquet(*paths).groupBy(F.col("_metadata.file_path").alias("path")).agg(
            F.collect_set(F.coalesce(self.part, F.lit(""))).alias("parts"), F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"), F.create_map(*stats).alias("stats")
        )
        return [Row(**{**r.asDict(), "path": unquote(r.path)}) for r in found.collect()]

    def add(self, rows: DataFrame | None = None, notes: dict[str, int | None] | None = None, instead_of: Iterable[Row] = (), files: Iterable[Row] = (), spread: bool = False) -> int:
        """Make rows live, and described ``files`` of others, in place of some live files; returns the commit's number.

        A note without a number gets that of the commit. The rows of a part are brought together into
        few files first, unless the caller has ``spread`` them as they shall lie.
        """
        state, commit = self.state, self.state.latest + 1
        files = list(files)
        if rows is not None:
            folder = f"{self.root}/data/{commit}-{uuid.uuid4().hex[:12]}"
            columns = [f.name for f in self.schema.fields]
            parted = rows.select(*columns, F.coalesce(self.part, F.lit("")).alias("part_of"))
            (parted if spread else parted.hint("rebalance", "part_of")).sortWithinPartitions("part_of", *self.order).write.partitionBy("part_of").parquet(folder)
            files += self.describe(folder)
        added = [Row(commit=commit, live=True, path=f.path, parts=f.parts, rows=f.rows, bytes=f.bytes, stats=f.stats, note=None, number=None) for f in files]
        gone = [Row(commit=commit, live=False, path=f.path, parts=None, rows=None, bytes=None, stats=None, note=None, number=f.commit) for f in instead_of]
        noted = {note: commit if number is None else number for note, number in (notes or {}).items()}
        told = lambda all_notes: [Row(commit=commit, live=True, path=None, parts=None, rows=None, bytes=None, stats=None, note=n, number=k) for n, k in all_notes.items()]
        lines, removed = [*added, *gone, *told(noted)], {(f.path, f.number) for f in gone}
        if not lines:
            return state.latest
        new = State(state.generation, state.commits + 1, commit, [f for f in state.files if (f.path, f.commit) not in removed] + added, state.notes | noted)
        if new.commits > GENERATION:
            lines, new.generation, new.commits = [*new.files, *told(new.notes)], state.generation + 1, 1
        self.spark.createDataFrame(lines, LINE).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest/{new.generation}")
        self.state = new
        return commit

    def read(self, files: Iterable[Row] | None = None) -> DataFrame:
        """The rows of some live files, or of all."""
        paths = [f.path for f in (self.state.files if files is None else files)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def added_by(self, note: str) -> DataFrame:
        """The rows that came with the commit of a note."""
        return self.read(f for f in self.state.files if f.commit == self.state.notes[note])

    def leftovers(self) -> DataFrame:
        """Paths of files below ``root`` that aren't live: replaced ones, and those of writers that crashed."""
        live = self.spark.createDataFrame([(f.path.split("/data/")[-1],) for f in self.state.files], "name string")
        try:
            stored = file_list(self.spark, f"{self.root}/data")
        except AnalysisException:
            return self.spark.createDataFrame([], "path string")
        named = stored.withColumn("name", F.element_at(F.split("path", "/data/"), -1))
        return named.join(live, "name", "left_anti").select("path")


def file_list(spark: SparkSession, folder: str) -> DataFrame:
    """path and modified (microseconds) of all data files in a folder, or of one file; none of them is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return found.where("path not rlike '/[_.][^/]*$'").select("path", F.unix_micros("modificationTime").alias("modified"))


def landed_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """The files of a folder by a name that says when each was written, so that one written anew counts as new."""
    return {f"{r.path}@{r.modified}": r.path for r in file_list(spark, folder).collect()}
