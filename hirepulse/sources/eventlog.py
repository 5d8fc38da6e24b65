"""Event logs that know the stored times of each of their files.

An append is seen whole or not at all. A reader that wants the events stored since some time
opens only files that can hold any, and the latest stored time and event time are known
without opening one. The files may be the log's own or lie in a folder that others write to.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.functions.timeuuid import date_of_seconds, is_timeuuid, timeuuid_unix_seconds_unchecked
from hirepulse.operators.events import extract_since
from hirepulse.schemas import TRACKING
from hirepulse.sources.manifest import FileTable, file_list, landed_files

#: Size that compaction gives to files.
TARGET_BYTES = 128 << 20


class EventLog(FileTable):
    """Tracking events in files of one stored date each (UTC date of ``ts``, none for a null ``ts``), ordered by ``ts``."""

    def __init__(self, spark: SparkSession, root: str):
        latest = F.max(F.when(is_timeuuid("create_time"), timeuuid_unix_seconds_unchecked("create_time")))
        stats = {"first_ts": F.unix_micros(F.min("ts")), "last_ts": F.unix_micros(F.max("ts")), "last_event": latest}
        super().__init__(spark, root, TRACKING, date_of_seconds(F.unix_seconds("ts")), stats, ("ts",))

    def greatest(self, stat: str) -> int | None:
        """Greatest ``last_ts`` (microseconds) or ``last_event`` (seconds) of all files."""
        return max((f.stats[stat] for f in self.state.files if f.stats[stat] is not None), default=None)

    def since(self, lo: str, hi: str | None = None) -> DataFrame:
        """Events stored in ``(lo, hi]``, from the files that can hold some."""
        utc = lambda t: F.unix_micros(F.lit(t).cast("timestamp"))
        low, high = self.spark.range(1).select(utc(lo), utc(hi)).first()
        inside = lambda f: f.stats["last_ts"] is not None and f.stats["last_ts"] > low and (high is None or f.stats["first_ts"] <= high)
        return extract_since(self.read(filter(inside, self.state.files)), lo, hi)

    def follow(self, folder: str) -> None:
        """Have the files of a folder, or one file, as the live ones. Only new and changed files are opened."""
        found = {r.path: r.modified for r in file_list(self.spark, folder).collect()}
        known = {f.path: f for f in self.state.files}
        same = {p for p, f in known.items() if found.get(p) == f.stats["modified"]}
        opened = self.describe(*sorted(found.keys() - same)) if found.keys() - same else []
        self.add(files=opened, instead_of=[f for p, f in known.items() if p not in same])

    def take_in(self, folder: str) -> None:
        """Add the files that landed in a folder since the last time. They must not change afterwards."""
        new = {name: path for name, path in landed_files(self.spark, folder).items() if name not in self.state.notes}
        if new:
            self.add(files=self.describe(*new.values()), notes=dict.fromkeys(new))

    def compact(self, target_bytes: int = TARGET_BYTES) -> None:
        """Rewrite the dates that got new files into as few files as the target size allows; every row stays as often as it was."""
        files, before = self.state.files, self.state.notes.get("compacted", 0)
        held = Counter(date for f in files for date in f.parts)
        size = Counter()
        for f in files:
            for date in f.parts:
                size[date] += f.bytes / len(f.parts)
        needed = {date: max(1, math.ceil(size[date] / target_bytes)) for date in held}
        dates = {d for f in files if f.commit > before for d in f.parts if held[d] > needed[d] or len(f.parts) > 1}
        old = []
        while len(more := [f for f in files if dates & set(f.parts)]) > len(old):  # files of several dates bring all of them
            old, dates = more, dates.union(*(f.parts for f in more))
        if not old:
            return
        # every new file gets a task of its own, so none has to sort more than the target size
        ordered = sorted(dates)
        firsts = dict(zip(ordered, accumulate((needed[d] for d in ordered), initial=0)))
        of_date = lambda numbers: F.element_at(F.create_map(*(F.lit(x) for d in ordered for x in (d, numbers[d]))), F.coalesce(self.part, F.lit("")))
        time_of_day = F.coalesce(F.pmod(F.unix_seconds("ts"), F.lit(86400)) / 86400, F.pmod(F.xxhash64("create_time"), F.lit(86400)) / 86400)
        number = of_date(firsts) + F.floor(time_of_day * of_date(needed))
        rows = self.read(old).repartitionById(min(sum(needed[d] for d in dates), 10_000), number.cast("int"))
        self.add(rows, {"compacted": None}, instead_of=old, spread=True)
