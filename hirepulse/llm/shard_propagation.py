"""Balanced label propagation: linked documents meet in one shard, shards stay even.

Documents are linked when they share a link value (by default: the same text). All
start in a shard drawn from their id. In every round the documents of a group prefer the
shard where most of their neighbours are, and groups move there whole as far as it has
room for them. Single documents, and those of groups too large for any shard, take the room
that is left: a last step moves the surplus of full shards to others, these first, so that
counts end at most one apart and hardly a group that fits into a shard is cut.

Neighbours are counted per link value and shard, so a link value that a third of all
documents share costs no more than any other and no pairs are formed.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirepulse.session import ensure_checkpoint_dir
from hirepulse.sources.tables import read_table

#: A group is large from this part of a shard on.
LARGE = 64
#: Part of its room that a shard is filled to when more groups prefer it than it has room for, as their sizes vary.
FILLED = 0.95
#: Steps in which a hash is compared with a share.
STEPS = 1 << 20


def share_of(*values: Column | str) -> Column:
    """A number from 0 to 1 that follows from the values alone."""
    return F.pmod(F.xxhash64(F.lit(17), *values), F.lit(STEPS)) / STEPS


def by_shard(shard: Column, values: list[float]) -> Column:
    """The value of a column's shard out of one value per shard."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (shard + 1).cast("int"))


def shard_counts(nodes: DataFrame, shard: str, n_shards: int) -> list[int]:
    counts = {r[0]: r[1] for r in nodes.groupBy(shard).count().collect()}
    return [counts.get(s, 0) for s in range(n_shards)]


def quotas(rows: int, n_shards: int) -> list[int]:
    """Rows per shard, at most one apart."""
    return [rows // n_shards + (s < rows % n_shards) for s in range(n_shards)]


def place_large(groups: list[tuple[int, int, int]], quota: list[int]) -> tuple[dict[int, int], list[int]]:
    """A shard for each large group (link, members, best shard), the largest first, and the rows that every shard gets so."""
    placed, load = {}, [0] * len(quota)
    for link, members, best in sorted(groups, key=lambda g: (-g[1], g[0])):
        emptiest = min(range(len(quota)), key=lambda s: load[s] - quota[s])
        for shard in (best, emptiest):
            if link not in placed and load[shard] + members <= quota[shard]:
                placed[link] = shard
                load[shard] += members
    return placed, load


def propagate(nodes: DataFrame, n_shards: int, turn: int) -> tuple[DataFrame, bool]:
    """One round of moves, and whether all groups that fit into a shard now lie in one.

    Ties and grants are drawn anew every turn, so groups refused once get other chances. Groups
    of more than a LARGE-th of a shard, of which there can't be many, are placed one by one.
    """
    held = nodes.where("link is not null").groupBy("link", "shard").agg(F.count("*").alias("held"))
    groups = (
        held.groupBy("link")
        .agg(F.sum("held").alias("members"), F.max_by("shard", F.struct("held", F.xxhash64("link", "shard", F.lit(turn)))).alias("best"))
        .where("members > 1")
        .withColumnRenamed("link", "of")
    )
    wishes = nodes.join(groups, nodes["link"] == groups["of"], "left").drop("of").checkpoint()
    quota = quotas(wishes.count(), n_shards)
    fits, large = F.col("members") <= quota[0], F.col("members") * LARGE > quota[0]
    some = wishes.where(fits & large).select("link", "members", "best").distinct().collect()
    placed, load = place_large([tuple(r) for r in some], quota)
    asked = shard_counts(wishes.where(fits & ~large), "best", n_shards)
    room = [max(0, q - n) for q, n in zip(quota, load)]
    granted = [1.0 if a <= r else FILLED * r / a for r, a in zip(room, asked)]
    ends = list(accumulate(r - a * g for r, a, g in zip(room, asked, granted)))
    # groups refused by the shard they prefer go whole to one with room, more often the more it has
    elsewhere = sum(((share_of(F.lit(turn), F.lit("elsewhere"), "link") * ends[-1] >= end).cast("int") for end in ends[:-1]), F.lit(0))
    target = F.when(~large, F.when(share_of(F.lit(turn), "link") < by_shard(F.col("best"), granted), F.col("best")).otherwise(elsewhere))
    if placed:
        target = F.when(large, F.element_at(F.create_map(*(F.lit(x) for pair in placed.items() for x in pair)), F.col("link"))).otherwise(target)
    linked = F.coalesce(fits, F.lit(False))
    moved = wishes.withColumns({"shard": F.when(linked, F.coalesce(target, "shard")).otherwise(F.col("shard")).cast("int"), "linked": linked})
    return moved.drop("members", "best"), len(placed) == len(some) and min(granted) == 1


def settle(nodes: DataFrame, n_shards: int) -> DataFrame:
    """Even counts and gapless slots: the surplus of full shards fills the others.

    Rows are numbered in two levels: offsets of hash buckets, then places within a bucket.
    """
    nodes = nodes.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "link"), F.lit(1024)) + F.when(F.col("linked"), 0).otherwise(1024))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = nodes.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("link", "doc_id", "size")) - 1
    placed = nodes.withColumn("place", place).join(offsets, ["shard", "bucket"]).withColumn("place", F.col("place") + F.col("offset"))

    counts = shard_counts(nodes, "shard", n_shards)
    quota = quotas(sum(counts), n_shards)
    spare = [max(0, n - q) for n, q in zip(counts, quota)]
    gaps = [max(0, q - n) for n, q in zip(counts, quota)]
    surplus = F.col("place") - by_shard(F.col("shard"), quota) + by_shard(F.col("shard"), [0, *accumulate(spare)][:-1])
    to, slot = F.col("shard"), F.col("place")
    over = F.col("place") >= by_shard(F.col("shard"), quota)
    for s, (start, gap) in enumerate(zip([0, *accumulate(gaps)], gaps)):
        here = over & (surplus >= start) & (surplus < start + gap)
        to = F.when(here, s).otherwise(to)
        slot = F.when(here, surplus - start + counts[s]).otherwise(slot)
    return placed.select(*[c for c in nodes.columns if c not in ("shard", "bucket", "linked")], to.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def balance_shards(nodes: DataFrame, n_shards: int = 16, rounds: int = 6) -> DataFrame:
    """Add shard (0 to n_shards - 1) and slot (gapless from 0 in each shard) to rows of doc_id, link, size.

    A null link links with nothing. Repeated rows are rows of their own, and rows alike in
    every column are interchangeable. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("doc_id", "size"), F.lit(n_shards)).cast("int"))
    for turn in range(rounds):
        nodes, done = propagate(nodes.select("doc_id", "link", "size", "text_crc32", "shard"), n_shards, turn)
        if done:
            break
    return settle(nodes.checkpoint(), n_shards)


def document_nodes(docs: DataFrame) -> DataFrame:
    """doc_id, link (the same for equal texts; null counts as empty), size and text_crc32 of every document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.xxhash64(text).alias("link"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )


def shard_documents(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Shard and slot of every document; equal texts are linked, empty ones too.

    Returns doc_id, size (UTF-8 bytes and one more), text_crc32, law (``rows``: counts at
    most one apart), shard, slot, grown_shard (null: this law moves rows between old shards
    when one is added). A null text counts as empty.
    """
    return balance_shards(document_nodes(docs), n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shard_texts(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """The documents themselves with their places: doc_id, text, size, text_crc32, shard, slot.

    Texts stay out of the moves between shards and come back at the end. A row that is there
    several times has as many places. A null text comes back as an empty one.
    """
    texts = docs.select(F.col("doc_id").alias("of"), F.coalesce("text", F.lit("")).alias("text")).withColumn("same", F.xxhash64("text"))
    placed = balance_shards(document_nodes(docs), n_shards)
    found = placed["doc_id"].eqNullSafe(F.col("of")) & (placed["link"] == F.col("same"))
    return placed.join(texts.dropDuplicates(["of", "same"]), found).select("doc_id", "text", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen even shards of the corpus with copies of a text side by side."""
    return shard_documents(read_table(spark, data_dir, "documents"))
