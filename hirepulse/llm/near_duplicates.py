"""Near-duplicate documents: MinHash bands, odd sketches, then full sets.

Every text becomes the set of its five-word shingles. MinHash samples of a set, cut into
bands, give the candidates. Further samples, the least shingle hash of each of 1024 ranges,
are folded into a parity bitmap (an odd sketch). The number of bits in which two bitmaps
differ tells which candidates are worth reading; these are confirmed on their full sets.
Documents with equal sets are one node from the start.

Candidates that share a band key are not paired with each other. All are compared with the
smallest document among them first, and the links found are joined into groups. Where
documents of several groups share a key, those outside the key's largest group are then
compared with all documents there that aren't in their own. So a group of near copies costs
about as many comparisons as it has members, and still no link that changes a group is lost.

There are as many bands as the threshold needs: two sets that are just alike enough meet in
one with a probability of at least 0.99998.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.llm.buffers import LOWER, Stretches, blocks, find_words, mix
from hirepulse.plans.applicants import connected_components
from hirepulse.session import new_folder
from hirepulse.sources.tables import read_table

SHINGLE = 5
#: Samples in a band, and how likely two sets at the threshold may share no band.
ROWS, MISSED = 6, 1.2e-5
#: Bits of a sketch, and ranges of hashes that give it one sample each.
SKETCH_BITS = 1024
#: Linked when the intersection is at least so many hundredths of the union, unless the caller asks for others.
LINK_PERCENT = 85

_SALTS = np.random.default_rng(6).integers(0, 1 << 63, 3, dtype=np.uint64)
_FEATURES = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch array<bigint>"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    for block in blocks(texts):
        data = LOWER[block.data]
        starts, stops, firsts = find_words(data, block.offsets)
        words = Stretches(data).hash(starts, stops)
        powers = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
        rolled = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        for k in range(SHINGLE):
            rolled += words[k : k + len(rolled)] * powers[k]
        rolled = mix(rolled)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= SHINGLE:
                yield np.unique(rolled[a : b - SHINGLE + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * powers[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def bands_needed(percent: int) -> int:
    """Bands with which two sets alike to so many hundredths are missed no more often than MISSED."""
    return 1 if percent >= 100 else math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


@cache
def hash_functions(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slopes and shifts of n hash functions, and a salt for the sample of each."""
    rng = np.random.default_rng(5)
    slopes = rng.integers(0, 1 << 31, (n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return slopes, rng.integers(0, 1 << 32, (n, 1), dtype=np.uint32), rng.integers(0, 1 << 63, n, dtype=np.uint64)


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """A key for each band of MinHash samples, one sample per hash function."""
    slopes, shifts, salts = hash_functions(bands * ROWS)
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(bands * ROWS, (1 << 32) - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[None, at : at + 4096] * slopes + shifts).min(1), out=least)
    sums = (least.astype(np.uint64) * (salts | np.uint64(1))).reshape(bands, ROWS).sum(1)
    return mix(sums + np.arange(bands, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bitmap of a sorted set's samples: each flips one bit, so equal samples of two sketches cancel out."""
    shift = np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    _, least = np.unique(shingles >> shift, return_index=True)
    bits = mix(shingles[least] * (_SALTS[1] | np.uint64(1)) + _SALTS[2]) >> shift
    return np.packbits((np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def describe(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    """Set size, set fingerprint, band keys and sketch of each document."""
    for batch in batches:
        rows = []
        for s in shingle_sets(batch.column("text")):
            if len(s):
                keys = band_keys(s, bands)
                rows.append((len(s), s.sum().view(np.int64), mix(s ^ _SALTS[0]).sum().view(np.int64), keys.view(np.int64), odd_sketch(s)))
            else:
                rows.append((0, None, None, None, None))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
        )


def confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are alike enough."""
    for batch in batches:
        linked = [
            100 * (shared := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - shared)
            for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")))
        ]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps never compute it again."""
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def most_differing_bits(total: Column, percent: int) -> Column:
    """Bits in which the sketches of two sets just alike enough differ at most, given the sum of their sizes.

    A hash range that holds one shingle of the union flips a bit if only one set has it. A range
    that holds more flips two if its least shingle isn't shared. The bound lies five deviations
    and two bits above the expected number.
    """
    apart, ranges = 1 - percent / 100, SKETCH_BITS
    load = total / (2 - apart) / ranges
    single = load * F.exp(-load)
    several = 1 - F.exp(-load) - single
    flips = apart * ranges * (single + 2 * several)
    left = F.exp(-4 * flips / SKETCH_BITS)
    variance = SKETCH_BITS / 4 * (1 - left) - flips * left + 4 * apart * (1 - apart) * ranges * several * left
    return SKETCH_BITS / 2 * (1 - F.sqrt(left)) + 5 * F.sqrt(F.greatest(variance, F.lit(0))) + 2


def may_link(a: str, b: str, percent: int = LINK_PERCENT) -> Column:
    """Whether two documents can be alike enough, by the sizes of their sets and by their sketches."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    bits = sum(F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_BITS // 64))
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (bits <= most_differing_bits(sizes[0] + sizes[1], percent))


def confirmed_links(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links among pairs (a, b), by the documents' full sets."""
    texts = candidates.select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    alike = lambda batches: confirm(batches, percent)
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(alike, "a bigint, b bigint"), "links")


def pairs_across_groups(members: DataFrame, traits: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a band key, may be linked and aren't in one group yet; each pair once."""
    grouped = traits.join(components(links), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rows = stored(members.select("band", "doc_id").join(grouped, "doc_id"), "grouped-bands")
    sizes = rows.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
    mixed = rows.join(largest.where("groups > 1"), "band").withColumn("outside", F.col("component") != F.col("largest"))
    x, y = mixed.where("outside").alias("x"), mixed.alias("y")
    across = (F.col("x.component") != F.col("y.component")) & (~F.col("y.outside") | (F.col("x.doc_id") < F.col("y.doc_id")))
    first_shared = F.filter(F.zip_with("x.bands", "y.bands", lambda i, j: F.when(i == j, i)), lambda i: i.isNotNull())[0]
    found = x.join(y, (F.col("x.band") == F.col("y.band")) & across & may_link("x", "y", percent) & (first_shared == F.col("x.band")))
    return found.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """Smallest document of each linked one's group: columns doc_id, component."""
    edges = links.select(F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("key")).union(links.select("b", "b"))
    return connected_components(edges, edges.select("node")).toDF("doc_id", "component")


def near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """One row a document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when they share at least ``percent`` hundredths of their shingles.
    ``component_id`` is the smallest doc_id that a chain of links reaches. A text without
    words (null, empty, blank) links with nothing. Rows that share an id share a component;
    a row without an id links with nothing and is kept. An empty table gives an empty result.
    """
    bands = bands_needed(percent)
    features = stored(docs.select("doc_id", "text").mapInArrow(lambda batches: describe(batches, bands), _FEATURES), "shingle-features")
    sets = features.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles")
    )
    nodes = stored(sets, "shingle-sets")
    keys = nodes.select(F.explode("bands").alias("band"), F.col("first_id").alias("doc_id"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(keys.join(shared, "band"), "shared-bands")
    traits = nodes.select(F.col("first_id").alias("doc_id"), "n_shingles", "sketch", "bands").join(members.select("doc_id").distinct(), "doc_id")
    texts = docs.select("doc_id", "text").where("doc_id is not null").join(traits, "doc_id")
    candidates = stored(texts.dropDuplicates(["doc_id"]), "candidates")
    traits = candidates.drop("text")

    to_head = members.where("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()
    near = to_head.join(traits.alias("x"), F.col("a") == F.col("x.doc_id")).join(
        traits.alias("y"), (F.col("b") == F.col("y.doc_id")) & may_link("x", "y", percent)
    )
    links = confirmed_links(near.select("a", "b"), candidates, percent)
    groups = components(links.union(confirmed_links(pairs_across_groups(members, traits, links, percent), candidates, percent)))

    found = nodes.select("set_a", "set_b", F.col("first_id").alias("doc_id")).join(groups, "doc_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return (
        features.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(found.select("set_a", "set_b", F.col("doc_id").alias("first_id"), "component"), ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, one of each kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
