"""Draws the documents of a corpus that look most like a target collection.

Every text is cut into its runs of consecutive words. Each run's checksum puts it into a
bucket, and how much more often the target's runs fall into a bucket than the corpus's own
is the bucket's gain. The gains of a document, averaged, are its weight; weight plus a random
part that follows from its id is its score. Taking the highest scores draws documents
without replacement, with chances that grow with their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirepulse.llm.near_duplicates import stored
from hirepulse.sources.tables import read_table

#: Consecutive words of the longest feature, buckets, and gains and scores to a unit of the natural logarithm.
WORDS, BUCKETS, SCALE = 1, 10_000, 1000
#: Hundredths of the documents that are drawn, and the words that one needs to be drawn at all.
PERCENT, LEAST_WORDS = 10, 20
SEED = 2024

#: All ASCII characters but digits and letters separate words; in UTF-8 these bytes never belong to other characters.
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_runs(n: int) -> regex.Pattern:
    """Matches n words from the beginning of one to the end of another, in text with single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def features(text: str | None, runs: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of words, repeats included."""
    data = b" ".join((text or "").encode(errors="replace").lower().translate(_SPACED).split())
    found = (crc32(m[0]) for run in runs for m in run.finditer(data, overlapped=True))
    return data.count(b" ") + bool(data), np.fromiter(found, np.uint32) % np.uint32(buckets)


def bucket_table(docs: DataFrame, id_column: str, words: int, buckets: int) -> DataFrame:
    """id, n_words and buckets of every text, written once."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [word_runs(n) for n in range(1, words + 1)]
        for batch in batches:
            n_words, offsets, found = [], [0], []
            for text in batch.column("text"):
                n, places = features(text.as_py(), runs, buckets)
                n_words.append(n)
                offsets.append(offsets[-1] + len(places))
                found.append(places.astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), lists], ["id", "n_words", "buckets"])

    texts = docs.select(F.col(id_column).alias("id"), "text")
    kind = texts.schema["id"].dataType.simpleString()
    return stored(texts.mapInArrow(scan, f"id {kind}, n_words bigint, buckets array<int>"), "word-run-buckets")


def bucket_counts(table: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("buckets").flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in table.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to that in the corpus, each count raised by one."""
    s_all, t_all, more = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1) * (s_all + more) / ((s + 1) * (t_all + more))
    return np.array([math.floor(SCALE * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def random_part(doc_id: int | None, seed: int) -> int:
    """A draw from the Gumbel distribution that follows from the id; rows without an id share one."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((h + 0.5) / 4294967296)))


def score(table: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document, written once."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            n = np.diff(ends)
            weight = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(1, n)
            scores = weight + np.array([random_part(i, seed) for i in batch.column("id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), *(pa.array(c.astype(np.int64)) for c in (n, weight, scores))],
                ["doc_id", "n_words", "n_features", "weight", "score"],
            )

    return stored(table.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"), "importance-scores")


def resample(
    docs: DataFrame, target: DataFrame, target_id: str, percent: int = PERCENT, words: int = WORDS,
    buckets: int = BUCKETS, least_words: int = LEAST_WORDS, seed: int = SEED,
) -> DataFrame:
    """One row a document: doc_id, n_features, weight, score, rank.

    ``rank`` counts the drawn documents from the highest score on, equal scores by doc_id; it is
    null for all others. Documents with fewer than ``least_words`` words are never drawn. A
    null, empty or wordless text has no features and weight 0. Repeated rows are documents of their own.
    """
    table = bucket_table(docs, "doc_id", words, buckets)
    gains = bucket_gains(bucket_counts(table, buckets), bucket_counts(bucket_table(target, target_id, words, buckets), buckets))
    scored = score(table, gains, seed)

    # scores are whole numbers within some tens of thousands, so these levels stay few however many documents there are
    levels = scored.where(F.col("n_words") >= least_words).groupBy("score").agg(F.count("*").alias("n"))
    down = Window.orderBy(F.desc("score"))
    everyone = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = levels.select(
        F.col("score").alias("level"), (F.sum("n").over(down) - F.col("n")).alias("before"), F.floor(F.sum("n").over(everyone) * percent / 100).alias("quota")
    ).where(F.col("before") < F.col("quota"))
    lowest = levels.agg(F.min("level")).first()[0]
    high = (F.col("n_words") >= least_words) & (F.col("score") >= lowest) if lowest is not None else F.lit(False)

    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), "n_features"))
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = scored.where(high).join(levels, F.col("score") == F.col("level")).withColumn("place", place)
    return drawn.select(*columns, F.when(F.col("place") <= F.col("quota"), F.col("place")).alias("rank")).union(
        scored.where(~high).select(*columns, F.lit(None).cast("bigint"))
    )


def drawn_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """The documents drawn, with all their columns."""
    return docs.join(ranks.where("rank is not null").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all documents drawn for their likeness to the benchmark texts, with every document's score."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), "item_id")
