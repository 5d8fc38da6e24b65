"""Benchmark decontamination: find every stretch of benchmark text inside documents.

A benchmark item is cut into windows of consecutive words. A text can only contain a
window if it contains the window's rarest shingle (two words that follow each other), so
this one shingle is the necessary prefix by which documents and windows meet. A pair that
meets must be long enough, and is then compared word by word.

Windows go out in blocks of bounded size, so each block can be broadcast; a larger
benchmark takes more passes over the documents, not more memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.llm.text import alnum_words, fold_case
from hirepulse.sources.tables import read_table

#: Words in a window.
WINDOW = 10
#: Windows that one pass over the documents looks for; with their words under 8 MB.
BLOCK_WINDOWS = 20_000


def shingles(words: str) -> str:
    """SQL: hashes of all pairs of neighbouring words, and of the last word alone."""
    return f"zip_with({words}, slice({words}, 2, greatest(size({words}) - 1, 0)), (a, b) -> xxhash64(a, b))"


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: columns win (words joined by spaces), n, rare, lead, items.

    ``rare`` is the shingle that fewest windows hold, the longest of these on a tie, and
    ``lead`` the number of words before it. A shorter item is one window, one without words none. ``items`` has
    the ids of all items with the window.
    """
    words = items.select("item_id", alnum_words(fold_case(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    cut = words.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), window).alias("ws"))
    cut = cut.groupBy("ws").agg(F.collect_set("item_id").alias("items")).select("*", F.array_join("ws", " ").alias("win"))
    pairs = F.expr(f"zip_with({shingles('ws')}, ws, (s, w) -> struct(s as shingle, length(w) as letters))")
    tokens = cut.select("win", "items", "ws", F.posexplode(pairs).alias("at", "pair")).select("*", "pair.*")
    tokens = tokens.where((F.col("at") < F.size("ws") - 1) | (F.size("ws") == 1))
    common = tokens.groupBy("shingle").agg(F.count("*").alias("held"))
    return (
        tokens.join(common, "shingle")
        .groupBy("win")
        .agg(
            F.min_by(F.struct("shingle", "at"), F.struct("held", -F.col("letters"), "shingle", "at")).alias("first"),
            F.first(F.size("ws")).alias("n"), F.first("items").alias("items"),
        )
        .select("win", "n", F.col("first.shingle").alias("rare"), F.col("first.at").alias("lead"), "items")
    )


def probes(hashes: str, listed: str, window: int) -> str:
    """SQL: where a text holds a listed shingle, and the words around that a window could cover."""
    return (
        f"transform(filter(sequence(0, greatest(size(words) - 1, 0)), i -> get({hashes}, i) in ({listed})), i -> struct("
        f"{hashes}[i] as shingle, i as at, greatest(i - {window}, 0) as from, slice(words, greatest(i - {window}, 0) + 1, {2 * window}) as near))"
    )


def find_windows(docs: DataFrame, windows: DataFrame, window: int = WINDOW) -> DataFrame:
    """Occurrences of the windows: columns doc_id, twin, n_words, start, n, items.

    Every document also has one row with null ``items``, so that a single pass over the
    texts gives both. ``twin`` tells apart documents that share an id.
    """
    blocks = 1 + windows.count() // BLOCK_WINDOWS
    # a window of one word has no pair, so then single words are looked up too
    singles = not windows.where("n = 1").isEmpty()
    texts = docs.select("doc_id", F.xxhash64("text").alias("twin"), alnum_words(fold_case(F.col("text"))).alias("words"))
    texts = texts.select("*", F.expr(shingles("words")).alias("pairs"), F.expr("transform(words, w -> xxhash64(w))" if singles else "null").alias("singles"))
    itself = "array(struct(cast(null as bigint) as shingle, 0 as at, 0 as from, cast(null as array<string>) as near))"
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("rare"), F.lit(blocks)) == block)
        listed = ", ".join(f"{r['rare']}L" for r in part.select("rare").distinct().collect()) or "0L"
        parts = [itself] * (block == 0) + [probes("pairs", listed, window)] + [probes("singles", listed, window)] * singles
        rows = texts.select("doc_id", "twin", F.size("words").cast("long").alias("n_words"), F.expr(f"inline(concat({', '.join(parts)}))"))
        met = F.expr(
            "shingle = rare and at >= lead and at - lead + n <= n_words and array_join(slice(near, at - lead - from + 1, n), ' ') = win"
        )
        found.append(
            rows.join(F.broadcast(part), met, "left")
            .where("shingle is null or win is not null")
            .select("doc_id", "twin", "n_words", F.expr("at - lead").alias("start"), "n", "items")
        )
    return reduce(DataFrame.unionByName, found)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row a document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items.

    A word counts as hit if any occurrence of a window covers it. A null text has no words.
    Repeated rows stay. Items without words and an empty benchmark contaminate nothing.
    """
    windows = benchmark_windows(items, window).persist()
    covered = F.expr("sequence(start, start + n - 1)")
    ids = F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_list("items"))), lambda i: i.cast("string")))
    return (
        find_windows(docs, windows, window)
        .groupBy("doc_id", "twin")
        .agg(
            F.first("n_words").alias("n_words"), F.size(F.array_distinct(F.flatten(F.collect_list(covered)))).cast("long").alias("n_hit"),
            ids.alias("items"), F.count_if(F.col("items").isNull()).cast("int").alias("rows"),
        )
        .select("*", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text of a benchmark item."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("items")
