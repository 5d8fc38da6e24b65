"""The corpus pipeline: from raw documents to even shards of a training mix.

Each stage takes all documents that the one before it kept. Between stages they are
written to the shared folder, so a lost executor never replays earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirepulse.llm import decontamination, near_duplicates, shard_propagation, source_mixing, toxicity
from hirepulse.sources.tables import read_table


#: Documents that share so many hundredths of their shingles are near duplicates.
NEAR_PERCENT = 80


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids aren't listed; those without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier finds toxic go; it learns from the labelled ones."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group stays."""
    return without(docs, near_duplicates.near_duplicates(docs, NEAR_PERCENT).where("not kept"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a window of a benchmark item go."""
    return without(docs, decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes twice are there twice."""
    return source_mixing.mixed_corpus(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its text, its shard and its place in there."""
    return shard_propagation.shard_texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns every document taken with its text and shard."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = near_duplicates.stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
