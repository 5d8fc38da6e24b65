"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a budget in words. Whole passes over the source come first; what
is left of the budget goes to a weighted sample without replacement: each document
draws an exponential key, divided by its quality weight, and the smallest keys win
until their sizes fill the rest. Keys follow from the document alone, so a rerun
takes the same documents.

The sample's border is found without sorting a source: sizes are summed in narrow
key ranges, and only the range in which the budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirepulse.llm.text import count_words
from hirepulse.session import ensure_checkpoint_dir
from hirepulse.sources.tables import read_table

#: Ranges of the sampling key in which sizes are summed before one of them is sorted.
KEY_RANGES = 8192


def quality_weight(text: Column) -> Column:
    """1 for plain prose, falling to 0.1 as markup symbols take over the text."""
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 4 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def sampling_key(doc_id: Column, text: Column) -> Column:
    """An exponential variable over the quality weight; small keys are taken first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, text), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / quality_weight(text)


def key_range(key: Column) -> Column:
    """The range of a key; none holds more than about three in KEY_RANGES of the documents, whatever their weights.

    Keys spread like exponential variables of rates from 0.1 to 1. The ranges are even for a half-and-half mix
    of the two ends, which is never much thinner than any rate between them.
    """
    return F.floor((1 - (F.exp(-key) + F.exp(-key / 10)) / 2) * KEY_RANGES)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Budget of every source: columns source, source_size, target.

    ``sizes`` has one row a source (source, source_size). ``share`` times all words are
    dealt out by weight. No source gets more than ``max_epochs`` times its own size; what
    it can't take is dealt again to the others. Sources take the weights in turn, in code
    point order with null last.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = (F.col("source_size") * max_epochs).cast("double")
    ranked = sizes.withColumns({"weight": weight, "cap": cap}).withColumn("fills_at", F.col("cap") / F.col("weight"))
    everything = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    onward = everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(whole) * share
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = ranked.withColumn("level", level).withColumn("full", F.col("fills_at") <= F.col("level"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(whole)
    return levels.select(
        "source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(shared * F.col("weight")).alias("target")
    )


def mixing_plan(
    sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """What to take of every source: source, source_size, target, epochs, last_key.

    ``sized`` has one row a document (source, size, key). Take each document ``epochs``
    times, and once more if its key is at most ``last_key`` (null: none). The sample ends
    at the document that brings the source nearest to its target.
    """
    ranges = (
        sized.withColumn("range", key_range(F.col("key")))
        .groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"), F.max("key").alias("top"))
    )
    totals = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    plan = source_targets(totals, weights, share, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    ).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])

    up_to = Window.partitionBy("source").orderBy("range")
    placed = ranges.withColumn("before", F.sum("range_size").over(up_to) - F.col("range_size")).withColumn(
        "top_before", F.coalesce(F.max("top").over(up_to.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    )
    border = (
        placed.join(plan.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("range_size")))
        .select("of", F.col("range").alias("border"), "before", "top_before", "rest")
    )
    inside = sized.join(border, sized["source"].eqNullSafe(border["of"]) & (key_range(F.col("key")) == F.col("border")))
    by_key = Window.partitionBy("source").orderBy("key", "size")
    middle = F.col("before") + F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    # the ranges before the border are taken even if none of the border's own documents is
    last = (
        inside.withColumn("taken", middle <= F.col("rest"))
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("key"))), F.first("top_before")).alias("last_key"))
        .withColumnRenamed("source", "of")
    )
    return plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", F.col("epochs").cast("long"), F.when(F.col("rest") > 0, F.col("last_key")).alias("last_key")
    )


def copies_taken() -> Column:
    """Times that the mix takes a document, from the plan's columns and the document's key."""
    return F.col("epochs") + F.coalesce((F.col("key") <= F.col("last_key")).cast("long"), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and sampling key of every document, written once."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("text")
    return docs.select(
        "doc_id", "source", count_words(text).alias("size"), sampling_key(F.col("doc_id"), text).alias("key")
    ).checkpoint()


def mix_documents(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, size, source_size, target, taken, copies.

    A null or wordless text has size 0 and takes nothing from a budget. Repeated rows are
    documents of their own; those with one id and text are taken or left together.
    """
    sized = measure(docs)
    plan = mixing_plan(sized).withColumnRenamed("source", "of")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken()).alias("taken"), copies_taken().alias("copies")
    )


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with their own columns."""
    plan = mixing_plan(measure(docs)).select(F.struct(F.col("source").alias("of"), "epochs", "last_key").alias("plan"))
    rows = docs.select(F.struct("*").alias("doc"))
    key = sampling_key(F.col("doc.doc_id"), F.col("doc.text"))
    copies = F.col("plan.epochs") + F.coalesce((key <= F.col("plan.last_key")).cast("long"), F.lit(0))
    return (
        rows.join(plan, F.col("doc.source").eqNullSafe(F.col("plan.of")))
        .select("doc", copies.cast("int").alias("copies"))
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mix_documents(read_table(spark, data_dir, "documents"))
