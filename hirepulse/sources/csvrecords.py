"""CSV files read by many tasks although fields may hold line breaks.

A line break ends a record only outside quotes, and whether a place lies inside quotes depends
on all quotes before it. So Spark first counts the quotes in each block of a file. Their running
sum tells for every block whether it starts inside a field, and how many records start before it.
With these two numbers each block finds its records without its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Quotes inside fields are doubled, so every field holds an even number of them.
OPTIONS = {"escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of some files: file, block (its first byte), line (rising within a block), text, quotes."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"), (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )


def starts_outside(quotes_before: str) -> F.Column:
    """1 for a line that starts a record, else 0: its block's quotes before the line count together with earlier blocks'."""
    earlier = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return 1 - F.pmod(F.expr(quotes_before) + F.coalesce(F.sum("quotes").over(earlier), F.lit(0)), F.lit(2))


def block_table(lines: DataFrame) -> DataFrame:
    """Per block: quotes_before and records_before (of the same file), lines, records that start in it, and whether it has a carriage return."""
    counted = lines.select("file", "block", "quotes", F.contains("text", F.lit("\r")).alias("cr"), starts_outside("0").alias("starts")).groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.count("*").alias("lines"), F.sum("starts").alias("starts"), F.max("cr").alias("cr")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    # in a block that starts inside quotes, just the other lines start records
    known = counted.withColumn("quotes_before", before("quotes")).withColumn(
        "records", F.when(F.col("quotes_before") % 2 == 0, F.col("starts")).otherwise(F.col("lines") - F.col("starts"))
    )
    return known.select("file", "block", "quotes_before", before("records").alias("records_before"), "lines", "records", "cr")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns of headered CSV files as text. Blank lines between records are left out.

    Files without line breaks in fields go straight to Spark's reader, which splits them itself.
    """
    reader = spark.read.option("header", True).options(**OPTIONS)
    columns = reader.option("multiLine", True).csv(path).columns
    lines = file_lines(spark, path)
    blocks = block_table(lines)
    if blocks.where("records < lines or cr").isEmpty():
        return reader.option("multiLine", False).csv(path)

    in_block = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    records = (
        lines.join(blocks.select("file", "block", "quotes_before", "records_before"), ["file", "block"])
        .withColumn("starts", starts_outside("quotes_before"))
        .withColumn("record", F.col("records_before") + F.sum("starts").over(in_block))
        .groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("block", "line", "text"))).alias("lines"))
        .where("record > 1")
        .select(F.regexp_replace(F.array_join("lines.text", "\n"), "\r$", "").alias("record"))
        .where("record <> ''")
    )
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    return records.select(F.from_csv("record", schema, {**OPTIONS, "multiLine": "true"}).alias("row")).select("row.*")
