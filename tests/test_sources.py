"""Readers conform any source to the declared schemas."""

import os

from hirepulse.schemas import TRACKING_COLUMNS
from hirepulse.sources.staging import csv_writer
from hirepulse.sources.tables import read_csv_dimension, read_events


def test_read_events_from_json_conforms_types(spark, odd, scratch):
    src = spark.read.parquet(f"{odd}/tracking.parquet")
    src.write.json(os.path.join(scratch, "events"))
    got = read_events(spark, "json", os.path.join(scratch, "events"))
    assert got.columns == TRACKING_COLUMNS
    assert dict(got.dtypes)["ts"] == "timestamp" and dict(got.dtypes)["job_id"] == "bigint"
    assert got.count() == src.count()
    assert got.select("create_time").exceptAll(src.select("create_time")).count() == 0


def test_csv_dimension_without_schema_is_all_text(spark, odd, scratch):
    path = os.path.join(scratch, "company.csv")
    csv_writer(spark.read.parquet(f"{odd}/company.parquet").write).csv(path)
    text = read_csv_dimension(spark, path)
    assert all(t == "string" for _, t in text.dtypes)
    names = {r.name for r in text.select("name").collect()}
    assert names == {r.name for r in spark.read.parquet(f"{odd}/company.parquet").select("name").collect()}


def test_csv_ids_beyond_double_precision_keep_their_value(spark, scratch):
    from pyspark.sql import types as T

    spark.createDataFrame([("9007199254740993",), ("1430.0",)], "id string").coalesce(1).write.option("header", True).csv(f"{scratch}/ids")
    read = read_csv_dimension(spark, f"{scratch}/ids", T.StructType([T.StructField("id", T.LongType())]))
    assert sorted(r.id for r in read.collect()) == [1430, 9007199254740993]
