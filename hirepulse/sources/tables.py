"""Readers for the event log and the hiring dimensions.

Every reader conforms its output to the declared schema (column order and
types), so jobs work the same whether a table comes from Parquet, CSV, JDBC or
a Cassandra connector. Parquet is the default; the others are selected by
format and options, with no endpoint or credential stored in code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirepulse.schemas import DIMENSIONS, TRACKING
from hirepulse.sources.csvrecords import read_csv_text


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log with its declared eight-column schema, every row kept."""
    return conform(read_table(spark, data_dir, "tracking"), TRACKING)


def read_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A hiring dimension table, conformed to its declared schema."""
    return conform(read_table(spark, data_dir, name), DIMENSIONS[name])


def read_events(spark: SparkSession, fmt: str = "parquet", path: str | None = None, **options) -> DataFrame:
    """Scan the event log from any Spark source, e.g. a Cassandra table.

    ``read_events(spark, "org.apache.spark.sql.cassandra", table="tracking",
    keyspace="...")`` reads through the connector when its jar is on the
    classpath; ``read_events(spark, path=".../tracking")`` reads Parquet.
    """
    reader = spark.read.format(fmt).options(**options)
    return conform(reader.load(path) if path else reader.load(), TRACKING)


def read_csv_dimension(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headered CSV dimension; quotes inside fields are doubled (``""``).

    Without a schema every column is text, as in a plain CSV export. With a
    schema, keys written as ``1430.0`` are parsed as decimals, so they
    become integers and large ids keep their value. Large files are read by many
    tasks, also if fields hold line breaks.
    """
    df = read_csv_text(spark, path)
    if schema is None:
        return df
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            c = c.cast("decimal(38,1)").cast(f.dataType)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table in parallel ranges of a numeric column when given one."""
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound,
            upperBound=upper_bound, numPartitions=num_partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def read_job_lookup_jdbc(
    spark: SparkSession, url: str, properties: dict[str, str], lower_bound: int, upper_bound: int,
    num_partitions: int,
) -> DataFrame:
    """The job lookup (job_id, campaign_id, group_id, company_id) from a database's ``job`` table.

    The read is split into ``num_partitions`` ranges of ``id`` between the
    bounds, so executors fetch in parallel; only the four columns are selected.
    """
    job = read_jdbc_table(spark, url, "job", properties, "id", lower_bound, upper_bound, num_partitions)
    return job.select(
        F.col("id").cast("long").alias("job_id"),
        F.col("campaign_id").cast("long").alias("campaign_id"),
        F.col("group_id").cast("long").alias("group_id"),
        F.col("company_id").cast("long").alias("company_id"),
    )


def read_distinct_publishers_jdbc(spark: SparkSession, url: str, properties: dict[str, str]) -> DataFrame:
    """Distinct publisher ids, with the DISTINCT evaluated by the database."""
    query = "(SELECT DISTINCT id AS publisher_id FROM master_publisher) publishers"
    return spark.read.jdbc(url, query, properties=properties).select(
        F.col("publisher_id").cast("long").alias("publisher_id")
    )


def write_jdbc_text_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a database table whose columns are all ``VARCHAR(255)``.

    When the table does not exist it is created with those column types.
    Spark commits JDBC writes per partition, so a failed load may leave part
    of a batch; file and catalog sinks are the ones that replace atomically.
    """
    types = ", ".join(f"{c} VARCHAR(255)" for c in df.columns)
    (
        df.write.mode("append")
        .option("createTableColumnTypes", types)
        .jdbc(url, table, properties=properties)
    )
