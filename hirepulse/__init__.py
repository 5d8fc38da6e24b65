"""hirepulse: job-advertising event analytics on Apache Spark.

The library turns raw ad-interaction events (clicks, conversions and
applicant-qualification events) into an hourly fact of spend, average bid and
funnel counts per job, publisher, campaign and group, and builds the reports,
data-quality checks, incremental loads and streaming jobs around that fact.

Layout:

* ``functions``  column expressions (time-UUID codec, text normalisation)
* ``sources``    table readers and writers (Parquet, CSV staging, catalog, JDBC)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      runnable jobs ``job(spark, data_dir, ...) -> DataFrame``
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
