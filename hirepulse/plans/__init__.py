"""Runnable jobs, one function per job: ``job(spark, data_dir, ...) -> DataFrame``.

Each subpackage groups jobs by theme (fact, events, quality, reports,
timeseries, dimensions, applicants, approx, incremental, catalog, synth).
Jobs read the tables in ``data_dir`` by name and compose the building blocks
in ``hirepulse.operators``; a ``<job>.sql`` file beside a job states its
expected rows where they can be stated exactly.
"""
