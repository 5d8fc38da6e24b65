"""Access to the expected-result SQL kept beside each job's code.

Each ``<name>.sql`` file states in plain SQL what the job of the same name
returns, over views named after the tables. The tests run it with DuckDB and
compare the Spark job's rows with it.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    return (resources.files(package) / f"{name}.sql").read_text(encoding="utf-8")
