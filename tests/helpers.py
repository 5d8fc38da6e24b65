"""Comparison helpers: Spark rows against DuckDB rows of the expected-result SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v, digits: int = 6):
    """One comparable form per value: floats rounded, times as naive UTC text."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _split(row):
    """Exact part (everything but doubles) and the doubles of one canonical row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            exact.append("<double>")
            floats.append(v)
        else:
            exact.append(canon(v))
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same(df, data_dir: str, sql: str) -> None:
    """Same rows as the SQL: exact on every value but doubles, which may differ in the last bits."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    got, want = {}, {}
    for rows, into in ((s_rows, got), (d_rows, want)):
        for r in rows:
            exact, floats = _split(r)
            into.setdefault(exact, []).append(floats)
    assert sum(map(len, got.values())) == sum(map(len, want.values())), (
        f"{sum(map(len, got.values()))} rows vs {sum(map(len, want.values()))} expected"
    )
    extra = [k for k in got if k not in want][:5]
    missing = [k for k in want if k not in got][:5]
    assert not extra and not missing, f"unexpected {extra}; missing {missing}"
    for key, floats in want.items():
        mine = sorted(got[key])
        theirs = sorted(floats)
        assert len(mine) == len(theirs), (key, len(mine), len(theirs))
        bad = [(m, t) for m, t in zip(mine, theirs) if not _close(m, t)]
        assert not bad, (key, bad[:3])
