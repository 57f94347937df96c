"""Order-insensitive comparison of a Spark job with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW = ("proveedores", "facturas", "ipc", "tc", "savings_proy")
RUN_STAMPS = ("etl_ts", "alert_ts")


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        path = os.path.join(raw_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def plan_of(df) -> str:
    """The physical plan that Spark starts with."""
    return df._jdf.queryExecution().executedPlan().toString()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.4g}"
    if isinstance(x, tuple):
        return tuple(_coarse(v) for v in x)
    return x


def _key(row):
    return tuple((x is None, type(x).__name__, str(_coarse(x))) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, drop=RUN_STAMPS):
    cols = [c for c in df.columns if c not in drop]
    return cols, sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=_key)


def rows_of_sql(con, sql, drop=RUN_STAMPS):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    data = rel.fetchall()
    idx = [rel.columns.index(c) for c in cols]
    return cols, sorted((tuple(norm(r[i]) for i in idx) for r in data), key=_key)


def assert_same(df, sql, raw_dir, drop=RUN_STAMPS):
    s_cols, s_rows = rows_of_spark(df, drop)
    d_cols, d_rows = rows_of_sql(duck(raw_dir), sql, drop)
    assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n sql   {d_cols}"
    if len(s_rows) != len(d_rows) or not all(_close(a, b) for a, b in zip(s_rows, d_rows)):
        d_set, s_set = set(d_rows), set(s_rows)
        only_s = [r for r in s_rows if r not in d_set][:5]
        only_d = [r for r in d_rows if r not in s_set][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\n"
            f" only in spark: {only_s}\n only in sql:   {only_d}"
        )
