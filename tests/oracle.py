"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_table(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(table, columns: list[str]) -> list[tuple]:
    """Normalised, sorted rows of an Arrow table."""
    data = table.select(columns).to_pylist()
    out = [tuple(_norm(rec[c]) for c in columns) for rec in data]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, float_tol: float = 1e-9) -> int:
    """Assert that the Spark result and the DuckDB result hold the same rows; return the row count."""
    columns = spark_df.columns
    got = rows(spark_df.toArrow(), columns)
    want_table = duckdb_table(sql, data_dir)
    assert list(want_table.column_names) == columns, (list(want_table.column_names), columns)
    want = rows(want_table, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if g != w:
            close = all(
                (a == b) or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= float_tol * max(1, abs(b)))
                for a, b in zip(g, w))
            assert close, f"first difference:\n spark  {g}\n duckdb {w}"
    return len(got)
