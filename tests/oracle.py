"""Compare a Spark result with the expected result that DuckDB computes from SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "tributary" / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if isinstance(v, dt.date):
        return int(pd.Timestamp(v).value // 1000)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(records, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


def compare(spark_df, con, sql: str, cols: list[str]) -> tuple[list, list]:
    """Rows only in Spark's result, rows only in the reference result."""
    got = rows([r.asDict(recursive=False) for r in spark_df.select(*cols).collect()], cols)
    ref = con.execute(sql).df()
    exp = rows(ref.to_dict("records"), cols)
    gs, es = {}, {}
    for r in got:
        gs[r] = gs.get(r, 0) + 1
    for r in exp:
        es[r] = es.get(r, 0) + 1
    only_got = [r for r in gs if gs[r] != es.get(r, 0)]
    only_exp = [r for r in es if es[r] != gs.get(r, 0)]
    return only_got, only_exp
