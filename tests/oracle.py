"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["song_records", "log_events", "event_csv", "log_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, 6)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    pdf = pdf.astype(object).where(pd.notna(pdf), None) if len(pdf) else pdf
    return Counter(tuple(canon(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same(spark_df, con, sql: str, check_columns: bool = True):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    if check_columns:
        assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"rows differ: {sum(g.values())} vs {sum(w.values())}; "
                             f"missing {missing}; extra {extra}")
    return got
