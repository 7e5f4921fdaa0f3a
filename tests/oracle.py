"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime, timezone

import duckdb
import numpy as np
import pandas as pd


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.datetime64):
        return _norm(pd.Timestamp(v))
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        if isinstance(v, tuple):
            return (2, str(tuple(k(x) for x in v)))
        return (3, str(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9, ordered=False):
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert _close(a, b, rel, abs_), f"row {i}: spark {a} != duckdb {b}"
    return len(g)


def assert_same_exact_via_parquet(spark_df, con, sql: str, tmp_dir: str) -> int:
    """Exact multiset equality for large results: Spark writes Parquet and
    DuckDB checks both directions of EXCEPT ALL."""
    path = os.path.join(tmp_dir, "spark_result")
    spark_df.write.mode("overwrite").parquet(path)
    got = f"SELECT * FROM read_parquet('{path}/*.parquet')"
    assert [c[0] for c in con.sql(got).description] == [c[0] for c in con.sql(sql).description]
    extra = con.sql(f"SELECT count(*) FROM (({got}) EXCEPT ALL ({sql}))").fetchall()[0][0]
    missing = con.sql(f"SELECT count(*) FROM (({sql}) EXCEPT ALL ({got}))").fetchall()[0][0]
    assert (extra, missing) == (0, 0), f"{extra} extra rows, {missing} missing rows"
    return con.sql(f"SELECT count(*) FROM ({got})").fetchall()[0][0]
