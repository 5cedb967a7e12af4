"""Compare a Spark result with a DuckDB result of reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb

from tests.conftest import TABLES


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Same column names and the same rows (order ignored), floats within tolerance."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=_key)
    exp_s = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    for g, e in zip(got_s, exp_s):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            assert _close(a, b, rel, abs_tol), (g, e)
