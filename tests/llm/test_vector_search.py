"""Top matches against brute force, on rows built here and on the sample tables."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rankframe.llm import vector_search
from rankframe.llm.vector_search import NEAREST_VECTORS_SQL, nearest_vectors_job, top_inner_products

SCHEMA = "vec_id long, embedding array<float>, v string, id string"


def brute(rows, every, k):
    whole = {}
    for i, x, *_ in rows:
        if i is not None and x is not None and all(e is not None and np.isfinite(e) for e in x):
            v = [int(np.floor(np.float64(np.float32(e)) * 256)) for e in x]
            whole[i] = min(whole.get(i, v), v)
    out = set()
    for q in (i for i in whole if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("kind", ["clusters", "odd", "tiny"])
def test_equals_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 8)
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 100)
    rng = np.random.default_rng(8)
    if kind == "clusters":
        centres = rng.normal(size=(6, 8)) * 4
        rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.3).tolist(), "c", "c") for i in range(600)]
        rows += [(1000 + i, [1.0] * 8, "same", "c") for i in range(200)]
    elif kind == "odd":
        rows = [(i, rng.normal(size=i % 4).tolist(), None, "c") for i in range(60)] + [
            (60, None, "", ""), (61, [None, 1.0], "", ""), (62, [float("nan")], "", ""), (None, [1.0], "", ""),
            (5, [9.0], "", ""), (5, [9.0], "", ""), (70, [float("-inf")], "", ""), (80, [3e7, -3e7, 1.0], "", "")]
    else:
        rows = [(0, [1.0], "", ""), (7, [2.0], "", "")]
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0, 3)
    assert {tuple(r) for r in got.collect()} == brute(rows, 5, 3)


def test_no_rows(spark):
    assert top_inner_products(spark.createDataFrame([], SCHEMA), F.col("id") % 5 == 0).count() == 0


def test_sample_table(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{sf001}/embeddings.parquet')")
    assert {tuple(r) for r in nearest_vectors_job(spark, sf001).collect()} == set(con.sql(NEAREST_VECTORS_SQL).fetchall())
