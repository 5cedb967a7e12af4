"""Exact top-k search by inner product, as a Voronoi join.

Vectors belong to the cell of their nearest pivot.  Small summaries of the cells bound every
query's k-th best score from below and each cell's scores from above, so that a group of
neighbouring queries receives only the vectors that can still matter to one of them.  Blocks
of queries and vectors are then compared exactly, and each query keeps its best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankframe.llm.storage import read_table, stored

#: Pivots, and so cells: what the driver and the tasks hold of the data grows with these only.
PIVOTS = 64
#: Queries that a group holds at most on average, and vectors that a block holds on average.
GROUP_QUERIES, BLOCK_VECTORS = 2_048, 16_384


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``: integer vectors floor(256 * x) of the rows that take part.

    Rows with a null id, a null vector, or null or non-finite components do not.  Of several
    rows with one id, the smallest vector stands for it.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    whole = F.transform(x, lambda e: F.floor(e.cast("double") * 256).cast("long"))
    rows = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & finite)
    return rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(whole).alias("v"))


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Rows of integers; a shorter vector ends in zeros."""
    rows = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    out = np.zeros((len(rows), width), dtype=np.int64)
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` exactly: in doubles where no sum can pass 2**53, else in 64-bit integers."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), dtype=np.int64)
    largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def top_inner_products(
    vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``is_query`` is a condition on the column ``id`` that marks queries; every other vector is
    a candidate, and other queries are too.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id, and a query with fewer than ``k`` candidates gets
    all of them.  Missing components at a vector's end count as zero.  See
    :func:`usable_vectors` for nulls and repeated ids.  Scores must fit in 64 bits.
    """
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors, id_col, vector_col), "vectors")
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    pivots = _matrix(
        pd.Series([r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()], dtype=object), width
    ).astype(float)
    if not len(pivots):
        pivots = np.zeros((1, width))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = (pivots**2).sum(axis=1)
        for batch in batches:
            x = _matrix(batch.column("v"), width).astype(float)
            square = norms - 2 * x @ pivots.T
            cell = square.argmin(axis=1)
            # A distance is rounded up a little, so that bounds built on it stay bounds.
            far = np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1)) * (1 + 1e-9) + 1e-6
            yield pa.record_batch(
                [batch.column("id"), batch.column("v"), pa.array(cell.astype("int32")), pa.array(far)],
                ["id", "v", "cell", "far"],
            )

    placed = rows.mapInArrow(to_cells, "id long, v array<long>, cell int, far double")
    placed = stored(placed, "cells")

    # Summary of a cell: its radius and the distances of its k + 1 vectors nearest to the pivot.
    nearest = (
        placed.select("cell", "far", F.row_number().over(Window.partitionBy("cell").orderBy("far", "id")).alias("n"))
        .where(F.col("n") <= k + 1)
        .groupBy("cell")
        .agg(F.sort_array(F.collect_list("far")).alias("near"))
    )
    summary = placed.groupBy("cell").agg(F.max("far").alias("radius")).join(nearest, "cell").collect()
    cells = np.array([r["cell"] for r in summary], dtype=np.int64)
    radius = np.array([r["radius"] for r in summary], dtype=float)
    near = np.array([r["near"] + [np.inf] * (k + 1 - len(r["near"])) for r in summary], dtype=float).reshape(-1, k + 1)

    queries = placed.where(is_query)
    groups = max(1, -(-queries.count() // GROUP_QUERIES))
    blocks = max(1, -(-total // BLOCK_VECTORS))

    def needs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each query group and cell: how far from its pivot a vector must lie to matter."""
        for batch in batches:
            x = _matrix(batch["v"], width).astype(float)
            length = np.sqrt((x**2).sum(axis=1))[:, None]
            centre = x @ pivots[cells].T
            sure = (centre[:, :, None] - length[:, :, None] * near[None]).reshape(len(x), -1)
            sure = np.sort(sure, axis=1)[:, ::-1]
            # The query itself may be one of the k + 1 vectors that surely reach this score.
            floor = sure[:, k] if sure.shape[1] > k else np.full(len(x), -np.inf)
            floor = np.where(np.isfinite(floor), floor, -np.inf)[:, None] - 1e-3
            with np.errstate(divide="ignore", invalid="ignore"):
                least = np.where(length > 0, (floor - centre) / length, 0.0)
            for group, at in batch.groupby("group").indices.items():
                distance = least[at].min(axis=0)
                keep = distance <= radius
                yield pd.DataFrame({"group": group, "cell": cells[keep], "least": distance[keep]})

    # Neighbouring queries share a group: cells in order, each cut by a hash if it is large.
    in_cells = queries.withColumn(
        "group", F.floor((F.col("cell") + F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000) * groups / PIVOTS).cast("int")
    )
    needed = (
        in_cells.select("v", "group")
        .mapInPandas(needs, "group int, cell int, least double")
        .groupBy("group", "cell")
        .agg(F.min("least").alias("least"))
    )
    sent = placed.join(needed, "cell").where(F.col("far") >= F.col("least"))
    sent = sent.select("group", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "v")
    asked = in_cells.select(
        "group", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.col("id").alias("query_id"), F.col("v").alias("query"),
    )

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("id", ignore_index=True)
        ids, x = right["id"].to_numpy(), _matrix(right["v"], width)
        found = []
        for start in range(0, len(left), 256):
            part = left.iloc[start : start + 256]
            for query, scores in zip(part["query_id"], _products(_matrix(part["query"], width), x)):
                other = np.flatnonzero(ids != query)
                if len(other) > k:
                    bar = np.partition(scores[other], len(other) - k)[len(other) - k]
                    other = other[scores[other] >= bar]
                    other = other[np.argsort(-scores[other], kind="stable")][:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[other], "score": scores[other]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    pairs = (
        asked.groupBy("group", "block").cogroup(sent.groupBy("group", "block"))
        .applyInPandas(best, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


#: The same result for small tables: every query against every vector.
NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, min(list_transform(embedding, lambda x: CAST(floor(CAST(x AS DOUBLE) * 256) AS BIGINT))) AS v
    FROM embeddings
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, x.vec_id,
           CAST(list_sum(list_transform(list_zip(q.v, x.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
    FROM usable q JOIN usable x ON q.vec_id <> x.vec_id
    WHERE q.vec_id % 50 = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS n FROM scored
)
SELECT query_id, CAST(n AS INTEGER) AS rank, vec_id, score FROM ranked WHERE n <= 5
"""
