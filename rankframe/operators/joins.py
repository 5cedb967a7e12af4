"""Join operators used to link stations, cities and the city lookup tables.

All are inner joins unless a caller asks otherwise: unmatched rows and null keys
disappear and duplicate keys multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides up to this many rows are broadcast; larger ones use a shuffle join
# (which adaptive execution may still turn into a broadcast at run time).
BROADCAST_MAX_ROWS = 2_000_000


def size_checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check counts the already-projected side; a larger side is returned as is and
    joins by shuffle.  Use it for sides that are cheap to count -- scans of lookup
    tables or checkpointed data.  A side that is itself an aggregate over large input
    is left to adaptive execution, which measures the materialized side at run time
    and broadcasts it when small, without computing it twice.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def size_checked_broadcasts(*dfs: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """:func:`size_checked_broadcast` for several sides at once: the counts
    of all sides run as one union, so the checks cost one round of tasks."""
    parts = [df.select(F.lit(i).alias("_side")) for i, df in enumerate(dfs)]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionAll(part)
    counts = {row["_side"]: row["n"] for row in stacked.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(df) if counts.get(i, 0) <= max_rows else df for i, df in enumerate(dfs)]


def join_exact(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Equi-join on exact, case-sensitive text; ``pairs`` are (left column, right column)."""
    cond = [left[a] == right[b] for a, b in pairs]
    return left.join(right, cond, how)


def join_case_insensitive(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Equi-join on lower-cased text of each pair; both spellings stay in the output."""
    lk = [f"_lk{i}" for i in range(len(pairs))]
    rk = [f"_rk{i}" for i in range(len(pairs))]
    lx = left.select("*", *[F.lower(F.col(a)).alias(k) for (a, _), k in zip(pairs, lk)])
    rx = right.select("*", *[F.lower(F.col(b)).alias(k) for (_, b), k in zip(pairs, rk)])
    cond = [lx[a] == rx[b] for a, b in zip(lk, rk)]
    return lx.join(rx, cond, how).drop(*lk, *rk)


def substrings_column(text: str, max_len_col) -> F.Column:
    """All distinct substrings of ``text`` whose length is at most ``max_len_col``."""
    t = F.col(text)
    n = F.length(t)
    return F.array_distinct(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), n),
                lambda i: F.transform(
                    F.sequence(F.lit(1), F.least(n - i + F.lit(1), max_len_col)),
                    lambda k: F.substring(t, i, k),
                ),
            )
        )
    )


def join_name_contains(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_text: str,
    right_text: str,
) -> DataFrame:
    """Inner join of rows with equal keys where ``lower(right_text)`` occurs anywhere
    in ``lower(left_text)``: a plain substring test, no word boundaries.

    The only equality is the key (a state), so a direct theta join would compare
    every station with every city of its state; with a hot state that is quadratic.
    Instead each left row is expanded into the distinct substrings of its lower-cased
    text (up to the longest right-side text, found by a scalar subquery) and the
    containment test becomes an equi-join on (key, substring).  The work is linear
    in the left rows and the join spreads over the many (key, substring) values.
    """
    max_len = right.select(F.max(F.length(F.lower(F.col(right_text))))).scalar()
    expanded = (
        left.where(F.col(left_key).isNotNull() & F.col(left_text).isNotNull())
        .withColumn("_lower_text", F.lower(F.col(left_text)))
        .withColumn("_max_len", max_len)
        .withColumn("_needle", F.explode(substrings_column("_lower_text", F.col("_max_len"))))
        .drop("_lower_text", "_max_len")
    )
    probe = right.where(F.col(right_key).isNotNull() & F.col(right_text).isNotNull()).withColumn(
        "_needle_r", F.lower(F.col(right_text))
    )
    joined = expanded.join(
        probe,
        (expanded[left_key] == probe[right_key]) & (expanded["_needle"] == probe["_needle_r"]),
        "inner",
    )
    return joined.drop("_needle", "_needle_r")
