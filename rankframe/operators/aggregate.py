"""Grouping operators: keyed sums and counts, means from totals, one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankframe.functions.temperature import mean_tenths_c


def sum_count_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    total: str = "total",
    count: str = "n_obs",
) -> DataFrame:
    """Sum (as 64-bit integers, no wrap-around) and count ``value`` per key.

    Every row counts, repeats included.  Spark runs this as a partial aggregation
    on each map partition and a final one after the shuffle, so a key that holds a
    large share of the rows still reaches the shuffle as one row per partition.
    """
    return df.groupBy(*keys).agg(
        F.sum(F.col(value).cast("bigint")).cast("bigint").alias(total),
        F.count(F.lit(1)).cast("bigint").alias(count),
    )


def mean_from_totals(df: DataFrame, total: str = "total", count: str = "n_obs", out: str = "mean") -> DataFrame:
    """Finish a (total, count) aggregate as a floating-point mean (null for a zero count)."""
    return df.withColumn(out, mean_tenths_c(total, count))


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the row with the lowest ``order`` columns, ties broken
    by the remaining columns in column order (nulls lowest).

    Written as a grouped ``min`` over a struct, so Spark combines rows on the map
    side before the shuffle: a key with many candidate rows leaves each map
    partition as a single row.
    """
    others = [c for c in df.columns if c not in keys]
    order = list(order or [])
    ranked = order + [c for c in others if c not in order]
    best = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in ranked])).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as bigint."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")
