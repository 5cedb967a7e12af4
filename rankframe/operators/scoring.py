"""Standardization operators: feature statistics, z-scores and their combination.

Statistics are computed by one aggregate over all rows and applied through scalar
subqueries: Spark runs the aggregate once (partial per partition, then one merge of
a few numbers per partition) and inlines the results as constants, so no row ever
moves to a single task and no join is needed.

A feature whose minimum equals its maximum is constant: its z is null and adds 0
to a combined score.  The test is on min/max rather than a zero deviation, because
merging partial variances can leave a tiny non-zero deviation for a constant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_stats_row(df: DataFrame, features: Mapping[str, Column | str]) -> DataFrame:
    """One row with ``<name>_n/_mean/_sd/_min/_max`` for each named feature
    (population standard deviation, dividing by n)."""
    aggs = []
    for name, expr in features.items():
        x = (F.col(expr) if isinstance(expr, str) else expr).cast("double")
        aggs += [
            F.count(x).cast("bigint").alias(f"{name}_n"),
            F.avg(x).alias(f"{name}_mean"),
            F.stddev_pop(x).alias(f"{name}_sd"),
            F.min(x).alias(f"{name}_min"),
            F.max(x).alias(f"{name}_max"),
        ]
    return df.agg(*aggs)


def feature_statistics(df: DataFrame, features: Mapping[str, Column | str]) -> DataFrame:
    """Long form of :func:`feature_stats_row`: one row per feature with columns
    feature, n, mean, stddev_pop, min, max."""
    row = feature_stats_row(df, features)
    parts = ", ".join(
        f"'{n}', `{n}_n`, `{n}_mean`, `{n}_sd`, `{n}_min`, `{n}_max`" for n in features
    )
    return row.selectExpr(
        f"stack({len(features)}, {parts}) AS (feature, n, mean, stddev_pop, min, max)"
    )


def zscore_expr(x: Column, stats: DataFrame, name: str) -> Column:
    """``(x - mean) / sd`` against the one-row ``stats`` of feature ``name``; null
    when the feature is constant (min = max) or has no rows."""
    mean = stats.select(F.col(f"{name}_mean")).scalar()
    sd = stats.select(F.col(f"{name}_sd")).scalar()
    lo = stats.select(F.col(f"{name}_min")).scalar()
    hi = stats.select(F.col(f"{name}_max")).scalar()
    return F.when(lo != hi, F.try_divide(x.cast("double") - mean, sd))


def standardize(
    df: DataFrame,
    features: Mapping[str, Column | str],
    prefix: str = "z_",
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``<prefix><name>`` z-score columns for each feature.

    Statistics come from ``fit_on`` (default: ``df`` itself), so a model fitted on
    one table can score another.  ``fit_on`` must carry the same feature columns.
    """
    source = df if fit_on is None else fit_on
    stats = feature_stats_row(source, features)
    cols = []
    for name, expr in features.items():
        x = F.col(expr) if isinstance(expr, str) else expr
        cols.append(zscore_expr(x, stats, name).alias(f"{prefix}{name}"))
    return df.select("*", *cols)


def combine_zscores(
    parts: Sequence[DataFrame], keys: Sequence[str], z: str = "z", out: str = "score", count: str = "n_values"
) -> DataFrame:
    """Add several keyed score lists, unweighted.

    The lists are stacked (UNION ALL) and summed per key: a key missing from a list
    adds 0, a key repeated in a list adds each time, and a null z adds 0.  ``count`` is the number of rows added.
    """
    stacked = reduce(
        DataFrame.unionByName, [p.select(*keys, F.col(z).cast("double").alias("_z")) for p in parts]
    )
    return stacked.groupBy(*keys).agg(
        F.coalesce(F.sum("_z"), F.lit(0.0)).alias(out), F.count(F.lit(1)).cast("bigint").alias(count)
    )


def sum_of_zscores(cols: Sequence[str]) -> Column:
    """Row-wise sum of z columns on one row; a null z adds 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in cols])


def zscore_by_id(
    ids: DataFrame, scored: DataFrame, key: str, z: str, order: str, out: str = "z"
) -> DataFrame:
    """For every id, the z of its first scored row by ``order``, or 0.0 when the id
    has no scored row."""
    first = scored.groupBy(key).agg(F.min_by(F.col(z), F.col(order)).alias("_z"))
    return ids.join(first, key, "left").withColumn(out, F.coalesce(F.col("_z"), F.lit(0.0))).drop("_z")
