"""Ordering operators: distributed row numbering, ranks within groups, top-k and
ordered previews.

``Window.orderBy`` without a partition sends every row to one task.  Numbering
rows 1..N instead sorts with a range-partitioned shuffle, freezes the sorted
partitions as a reliable checkpoint, counts each partition, and adds each
partition's offset (a running sum over the per-partition counts, one row per
partition) to the row's position inside its partition.  The checkpoint matters:
range bounds are sampled, so the counting and numbering must read the same
materialized partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankframe.operators.joins import size_checked_broadcast
from rankframe.session import freeze


def row_numbers(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number rows 1..N in ``order`` (no gaps, no shared numbers) without sending
    all rows to one task.  ``order`` should be a total order; rows equal on all of
    it get distinct numbers in an unspecified order."""
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    frozen = freeze(tagged)
    per_part = frozen.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition of the sorted data: bounded by the partition count.
    numbered = frozen.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_first", "_offset")


def rank_within_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str
) -> DataFrame:
    """Number rows 1..n inside each group in ``order``.

    A group may hold a large share of all rows, so rather than a window per group
    (one task per group) the rows are numbered globally by (groups, order) and each
    group's first number is subtracted; the per-group minimum is a map-side combined
    aggregate.
    """
    numbered = row_numbers(df, [*[F.col(g).asc_nulls_first() for g in groups], *order], "_global")
    renamed = {g: f"_g{i}" for i, g in enumerate(groups)}
    firsts = size_checked_broadcast(
        numbered.groupBy(*[F.col(g).alias(r) for g, r in renamed.items()]).agg(F.min("_global").alias("_group_first"))
    )
    joined = numbered.join(firsts, [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()])
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_global") - F.col("_group_first") + F.lit(1)).cast("bigint").alias(out),
    )


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, out: str = "pos"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark plans ``row_number() <= k`` with a partial group limit before the shuffle,
    so each map partition sends at most ``k`` rows per group: a hot group costs
    ``k`` rows per partition, not its size.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("bigint")).where(F.col(out) <= k)


def sort_by_score(df: DataFrame, score: str, keys: Sequence[str]) -> DataFrame:
    """Descending score, ties by the keys ascending."""
    return df.orderBy(F.col(score).desc(), *[F.col(k).asc() for k in keys])


def preview_rows(df: DataFrame, order: Sequence[Column], n: int = 500) -> DataFrame:
    """The first ``n`` rows in a repeatable ``order``; Spark keeps only the top ``n``
    of each partition before merging."""
    return df.orderBy(*order).limit(n)


def count_above(df: DataFrame, values: Sequence[str], score: str, per_range: int = 100_000) -> DataFrame:
    """Add ``<value>_above``: how many rows of ``df`` have a ``score`` greater than each value.

    Rows and values are dealt into ranges of about ``per_range`` rows and counted within each; the
    rows of higher ranges come from one small table.  ``df`` is read several times, so freeze it
    first; values and scores must not be null.
    """
    ranges = 1 + df.count() // per_range
    cuts = df.approxQuantile(score, [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    bounds = F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>")
    # One entry per value, and one without a number that stands for the row's own score.
    entries = [F.struct(F.lit(k).alias("_k"), F.col(v).alias("_v")) for k, v in enumerate(values)]
    own = F.struct(F.lit(None).cast("int").alias("_k"), F.col(score).alias("_v"))
    dealt = df.select(F.struct(*df.columns).alias("_row"), F.inline(F.array(*entries, own)))
    dealt = dealt.withColumn("_range", F.size(F.filter(bounds, lambda b: b <= F.col("_v"))))
    sizes = dealt.groupBy("_range").agg(F.count(F.when(F.col("_k").isNull(), 1)).alias("_n"))
    higher = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_range", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_higher"))
    # At equal numbers the values come first, so equal scores are not counted.
    down = Window.partitionBy("_range").orderBy(F.col("_v").desc(), F.col("_k").desc_nulls_last())
    inside = F.count(F.when(F.col("_k").isNull(), 1)).over(down.rowsBetween(Window.unboundedPreceding, 0))
    counted = dealt.withColumn("_inside", inside).where("_k IS NOT NULL").join(F.broadcast(sizes), "_range")
    per_row = counted.groupBy("_row").agg(
        *[F.max(F.when(F.col("_k") == k, F.col("_inside") + F.col("_higher"))).alias(f"{v}_above") for k, v in enumerate(values)]
    )
    return per_row.select("_row.*", *[f"{v}_above" for v in values])
