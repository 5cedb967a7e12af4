"""Connected groups of a graph whose links are a DataFrame, and tasks that compare its members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankframe.llm.storage import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (the smallest id of its group) of every linked id.

    ``links`` has two columns of 64-bit ids.  Every round ties the larger neighbours of each id,
    then the smaller ones, to the smallest (alternating stars), until nothing changes; the
    number of rounds grows with the logarithm of the graph's size.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(
        links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("group")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("group").alias("id"), F.col("id").alias("group")))
        least = both.groupBy("id").agg(F.least("id", F.min("group")).alias("least"))
        large = both.where(F.col("group") > F.col("id")).join(least, "id").select(F.col("group").alias("id"), "least")
        least = large.groupBy("id").agg(F.min("least").alias("top"))
        small = large.join(least, "id")
        small = small.select(F.explode(F.array(F.struct("id", "top"), F.struct(F.col("least").alias("id"), "top"))))
        edges = stored(
            small.select("col.id", F.col("col.top").alias("group")).where(F.col("id") != F.col("group")).distinct(), "links"
        )
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "group"))).first()
        if now == state:
            return edges.unionAll(edges.select(F.col("group").alias("id"), "group").distinct())
        state = now


def paired_parts(members: DataFrame, most: int) -> DataFrame:
    """A task for each bucket, or for every two parts of one whose load is over ``most``.

    ``members`` has ``id``, ``bucket`` and ``load``; further columns are kept.
    """
    more = [c for c in members.columns if c not in ("id", "bucket", "load")]
    total = F.sum("load")
    parts = members.groupBy("bucket").agg(F.when(total <= most, 1).otherwise(F.ceil(2 * total / most)).alias("parts"))
    own, other = F.pmod(F.xxhash64("id", "bucket"), F.col("parts")), F.col("other")
    dealt = members.join(parts, "bucket").select(
        "id", *more, "bucket", "parts", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    )
    dealt = dealt.where((F.col("own") != other) | (F.col("parts") == 1))
    part = F.least("own", "other") * F.col("parts") + F.greatest("own", "other")
    return dealt.select("id", F.col("bucket").alias("task"), part.alias("part"), *more)
