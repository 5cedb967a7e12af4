"""Operators on the reading feed: current versions of readings and daily values.

A reading is identified by (station_id, obs_date, element, obs_time), exact text,
with a null obs_time equal to another null.  The feed re-sends readings with other
values and later ``ingest_ts``; the current version is the one with the greatest
ingest_ts, then the greatest value, then the smallest m_flag, q_flag and s_flag
(nulls first).  The choice depends only on the set of rows, so any batching or
arrival order gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_KEY = ["station_id", "obs_date", "element", "obs_time"]
READING_COLUMNS = [
    "station_id",
    "obs_date",
    "element",
    "obs_time",
    "value",
    "m_flag",
    "q_flag",
    "s_flag",
    "ingest_ts",
]
# Marker of a missing value in the feed.
MISSING_VALUE = -9999

def ingest_micros(ts: str = "ingest_ts") -> Column:
    """Microseconds since 1970 of a timestamp without time zone.

    Built from the date and the time-of-day fields, which read a zone-less
    timestamp as written, so the result does not depend on the session time zone
    (a cast to a zoned timestamp would shift or merge wall-clock times around
    daylight-saving changes)."""
    return F.expr(
        f"unix_date(to_date({ts})) * 86400000000L + hour({ts}) * 3600000000L"
        f" + minute({ts}) * 60000000L + CAST(date_part('SECOND', {ts}) * 1000000 AS BIGINT)"
    )


def version_order() -> Column:
    """Struct whose ascending minimum is the current version of a reading."""
    return F.struct(
        (-ingest_micros()).alias("k_ts"),
        (-F.col("value")).alias("k_value"),
        F.col("m_flag"),
        F.col("q_flag"),
        F.col("s_flag"),
        F.col("ingest_ts"),
        F.col("value"),
    )


def latest_versions(obs: DataFrame) -> DataFrame:
    """One row per reading: its current version (see module docstring).

    A grouped minimum over an ordering struct, which Spark computes on sorted rows.  The
    rows are dealt to tasks first: few are repeats, so sorting whole input splits to
    combine them before the shuffle would take more memory and disk than it saves.  All
    readings of a station's day go to one task: rows that are alike shuffle in fewer bytes, and
    daily values need no further shuffle.
    """
    dealt = obs.select(*READING_COLUMNS).repartition("station_id", "obs_date")
    best = dealt.groupBy(*READING_KEY).agg(F.min(version_order()).alias("_v"))
    return best.select(
        *READING_KEY,
        F.col("_v.value").alias("value"),
        F.col("_v.m_flag").alias("m_flag"),
        F.col("_v.q_flag").alias("q_flag"),
        F.col("_v.s_flag").alias("s_flag"),
        F.col("_v.ingest_ts").alias("ingest_ts"),
    ).select(*READING_COLUMNS)


def current_readings(obs: DataFrame, elements: Sequence[str] | None = None) -> DataFrame:
    """Current versions that hold a usable value: not the missing marker and not
    failed by the quality check (``q_flag`` null).

    Elements compare exactly.  Because the element is part of the reading key, the
    element filter runs before choosing versions and reaches the Parquet scan; the
    value and flag filters must run after, so that a missing latest version hides
    the reading instead of resurrecting an older one.
    """
    src = obs if elements is None else obs.where(F.col("element").isin(list(elements)))
    return latest_versions(src).where(
        (F.col("value") != F.lit(MISSING_VALUE)) & F.col("q_flag").isNull()
    )
