"""Record highs of stations, one micro-batch after another.

Between micro-batches a history is kept: the arrival times at which a station's maximum
rose, a few rows per station.  Readings are reduced to one maximum per station and arrival
time before anything is ordered, and running maxima are taken within slices of arrival time
and then over the slices, so a station that sends most of the feed spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankframe.operators.readings import ingest_micros

HISTORY_SCHEMA = "station_id string, ingest_ts timestamp_ntz, top bigint"
ALERT_COLUMNS = ["station_id", "obs_date", "obs_time", "value", "ingest_ts", "previous_max"]
# Microseconds of arrival time whose rows of one station are ordered together.
SLICE = 3_600_000_000


def running_maxima(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``top`` of every station and arrival time, and ``previous_max``, the greatest value
    that arrived strictly earlier (null for a station's first time)."""
    values = rows.select("station_id", "ingest_ts", F.col("value").alias("top"))
    tops = (
        values.unionByName(history.select("station_id", "ingest_ts", "top"))
        .groupBy("station_id", "ingest_ts")
        .agg(F.max("top").alias("top"))
        .withColumn("_slice", F.floor(ingest_micros() / SLICE))
    )
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    slices = tops.groupBy("station_id", "_slice").agg(F.max("top").alias("_slice_top"))
    before = slices.select(
        "station_id",
        "_slice",
        F.max("_slice_top").over(earlier(Window.partitionBy("station_id").orderBy("_slice"))).alias("_before"),
    )
    within = F.max("top").over(earlier(Window.partitionBy("station_id", "_slice").orderBy("ingest_ts")))
    return tops.join(before, ["station_id", "_slice"]).select(
        "station_id", "ingest_ts", "top", F.greatest("_before", within).alias("previous_max")
    )


def record_highs(rows: DataFrame, maxima: DataFrame) -> DataFrame:
    """The rows above every value of their station that arrived strictly earlier."""
    alerts = rows.join(maxima.select("station_id", "ingest_ts", "previous_max"), ["station_id", "ingest_ts"])
    return alerts.where(F.col("value") > F.col("previous_max")).select(*ALERT_COLUMNS)


def next_history(maxima: DataFrame) -> DataFrame:
    """The arrival times that raised a station's maximum: all that later rows depend on."""
    rose = F.col("previous_max").isNull() | (F.col("top") > F.col("previous_max"))
    return maxima.where(rose).select("station_id", "ingest_ts", "top")
