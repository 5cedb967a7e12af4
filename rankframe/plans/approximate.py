"""Approximate summaries of the feed, for sizes where exact answers cost a full
sort or a distinct set per group.

* percentiles per state with ``percentile_approx`` (a mergeable quantile sketch
  per partition, so a state holding a third of the readings is still summarized on
  the map side);
* distinct stations per day with HyperLogLog++ (``approx_count_distinct``);
* the busiest stations, whose counts are exact: a grouped count is already a
  map-side combined aggregate with one row per station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.operators.readings import current_readings
from rankframe.plans.readings_reports import stations_with_state
from rankframe.sources import tables

QUANTILES = (0.1, 0.5, 0.9)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-station estimate.
DISTINCT_RSD = 0.02
# Share of all rows from which a station counts as busy.
BUSY_SHARE = 0.01


def state_temperature_quantiles(
    current: DataFrame,
    stations: DataFrame,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    t = current.where(F.col("element") == "TAVG").join(stations_with_state(stations), "station_id")
    qs = [float(q) for q in quantiles]
    per_state = t.groupBy("state_id").agg(
        F.percentile_approx("value", qs, accuracy).alias("_values")
    )
    return per_state.select(
        "state_id",
        F.posexplode("_values").alias("_i", "_v"),
    ).select(
        "state_id",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("_v").cast("double").alias("value_tenths_c"),
    )


def distinct_stations_per_day(obs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return obs.groupBy("obs_date").agg(
        F.approx_count_distinct("station_id", rsd).cast("bigint").alias("n_stations")
    )


def busiest_stations(obs: DataFrame, share: float = BUSY_SHARE) -> DataFrame:
    """Stations holding at least ``share`` of all rows, with their row counts.  The
    total is a scalar subquery over the same scan."""
    counts = obs.groupBy("station_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    total = obs.select(F.count(F.lit(1)).alias("n")).scalar()
    return counts.where(F.col("n_rows") >= F.lit(share) * total)


def approx_state_temperature_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of current TAVG readings per state."""
    cur = current_readings(tables.observations(spark, data_dir), ["TAVG"])
    return state_temperature_quantiles(cur, tables.stations(spark, data_dir))


def approx_distinct_stations_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct stations reporting on each day (HyperLogLog++)."""
    return distinct_stations_per_day(tables.observations(spark, data_dir))


def approx_busiest_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations holding at least one percent of all feed rows, with their row counts."""
    return busiest_stations(tables.observations(spark, data_dir))


# ---------------------------------------------------------------------------------
# Exact reference SQL (DuckDB dialect) that the estimates are checked against.

EXACT_DISTINCT_STATIONS_PER_DAY_SQL = """
SELECT obs_date, CAST(count(DISTINCT station_id) AS BIGINT) AS n_stations FROM observations GROUP BY obs_date"""

APPROX_BUSIEST_STATIONS_SQL = """
SELECT station_id, CAST(count(*) AS BIGINT) AS n_rows FROM observations GROUP BY station_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM observations)"""
