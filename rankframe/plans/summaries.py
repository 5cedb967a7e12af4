"""Summaries over several levels or lists at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.functions.text import year_of
from rankframe.operators.ranking import row_numbers
from rankframe.operators.readings import current_readings
from rankframe.operators.scoring import combine_zscores, standardize
from rankframe.plans.features import CLEAN_LOOKUPS_SQL
from rankframe.plans.readings_reports import CURRENT_READINGS_CTE_SQL
from rankframe.sources import tables


def climate_rollup(daily_average: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings, stations, mean, least and greatest value per station, state and network, by year
    and over all years.

    The feed is read once: it is first reduced to a row per station and year, from which all
    levels are added up.  Stations without a state, or not listed, form one state group.
    """
    yearly = daily_average.groupBy("station_id", year_of("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_sum"), F.min("value").alias("_min"), F.max("value").alias("_max")
    )
    states = stations.where(F.col("station_id").isNotNull()).select("station_id", "state_id")
    station, state, year = F.col("station_id"), F.col("state_id"), F.col("year")
    levels = [[station, state, year], [station, state], [state, year], [state], [year], []]
    rolled = yearly.join(states, "station_id", "left").withColumn("_station", station).groupingSets(levels, station, state, year).agg(
        F.when(F.grouping("station_id") == 0, "station").when(F.grouping("state_id") == 0, "state").otherwise("network").alias("level"),
        F.countDistinct("_station").alias("n_stations"), F.sum("_n").alias("n"), F.sum("_sum").alias("_sum"),
        F.min("_min").alias("_min"), F.max("_max").alias("_max"),
    )
    return rolled.where(F.col("n") > 0).select(
        "level", "state_id", "station_id", "year", "n_stations", "n", (F.col("_sum") / F.col("n") / 10.0).alias("mean_c"),
        (F.col("_min") / 10.0).alias("min_c"), (F.col("_max") / 10.0).alias("max_c"),
    )


def city_scores_from_lists(cities: DataFrame, density: DataFrame, cost: DataFrame) -> DataFrame:
    """Rank cities by the sum of their z-scores in three lists: population, density and cost.

    Each list is standardized over its own rows.  A city may be missing from a list, which adds
    nothing, or stand in it repeatedly, which adds each time.  Cities are told apart by name and
    state code, ignoring case; density rows get the lowest code of their state's name.
    """
    codes = cities.groupBy(F.lower("state_name").alias("_state")).agg(F.min("state_id").alias("code"))
    coded = density.withColumn("_state", F.lower("state")).join(codes, "_state")
    lists = [
        cities.select("city", F.col("state_id").alias("code"), F.col("population").alias("value")),
        coded.select("city", "code", (-F.col("pop_density")).alias("value")),
        cost.select("city", F.col("state").alias("code"), (-F.col("cost_index")).alias("value")),
    ]
    scored = []
    for one in lists:
        named = one.where(F.col("city").isNotNull() & F.col("code").isNotNull()).select(
            F.lower("city").alias("city"), F.lower("code").alias("state"), F.col("value").cast("double").alias("value")
        )
        scored.append(standardize(named, {"value": "value"}).withColumnRenamed("z_value", "z"))
    total = combine_zscores(scored, ["city", "state"], out="happiness_score")
    ranked = row_numbers(total, [F.col("happiness_score").desc(), F.col("city").asc(), F.col("state").asc()], "rank")
    return ranked.select("rank", "city", "state", "happiness_score", "n_values")


# ---------------------------------------------------------------------------------
# Jobs


def climate_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily averages summarized by station, state and network, per year and over all years."""
    current = current_readings(tables.observations(spark, data_dir), ["TAVG"])
    return climate_rollup(current, tables.stations(spark, data_dir))


def city_scores_from_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked by separately standardized lists of population, density and cost."""
    return city_scores_from_lists(
        tables.cities(spark, data_dir), tables.city_density(spark, data_dir), tables.living_cost(spark, data_dir)
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

CLIMATE_ROLLUP_SQL = f"""WITH {CURRENT_READINGS_CTE_SQL},
r AS (SELECT cur.station_id, sst.state_id, CAST(substr(obs_date, 1, 4) AS INT) AS year, value
      FROM cur LEFT JOIN sst ON cur.station_id = sst.station_id WHERE element = 'TAVG')
SELECT CASE WHEN grouping(station_id) = 0 THEN 'station' WHEN grouping(state_id) = 0 THEN 'state' ELSE 'network' END AS level,
       state_id, station_id, year, count(DISTINCT r.station_id) AS n_stations, count(*) AS n, avg(value) / 10 AS mean_c,
       min(value) / 10 AS min_c, max(value) / 10 AS max_c
FROM r GROUP BY GROUPING SETS ((station_id, state_id, year), (station_id, state_id), (state_id, year), (state_id), (year), ())
HAVING count(*) > 0"""

CITY_SCORES_FROM_LISTS_SQL = f"""WITH {CLEAN_LOOKUPS_SQL},
codes AS (SELECT lower(state_name) AS s, min(state_id) AS code FROM c GROUP BY 1),
lists AS (SELECT 1 AS list, city, state_id AS code, CAST(population AS DOUBLE) AS value FROM c
          UNION ALL SELECT 2, city, code, -pop_density FROM d JOIN codes ON lower(d.state) = s
          UNION ALL SELECT 3, city, state, -cost_index FROM k),
named AS (SELECT list, lower(city) AS city, lower(code) AS state, value FROM lists WHERE city IS NOT NULL AND code IS NOT NULL),
stats AS (SELECT list, avg(value) AS mean, stddev_pop(value) AS sd, min(value) = max(value) AS constant FROM named GROUP BY list),
total AS (SELECT city, state, sum(CASE WHEN constant THEN 0 ELSE coalesce((value - mean) / sd, 0) END) AS happiness_score,
                 count(*) AS n_values FROM named JOIN stats USING (list) GROUP BY city, state)
SELECT row_number() OVER (ORDER BY happiness_score DESC, city, state) AS rank, * FROM total"""
