"""How much the ranking depends on the station that is kept for each city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.functions.temperature import temperature_feature
from rankframe.operators.ranking import count_above
from rankframe.operators.scoring import feature_stats_row, sum_of_zscores, zscore_expr
from rankframe.plans.features import candidates_from_tables, city_features
from rankframe.plans.index import (
    RANKING_CTE_SQL,
    Z_COLUMNS,
    feature_vectors,
    require_features,
    temperature_f,
    zscores,
)
from rankframe.session import freeze


def index_station_choice(candidates: DataFrame) -> DataFrame:
    """Each ranked city's score and rank, and their extremes over all stations that match it.

    ``candidates`` are the rows from which the ranking keeps one station per city.  Only the city's
    own temperature changes with the station; the statistics and all other cities stay.
    """
    candidates = freeze(candidates)
    vectors = freeze(require_features(feature_vectors(city_features(candidates))))
    stats = feature_stats_row(vectors, {"temp": "f_temp"})
    kept = zscores(vectors).select(
        "city", "state_name", "station_id", sum_of_zscores(Z_COLUMNS).alias("happiness_score"),
        F.coalesce("z_temp", F.lit(0.0)).alias("_kept"),
    )
    z = zscore_expr(temperature_feature(temperature_f()), stats, "temp")
    stations = candidates.select("city", "state_name", "station_id", F.coalesce(z, F.lit(0.0)).alias("_z")).distinct()
    spread = stations.groupBy("city", "state_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_stations"), F.min("_z").alias("_low"), F.max("_z").alias("_high")
    )
    # The kept station's own difference is exactly zero.
    score = F.col("happiness_score")
    scored = kept.join(spread, ["city", "state_name"]).select(
        "city", "state_name", "station_id", "n_stations", "happiness_score",
        (score + (F.col("_low") - F.col("_kept"))).alias("lowest_score"),
        (score + (F.col("_high") - F.col("_kept"))).alias("highest_score"),
    )
    ranked = count_above(freeze(scored), ["lowest_score", "highest_score"], "happiness_score")
    itself = (score > F.col("lowest_score")).cast("bigint")
    return ranked.select(
        *scored.columns, (F.col("highest_score_above") + 1).alias("best_rank"),
        (F.col("lowest_score_above") - itself + 1).alias("worst_rank"),
    )


def index_station_choice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank of each city with the best and the worst of its matching stations."""
    return index_station_choice(candidates_from_tables(spark, data_dir))


# Reference SQL (DuckDB dialect)
INDEX_STATION_CHOICE_SQL = f"""{RANKING_CTE_SQL},
own AS (SELECT z.city, z.state_name, z.station_id, coalesce(z_temp, 0) AS kept, happiness_score
        FROM z JOIN ranking r ON z.city = r.city AND z.state = r.state AND z.station_id = r.station_id),
other AS (SELECT DISTINCT city, state_name, station_id,
                 coalesce(CASE WHEN a1 <> b1
                     THEN (-(abs((CAST(total AS DOUBLE) / n_obs) / 10 * 9 / 5 + 32) - 75) - m1) / s1 END, 0) AS z
          FROM cand CROSS JOIN s),
w AS (SELECT own.city, own.state_name, own.station_id, count(*) AS n_stations, happiness_score,
             min(happiness_score + (other.z - kept)) AS lowest_score, max(happiness_score + (other.z - kept)) AS highest_score
      FROM own JOIN other ON own.city = other.city AND own.state_name = other.state_name GROUP BY ALL)
SELECT w.*,
       (SELECT 1 + count(*) FROM w o WHERE o.happiness_score > w.highest_score
          AND (o.city, o.state_name) <> (w.city, w.state_name)) AS best_rank,
       (SELECT 1 + count(*) FROM w o WHERE o.happiness_score > w.lowest_score
          AND (o.city, o.state_name) <> (w.city, w.state_name)) AS worst_rank
FROM w"""
