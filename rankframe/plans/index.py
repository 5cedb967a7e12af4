"""Phase three: score and rank cities.

Each city row gets five features oriented so that higher is better -- temperature
``-(|temp_f| - 75)`` (the index's own formula, which rewards closeness to 0 F),
``-cost_index``, ``-pop_density``, ``median_income`` and ``population`` -- each is
standardized over all ranked rows (population deviation; a constant feature adds
0), the five z-scores are added, and rows are numbered 1..N by descending score,
ties by city, state and station id.

The variants (distance from 75 F, min/max totals, per year, outlier trimming),
the per-state views and the lookups are built on the same pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.functions.temperature import (
    fahrenheit_from_tenths_c,
    mean_tenths_c,
    temperature_feature,
)
from rankframe.functions.text import composite_label
from rankframe.operators.joins import size_checked_broadcast
from rankframe.operators.ranking import rank_within_groups, row_numbers
from rankframe.operators.scoring import (
    feature_stats_row,
    feature_statistics,
    standardize,
    sum_of_zscores,
    zscore_expr,
)
from rankframe.plans.features import (
    ALL_CITIES_FEATURES_CTE_SQL,
    CANDIDATES_PREFIX_SQL,
    CITY_FEATURES_CTE_SQL,
    CITY_STATION_CANDIDATES_CTE_SQL,
    CLEAN_LOOKUPS_SQL,
    STATION_TOTALS_CTE_SQL,
    city_features,
    city_station_candidates,
    features_from_tables,
    features_of_all_cities,
)
from rankframe.plans.output import output_path
from rankframe.plans.totals import (
    DAILY_MIN_MAX,
    STATION_TOTALS_FROM_TEXT_SQL,
    station_totals,
    totals_beside_quarantine,
)
from rankframe.session import freeze
from rankframe.sources import files, tables

# Feature names, in output order, and their oriented columns.
FEATURES = {
    "temp": "f_temp",
    "cost": "f_cost",
    "density": "f_density",
    "income": "f_income",
    "population": "f_population",
}
Z_COLUMNS = [f"z_{n}" for n in FEATURES]
RANKING_COLUMNS = ["rank", "city", "state", "station_id", "happiness_score"]
# Outlier threshold of the trimmed ranking, in standard deviations.
OUTLIER_Z = 3.0


def temperature_f(total: str = "total", n_obs: str = "n_obs") -> Column:
    """Mean temperature in F from a (total, count) of tenths of a degree C."""
    return fahrenheit_from_tenths_c(mean_tenths_c(total, n_obs))


def feature_vectors(features: DataFrame, mode: str = "code", carry: Sequence[str] = ()) -> DataFrame:
    """Five oriented features per city row, with city, state_name, station_id and
    state_id.  ``mode`` selects the temperature formula (see ``temperature_feature``)."""
    return features.select(
        *carry,
        "city",
        "state_name",
        "station_id",
        "state_id",
        temperature_feature(temperature_f(), mode).alias("f_temp"),
        (-F.col("cost_index").cast("double")).alias("f_cost"),
        (-F.col("pop_density").cast("double")).alias("f_density"),
        F.col("median_income").cast("double").alias("f_income"),
        F.col("population").cast("double").alias("f_population"),
    )


def require_features(vectors: DataFrame) -> DataFrame:
    """Fail the job on a null feature, naming the column."""
    checked = []
    for c in vectors.columns:
        if c in FEATURES.values():
            checked.append(
                F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null feature {c}")))
                .otherwise(F.col(c))
                .cast("double")
                .alias(c)
            )
        else:
            checked.append(F.col(c))
    return vectors.select(*checked)


def zscores(vectors: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Add z_temp .. z_population, standardized over ``fit_on`` (default: the rows)."""
    return standardize(vectors, FEATURES, prefix="z_", fit_on=fit_on)


def rank_scores(scored: DataFrame) -> DataFrame:
    """Number scored rows 1..N by descending score, ties by city, state, station_id."""
    ranked = row_numbers(
        scored,
        [F.col("happiness_score").desc(), F.col("city").asc(), F.col("state").asc(), F.col("station_id").asc()],
        "rank",
    )
    return ranked.select(*RANKING_COLUMNS)


def happiness_index(features: DataFrame, mode: str = "code") -> DataFrame:
    """Ranking (rank, city, state, station_id, happiness_score) of city feature rows."""
    vectors = freeze(require_features(feature_vectors(features, mode)))
    z = zscores(vectors)
    scored = z.select(
        "city",
        F.col("state_id").alias("state"),
        "station_id",
        sum_of_zscores(Z_COLUMNS).alias("happiness_score"),
    )
    return rank_scores(scored)


def happiness_index_grouped(features: DataFrame, groups: Sequence[str], mode: str = "code") -> DataFrame:
    """One independent ranking per value of ``groups`` (e.g. per year): statistics
    and ranks are per group.  Statistics are a grouped aggregate joined back on the
    group keys; ranks are numbered without a per-group window."""
    groups = list(groups)
    vectors = freeze(require_features(feature_vectors(features, mode, carry=groups)))
    aggs = []
    for name, col in FEATURES.items():
        x = F.col(col)
        aggs += [
            F.avg(x).alias(f"{name}_mean"),
            F.stddev_pop(x).alias(f"{name}_sd"),
            F.min(x).alias(f"{name}_min"),
            F.max(x).alias(f"{name}_max"),
        ]
    stats = size_checked_broadcast(vectors.groupBy(*groups).agg(*aggs))
    j = vectors.join(stats, groups, "inner")
    zs = [
        F.when(
            F.col(f"{name}_min") != F.col(f"{name}_max"),
            F.try_divide(F.col(col) - F.col(f"{name}_mean"), F.col(f"{name}_sd")),
        ).alias(f"z_{name}")
        for name, col in FEATURES.items()
    ]
    z = j.select(*groups, "city", F.col("state_id").alias("state"), "station_id", *zs)
    scored = z.select(*groups, "city", "state", "station_id", sum_of_zscores(Z_COLUMNS).alias("happiness_score"))
    ranked = rank_within_groups(
        scored,
        groups,
        [F.col("happiness_score").desc(), F.col("city").asc(), F.col("state").asc(), F.col("station_id").asc()],
        "rank",
    )
    return ranked.select(*groups, *RANKING_COLUMNS)


def trimmed_outlier_index(features: DataFrame, threshold: float = OUTLIER_Z) -> DataFrame:
    """Repeatedly drop rows with any feature |z| > ``threshold`` (statistics of the
    current rows) until a round drops nothing, then rank the rest as the index does.

    The rows are frozen once.  A round is one aggregate whose single row of statistics
    narrows the range that each feature may take; the ranges are constants in a filter
    on the frozen rows, so the plan stays the same size however many rounds there are.
    ``rounds`` is the number of rounds that removed rows; every such round removes at
    least one row, so the loop ends after at most N rounds.
    """
    vectors = freeze(require_features(feature_vectors(features)))
    ranges = {c: (float("-inf"), float("inf")) for c in FEATURES.values()}
    kept, n_kept, rounds = vectors, None, -1
    while True:
        stats = feature_stats_row(kept, FEATURES).first()
        if stats["temp_n"] == n_kept:
            break
        n_kept = stats["temp_n"]
        rounds += 1
        for name, c in FEATURES.items():
            if stats[f"{name}_min"] != stats[f"{name}_max"]:
                mean, reach = stats[f"{name}_mean"], threshold * stats[f"{name}_sd"]
                ranges[c] = (max(ranges[c][0], mean - reach), min(ranges[c][1], mean + reach))
        kept = vectors
        for c, (low, high) in ranges.items():
            kept = kept.where(F.col(c).between(low, high))
    z = zscores(kept)
    scored = z.select(
        "city", F.col("state_id").alias("state"), "station_id", sum_of_zscores(Z_COLUMNS).alias("happiness_score")
    )
    return rank_scores(scored).withColumn("rounds", F.lit(rounds).cast("int"))


def happiness_index_all_cities(features: DataFrame) -> DataFrame:
    """Ranking of cities that may lack features (see ``features_of_all_cities``).

    Each feature is standardized over the cities that have it; one that is missing adds
    nothing.  ``n_features`` tells how many a score rests on, and ``label`` names the
    city, its state code and its station, if it has one.  The z-scores are added in a
    fixed order, so cities with equal features have exactly equal scores.
    """
    vectors = freeze(feature_vectors(features))
    present = sum((F.col(c).isNotNull().cast("int") for c in FEATURES.values()), F.lit(0))
    scored = zscores(vectors).select(
        composite_label("city", "state_id", "station_id").alias("label"),
        "city",
        "state_name",
        "station_id",
        present.cast("int").alias("n_features"),
        sum_of_zscores(Z_COLUMNS).alias("happiness_score"),
    )
    order = [F.col("happiness_score").desc(), F.col("city").asc(), F.col("state_name").asc()]
    return row_numbers(scored, order, "rank").select("rank", *scored.columns)


def rank_within_state(ranking: DataFrame) -> DataFrame:
    """state_rank 1..n within each state by descending score, ties by city then
    station_id; national scores and ranks kept."""
    r = rank_within_groups(
        ranking,
        ["state"],
        [F.col("happiness_score").desc(), F.col("city").asc(), F.col("station_id").asc()],
        "state_rank",
    )
    return r.select("state", "state_rank", "city", "station_id", "happiness_score", "rank")


def state_summary(ranking: DataFrame) -> DataFrame:
    return ranking.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cities"),
        F.avg("happiness_score").alias("mean_score"),
        F.min_by("city", "rank").alias("best_city"),
        F.min("rank").cast("bigint").alias("best_rank"),
    )


def score_lookup(cities: DataFrame, ranking: DataFrame) -> DataFrame:
    """Every city's score (lowest-ranked match on city and state code), 0.0 if unranked."""
    best = ranking.groupBy("city", "state").agg(F.min_by("happiness_score", "rank").alias("_score"))
    c = cities.select(F.col("id").alias("city_id"), "city", "state_id")
    j = c.join(best, (c["city"] == best["city"]) & (c["state_id"] == best["state"]), "left")
    return j.select("city_id", c["city"], "state_id", F.coalesce(F.col("_score"), F.lit(0.0)).alias("score"))


# ---------------------------------------------------------------------------------
# Jobs


def happiness_index_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rank cities and write the ranking file (rank order, upper-case header, fields
    separated by a comma and a space, overwriting); returns the ranking."""
    ranking = happiness_index(features_from_tables(spark, data_dir))
    files.write_ranking(ranking, output_path(spark, out, "happiness_index"))
    return ranking


def happiness_index_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking with temperature scored by distance from 75 F."""
    return happiness_index(features_from_tables(spark, data_dir), mode="distance")


def happiness_index_minmax_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking built from TMIN and TMAX totals instead of TAVG."""
    totals = station_totals(tables.observations(spark, data_dir), DAILY_MIN_MAX)
    return happiness_index(features_from_tables(spark, data_dir, totals))


def _ranked_per(spark: SparkSession, data_dir: str, period: Column) -> DataFrame:
    """One ranking per value of ``period``, a text taken from a reading's date; null is left out."""
    obs = tables.observations(spark, data_dir)
    counted = obs.where(F.col("element") == "TAVG").select(period.alias("_period"), "station_id", "value")
    totals = counted.where(F.col("_period").isNotNull()).groupBy("_period", "station_id").agg(
        F.sum("value").cast("bigint").alias("total"), F.count(F.lit(1)).cast("bigint").alias("n_obs")
    )
    return happiness_index_grouped(features_from_tables(spark, data_dir, totals, carry=["_period"]), ["_period"])


def happiness_index_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranking per calendar year of readings, with per-year stations, statistics and ranks."""
    ranked = _ranked_per(spark, data_dir, F.substring("obs_date", 1, 4))
    return ranked.select(F.col("_period").cast("int").alias("year"), *RANKING_COLUMNS)


SEASONS = {
    "winter": ["12", "01", "02"],
    "spring": ["03", "04", "05"],
    "summer": ["06", "07", "08"],
    "autumn": ["09", "10", "11"],
}


def seasonal_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranking per season, from the daily averages of its months in all years."""
    season = F.lit(None).cast("string")
    for name, months in SEASONS.items():
        season = F.when(F.substring("obs_date", 5, 2).isin(months), name).otherwise(season)
    ranked = _ranked_per(spark, data_dir, season)
    return ranked.select(F.col("_period").alias("season"), *RANKING_COLUMNS)


def happiness_index_from_features_job(
    spark: SparkSession, data_dir: str, features_path: str | None = None, out: str | None = None
) -> DataFrame:
    """Rank from a saved city feature CSV read by column position.

    Without ``features_path`` the feature table is first built from ``data_dir`` and
    saved, so the job runs end to end: features file -> ranking file."""
    if features_path is None:
        features_path = output_path(spark, None, "city_features")
        # Frozen first, so that only the writing of the finished rows runs in one task.
        files.write_csv(freeze(features_from_tables(spark, data_dir)), features_path, single_file=True)
    feats = files.scan_city_features_positional(spark, features_path)
    ranking = happiness_index(feats)
    files.write_ranking(ranking, output_path(spark, out, "happiness_index"))
    return ranking


def happiness_index_all_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city ranked by the features it has, also without a station, density, cost or income."""
    return happiness_index_all_cities(
        features_of_all_cities(
            station_totals(tables.observations(spark, data_dir)),
            tables.stations(spark, data_dir),
            tables.cities(spark, data_dir),
            tables.city_density(spark, data_dir),
            tables.living_cost(spark, data_dir),
            tables.state_income(spark, data_dir),
        )
    )


def happiness_index_from_files_job(
    spark: SparkSession, lines_path: str, lookups_dir: str, out: str | None = None
) -> DataFrame:
    """Rank cities straight from delivered files: feed lines as text, lookup tables as CSV.

    ``lines_path`` names the text files; ``lookups_dir`` holds ``stations.csv``,
    ``cities.csv``, ``city_density.csv``, ``living_cost.csv`` and ``state_income.csv``, each
    a file or a folder of files with a header.  Malformed feed lines go to
    ``<out>/quarantine`` with a reason, station totals to ``<out>/totals`` and the ranking
    file to ``<out>/ranking``."""
    path = output_path(spark, out, "happiness_index_from_files")
    lines = files.scan_text(spark, lines_path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )
    totals = totals_beside_quarantine(lines, ["file_name", "line"], path)
    lookups = ["stations", "cities", "city_density", "living_cost", "state_income"]
    ranking = happiness_index(
        city_features(
            city_station_candidates(
                totals, *[tables.csv_table(spark, f"{lookups_dir.rstrip('/')}/{name}.csv", name) for name in lookups]
            )
        )
    )
    files.write_ranking(ranking, f"{path}/ranking")
    return ranking


def rank_score_curve_job(spark: SparkSession, data_dir: str, ranking_path: str | None = None) -> DataFrame:
    """Read a saved ranking back and return its (rank, happiness_score) series.
    Without ``ranking_path`` the ranking is first built and written."""
    if ranking_path is None:
        ranking_path = output_path(spark, None, "happiness_index")
        files.write_ranking(happiness_index(features_from_tables(spark, data_dir)), ranking_path)
    return files.scan_ranking(spark, ranking_path).select("rank", "happiness_score")


def city_feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five oriented features of each ranked city."""
    v = feature_vectors(features_from_tables(spark, data_dir))
    return v.select("city", "state_name", "station_id", *FEATURES.values())


def feature_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, minimum and maximum of each feature."""
    v = feature_vectors(features_from_tables(spark, data_dir))
    return feature_statistics(v, FEATURES)


def feature_zscores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The z-score of each feature for each ranked city (null for a constant feature)."""
    v = freeze(feature_vectors(features_from_tables(spark, data_dir)))
    return zscores(v).select("city", "state_name", "station_id", *Z_COLUMNS)


def feature_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each unordered feature pair (alphabetical), null when
    either feature is constant."""
    v = feature_vectors(features_from_tables(spark, data_dir))
    names = sorted(FEATURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    aggs = []
    for n in names:
        aggs += [F.min(FEATURES[n]).alias(f"{n}_min"), F.max(FEATURES[n]).alias(f"{n}_max")]
    for a, b in pairs:
        aggs.append(F.corr(FEATURES[a], FEATURES[b]).alias(f"{a}__{b}"))
    row = v.agg(*aggs)
    parts = ", ".join(
        f"'{a}', '{b}', CASE WHEN `{a}_min` <> `{a}_max` AND `{b}_min` <> `{b}_max` THEN `{a}__{b}` END"
        for a, b in pairs
    )
    return row.selectExpr(f"stack({len(pairs)}, {parts}) AS (feature_a, feature_b, corr)")


def station_temperature_zscores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's temperature feature scored against the ranked cities' statistics."""
    totals = station_totals(tables.observations(spark, data_dir))
    vectors = freeze(feature_vectors(features_from_tables(spark, data_dir, totals)))
    stats = feature_stats_row(vectors, {"temp": "f_temp"})
    f_temp = temperature_feature(temperature_f())
    st = totals.select("station_id", f_temp.alias("f_temp"))
    return st.select("station_id", "f_temp", zscore_expr(F.col("f_temp"), stats, "temp").alias("z_temp"))


def happiness_score_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city's happiness score, 0.0 when it is not ranked."""
    ranking = happiness_index(features_from_tables(spark, data_dir))
    return score_lookup(tables.cities(spark, data_dir), ranking)


def happiness_rank_within_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national ranking numbered again within each state."""
    return rank_within_state(happiness_index(features_from_tables(spark, data_dir)))


def top_cities_per_state_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The best-ranked cities of each state (three by default)."""
    return rank_within_state(happiness_index(features_from_tables(spark, data_dir))).where(
        F.col("state_rank") <= k
    )


def state_happiness_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: ranked cities, mean score and best city."""
    return state_summary(happiness_index(features_from_tables(spark, data_dir)))


def trimmed_outlier_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking after repeatedly removing cities with a feature beyond three deviations."""
    return trimmed_outlier_index(features_from_tables(spark, data_dir))


def rank_stability(yearly: DataFrame) -> DataFrame:
    """For each yearly ranking row, the same city's rank in the year before and the
    change (positive when the city moved up).  A keyed self-join on (city, state,
    year - 1); the station kept for a city may differ between years."""
    prev = yearly.select(
        F.col("city").alias("_p_city"),
        F.col("state").alias("_p_state"),
        (F.col("year") + 1).alias("_p_year"),
        F.col("rank").alias("previous_rank"),
    )
    j = yearly.join(
        prev,
        (F.col("city") == F.col("_p_city")) & (F.col("state") == F.col("_p_state")) & (F.col("year") == F.col("_p_year")),
        "left",
    )
    return j.select(
        "year",
        "city",
        "state",
        "station_id",
        "rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("bigint").alias("rank_change"),
    )


def index_rank_stability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's yearly rank, its rank the year before and the change."""
    return rank_stability(happiness_index_by_year_job(spark, data_dir))


def state_index_trend(yearly: DataFrame) -> DataFrame:
    """Per state and year: ranked cities, their mean score and the change of that
    mean from the year before (null when the state had no ranked city then)."""
    per_year = yearly.groupBy("state", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cities"), F.avg("happiness_score").alias("mean_score")
    )
    prev = per_year.select(
        F.col("state").alias("_p_state"), (F.col("year") + 1).alias("_p_year"), F.col("mean_score").alias("_p_mean")
    )
    j = per_year.join(
        prev, (F.col("state") == F.col("_p_state")) & (F.col("year") == F.col("_p_year")), "left"
    )
    return j.select("state", "year", "n_cities", "mean_score", (F.col("mean_score") - F.col("_p_mean")).alias("change"))


def state_index_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year, the mean score of its ranked cities and its change."""
    return state_index_trend(happiness_index_by_year_job(spark, data_dir))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs.

_TEMP_F_SQL = "(CAST(total AS DOUBLE) / n_obs) / 10 * 9 / 5 + 32"


def _index_sql(feature_cte: str, temp_feature_sql: str) -> str:
    return f"""{feature_cte},
v AS (SELECT city, state_name, state_id AS state, station_id,
             {temp_feature_sql} AS f_temp, -cost_index AS f_cost, -pop_density AS f_density,
             median_income AS f_income, CAST(population AS DOUBLE) AS f_population FROM feat),
s AS (SELECT avg(f_temp) AS m1, stddev_pop(f_temp) AS s1, min(f_temp) AS a1, max(f_temp) AS b1,
             avg(f_cost) AS m2, stddev_pop(f_cost) AS s2, min(f_cost) AS a2, max(f_cost) AS b2,
             avg(f_density) AS m3, stddev_pop(f_density) AS s3, min(f_density) AS a3, max(f_density) AS b3,
             avg(f_income) AS m4, stddev_pop(f_income) AS s4, min(f_income) AS a4, max(f_income) AS b4,
             avg(f_population) AS m5, stddev_pop(f_population) AS s5, min(f_population) AS a5,
             max(f_population) AS b5 FROM v),
z AS (SELECT v.*,
        CASE WHEN a1 <> b1 THEN (f_temp - m1) / s1 END AS z_temp,
        CASE WHEN a2 <> b2 THEN (f_cost - m2) / s2 END AS z_cost,
        CASE WHEN a3 <> b3 THEN (f_density - m3) / s3 END AS z_density,
        CASE WHEN a4 <> b4 THEN (f_income - m4) / s4 END AS z_income,
        CASE WHEN a5 <> b5 THEN (f_population - m5) / s5 END AS z_population
      FROM v CROSS JOIN s),
scored AS (SELECT city, state, station_id,
             coalesce(z_temp, 0) + coalesce(z_cost, 0) + coalesce(z_density, 0)
             + coalesce(z_income, 0) + coalesce(z_population, 0) AS happiness_score FROM z),
ranking AS (SELECT CAST(row_number() OVER (ORDER BY happiness_score DESC, city, state, station_id) AS BIGINT)
                   AS rank, city, state, station_id, happiness_score FROM scored)"""


_FEAT = f"{CANDIDATES_PREFIX_SQL}, {CITY_FEATURES_CTE_SQL}"
RANKING_CTE_SQL = _index_sql(_FEAT, f"-(abs({_TEMP_F_SQL}) - 75)")

HAPPINESS_INDEX_SQL = f"{RANKING_CTE_SQL} SELECT * FROM ranking"
HAPPINESS_INDEX_DISTANCE_SQL = _index_sql(_FEAT, f"-abs({_TEMP_F_SQL} - 75)") + " SELECT * FROM ranking"
HAPPINESS_INDEX_MINMAX_SQL = (
    _index_sql(_FEAT.replace("element = 'TAVG'", "element IN ('TMIN', 'TMAX')"), f"-(abs({_TEMP_F_SQL}) - 75)")
    + " SELECT * FROM ranking"
)
HAPPINESS_INDEX_FROM_FILES_SQL = (
    _index_sql(
        f"WITH {CLEAN_LOOKUPS_SQL}, totals AS ({STATION_TOTALS_FROM_TEXT_SQL}), "
        f"{CITY_STATION_CANDIDATES_CTE_SQL}, {CITY_FEATURES_CTE_SQL}",
        f"-(abs({_TEMP_F_SQL}) - 75)",
    )
    + " SELECT * FROM ranking"
)
HAPPINESS_INDEX_ALL_CITIES_SQL = (
    _index_sql(
        f"WITH {CLEAN_LOOKUPS_SQL}, {STATION_TOTALS_CTE_SQL}, {ALL_CITIES_FEATURES_CTE_SQL}",
        f"-(abs({_TEMP_F_SQL}) - 75)",
    )
    + """, sums AS (
  SELECT concat_ws(', ', city, state, station_id) AS label, city, state_name, station_id,
         CAST((f_temp IS NOT NULL)::INT + (f_cost IS NOT NULL)::INT + (f_density IS NOT NULL)::INT
              + (f_income IS NOT NULL)::INT + (f_population IS NOT NULL)::INT AS INT) AS n_features,
         coalesce(z_temp, 0) + coalesce(z_cost, 0) + coalesce(z_density, 0)
         + coalesce(z_income, 0) + coalesce(z_population, 0) AS happiness_score FROM z)
SELECT CAST(row_number() OVER (ORDER BY happiness_score DESC, city NULLS FIRST, state_name NULLS FIRST) AS BIGINT)
       AS rank, * FROM sums"""
)
RANK_SCORE_CURVE_SQL = f"{RANKING_CTE_SQL} SELECT rank, happiness_score FROM ranking"
HAPPINESS_INDEX_FROM_FEATURES_SQL = HAPPINESS_INDEX_SQL

CITY_FEATURE_VECTORS_SQL = f"""{RANKING_CTE_SQL}
SELECT city, state_name, station_id, f_temp, f_cost, f_density, f_income, f_population FROM v"""

FEATURE_STATISTICS_SQL = f"""{RANKING_CTE_SQL}
SELECT 'temp' AS feature, CAST(count(*) AS BIGINT) AS n, avg(f_temp) AS mean, stddev_pop(f_temp) AS stddev_pop,
       min(f_temp) AS min, max(f_temp) AS max FROM v
UNION ALL SELECT 'cost', count(*), avg(f_cost), stddev_pop(f_cost), min(f_cost), max(f_cost) FROM v
UNION ALL SELECT 'density', count(*), avg(f_density), stddev_pop(f_density), min(f_density), max(f_density) FROM v
UNION ALL SELECT 'income', count(*), avg(f_income), stddev_pop(f_income), min(f_income), max(f_income) FROM v
UNION ALL SELECT 'population', count(*), avg(f_population), stddev_pop(f_population), min(f_population),
                 max(f_population) FROM v"""

FEATURE_ZSCORES_SQL = f"""{RANKING_CTE_SQL}
SELECT city, state_name, station_id, z_temp, z_cost, z_density, z_income, z_population FROM z"""

HAPPINESS_RANK_WITHIN_STATE_SQL = f"""{RANKING_CTE_SQL}
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY happiness_score DESC, city, station_id) AS BIGINT)
       AS state_rank, city, station_id, happiness_score, rank FROM ranking"""

TOP_CITIES_PER_STATE_SQL = f"SELECT * FROM ({HAPPINESS_RANK_WITHIN_STATE_SQL}) WHERE state_rank <= 3"

STATE_HAPPINESS_SUMMARY_SQL = f"""{RANKING_CTE_SQL}
SELECT state, CAST(count(*) AS BIGINT) AS n_cities, avg(happiness_score) AS mean_score,
       arg_min(city, rank) AS best_city, min(rank) AS best_rank FROM ranking GROUP BY state"""

HAPPINESS_SCORE_LOOKUP_SQL = f"""{RANKING_CTE_SQL},
best AS (SELECT city, state, arg_min(happiness_score, rank) AS score FROM ranking GROUP BY city, state)
SELECT c.id AS city_id, c.city, c.state_id, coalesce(best.score, 0.0) AS score
FROM c LEFT JOIN best ON c.city = best.city AND c.state_id = best.state"""

STATION_TEMPERATURE_ZSCORES_SQL = f"""{RANKING_CTE_SQL}
SELECT t.station_id, -(abs({_TEMP_F_SQL}) - 75) AS f_temp,
       CASE WHEN a1 <> b1 THEN (-(abs({_TEMP_F_SQL}) - 75) - m1) / s1 END AS z_temp
FROM totals t CROSS JOIN s"""

_PAIR_SQL = {
    "temp": ("f_temp", "a1", "b1"),
    "cost": ("f_cost", "a2", "b2"),
    "density": ("f_density", "a3", "b3"),
    "income": ("f_income", "a4", "b4"),
    "population": ("f_population", "a5", "b5"),
}
_NAMES = sorted(_PAIR_SQL)
FEATURE_CORRELATIONS_SQL = (
    RANKING_CTE_SQL
    + ", cc AS (SELECT "
    + ", ".join(
        f"corr({_PAIR_SQL[x][0]}, {_PAIR_SQL[y][0]}) AS c_{x}_{y}"
        for i, x in enumerate(_NAMES)
        for y in _NAMES[i + 1 :]
    )
    + " FROM v) "
    + " UNION ALL ".join(
        f"SELECT '{x}' AS feature_a, '{y}' AS feature_b, "
        f"CASE WHEN {_PAIR_SQL[x][1]} <> {_PAIR_SQL[x][2]} AND {_PAIR_SQL[y][1]} <> {_PAIR_SQL[y][2]} "
        f"THEN c_{x}_{y} END AS corr FROM s, cc"
        for i, x in enumerate(_NAMES)
        for y in _NAMES[i + 1 :]
    )
)

HAPPINESS_INDEX_BY_YEAR_SQL = """
WITH st AS (SELECT nullif(trim(station_id), '') AS station_id, nullif(trim(state_id), '') AS state_id,
                   nullif(trim(station_name), '') AS station_name FROM stations),
c AS (SELECT nullif(trim(city), '') AS city, nullif(trim(state_id), '') AS state_id,
             nullif(trim(state_name), '') AS state_name, population FROM cities),
d AS (SELECT nullif(trim(city), '') AS city, nullif(trim(state), '') AS state, pop_density FROM city_density),
k AS (SELECT nullif(trim(city), '') AS city, nullif(trim(state), '') AS state, cost_index FROM living_cost),
i AS (SELECT nullif(trim(state), '') AS state, CAST(median AS DOUBLE) AS median_income FROM state_income),
totals AS (SELECT substr(obs_date, 1, 4) AS yr, station_id, CAST(sum(value) AS BIGINT) AS total,
                  CAST(count(*) AS BIGINT) AS n_obs
           FROM observations WHERE element = 'TAVG' GROUP BY 1, 2),
cand AS (
  SELECT t.yr, st.station_id, st.state_id, st.station_name, t.total, t.n_obs, c.city, c.state_name,
         c.population, d.pop_density, k.cost_index, i.median_income
  FROM st JOIN totals t ON st.station_id = t.station_id
  JOIN c ON c.state_id = st.state_id AND contains(lower(st.station_name), lower(c.city))
  JOIN d ON lower(c.city) = lower(d.city) AND lower(c.state_name) = lower(d.state)
  JOIN k ON c.city = k.city AND st.state_id = k.state
  JOIN i ON c.state_name = i.state),
feat AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (
    PARTITION BY yr, city, state_name
    ORDER BY station_id NULLS FIRST, state_id NULLS FIRST, station_name NULLS FIRST,
             total NULLS FIRST, n_obs NULLS FIRST, population NULLS FIRST,
             pop_density NULLS FIRST, cost_index NULLS FIRST, median_income NULLS FIRST) = 1),
v AS (SELECT yr, city, state_id AS state, station_id,
             -(abs((CAST(total AS DOUBLE) / n_obs) / 10 * 9 / 5 + 32) - 75) AS f1, -cost_index AS f2,
             -pop_density AS f3, median_income AS f4, CAST(population AS DOUBLE) AS f5 FROM feat),
s AS (SELECT yr, avg(f1) m1, stddev_pop(f1) s1, min(f1) a1, max(f1) b1, avg(f2) m2, stddev_pop(f2) s2,
             min(f2) a2, max(f2) b2, avg(f3) m3, stddev_pop(f3) s3, min(f3) a3, max(f3) b3,
             avg(f4) m4, stddev_pop(f4) s4, min(f4) a4, max(f4) b4, avg(f5) m5, stddev_pop(f5) s5,
             min(f5) a5, max(f5) b5 FROM v GROUP BY yr),
scored AS (SELECT v.yr, city, state, station_id,
  coalesce(CASE WHEN a1 <> b1 THEN (f1 - m1) / s1 END, 0) + coalesce(CASE WHEN a2 <> b2 THEN (f2 - m2) / s2 END, 0)
  + coalesce(CASE WHEN a3 <> b3 THEN (f3 - m3) / s3 END, 0) + coalesce(CASE WHEN a4 <> b4 THEN (f4 - m4) / s4 END, 0)
  + coalesce(CASE WHEN a5 <> b5 THEN (f5 - m5) / s5 END, 0) AS happiness_score
  FROM v JOIN s ON v.yr = s.yr)
SELECT CAST(yr AS INT) AS year,
       CAST(row_number() OVER (PARTITION BY yr ORDER BY happiness_score DESC, city, state, station_id) AS BIGINT)
       AS rank, city, state, station_id, happiness_score
FROM scored"""

INDEX_RANK_STABILITY_SQL = f"""WITH yearly AS ({HAPPINESS_INDEX_BY_YEAR_SQL})
SELECT a.year, a.city, a.state, a.station_id, a.rank, b.rank AS previous_rank,
       CAST(b.rank - a.rank AS BIGINT) AS rank_change
FROM yearly a LEFT JOIN yearly b ON a.city = b.city AND a.state = b.state AND a.year = b.year + 1"""

STATE_INDEX_TREND_SQL = f"""WITH yearly AS ({HAPPINESS_INDEX_BY_YEAR_SQL}),
py AS (SELECT state, year, CAST(count(*) AS BIGINT) AS n_cities, avg(happiness_score) AS mean_score
       FROM yearly GROUP BY state, year)
SELECT a.state, a.year, a.n_cities, a.mean_score, a.mean_score - b.mean_score AS change
FROM py a LEFT JOIN py b ON a.state = b.state AND a.year = b.year + 1"""
