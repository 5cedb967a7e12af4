"""Phase two of the index: link stations with temperature totals to cities and
attach population, density, cost of living and state income, keeping one row per
city.  Also the diagnostics of that linkage: each join on its own, the candidates
before the per-city reduction, a preview, and where each city drops out.

Join rules (kept exactly, they decide the ranking):

* stations to totals on station_id, exact;
* cities whose state_id equals the station's and whose lower-cased name occurs
  anywhere in the lower-cased station name (plain substring, no word boundary);
* city_density on lower(city) and lower(state name);
* living_cost on city and state code, case-sensitive;
* state_income on the full state name, exact.

All lookup text is trimmed on read and empty text is null, so it matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.functions.geo import haversine_km
from rankframe.operators.aggregate import one_row_per_key
from rankframe.operators.joins import (
    join_case_insensitive,
    join_exact,
    join_name_contains,
    size_checked_broadcast,
    size_checked_broadcasts,
)
from rankframe.operators.ranking import preview_rows
from rankframe.plans.output import output_path
from rankframe.plans.totals import station_totals
from rankframe.session import freeze
from rankframe.sources import files, tables

FEATURE_COLUMNS = [name for name, _ in files.CITY_FEATURE_COLUMNS]


def stations_with_totals(stations: DataFrame, totals: DataFrame) -> DataFrame:
    """Stations that have totals, with them; exact station_id match."""
    st = stations.select("station_id", "state_id", "station_name")
    return st.join(totals, "station_id", "inner").select(
        "station_id", "state_id", "station_name", "total", "n_obs"
    )


def station_city_matches(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Every (station, city) pair of one state where the city name occurs in the
    station name, ignoring case.  Columns station_id, station_name, state_id, city,
    city_id."""
    st = stations.select("station_id", "station_name", "state_id")
    c = size_checked_broadcast(
        cities.select("city", F.col("state_id").alias("_c_state"), F.col("id").alias("city_id"))
    )
    m = join_name_contains(st, c, "state_id", "_c_state", "station_name", "city")
    return m.select("station_id", "station_name", "state_id", "city", "city_id")


def city_density_match(cities: DataFrame, density: DataFrame) -> DataFrame:
    d = size_checked_broadcast(
        density.select(
            F.col("city").alias("_d_city"),
            F.col("state").alias("_d_state"),
            "pop_density",
            F.col("row_index").alias("density_row"),
        )
    )
    c = cities.select(F.col("id").alias("city_id"), "city", "state_name")
    j = join_case_insensitive(c, d, [("city", "_d_city"), ("state_name", "_d_state")])
    return j.select("city_id", "city", "state_name", "pop_density", "density_row")


def city_cost_match(cities: DataFrame, cost: DataFrame) -> DataFrame:
    k = size_checked_broadcast(
        cost.select(F.col("city").alias("_k_city"), F.col("state").alias("_k_state"), "cost_index", "period")
    )
    c = cities.select(F.col("id").alias("city_id"), "city", "state_id")
    j = join_exact(c, k, [("city", "_k_city"), ("state_id", "_k_state")])
    return j.select("city_id", "city", "state_id", "cost_index", "period")


def city_state_income(cities: DataFrame, income: DataFrame) -> DataFrame:
    i = size_checked_broadcast(
        income.select(F.col("state").alias("_i_state"), F.col("median").cast("double").alias("median_income"))
    )
    c = cities.select(F.col("id").alias("city_id"), "city", "state_name")
    j = join_exact(c, i, [("state_name", "_i_state")])
    return j.select("city_id", "city", "state_name", "median_income")


def linked_stations(
    stations: DataFrame,
    cities: DataFrame,
    density: DataFrame,
    cost: DataFrame,
    income: DataFrame,
) -> DataFrame:
    """Station and city pairs that pass the name match and the three lookup joins.

    None of these joins involves the readings, so this part depends on the lookup
    tables only: a continuously updated ranking computes it once, and the totals
    join last.  Lookup sides are projected to their join and value columns and
    broadcast when their size is checked small.
    """
    st = stations.select("station_id", "state_id", "station_name")
    c, d, k, i = size_checked_broadcasts(
        cities.select("city", F.col("state_id").alias("_c_state"), "state_name", "population"),
        density.select(F.col("city").alias("_d_city"), F.col("state").alias("_d_state"), "pop_density"),
        cost.select(F.col("city").alias("_k_city"), F.col("state").alias("_k_state"), "cost_index"),
        income.select(F.col("state").alias("_i_state"), F.col("median").cast("double").alias("median_income")),
    )
    matched = join_name_contains(st, c, "state_id", "_c_state", "station_name", "city").drop("_c_state")
    j3 = join_case_insensitive(matched, d, [("city", "_d_city"), ("state_name", "_d_state")]).drop(
        "_d_city", "_d_state"
    )
    j4 = join_exact(j3, k, [("city", "_k_city"), ("state_id", "_k_state")]).drop("_k_city", "_k_state")
    return join_exact(j4, i, [("state_name", "_i_state")]).drop("_i_state")


def attach_totals(linked: DataFrame, totals: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Join station totals (one row per station, and per ``carry`` key) to linked
    station and city pairs; the eleven feature columns, ``carry`` keys in front."""
    carry = list(carry or [])
    return linked.join(totals, "station_id", "inner").select(*carry, *FEATURE_COLUMNS)


def city_station_candidates(
    totals: DataFrame,
    stations: DataFrame,
    cities: DataFrame,
    density: DataFrame,
    cost: DataFrame,
    income: DataFrame,
    carry: list[str] | None = None,
) -> DataFrame:
    """Every combination of matching rows through the five inner joins, in the
    eleven feature columns (plus any ``carry`` key columns of ``totals``, in front).

    Totals are aggregated before they are joined, so the joins see one row per
    station (and carried key).  The inner joins commute, so linking stations to
    cities first and joining the totals last gives the same rows as the order
    stations, totals, cities, density, cost, income.
    """
    return attach_totals(linked_stations(stations, cities, density, cost, income), totals, carry)


def city_features(candidates: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per (city, state_name) -- and per ``carry`` key: the candidate with the
    lowest station_id, ties broken by the lowest other columns in column order."""
    carry = list(carry or [])
    kept = one_row_per_key(candidates, [*carry, "city", "state_name"], order=["station_id"])
    return kept.select(*carry, *FEATURE_COLUMNS)


def features_of_all_cities(
    totals: DataFrame,
    stations: DataFrame,
    cities: DataFrame,
    density: DataFrame,
    cost: DataFrame,
    income: DataFrame,
) -> DataFrame:
    """The feature columns of every (city, state_name), null where a lookup has no match.

    The row kept is the lowest of all combinations of matches, by station_id and then the
    other columns in order, nulls last.  The matches of one city don't depend on each other,
    so each lookup is reduced to its lowest row first and no combination is ever built.
    """
    names = cities.select("city", F.col("state_id").alias("_c_state")).distinct()
    matched = join_name_contains(
        stations_with_totals(stations, totals), names, "state_id", "_c_state", "station_name", "city"
    )
    station = matched.groupBy(F.col("_c_state").alias("_s_state"), F.col("city").alias("_s_city")).agg(
        F.min(F.struct("station_id", "station_name", "total", "n_obs")).alias("_station")
    )
    d = density.groupBy(F.lower("city").alias("_d_city"), F.lower("state").alias("_d_state")).agg(
        F.min("pop_density").alias("pop_density")
    )
    k = cost.groupBy(F.col("city").alias("_k_city"), F.col("state").alias("_k_state")).agg(
        F.min("cost_index").alias("cost_index")
    )
    i = income.groupBy(F.col("state").alias("_i_state")).agg(F.min("median").cast("double").alias("median_income"))
    joined = (
        cities.select("city", "state_id", "state_name", "population")
        .join(station, (F.col("state_id") == F.col("_s_state")) & (F.col("city") == F.col("_s_city")), "left")
        .join(d, (F.lower("city") == F.col("_d_city")) & (F.lower("state_name") == F.col("_d_state")), "left")
        .join(k, (F.col("city") == F.col("_k_city")) & (F.col("state_id") == F.col("_k_state")), "left")
        .join(i, F.col("state_name") == F.col("_i_state"), "left")
        .select("*", "_station.*")
        .select(*FEATURE_COLUMNS)
    )
    others = [c for c in FEATURE_COLUMNS if c not in ("city", "state_name")]
    nulls_last = F.struct(*[F.struct(F.col(c).isNull().alias("missing"), F.col(c)).alias(c) for c in others])
    lowest = joined.groupBy("city", "state_name").agg(F.min(nulls_last).alias("_row"))
    return lowest.select("city", "state_name", *[F.col(f"_row.{c}.{c}").alias(c) for c in others]).select(*FEATURE_COLUMNS)


def candidates_from_tables(
    spark: SparkSession, data_dir: str, totals: DataFrame | None = None, carry: list[str] | None = None
) -> DataFrame:
    """Candidates built from the input tables under ``data_dir`` (or given totals)."""
    if totals is None:
        totals = station_totals(tables.observations(spark, data_dir))
    return city_station_candidates(
        totals,
        tables.stations(spark, data_dir),
        tables.cities(spark, data_dir),
        tables.city_density(spark, data_dir),
        tables.living_cost(spark, data_dir),
        tables.state_income(spark, data_dir),
        carry,
    )


def features_from_tables(
    spark: SparkSession, data_dir: str, totals: DataFrame | None = None, carry: list[str] | None = None
) -> DataFrame:
    return city_features(candidates_from_tables(spark, data_dir, totals, carry), carry)


def unranked_cities(
    totals: DataFrame,
    stations: DataFrame,
    cities: DataFrame,
    density: DataFrame,
    cost: DataFrame,
    income: DataFrame,
) -> DataFrame:
    """For every cities row, the first join stage it fails: no_station, no_density,
    no_cost, no_income, or 'joined'.  Each test depends only on the city row, so
    each is one left join against a distinct key set."""
    c = cities.select(F.col("id").alias("city_id"), "city", "state_id", "state_name")
    matched = (
        station_city_matches(stations_with_totals(stations, totals), cities)
        .select(F.col("city_id").alias("_m_id"))
        .distinct()
        .withColumn("_has_station", F.lit(True))
    )
    dens = (
        density.select(F.lower("city").alias("_d_city"), F.lower("state").alias("_d_state"))
        .where(F.col("_d_city").isNotNull() & F.col("_d_state").isNotNull())
        .distinct()
        .withColumn("_has_density", F.lit(True))
    )
    cst = (
        cost.select(F.col("city").alias("_k_city"), F.col("state").alias("_k_state"))
        .where(F.col("_k_city").isNotNull() & F.col("_k_state").isNotNull())
        .distinct()
        .withColumn("_has_cost", F.lit(True))
    )
    inc = (
        income.select(F.col("state").alias("_i_state"))
        .where(F.col("_i_state").isNotNull())
        .distinct()
        .withColumn("_has_income", F.lit(True))
    )
    j = (
        c.join(matched, c["city_id"] == matched["_m_id"], "left")
        .join(dens, (F.lower(c["city"]) == dens["_d_city"]) & (F.lower(c["state_name"]) == dens["_d_state"]), "left")
        .join(cst, (c["city"] == cst["_k_city"]) & (c["state_id"] == cst["_k_state"]), "left")
        .join(inc, c["state_name"] == inc["_i_state"], "left")
    )
    stage = (
        F.when(F.col("_has_station").isNull(), F.lit("no_station"))
        .when(F.col("_has_density").isNull(), F.lit("no_density"))
        .when(F.col("_has_cost").isNull(), F.lit("no_cost"))
        .when(F.col("_has_income").isNull(), F.lit("no_income"))
        .otherwise(F.lit("joined"))
    )
    return j.select("city_id", "city", "state_id", stage.alias("stage"))


# ---------------------------------------------------------------------------------
# Jobs


def clean_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station list as the joins use it: text trimmed, empty text as null."""
    return tables.stations(spark, data_dir)


def stations_with_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station list joined to each station's TAVG totals."""
    return stations_with_totals(
        tables.stations(spark, data_dir), station_totals(tables.observations(spark, data_dir))
    )


def station_city_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station and city pair of one state where the city name occurs in the station name."""
    return station_city_matches(tables.stations(spark, data_dir), tables.cities(spark, data_dir))


def city_density_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with their population density rows, matched ignoring case."""
    return city_density_match(tables.cities(spark, data_dir), tables.city_density(spark, data_dir))


def city_cost_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with their cost-of-living rows, matched exactly on city and state code."""
    return city_cost_match(tables.cities(spark, data_dir), tables.living_cost(spark, data_dir))


def city_state_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with their state's median household income."""
    return city_state_income(tables.cities(spark, data_dir), tables.state_income(spark, data_dir))


def city_station_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All station and city rows through the five joins, before one station is kept per city."""
    return candidates_from_tables(spark, data_dir)


def joined_preview_job(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The first ``n`` candidates by city, state_name, station_id, then the other
    columns, nulls first."""
    cand = candidates_from_tables(spark, data_dir)
    lead = ["city", "state_name", "station_id"]
    order = [F.col(c).asc_nulls_first() for c in lead + [c for c in FEATURE_COLUMNS if c not in lead]]
    return preview_rows(cand, order, n)


def city_features_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the city feature table and write it as one CSV file with a header,
    failing if the path exists; returns the table."""
    feats = freeze(features_from_tables(spark, data_dir))
    files.write_csv(feats, output_path(spark, out, "city_features"), single_file=True)
    return feats


def unmatched_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with totals whose name matches no city of their state."""
    st = tables.stations(spark, data_dir)
    swt = stations_with_totals(st, station_totals(tables.observations(spark, data_dir)))
    m = station_city_matches(st, tables.cities(spark, data_dir)).select("station_id")
    return swt.join(m, "station_id", "left_anti")


def city_match_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cities (ids and distinct names) each station's name matches in its state."""
    m = station_city_matches(tables.stations(spark, data_dir), tables.cities(spark, data_dir))
    return m.groupBy("station_id").agg(
        F.countDistinct("city_id").cast("bigint").alias("n_cities"),
        F.countDistinct("city").cast("bigint").alias("n_names"),
    )


def unranked_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every city, the join stage at which it drops out of the feature table, or 'joined'."""
    return unranked_cities(
        station_totals(tables.observations(spark, data_dir)),
        tables.stations(spark, data_dir),
        tables.cities(spark, data_dir),
        tables.city_density(spark, data_dir),
        tables.living_cost(spark, data_dir),
        tables.state_income(spark, data_dir),
    )


def city_station_distance(features: DataFrame, stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Distance from each ranked city to the station kept for it.

    A name match can link a city to a station far away (a station named after
    another place of the same name); the distance flags such links.  A feature row
    stands for every cities row with its city and state name, so the distance is to
    the nearest of them.  Both sides are keyed joins; the cities side is projected
    to names and positions and broadcast when its size is checked small.
    """
    st = stations.select(
        F.col("station_id").alias("_s_id"), F.col("lat").alias("_s_lat"), F.col("lng").alias("_s_lng")
    )
    c = size_checked_broadcast(
        cities.select(
            F.col("city").alias("_c_city"),
            F.col("state_name").alias("_c_state"),
            F.col("lat").alias("_c_lat"),
            F.col("lng").alias("_c_lng"),
        )
    )
    f = features.select("city", "state_name", "station_id")
    j = f.join(st, f["station_id"] == st["_s_id"]).join(
        c, (F.col("city") == F.col("_c_city")) & (F.col("state_name") == F.col("_c_state"))
    )
    d = haversine_km(F.col("_c_lat"), F.col("_c_lng"), F.col("_s_lat"), F.col("_s_lng"))
    return j.groupBy("city", "state_name", "station_id").agg(F.min(d).alias("distance_km"))


def city_station_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in km from each ranked city to the station kept for it."""
    return city_station_distance(
        features_from_tables(spark, data_dir), tables.stations(spark, data_dir), tables.cities(spark, data_dir)
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs.

CLEAN_LOOKUPS_SQL = """
st AS (SELECT nullif(trim(station_id), '') AS station_id, lat, lng, elevation,
              nullif(trim(state_id), '') AS state_id, nullif(trim(station_name), '') AS station_name
       FROM stations),
c AS (SELECT id, nullif(trim(city), '') AS city, nullif(trim(state_id), '') AS state_id,
             nullif(trim(state_name), '') AS state_name, population FROM cities),
d AS (SELECT row_index, nullif(trim(city), '') AS city, nullif(trim(state), '') AS state, pop_density
      FROM city_density),
k AS (SELECT nullif(trim(city), '') AS city, nullif(trim(state), '') AS state, cost_index,
             nullif(trim(period), '') AS period FROM living_cost),
i AS (SELECT nullif(trim(state), '') AS state, CAST(median AS DOUBLE) AS median_income FROM state_income)
"""

STATION_TOTALS_CTE_SQL = """
totals AS (SELECT station_id, CAST(sum(value) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS n_obs
           FROM observations WHERE element = 'TAVG' GROUP BY station_id)
"""

CITY_STATION_CANDIDATES_CTE_SQL = """
cand AS (
  SELECT st.station_id, st.state_id, st.station_name, t.total, t.n_obs, c.city, c.state_name,
         c.population, d.pop_density, k.cost_index, i.median_income
  FROM st JOIN totals t ON st.station_id = t.station_id
  JOIN c ON c.state_id = st.state_id AND contains(lower(st.station_name), lower(c.city))
  JOIN d ON lower(c.city) = lower(d.city) AND lower(c.state_name) = lower(d.state)
  JOIN k ON c.city = k.city AND st.state_id = k.state
  JOIN i ON c.state_name = i.state)
"""

CITY_FEATURES_CTE_SQL = """
feat AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (
    PARTITION BY city, state_name
    ORDER BY station_id NULLS FIRST, state_id NULLS FIRST, station_name NULLS FIRST,
             total NULLS FIRST, n_obs NULLS FIRST, population NULLS FIRST,
             pop_density NULLS FIRST, cost_index NULLS FIRST, median_income NULLS FIRST) = 1)
"""

ALL_CITIES_FEATURES_CTE_SQL = """
every AS (
  SELECT s.station_id, c.state_id, s.station_name, s.total, s.n_obs, c.city, c.state_name,
         c.population, d.pop_density, k.cost_index, i.median_income
  FROM c
  LEFT JOIN (SELECT st.*, t.total, t.n_obs FROM st JOIN totals t ON st.station_id = t.station_id) s
    ON c.state_id = s.state_id AND contains(lower(s.station_name), lower(c.city))
  LEFT JOIN d ON lower(c.city) = lower(d.city) AND lower(c.state_name) = lower(d.state)
  LEFT JOIN k ON c.city = k.city AND c.state_id = k.state
  LEFT JOIN i ON c.state_name = i.state),
feat AS (
  SELECT * FROM every
  QUALIFY row_number() OVER (
    PARTITION BY city, state_name
    ORDER BY station_id NULLS LAST, state_id NULLS LAST, station_name NULLS LAST,
             total NULLS LAST, n_obs NULLS LAST, population NULLS LAST,
             pop_density NULLS LAST, cost_index NULLS LAST, median_income NULLS LAST) = 1)
"""

CANDIDATES_PREFIX_SQL = f"WITH {CLEAN_LOOKUPS_SQL}, {STATION_TOTALS_CTE_SQL}, {CITY_STATION_CANDIDATES_CTE_SQL}"

CITY_STATION_CANDIDATES_SQL = f"{CANDIDATES_PREFIX_SQL} SELECT * FROM cand"
CITY_FEATURES_SQL = f"{CANDIDATES_PREFIX_SQL}, {CITY_FEATURES_CTE_SQL} SELECT * FROM feat"
JOINED_PREVIEW_SQL = f"""{CANDIDATES_PREFIX_SQL}
SELECT * FROM cand
ORDER BY city NULLS FIRST, state_name NULLS FIRST, station_id NULLS FIRST, state_id NULLS FIRST,
         station_name NULLS FIRST, total NULLS FIRST, n_obs NULLS FIRST, population NULLS FIRST,
         pop_density NULLS FIRST, cost_index NULLS FIRST, median_income NULLS FIRST
LIMIT 500"""

CLEAN_STATIONS_SQL = f"WITH {CLEAN_LOOKUPS_SQL} SELECT station_id, lat, lng, elevation, state_id, station_name FROM st"

STATIONS_WITH_TOTALS_SQL = f"""WITH {CLEAN_LOOKUPS_SQL}, {STATION_TOTALS_CTE_SQL}
SELECT st.station_id, st.state_id, st.station_name, t.total, t.n_obs
FROM st JOIN totals t ON st.station_id = t.station_id"""

STATION_CITY_MATCHES_SQL = f"""WITH {CLEAN_LOOKUPS_SQL}
SELECT st.station_id, st.station_name, st.state_id, c.city, c.id AS city_id
FROM st JOIN c ON c.state_id = st.state_id AND contains(lower(st.station_name), lower(c.city))"""

CITY_DENSITY_MATCH_SQL = f"""WITH {CLEAN_LOOKUPS_SQL}
SELECT c.id AS city_id, c.city, c.state_name, d.pop_density, d.row_index AS density_row
FROM c JOIN d ON lower(c.city) = lower(d.city) AND lower(c.state_name) = lower(d.state)"""

CITY_COST_MATCH_SQL = f"""WITH {CLEAN_LOOKUPS_SQL}
SELECT c.id AS city_id, c.city, c.state_id, k.cost_index, k.period
FROM c JOIN k ON c.city = k.city AND c.state_id = k.state"""

CITY_STATE_INCOME_SQL = f"""WITH {CLEAN_LOOKUPS_SQL}
SELECT c.id AS city_id, c.city, c.state_name, i.median_income FROM c JOIN i ON c.state_name = i.state"""

UNMATCHED_STATIONS_SQL = f"""WITH {CLEAN_LOOKUPS_SQL}, {STATION_TOTALS_CTE_SQL}
SELECT st.station_id, st.state_id, st.station_name, t.total, t.n_obs
FROM st JOIN totals t ON st.station_id = t.station_id
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.state_id = st.state_id
                  AND contains(lower(st.station_name), lower(c.city)))"""

CITY_MATCH_FANOUT_SQL = f"""WITH {CLEAN_LOOKUPS_SQL}
SELECT st.station_id, CAST(count(DISTINCT c.id) AS BIGINT) AS n_cities,
       CAST(count(DISTINCT c.city) AS BIGINT) AS n_names
FROM st JOIN c ON c.state_id = st.state_id AND contains(lower(st.station_name), lower(c.city))
GROUP BY st.station_id"""

UNRANKED_CITIES_SQL = f"""WITH {CLEAN_LOOKUPS_SQL}, {STATION_TOTALS_CTE_SQL}
SELECT c.id AS city_id, c.city, c.state_id,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM st JOIN totals t ON st.station_id = t.station_id
                     WHERE st.state_id = c.state_id AND contains(lower(st.station_name), lower(c.city)))
      THEN 'no_station'
    WHEN NOT EXISTS (SELECT 1 FROM d WHERE lower(d.city) = lower(c.city) AND lower(d.state) = lower(c.state_name))
      THEN 'no_density'
    WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.city = c.city AND k.state = c.state_id) THEN 'no_cost'
    WHEN NOT EXISTS (SELECT 1 FROM i WHERE i.state = c.state_name) THEN 'no_income'
    ELSE 'joined' END AS stage
FROM c"""

CITY_STATION_DISTANCE_SQL = f"""{CANDIDATES_PREFIX_SQL}, {CITY_FEATURES_CTE_SQL},
cl AS (SELECT nullif(trim(city), '') AS city, nullif(trim(state_name), '') AS state_name, lat, lng FROM cities)
SELECT f.city, f.state_name, f.station_id,
       min(2 * 6371.0088 * asin(least(1.0, sqrt(
         pow(sin((radians(st.lat) - radians(cl.lat)) / 2), 2)
         + cos(radians(cl.lat)) * cos(radians(st.lat)) * pow(sin((radians(st.lng) - radians(cl.lng)) / 2), 2)))))
       AS distance_km
FROM feat f JOIN st ON f.station_id = st.station_id
JOIN cl ON f.city = cl.city AND f.state_name = cl.state_name
GROUP BY f.city, f.state_name, f.station_id"""
