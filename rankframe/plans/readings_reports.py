"""Reports over the reading feed: current versions, feed quality, and daily,
monthly and yearly climate summaries per station and per state.

Most reports start from *current readings*: the latest version of each reading
(see ``operators.readings``) whose value is not the missing marker and that passed
the quality check.  Elements compare exactly, so ``'tavg'`` or ``'TAVG '`` are
other elements.

Aggregations are staged so no key's rows gather in one task: per-day values are
combined first (the busy station reports many times a day, but has one row per
day afterwards), and distinct counts are two grouped aggregates rather than one
distinct aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankframe.functions.text import month_text, reading_date, year_of
from rankframe.operators.aggregate import count_where
from rankframe.operators.joins import size_checked_broadcast
from rankframe.operators.ranking import top_k_per_group
from rankframe.operators.readings import MISSING_VALUE, current_readings, latest_versions
from rankframe.plans.output import output_path
from rankframe.sources import tables

# Years of the station coverage report.
COVERAGE_YEARS = (2017, 2018, 2019)
# Days per year in the coverage share.
DAYS_PER_YEAR = 365
# Arrival lag, in days, from which a row counts as late.
LATE_AFTER_DAYS = 30
# Hot day threshold (tenths of a degree C) and the shortest reported heat streak.
HOT_TMAX_TENTHS = 320
MIN_STREAK_DAYS = 3
# Readings per state in the hottest-days report.
HOTTEST_PER_STATE = 10
# Anomaly rule: |z| above this, over groups of at least this many readings.
ANOMALY_Z = 3.0
ANOMALY_MIN_READINGS = 10


def merge_readings(rows: DataFrame, table: str) -> DataFrame:
    """Upsert feed rows into the table keyed by reading that is stored at ``table``.

    The rows' current versions are added to the stored ones, and the returned table holds
    the current version over both.  Batches may come in any order, and merging one again,
    also after a run that stopped partway, changes nothing.
    """
    latest_versions(rows).write.mode("append").parquet(table)
    return latest_versions(rows.sparkSession.read.parquet(table))


def stations_with_state(stations: DataFrame) -> DataFrame:
    """(station_id, state_id) of stations with a state, size-checked for broadcast."""
    return size_checked_broadcast(
        stations.where(F.col("state_id").isNotNull()).select("station_id", "state_id")
    )


def daily_station_summary(current: DataFrame) -> DataFrame:
    e, v = F.col("element"), F.col("value")
    day = current.where(e.isin("TAVG", "TMAX", "TMIN", "PRCP")).groupBy("station_id", "obs_date").agg(
        F.avg(F.when(e == "TAVG", v)).alias("_tavg"),
        F.max(F.when(e == "TMAX", v)).alias("_tmax"),
        F.min(F.when(e == "TMIN", v)).alias("_tmin"),
        F.sum(F.when(e == "PRCP", v)).alias("_prcp"),
    )
    return day.select(
        "station_id",
        reading_date("obs_date").alias("obs_date"),
        (F.col("_tavg") / 10.0).alias("tavg_c"),
        (F.col("_tmax") / 10.0).alias("tmax_c"),
        (F.col("_tmin") / 10.0).alias("tmin_c"),
        (F.col("_prcp") / 10.0).alias("prcp_mm"),
    )


def station_inventory(obs: DataFrame) -> DataFrame:
    return obs.groupBy("station_id", "element").agg(
        F.min(year_of("obs_date")).alias("first_year"),
        F.max(year_of("obs_date")).alias("last_year"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def station_coverage(stations: DataFrame, current: DataFrame, years: Sequence[int] = COVERAGE_YEARS) -> DataFrame:
    """Share of days per year with a current TAVG reading, for every listed station
    and each of ``years``; stations without readings get 0."""
    days = (
        current.where(F.col("element") == "TAVG")
        .select("station_id", "obs_date")
        .distinct()
        .groupBy("station_id", year_of("obs_date").alias("year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("_days"))
    )
    grid = stations.select(
        "station_id", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year")
    )
    j = grid.join(days, ["station_id", "year"], "left")
    tavg_days = F.coalesce(F.col("_days"), F.lit(0)).cast("bigint")
    return j.select(
        "station_id",
        F.col("year").cast("int").alias("year"),
        tavg_days.alias("tavg_days"),
        (tavg_days / F.lit(float(DAYS_PER_YEAR))).alias("coverage"),
    )


def duplicate_readings(obs: DataFrame) -> DataFrame:
    """Readings delivered more than once, with their row and version counts."""
    key = ["station_id", "obs_date", "element", "obs_time"]
    versions = obs.groupBy(*key, "value", "m_flag", "q_flag", "s_flag").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingest_ts").alias("_first"),
        F.max("ingest_ts").alias("_last"),
    )
    per_reading = versions.groupBy(*key).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.min("_first").alias("first_ingest"),
        F.max("_last").alias("last_ingest"),
    )
    return per_reading.where(F.col("n_rows") > 1)


def late_readings(obs: DataFrame, min_days: int = LATE_AFTER_DAYS) -> DataFrame:
    lag = F.datediff(F.to_date("ingest_ts"), reading_date("obs_date")).cast("int")
    return obs.select(
        "station_id", "obs_date", "element", "obs_time", "value", "ingest_ts", lag.alias("lag_days")
    ).where(F.col("lag_days") >= min_days)


def flagged_readings(obs: DataFrame) -> DataFrame:
    missing = F.col("value") == F.lit(MISSING_VALUE)
    failed = F.col("q_flag").isNotNull()
    agg = obs.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        count_where(missing).alias("n_missing"),
        count_where(failed).alias("n_failed_qc"),
        count_where(missing | failed).alias("_bad"),
    )
    return agg.select(
        "station_id", "n_rows", "n_missing", "n_failed_qc", (F.col("_bad") / F.col("n_rows")).alias("bad_share")
    )


def monthly_station_means(current: DataFrame) -> DataFrame:
    t = current.where(F.col("element") == "TAVG")
    return t.groupBy("station_id", month_text("obs_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), (F.avg("value") / 10.0).alias("mean_c")
    )


def station_monthly_normals(current: DataFrame) -> DataFrame:
    t = current.where(F.col("element") == "TAVG")
    per_year = t.groupBy(
        "station_id",
        F.substring("obs_date", 5, 2).cast("int").alias("month"),
        F.substring("obs_date", 1, 4).alias("_year"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_sum"))
    return per_year.groupBy("station_id", "month").agg(
        F.sum("_n").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
        (F.sum("_sum") / F.sum("_n") / 10.0).alias("mean_c"),
    )


def annual_station_means(current: DataFrame) -> DataFrame:
    t = current.where(F.col("element") == "TAVG")
    yearly = t.groupBy("station_id", year_of("obs_date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), (F.avg("value") / 10.0).alias("mean_c")
    )
    years = Window.partitionBy("station_id").orderBy("year")
    follows = F.lag("year").over(years) == F.col("year") - 1
    change = F.when(follows, F.col("mean_c") - F.lag("mean_c").over(years))
    return yearly.select("station_id", "year", "n", "mean_c", change.alias("change_c"))


def _tmax_tmin_days(current: DataFrame) -> DataFrame:
    e, v = F.col("element"), F.col("value")
    return current.where(e.isin("TMAX", "TMIN", "TAVG")).groupBy("station_id", "obs_date").agg(
        F.max(F.when(e == "TMAX", v)).alias("_tmax"),
        F.min(F.when(e == "TMIN", v)).alias("_tmin"),
        F.avg(F.when(e == "TAVG", v)).alias("_tavg"),
    )


def daily_temperature_range(current: DataFrame) -> DataFrame:
    d = _tmax_tmin_days(current).where(F.col("_tmax").isNotNull() & F.col("_tmin").isNotNull())
    return d.select(
        "station_id",
        reading_date("obs_date").alias("obs_date"),
        (F.col("_tmax") / 10.0).alias("tmax_c"),
        (F.col("_tmin") / 10.0).alias("tmin_c"),
        (F.col("_tmax") / 10.0 - F.col("_tmin") / 10.0).alias("range_c"),
    )


def filled_daily_tavg(current: DataFrame) -> DataFrame:
    d = _tmax_tmin_days(current).where(
        F.col("_tavg").isNotNull() | (F.col("_tmax").isNotNull() & F.col("_tmin").isNotNull())
    )
    measured = F.col("_tavg").isNotNull()
    return d.select(
        "station_id",
        reading_date("obs_date").alias("obs_date"),
        F.when(measured, F.col("_tavg") / 10.0)
        .otherwise((F.col("_tmax") + F.col("_tmin")) / 2.0 / 10.0)
        .alias("tavg_c"),
        F.when(measured, F.lit("measured")).otherwise(F.lit("derived")).alias("source"),
    )


def frost_days_per_year(current: DataFrame) -> DataFrame:
    per_day = (
        current.where(F.col("element") == "TMIN")
        .groupBy("station_id", "obs_date")
        .agg(F.min("value").alias("_min"))
    )
    return per_day.groupBy("station_id", year_of("obs_date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days_with_tmin"),
        count_where(F.col("_min") < 0).alias("frost_days"),
    )


def monthly_precipitation(current: DataFrame) -> DataFrame:
    per_day = (
        current.where(F.col("element") == "PRCP")
        .groupBy("station_id", "obs_date")
        .agg(F.sum("value").alias("_sum"), F.max("value").alias("_max"))
    )
    return per_day.groupBy("station_id", month_text("obs_date").alias("month")).agg(
        (F.sum("_sum") / 10.0).alias("precip_mm"),
        count_where(F.col("_max") > 0).alias("wet_days"),
    )


def heat_streaks(current: DataFrame, hot: int = HOT_TMAX_TENTHS, min_days: int = MIN_STREAK_DAYS) -> DataFrame:
    """Maximal runs of consecutive hot days per station, at least ``min_days`` long.

    Hot days are first reduced to one row per station and day; a run is then the
    set of days whose ``date - row_number`` is equal (gaps and islands).  The window
    per station holds at most one row per calendar day of the span, however many
    readings the station sends.
    """
    days = (
        current.where((F.col("element") == "TMAX") & (F.col("value") >= hot))
        .select("station_id", reading_date("obs_date").alias("d"))
        .distinct()
    )
    w = Window.partitionBy("station_id").orderBy("d")
    islands = days.withColumn("_grp", F.date_sub("d", F.row_number().over(w)))
    runs = islands.groupBy("station_id", "_grp").agg(
        F.min("d").alias("start_date"), F.max("d").alias("end_date"), F.count(F.lit(1)).cast("bigint").alias("days")
    )
    return runs.where(F.col("days") >= min_days).select("station_id", "start_date", "end_date", "days")


def hottest_days_by_state(current: DataFrame, stations: DataFrame, k: int = HOTTEST_PER_STATE) -> DataFrame:
    t = current.where(F.col("element") == "TMAX").join(stations_with_state(stations), "station_id")
    order = [
        F.col("value").desc(),
        F.col("station_id").asc_nulls_first(),
        F.col("obs_date").asc_nulls_first(),
        F.col("obs_time").asc_nulls_first(),
    ]
    top = top_k_per_group(t, ["state_id"], order, k, "pos")
    return top.select("state_id", "pos", "station_id", "obs_date", "obs_time", (F.col("value") / 10.0).alias("tmax_c"))


def state_mean_temperature(current: DataFrame, stations: DataFrame) -> DataFrame:
    t = current.where(F.col("element") == "TAVG").join(stations_with_state(stations), "station_id")
    per_station = t.groupBy("state_id", year_of("obs_date").alias("year"), "station_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_sum")
    )
    return per_station.groupBy("state_id", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_stations"),
        F.sum("_n").cast("bigint").alias("n"),
        (F.sum("_sum") / F.sum("_n") / 10.0).alias("mean_c"),
    )


def temperature_anomalies(
    current: DataFrame, threshold: float = ANOMALY_Z, min_readings: int = ANOMALY_MIN_READINGS
) -> DataFrame:
    """TAVG readings more than ``threshold`` population deviations from their
    station's calendar-month mean (groups of at least ``min_readings`` with a
    positive deviation).  Statistics are a grouped aggregate joined back on
    (station, month); adaptive execution broadcasts them when the materialized
    aggregate is small and splits a skewed station otherwise."""
    t = current.where(F.col("element") == "TAVG").withColumn(
        "_month", F.substring("obs_date", 5, 2).cast("int")
    )
    stats = (
        t.groupBy(F.col("station_id").alias("_s_station"), F.col("_month").alias("_s_month"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("value").alias("_mean"),
            F.stddev_pop("value").alias("_sd"),
            F.min("value").alias("_lo"),
            F.max("value").alias("_hi"),
        )
        .where((F.col("_n") >= min_readings) & (F.col("_sd") > 0) & (F.col("_lo") != F.col("_hi")))
    )
    j = t.join(stats, (t["station_id"] == stats["_s_station"]) & (t["_month"] == stats["_s_month"]))
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return j.select("station_id", "obs_date", "obs_time", "value", z.alias("z")).where(F.abs(F.col("z")) > threshold)


def station_element_coverage(current: DataFrame, days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Share of days per year on which each station has a current reading of each
    element: which stations can feed the daily average, the min/max variant or the
    precipitation reports.  Days are reduced per station, element and date first."""
    days = current.select("station_id", "element", "obs_date").distinct()
    per_year = days.groupBy("station_id", "element", year_of("obs_date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days")
    )
    return per_year.select(
        "station_id", "element", "year", "days", (F.col("days") / F.lit(float(days_per_year))).alias("coverage")
    )

def station_gap_report(current: DataFrame, element: str = "TAVG") -> DataFrame:
    """Runs of missing days inside each station's daily series of ``element``:
    for every pair of consecutive reporting days more than one day apart, the first
    and last missing day and the number of missing days.  Readings are reduced to
    one row per station and day before the per-station window, so the window holds
    at most one row per calendar day of the span."""
    days = (
        current.where(F.col("element") == element)
        .select("station_id", reading_date("obs_date").alias("d"))
        .distinct()
    )
    w = Window.partitionBy("station_id").orderBy("d")
    with_prev = days.withColumn("_prev", F.lag("d").over(w))
    gaps = with_prev.where(F.datediff("d", "_prev") > 1)
    return gaps.select(
        "station_id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("d", 1).alias("gap_end"),
        (F.datediff("d", "_prev") - 1).cast("bigint").alias("missing_days"),
    )

# ---------------------------------------------------------------------------------
# Jobs


def _current(spark: SparkSession, data_dir: str, elements: Sequence[str] | None) -> DataFrame:
    return current_readings(tables.observations(spark, data_dir), elements)


def latest_readings_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the feed into the table of current readings at ``out``; returns the table."""
    return merge_readings(tables.observations(spark, data_dir), output_path(spark, out, "latest_readings"))


def daily_station_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and day: mean TAVG, highest TMAX, lowest TMIN and PRCP total."""
    return daily_station_summary(_current(spark, data_dir, ["TAVG", "TMAX", "TMIN", "PRCP"]))


def station_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which elements each station reports, over which years, and how many rows."""
    return station_inventory(tables.observations(spark, data_dir))


def station_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days per year with a current TAVG reading, for every listed station."""
    return station_coverage(tables.stations(spark, data_dir), _current(spark, data_dir, ["TAVG"]))


def duplicate_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once, with row and version counts and arrival span."""
    return duplicate_readings(tables.observations(spark, data_dir))


def late_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that arrived 30 days or more after the day they describe."""
    return late_readings(tables.observations(spark, data_dir))


def flagged_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, rows with missing values or failed quality checks, and their share."""
    return flagged_readings(tables.observations(spark, data_dir))


def monthly_station_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current TAVG per station and month (YYYYMM), in degrees C."""
    return monthly_station_means(_current(spark, data_dir, ["TAVG"]))


def station_monthly_normals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current TAVG per station and calendar month across years."""
    return station_monthly_normals(_current(spark, data_dir, ["TAVG"]))


def annual_station_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current TAVG per station and year, with the change from the year before."""
    return annual_station_means(_current(spark, data_dir, ["TAVG"]))


def daily_temperature_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX minus lowest TMIN per station and day."""
    return daily_temperature_range(_current(spark, data_dir, ["TMAX", "TMIN"]))


def filled_daily_tavg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature per station: measured TAVG, else derived from TMAX and TMIN."""
    return filled_daily_tavg(_current(spark, data_dir, ["TAVG", "TMAX", "TMIN"]))


def frost_days_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with a TMIN reading, and days below freezing, per station and year."""
    return frost_days_per_year(_current(spark, data_dir, ["TMIN"]))


def monthly_precipitation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation total and wet days per station and month."""
    return monthly_precipitation(_current(spark, data_dir, ["PRCP"]))


def heat_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three consecutive days with TMAX of 32.0 C or more, per station."""
    return heat_streaks(_current(spark, data_dir, ["TMAX"]))


def hottest_days_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest current TMAX readings of each state."""
    return hottest_days_by_state(_current(spark, data_dir, ["TMAX"]), tables.stations(spark, data_dir))


def state_mean_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current TAVG per state and year, with the number of reporting stations."""
    return state_mean_temperature(_current(spark, data_dir, ["TAVG"]), tables.stations(spark, data_dir))


def station_element_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days per year with a current reading, per station and element."""
    return station_element_coverage(_current(spark, data_dir, None))


def station_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days in each station's daily TAVG series."""
    return station_gap_report(_current(spark, data_dir, ["TAVG"]))


def temperature_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """TAVG readings more than three deviations from their station's calendar-month mean."""
    return temperature_anomalies(_current(spark, data_dir, ["TAVG"]))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs.

CURRENT_READINGS_CTE_SQL = """
latest AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date, element, obs_time
    ORDER BY ingest_ts DESC, value DESC, m_flag ASC NULLS FIRST, q_flag ASC NULLS FIRST,
             s_flag ASC NULLS FIRST) = 1),
cur AS (SELECT * FROM latest WHERE value <> -9999 AND q_flag IS NULL),
sst AS (SELECT nullif(trim(station_id), '') AS station_id, nullif(trim(state_id), '') AS state_id FROM stations)
"""
_W = f"WITH {CURRENT_READINGS_CTE_SQL}"

LATEST_READINGS_SQL = f"""{_W}
SELECT station_id, obs_date, element, obs_time, value, m_flag, q_flag, s_flag, ingest_ts FROM latest"""

DAILY_STATION_SUMMARY_SQL = f"""{_W}
SELECT station_id, strptime(obs_date, '%Y%m%d')::DATE AS obs_date,
       avg(CASE WHEN element = 'TAVG' THEN value END) / 10 AS tavg_c,
       max(CASE WHEN element = 'TMAX' THEN value END) / 10 AS tmax_c,
       min(CASE WHEN element = 'TMIN' THEN value END) / 10 AS tmin_c,
       sum(CASE WHEN element = 'PRCP' THEN value END) / 10 AS prcp_mm
FROM cur WHERE element IN ('TAVG', 'TMAX', 'TMIN', 'PRCP') GROUP BY station_id, obs_date"""

STATION_INVENTORY_SQL = """
SELECT station_id, element, CAST(min(substr(obs_date, 1, 4)) AS INT) AS first_year,
       CAST(max(substr(obs_date, 1, 4)) AS INT) AS last_year, CAST(count(*) AS BIGINT) AS n_rows
FROM observations GROUP BY station_id, element"""

STATION_COVERAGE_SQL = f"""{_W},
days AS (SELECT station_id, CAST(substr(obs_date, 1, 4) AS INT) AS year, count(DISTINCT obs_date) AS d
         FROM cur WHERE element = 'TAVG' GROUP BY 1, 2),
grid AS (SELECT s.station_id, y.year FROM sst s CROSS JOIN (VALUES (2017), (2018), (2019)) AS y(year))
SELECT g.station_id, CAST(g.year AS INT) AS year, CAST(coalesce(d, 0) AS BIGINT) AS tavg_days,
       coalesce(d, 0) / 365.0 AS coverage
FROM grid g LEFT JOIN days ON g.station_id = days.station_id AND g.year = days.year"""

DUPLICATE_READINGS_SQL = """
SELECT station_id, obs_date, element, obs_time, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (value, m_flag, q_flag, s_flag)) AS BIGINT) AS n_versions,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM observations GROUP BY station_id, obs_date, element, obs_time HAVING count(*) > 1"""

LATE_READINGS_SQL = """
SELECT station_id, obs_date, element, obs_time, value, ingest_ts,
       CAST(date_diff('day', strptime(obs_date, '%Y%m%d')::DATE, CAST(ingest_ts AS DATE)) AS INT) AS lag_days
FROM observations
WHERE date_diff('day', strptime(obs_date, '%Y%m%d')::DATE, CAST(ingest_ts AS DATE)) >= 30"""

FLAGGED_READINGS_SQL = """
SELECT station_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE value = -9999) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE q_flag IS NOT NULL) AS BIGINT) AS n_failed_qc,
       count(*) FILTER (WHERE value = -9999 OR q_flag IS NOT NULL) / count(*) AS bad_share
FROM observations GROUP BY station_id"""

MONTHLY_STATION_MEANS_SQL = f"""{_W}
SELECT station_id, substr(obs_date, 1, 6) AS month, CAST(count(*) AS BIGINT) AS n, avg(value) / 10 AS mean_c
FROM cur WHERE element = 'TAVG' GROUP BY 1, 2"""

STATION_MONTHLY_NORMALS_SQL = f"""{_W}
SELECT station_id, CAST(substr(obs_date, 5, 2) AS INT) AS month, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT substr(obs_date, 1, 4)) AS BIGINT) AS n_years, avg(value) / 10 AS mean_c
FROM cur WHERE element = 'TAVG' GROUP BY 1, 2"""

ANNUAL_STATION_MEANS_SQL = f"""{_W},
y AS (SELECT station_id, CAST(substr(obs_date, 1, 4) AS INT) AS year, CAST(count(*) AS BIGINT) AS n,
             avg(value) / 10 AS mean_c FROM cur WHERE element = 'TAVG' GROUP BY 1, 2)
SELECT a.station_id, a.year, a.n, a.mean_c, a.mean_c - b.mean_c AS change_c
FROM y a LEFT JOIN y b ON a.station_id = b.station_id AND a.year = b.year + 1"""

DAILY_TEMPERATURE_RANGE_SQL = f"""{_W},
d AS (SELECT station_id, obs_date, max(CASE WHEN element = 'TMAX' THEN value END) AS mx,
             min(CASE WHEN element = 'TMIN' THEN value END) AS mn FROM cur GROUP BY 1, 2)
SELECT station_id, strptime(obs_date, '%Y%m%d')::DATE AS obs_date, mx / 10 AS tmax_c, mn / 10 AS tmin_c,
       mx / 10 - mn / 10 AS range_c
FROM d WHERE mx IS NOT NULL AND mn IS NOT NULL"""

FILLED_DAILY_TAVG_SQL = f"""{_W},
d AS (SELECT station_id, obs_date, avg(CASE WHEN element = 'TAVG' THEN value END) AS av,
             max(CASE WHEN element = 'TMAX' THEN value END) AS mx,
             min(CASE WHEN element = 'TMIN' THEN value END) AS mn FROM cur GROUP BY 1, 2)
SELECT station_id, strptime(obs_date, '%Y%m%d')::DATE AS obs_date,
       CASE WHEN av IS NOT NULL THEN av / 10 ELSE (mx + mn) / 2 / 10 END AS tavg_c,
       CASE WHEN av IS NOT NULL THEN 'measured' ELSE 'derived' END AS source
FROM d WHERE av IS NOT NULL OR (mx IS NOT NULL AND mn IS NOT NULL)"""

FROST_DAYS_PER_YEAR_SQL = f"""{_W}
SELECT station_id, CAST(substr(obs_date, 1, 4) AS INT) AS year,
       CAST(count(DISTINCT obs_date) AS BIGINT) AS days_with_tmin,
       CAST(count(DISTINCT obs_date) FILTER (WHERE value < 0) AS BIGINT) AS frost_days
FROM cur WHERE element = 'TMIN' GROUP BY 1, 2"""

MONTHLY_PRECIPITATION_SQL = f"""{_W}
SELECT station_id, substr(obs_date, 1, 6) AS month, sum(value) / 10 AS precip_mm,
       CAST(count(DISTINCT obs_date) FILTER (WHERE value > 0) AS BIGINT) AS wet_days
FROM cur WHERE element = 'PRCP' GROUP BY 1, 2"""

HEAT_STREAKS_SQL = f"""{_W},
h AS (SELECT DISTINCT station_id, strptime(obs_date, '%Y%m%d')::DATE AS d
      FROM cur WHERE element = 'TMAX' AND value >= 320),
g AS (SELECT station_id, d, d - CAST(row_number() OVER (PARTITION BY station_id ORDER BY d) AS INT) AS grp FROM h)
SELECT station_id, min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS BIGINT) AS days
FROM g GROUP BY station_id, grp HAVING count(*) >= 3"""

HOTTEST_DAYS_BY_STATE_SQL = f"""{_W},
t AS (SELECT s.state_id, c.station_id, c.obs_date, c.obs_time, c.value
      FROM cur c JOIN sst s ON c.station_id = s.station_id
      WHERE c.element = 'TMAX' AND s.state_id IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state_id ORDER BY value DESC,
                 station_id ASC NULLS FIRST, obs_date ASC NULLS FIRST, obs_time ASC NULLS FIRST) AS BIGINT) AS pos
      FROM t)
SELECT state_id, pos, station_id, obs_date, obs_time, value / 10 AS tmax_c FROM r WHERE pos <= 10"""

STATE_MEAN_TEMPERATURE_SQL = f"""{_W}
SELECT s.state_id, CAST(substr(c.obs_date, 1, 4) AS INT) AS year,
       CAST(count(DISTINCT c.station_id) AS BIGINT) AS n_stations, CAST(count(*) AS BIGINT) AS n,
       avg(c.value) / 10 AS mean_c
FROM cur c JOIN sst s ON c.station_id = s.station_id
WHERE c.element = 'TAVG' AND s.state_id IS NOT NULL GROUP BY 1, 2"""

TEMPERATURE_ANOMALIES_SQL = f"""{_W},
t AS (SELECT *, CAST(substr(obs_date, 5, 2) AS INT) AS m FROM cur WHERE element = 'TAVG'),
s AS (SELECT station_id, m, avg(value) AS mu, stddev_pop(value) AS sd, count(*) AS n FROM t GROUP BY 1, 2
      HAVING count(*) >= 10 AND stddev_pop(value) > 0 AND min(value) <> max(value))
SELECT t.station_id, t.obs_date, t.obs_time, t.value, (t.value - s.mu) / s.sd AS z
FROM t JOIN s ON t.station_id = s.station_id AND t.m = s.m
WHERE abs((t.value - s.mu) / s.sd) > 3"""

STATION_ELEMENT_COVERAGE_SQL = f"""{_W}
SELECT station_id, element, CAST(substr(obs_date, 1, 4) AS INT) AS year,
       CAST(count(DISTINCT obs_date) AS BIGINT) AS days, count(DISTINCT obs_date) / 365.0 AS coverage
FROM cur GROUP BY 1, 2, 3"""

STATION_GAP_REPORT_SQL = f"""{_W},
d AS (SELECT DISTINCT station_id, strptime(obs_date, '%Y%m%d')::DATE AS d FROM cur WHERE element = 'TAVG'),
p AS (SELECT station_id, d, lag(d) OVER (PARTITION BY station_id ORDER BY d) AS prev FROM d)
SELECT station_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(d - 1 AS DATE) AS gap_end,
       CAST(d - prev - 1 AS BIGINT) AS missing_days
FROM p WHERE d - prev > 1"""
