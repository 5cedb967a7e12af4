"""Phase one of the index: total and count temperature readings per station, from
the typed feed or from raw text lines, plus the derived per-station means and the
text export in ``(station,total,count)`` form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.functions.temperature import fahrenheit_from_tenths_c, mean_tenths_c
from rankframe.functions.text import feed_fields, is_integer_text
from rankframe.operators.aggregate import sum_count_by_key
from rankframe.plans.output import output_path
from rankframe.session import freeze
from rankframe.sources import files, tables

# Element whose readings the index totals (exact, case-sensitive).
DAILY_AVERAGE = ("TAVG",)
# Elements of the variant that totals daily minimum and maximum readings together.
DAILY_MIN_MAX = ("TMIN", "TMAX")

STATION_TOTALS_SQL = """
SELECT station_id, CAST(sum(value) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS n_obs
FROM observations WHERE element = 'TAVG' GROUP BY station_id
"""

STATION_TOTALS_MINMAX_SQL = """
SELECT station_id, CAST(sum(value) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS n_obs
FROM observations WHERE element IN ('TMIN', 'TMAX') GROUP BY station_id
"""

STATION_MEAN_TEMPERATURE_SQL = """
SELECT station_id, sum(value)::DOUBLE / count(*) AS mean_tenths_c,
       (sum(value)::DOUBLE / count(*)) / 10 * 9 / 5 + 32 AS mean_f
FROM observations WHERE element = 'TAVG' GROUP BY station_id
"""

STATION_TOTALS_TEXT_EXPORT_SQL = """
SELECT '(' || station_id || ',' || CAST(sum(value) AS BIGINT) || ',' || count(*) || ')' AS line
FROM observations WHERE element = 'TAVG' GROUP BY station_id
"""

# Feed line split: drop one trailing CR, split on commas, drop trailing empty fields.
_FEED_FIELDS_SQL = "string_split(regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', ''), ',')"

OBSERVATION_LINES_PARSED_SQL = f"""
WITH f AS (SELECT line_id, {_FEED_FIELDS_SQL} AS a FROM obs_lines)
SELECT line_id, a[1] AS station_id, a[2] AS obs_date, a[3] AS element, a[4] AS value_text
FROM f WHERE len(a) >= 4
"""

QUARANTINE_OBSERVATION_LINES_SQL = f"""
WITH f AS (SELECT line_id, file_name, line_no, {_FEED_FIELDS_SQL} AS a FROM obs_lines)
SELECT line_id, file_name, line_no,
       CASE WHEN len(a) < 3 OR (a[3] = 'TAVG' AND len(a) < 4) THEN 'too_few_fields'
            ELSE 'bad_value' END AS reason
FROM f
WHERE len(a) < 3 OR (a[3] = 'TAVG' AND (len(a) < 4 OR NOT regexp_full_match(a[4], '[+-]?[0-9]+')))
"""

STATION_TOTALS_FROM_TEXT_SQL = f"""
WITH f AS (SELECT {_FEED_FIELDS_SQL} AS a FROM obs_lines)
SELECT a[1] AS station_id, CAST(sum(CAST(a[4] AS BIGINT)) AS BIGINT) AS total,
       CAST(count(*) AS BIGINT) AS n_obs
FROM f WHERE len(a) >= 4 AND a[3] = 'TAVG' AND regexp_full_match(a[4], '[+-]?[0-9]+')
GROUP BY a[1]
"""


def station_totals(obs: DataFrame, elements: Sequence[str] = DAILY_AVERAGE) -> DataFrame:
    """(station_id, total, n_obs) over rows whose element is exactly one of ``elements``.

    Every such row counts as delivered -- repeats, re-sends, late rows and missing
    markers included -- and stations absent from the station list keep their row.
    The element filter reaches the Parquet scan; only station_id and value are read.
    """
    counted = obs.where(F.col("element").isin(list(elements))).select("station_id", "value")
    return sum_count_by_key(counted, ["station_id"], "value")


def station_mean_temperature(totals: DataFrame) -> DataFrame:
    """Mean reading per station in tenths of a degree C and in degrees F."""
    mean = mean_tenths_c("total", "n_obs")
    return totals.select(
        "station_id", mean.alias("mean_tenths_c"), fahrenheit_from_tenths_c(mean).alias("mean_f")
    )


def totals_text_lines(totals: DataFrame) -> DataFrame:
    """``(station,total,count)`` lines, one per station."""
    return totals.select(F.format_string("(%s,%d,%d)", "station_id", "total", "n_obs").alias("line"))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Split raw feed lines and classify them.

    Adds ``station_text`` (field 1 as is), ``obs_date``, ``element``, ``value_text``
    (fields 2-4, null when absent), ``n_fields``, ``value`` (field 4 as bigint when it
    is an integer) and ``reason``: null for a usable line, ``too_few_fields`` for a
    line with under 3 fields or a TAVG line with under 4, ``bad_value`` for a TAVG
    line whose field 4 is not an optional sign followed by digits (or does not fit
    in 64 bits).  Lines of other elements are never malformed.
    """
    fields = feed_fields("line")
    parsed = lines.select(
        "*",
        fields.alias("_f"),
    ).select(
        *lines.columns,
        F.size("_f").alias("n_fields"),
        F.get(F.col("_f"), 0).alias("station_text"),
        F.get(F.col("_f"), 1).alias("obs_date"),
        F.get(F.col("_f"), 2).alias("element"),
        F.get(F.col("_f"), 3).alias("value_text"),
    )
    counts = F.coalesce(F.col("element") == F.lit("TAVG"), F.lit(False))
    value = F.when(is_integer_text("value_text"), F.col("value_text").try_cast("bigint"))
    reason = (
        F.when(F.col("n_fields") < 3, F.lit("too_few_fields"))
        .when(counts & (F.col("n_fields") < 4), F.lit("too_few_fields"))
        .when(counts & value.isNull(), F.lit("bad_value"))
    )
    return parsed.select("*", value.alias("value"), reason.alias("reason"))


def observation_lines_parsed(lines: DataFrame) -> DataFrame:
    """Lines with at least four fields, split into station, date, element and value text."""
    p = parse_feed_lines(lines)
    return p.where(F.col("n_fields") >= 4).select(
        "line_id",
        F.col("station_text").alias("station_id"),
        "obs_date",
        "element",
        "value_text",
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with their reason."""
    p = parse_feed_lines(lines)
    return p.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def station_totals_from_lines(lines: DataFrame) -> DataFrame:
    """Totals over the well-formed TAVG lines, keyed by field 1 as written."""
    p = parse_feed_lines(lines)
    good = p.where(F.col("reason").isNull() & (F.col("element") == F.lit("TAVG")))
    return sum_count_by_key(good.select(F.col("station_text").alias("station_id"), "value"), ["station_id"], "value")


def totals_beside_quarantine(lines: DataFrame, place: Sequence[str], path: str) -> DataFrame:
    """Parse raw lines once, write malformed ones to ``<path>/quarantine`` and the totals to
    ``<path>/totals``; returns the totals as written.  ``place`` names the columns that tell
    where a line came from, kept with its reason."""
    parsed = freeze(parse_feed_lines(lines).select(*place, "reason", "station_text", "element", "value"))
    parsed.where(F.col("reason").isNotNull()).select(*place, "reason").write.mode("errorifexists").parquet(
        f"{path}/quarantine"
    )
    good = parsed.where(F.col("reason").isNull() & (F.col("element") == F.lit("TAVG")))
    sum_count_by_key(
        good.select(F.col("station_text").alias("station_id"), "value"), ["station_id"], "value"
    ).write.mode("errorifexists").parquet(f"{path}/totals")
    return lines.sparkSession.read.parquet(f"{path}/totals")


# ---------------------------------------------------------------------------------
# Jobs


def station_totals_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Read the feed with its declared schema, total TAVG readings per station and
    write the totals as a Parquet table; returns the written table."""
    path = output_path(spark, out, "station_totals")
    station_totals(tables.observations(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def station_totals_minmax_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of TMIN and TMAX readings together, the variant the project describes."""
    return station_totals(tables.observations(spark, data_dir), DAILY_MIN_MAX)


def station_mean_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TAVG reading per station, in tenths of a degree C and in degrees F."""
    return station_mean_temperature(station_totals(tables.observations(spark, data_dir)))


def station_totals_text_export_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write station totals as ``(station,total,count)`` text part files; returns the lines written."""
    path = output_path(spark, out, "station_totals_text")
    files.write_totals_text(station_totals(tables.observations(spark, data_dir)), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def observation_lines_parsed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed lines with at least four fields, split into station, date, element and value text."""
    return observation_lines_parsed(tables.obs_lines(spark, data_dir))


def quarantine_observation_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed lines the totals job cannot use, with the reason."""
    return quarantine_lines(tables.obs_lines(spark, data_dir))


def station_totals_from_text_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Total the TAVG readings of raw feed lines per station, malformed lines set aside."""
    path = output_path(spark, out, "station_totals_from_text")
    return totals_beside_quarantine(tables.obs_lines(spark, data_dir), ["line_id", "file_name", "line_no"], path)
