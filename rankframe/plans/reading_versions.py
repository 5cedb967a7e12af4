"""The history of readings: what was known at a given time, and readings added afterwards."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankframe.functions.text import is_integer_text
from rankframe.operators.readings import READING_KEY, latest_versions, version_order
from rankframe.plans.output import output_path
from rankframe.plans.readings_reports import CURRENT_READINGS_CTE_SQL
from rankframe.session import freeze
from rankframe.sources import tables

# Fields of a feed line, in order.
LINE_FIELDS = ["station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time"]


def readings_as_of(obs: DataFrame) -> DataFrame:
    """Every version of each reading with the time span in which it was current.

    Rows of one reading that arrived at the same time are one version, chosen as the current
    version of a reading is.  A span runs from its version's arrival to that of the next one;
    ``valid_to`` is null for the last.
    """
    versions = obs.groupBy(*READING_KEY, F.col("ingest_ts").alias("valid_from")).agg(F.min(version_order()).alias("_v"))
    later = Window.partitionBy(*READING_KEY).orderBy("valid_from")
    return versions.select(
        *READING_KEY, *[F.col(f"_v.{c}").alias(c) for c in ("value", "m_flag", "q_flag", "s_flag")],
        "valid_from", F.lead("valid_from").over(later).alias("valid_to"),
    )


def known_at(versions: DataFrame, time: datetime.datetime) -> DataFrame:
    """The readings current at ``time``, from the versions that :func:`readings_as_of` returns."""
    at = F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def read_lines(lines: DataFrame) -> DataFrame:
    """Feed lines split into typed fields, with a ``reason`` for those that hold no reading.

    One trailing carriage return and the double quotes around a field are dropped; an empty or
    absent field is null.  A reading needs a station, an element, a calendar day ``YYYYMMDD`` and a
    64-bit integer value.
    """
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1)

    def field(k: int) -> Column:
        text = F.regexp_replace(F.get("_fields", F.lit(k)), r'(?s)\A"(.*)"\z', "$1")
        return F.when(text != "", text)

    split = lines.select(*lines.columns, fields.alias("_fields")).select(
        *lines.columns, *[field(k).alias(name) for k, name in enumerate(LINE_FIELDS)]
    )
    is_day = F.col("obs_date").rlike(r"\A[0-9]{8}\z") & F.try_to_timestamp("obs_date", F.lit("yyyyMMdd")).isNotNull()
    value = F.when(is_integer_text("value"), F.col("value").try_cast("bigint"))
    reason = (
        F.when(F.col("station_id").isNull(), "no_station")
        .when(F.col("element").isNull(), "no_element")
        .when(~F.coalesce(is_day, F.lit(False)), "bad_date")
        .when(value.isNull(), "bad_value")
    )
    return split.withColumn("reason", reason).withColumn("value", value)


def insert_missing(rows: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Append to the Parquet table at ``table`` the rows whose key it lacks; a null equals a null.

    Stored rows never change, so inserting the same rows again adds nothing.  A table that does not
    exist yet is begun.
    """
    try:
        stored = rows.sparkSession.read.schema(rows.schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows.write.parquet(table)
        return
    known = stored.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    rows.join(known, same, "left_anti").write.mode("append").parquet(table)


def backfill_readings(feed: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Keep the readings of ``feed`` and those found only in ``lines`` in the table ``<path>/readings``.

    Of several lines for one reading the last by ``line_id`` counts, and its ``file_name`` is kept.
    A reading that the table has stays as it is, even if its value is missing.  Bad lines go to
    ``<path>/rejected`` with their reason.  Running it again adds nothing.  Returns the table.
    """
    table = f"{path}/readings"
    insert_missing(latest_versions(feed).withColumn("file_name", F.lit(None).cast("string")), table, READING_KEY)
    parsed = freeze(read_lines(lines))
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")
    insert_missing(rejected, f"{path}/rejected", ["line_id"])
    others = ["value", "m_flag", "q_flag", "s_flag", "file_name"]
    last = parsed.where(F.col("reason").isNull()).groupBy(*READING_KEY).agg(F.max_by(F.struct(*others), "line_id").alias("_r"))
    arrived = F.lit(None).cast("timestamp_ntz").alias("ingest_ts")
    added = last.select(*READING_KEY, *[F.col(f"_r.{c}").alias(c) for c in others[:-1]], arrived, "_r.file_name")
    insert_missing(added, table, READING_KEY)
    return feed.sparkSession.read.schema(added.schema).parquet(table)


# ---------------------------------------------------------------------------------
# Jobs


def readings_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all readings with the time spans in which they were current."""
    return readings_as_of(tables.observations(spark, data_dir))


def backfilled_readings_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The table of current readings at ``out``, completed from the delivered feed lines."""
    path = output_path(spark, out, "backfilled_readings")
    return backfill_readings(tables.observations(spark, data_dir), tables.obs_lines(spark, data_dir), path)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

READINGS_AS_OF_SQL = """
WITH v AS (SELECT * FROM observations QUALIFY row_number() OVER (
  PARTITION BY station_id, obs_date, element, obs_time, ingest_ts
  ORDER BY value DESC, m_flag ASC NULLS FIRST, q_flag ASC NULLS FIRST, s_flag ASC NULLS FIRST) = 1)
SELECT station_id, obs_date, element, obs_time, value, m_flag, q_flag, s_flag, ingest_ts AS valid_from,
       lead(ingest_ts) OVER (PARTITION BY station_id, obs_date, element, obs_time ORDER BY ingest_ts) AS valid_to
FROM v"""

_FIELDS_SQL = ", ".join(
    f"""nullif(regexp_replace(a[{k}], '^"(.*)"$', '\\1', 's'), '') AS {name}""" for k, name in enumerate(LINE_FIELDS, 1)
)
BACKFILLED_READINGS_SQL = f"""WITH {CURRENT_READINGS_CTE_SQL},
f AS (SELECT line_id, file_name, string_split(regexp_replace(line, '\\r$', ''), ',') AS a FROM obs_lines),
p AS (SELECT line_id, file_name, {_FIELDS_SQL} FROM f),
good AS (
  SELECT * REPLACE (try_cast(value AS BIGINT) AS value) FROM p
  WHERE station_id IS NOT NULL AND element IS NOT NULL AND regexp_full_match(obs_date, '[0-9]{{8}}')
    AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
    AND regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element, obs_time ORDER BY line_id DESC) = 1)
SELECT station_id, obs_date, element, obs_time, value, m_flag, q_flag, s_flag, ingest_ts, NULL::VARCHAR AS file_name
FROM latest
UNION ALL
SELECT station_id, obs_date, element, obs_time, value, m_flag, q_flag, s_flag, NULL::TIMESTAMP, file_name
FROM good g WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE l.station_id = g.station_id AND l.obs_date = g.obs_date AND l.element = g.element
    AND l.obs_time IS NOT DISTINCT FROM g.obs_time)"""
