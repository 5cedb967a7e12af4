"""Streaming jobs on the reading feed.

Every job reads the feed folder as a file stream (``feed_stream``), keeps state
and progress under ``checkpoint``, and publishes to ``out``.  ``run_until_caught_up``
processes everything that has landed, in micro-batches of ``max_files_per_trigger``
files, then stops; a long-running deployment starts the same query with a
processing-time trigger instead.

* ``station_totals_stream``      -- running TAVG total and count per station;
* ``readings_merge_stream``      -- the current version of every reading;
* ``daily_state_means_stream``   -- TAVG mean per state and day, late rows included;
* ``late_rows_watermark_stream`` -- daily station means that drop rows arriving
  after a watermark on the reading date;
* ``record_high_alerts_stream``  -- a station's TMAX above all its earlier ones;
* ``arrivals_per_hour_stream``   -- arriving rows per hour of arrival and element;
* ``happiness_index_continuous`` -- the ranking, republished after each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankframe.operators.joins import size_checked_broadcast
from rankframe.functions.text import reading_date
from rankframe.operators.readings import MISSING_VALUE, ingest_micros, latest_versions
from rankframe.plans.features import attach_totals, city_features, linked_stations
from rankframe.plans.index import happiness_index
from rankframe.session import freeze
from rankframe.sources import tables
from rankframe.streaming.record_highs import HISTORY_SCHEMA, next_history, record_highs, running_maxima
from rankframe.streaming.tables import BATCH_COLUMN, changelog_writer, read_keyed_table

# Watermark delay on the reading date for the late-row dropping daily means.
READING_DATE_WATERMARK = "30 days"
# Watermark delay on arrival time for the hourly arrival counts.
ARRIVAL_WATERMARK = "1 hour"


def feed_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of the reading feed as a stream, with the declared schema."""
    reader = spark.readStream.schema(tables.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(feed_dir)


def event_time(ts: str = "ingest_ts") -> F.Column:
    """A timestamp-without-zone column as a TIMESTAMP for watermarks (read as UTC)."""
    return F.timestamp_micros(ingest_micros(ts))


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(df: DataFrame, checkpoint: str, mode: str, sink, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if callable(sink):
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(sink)


# ---------------------------------------------------------------------------------
# Running totals and current versions


def station_totals_stream(feed: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running (total, n_obs) of TAVG readings per station, every row counted,
    nothing dropped for lateness.  Changed stations go to a change log at ``out``."""
    totals = (
        feed.where(F.col("element") == "TAVG")
        .groupBy("station_id")
        .agg(F.sum("value").cast("bigint").alias("total"), F.count(F.lit(1)).cast("bigint").alias("n_obs"))
    )
    return _start(totals, checkpoint, "update", changelog_writer(out), available_now)


def read_station_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed_table(spark, out, ["station_id"]).select("station_id", "total", "n_obs")


def readings_merge_stream(feed: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert readings into a table keyed by (station_id, obs_date, element, obs_time).

    A micro-batch is stored as the current versions among its own rows, and the table
    is the current version over all of them (``read_merged_readings``).  The choice of
    version depends on the rows alone, so no streaming state is kept, however many
    readings there are, and a micro-batch delivered again changes nothing."""
    return _start(feed, checkpoint, "append", readings_writer(out), available_now)


def readings_writer(out: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of :func:`readings_merge_stream`."""
    write = changelog_writer(out)
    return lambda batch, batch_id: write(latest_versions(batch), batch_id)


def read_merged_readings(spark: SparkSession, out: str) -> DataFrame:
    """The current version of every reading merged so far."""
    return latest_versions(spark.read.parquet(out))


def daily_state_means_stream(
    feed: DataFrame, stations: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count and sum of usable TAVG rows per state and day; late rows update old days."""
    st = size_checked_broadcast(stations.where(F.col("state_id").isNotNull()).select("station_id", "state_id"))
    rows = feed.where(
        (F.col("element") == "TAVG") & (F.col("value") != MISSING_VALUE) & F.col("q_flag").isNull()
    ).join(st, "station_id")
    agg = rows.groupBy("state_id", "obs_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sum("value").cast("bigint").alias("_sum")
    )
    return _start(agg, checkpoint, "update", changelog_writer(out), available_now)


def read_daily_state_means(spark: SparkSession, out: str) -> DataFrame:
    cur = read_keyed_table(spark, out, ["state_id", "obs_date"])
    return cur.select("state_id", "obs_date", "n", (F.col("_sum") / F.col("n") / 10.0).alias("mean_c"))


def late_rows_watermark_stream(
    feed: DataFrame, out: str, checkpoint: str, delay: str = READING_DATE_WATERMARK, available_now: bool = True
) -> StreamingQuery:
    """Daily TAVG means per station, keyed by reading date with a watermark of
    ``delay``: a day is final once the feed has moved ``delay`` past it, rows for
    older days are dropped, and each final day is appended once.  State holds only
    the open days.  Spark judges lateness against the watermark of the previous
    micro-batch, so a row is dropped once the feed has moved ``delay`` past its day
    at least one micro-batch before it arrives."""
    rows = feed.where(
        (F.col("element") == "TAVG") & (F.col("value") != MISSING_VALUE) & F.col("q_flag").isNull()
    ).withColumn("obs_day", F.timestamp_seconds(F.unix_date(reading_date("obs_date")) * 86400))
    daily = (
        rows.withWatermark("obs_day", delay)
        .groupBy("station_id", F.window("obs_day", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), (F.avg("value") / 10.0).alias("mean_c"))
        .select(
            "station_id",
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("obs_date"),
            "n",
            "mean_c",
        )
    )
    return _start(daily, checkpoint, "append", out, available_now)


def record_high_alerts_stream(feed: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Alerts for TMAX rows above every earlier (strictly smaller ingest_ts) usable
    TMAX row of the same station, with the previous maximum.  The feed must arrive
    in ingest_ts order; ties may arrive in any order.

    Each micro-batch writes its alerts and a new history under its own id, from the
    history before it, so one delivered again rewrites the same rows."""
    spark = feed.sparkSession
    rows = feed.where(
        (F.col("element") == "TMAX") & (F.col("value") != MISSING_VALUE) & F.col("q_flag").isNull()
    ).select("station_id", "obs_date", "obs_time", "value", "ingest_ts")
    history_dir = f"{out.rstrip('/')}/history"
    write_alerts, write_history = changelog_writer(f"{out.rstrip('/')}/alerts"), changelog_writer(history_dir)
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").parquet(f"{history_dir}/{BATCH_COLUMN}=-1")

    def alert(batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.schema(f"{HISTORY_SCHEMA}, {BATCH_COLUMN} int").parquet(history_dir)
        stored = stored.where(F.col(BATCH_COLUMN) < int(batch_id))
        newest = stored.select(F.max(BATCH_COLUMN)).scalar()
        maxima = running_maxima(batch, stored.where(F.col(BATCH_COLUMN) == newest)).persist()
        write_alerts(record_highs(batch, maxima), batch_id)
        write_history(next_history(maxima), batch_id)
        maxima.unpersist()

    return _start(rows, checkpoint, "append", alert, available_now)


def read_record_high_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/alerts").drop(BATCH_COLUMN)


def arrivals_per_hour_stream(
    feed: DataFrame, out: str, checkpoint: str, delay: str = ARRIVAL_WATERMARK, available_now: bool = True
) -> StreamingQuery:
    """Rows per hour of arrival and element.  The watermark on arrival time lets the
    state of closed hours go; update mode publishes the open hours every batch."""
    rows = feed.withColumn("_arrival", event_time()).withWatermark("_arrival", delay)
    counts = rows.groupBy(F.window("_arrival", "1 hour").alias("w"), "element").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    hourly = counts.select(
        F.col("w.start").alias("_hour_start"), "element", "n_rows"
    )
    return _start(hourly, checkpoint, "update", changelog_writer(out), available_now)


def read_arrivals_per_hour(spark: SparkSession, out: str) -> DataFrame:
    cur = read_keyed_table(spark, out, ["_hour_start", "element"])
    hour = F.expr("timestampadd(MICROSECOND, unix_micros(_hour_start), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return cur.select(hour.alias("hour"), "element", "n_rows")


def happiness_index_continuous(
    feed: DataFrame, data_dir: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep running station totals (checkpointed) and, after each micro-batch,
    recompute the ranking from all totals so far with the static lookup tables
    (linked to the stations once per run, then joined to the current totals) and
    publish it as ``<out>/ranking/batch=<id>``; the newest batch is the current
    ranking (``read_published_ranking``)."""
    spark = feed.sparkSession
    totals_log = f"{out.rstrip('/')}/totals"
    ranking_dir = f"{out.rstrip('/')}/ranking"
    write_totals = changelog_writer(totals_log)

    # The lookup tables are static: link stations to cities once, per run.
    linked = freeze(
        linked_stations(
            tables.stations(spark, data_dir),
            tables.cities(spark, data_dir),
            tables.city_density(spark, data_dir),
            tables.living_cost(spark, data_dir),
            tables.state_income(spark, data_dir),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_totals(batch, batch_id)
        totals = read_station_totals(spark, totals_log)
        feats = city_features(attach_totals(linked, totals))
        happiness_index(feats).write.mode("overwrite").parquet(f"{ranking_dir}/{BATCH_COLUMN}={int(batch_id)}")

    totals = (
        feed.where(F.col("element") == "TAVG")
        .groupBy("station_id")
        .agg(F.sum("value").cast("bigint").alias("total"), F.count(F.lit(1)).cast("bigint").alias("n_obs"))
    )
    return _start(totals, checkpoint, "update", publish, available_now)


def read_published_ranking(spark: SparkSession, out: str) -> DataFrame:
    published = spark.read.parquet(f"{out.rstrip('/')}/ranking")
    newest = published.select(F.max(BATCH_COLUMN)).scalar()
    return published.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)
