"""Incremental station totals: each run adds the readings that arrived since the
previous run's cutoff, up to its own, to a stored totals table.

The store holds, per run, a complete totals snapshot tagged with its cutoff
(``<store>/totals/cutoff_us=<micros>``) and, written only after the snapshot, a
commit row (``<store>/commits/cutoff_us=<micros>``).  A run reads the newest
committed snapshot, aggregates only the rows with ``previous < ingest_ts <= cutoff``,
merges the new sums by station_id and writes the next snapshot.  A run that stops
before its commit is simply run again with the same cutoff: it rewrites the same
snapshot from the same inputs, so no row is counted twice or missed.  A cutoff at
or before the newest commit changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.operators.readings import ingest_micros
from rankframe.plans.totals import station_totals

_EPOCH = datetime.datetime(1970, 1, 1)


def to_micros(ts: datetime.datetime) -> int:
    """Microseconds since 1970 of a naive timestamp."""
    return (ts - _EPOCH) // datetime.timedelta(microseconds=1)


def last_cutoff(spark: SparkSession, store: str) -> int | None:
    """The newest committed cutoff of the store, in microseconds, or None when empty."""
    try:
        commits = spark.read.parquet(f"{store.rstrip('/')}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.select(F.max("cutoff_us")).first()[0]


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored totals as of the newest commit (empty store: no rows)."""
    last = last_cutoff(spark, store)
    if last is None:
        return spark.createDataFrame([], "station_id string, total bigint, n_obs bigint")
    snap = spark.read.parquet(f"{store.rstrip('/')}/totals")
    return snap.where(F.col("cutoff_us") == F.lit(last)).select("station_id", "total", "n_obs")


def add_new_readings(obs: DataFrame, store: str, cutoff: datetime.datetime) -> DataFrame:
    """Bring the store up to ``cutoff`` and return the stored totals."""
    spark = obs.sparkSession
    cut = to_micros(cutoff)
    last = last_cutoff(spark, store)
    if last is not None and cut <= last:
        return read_store(spark, store)
    window = ingest_micros() <= F.lit(cut)
    if last is not None:
        window = window & (ingest_micros() > F.lit(last))
    delta = station_totals(obs.where(window))
    base = read_store(spark, store)
    merged = base.alias("b").join(delta.alias("d"), "station_id", "full").select(
        "station_id",
        (F.coalesce(F.col("b.total"), F.lit(0)) + F.coalesce(F.col("d.total"), F.lit(0))).cast("bigint").alias("total"),
        (F.coalesce(F.col("b.n_obs"), F.lit(0)) + F.coalesce(F.col("d.n_obs"), F.lit(0))).cast("bigint").alias("n_obs"),
    )
    root = store.rstrip("/")
    merged.write.mode("overwrite").parquet(f"{root}/totals/cutoff_us={cut}")
    spark.createDataFrame([(cutoff,)], "cutoff timestamp_ntz").write.mode("overwrite").parquet(
        f"{root}/commits/cutoff_us={cut}"
    )
    return read_store(spark, store)
