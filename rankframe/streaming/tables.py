"""Keyed result tables fed by micro-batches.

Update-mode streaming aggregations emit, per micro-batch, the new value of every
key that changed.  ``changelog_writer`` writes each micro-batch's rows to its own
``batch=<id>`` folder, overwriting that folder: a micro-batch delivered again after
a restart rewrites the same folder, so nothing is counted twice.  The current table
is the row of the highest batch per key (``read_keyed_table``), a map-side combined
grouped aggregate.  ``compact_keyed_table`` writes that current table out as one
snapshot when the change log has grown long.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"


def changelog_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``batch=<id>``, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")

    return write


def current_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Latest row per key over a change log with a ``batch`` column."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_keyed_table(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The current table behind a change log: the latest row of every key."""
    return current_rows(spark.read.parquet(table_path), keys)


def compact_keyed_table(spark: SparkSession, table_path: str, keys: Sequence[str], out_path: str) -> None:
    """Write the current table of a change log as one snapshot at ``out_path``."""
    read_keyed_table(spark, table_path, keys).write.mode("errorifexists").parquet(out_path)
