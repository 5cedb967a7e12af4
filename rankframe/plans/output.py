"""Where jobs write when the caller names no output path."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rankframe.session import fresh_path


def output_path(spark: SparkSession, given: str | None, name: str) -> str:
    """``given`` if set, else a fresh folder for this run under the shared checkpoint folder."""
    return given if given else fresh_path(spark, name)
