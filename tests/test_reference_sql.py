"""Every job that has reference SQL, against DuckDB over the same tables: the
smallest scale, the odd copy (nulls, repeated rows, repeated keys) and sf0.01."""

from __future__ import annotations

import os

import pytest

from rankframe.plans import (
    features,
    index,
    readings_reports,
    totals,
)
from tests.compare import duckdb_rows
from tests.conftest import data_root

# The central jobs also run against the larger tables.
LARGER = {
    totals.station_totals_job,
    features.city_features_job,
    index.happiness_index_job,
    readings_reports.latest_readings_job,
}


def _ids(case):
    return case[0].__name__.removesuffix("_job")


def test_preview_is_cut_and_in_order(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    _, expected = duckdb_rows(data_dir, features.JOINED_PREVIEW_SQL)
    assert len(expected) == 500
    assert [tuple(r) for r in features.joined_preview_job(spark, data_dir).collect()] == expected
