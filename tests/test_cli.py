"""The command-line runner lists the jobs and saves one job's result."""

from __future__ import annotations

import os

from rankframe.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "happiness_index" in listed and "station_totals" in listed
    assert set(listed) == set(jobs())


def test_runs_one_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "minmax")
    assert main(["station_totals_minmax", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
