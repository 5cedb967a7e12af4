"""Streaming jobs on a small invented feed: the final tables equal the batch
results, also when the query stops and restarts from its checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rankframe.operators.readings import latest_versions
from rankframe.plans.readings_reports import merge_readings
from rankframe.plans.totals import station_totals
from rankframe.sources.tables import OBSERVATIONS
from rankframe.streaming import incremental, jobs

T0 = dt.datetime(2019, 3, 1, 10, 0, 0)


def _feed_rows():
    """Made-up readings in arrival order: repeats, re-sends, a late row, missing
    values, a failed quality check and ties in arrival time."""
    rows = []
    for i in range(40):
        ts = T0 + dt.timedelta(minutes=20 * i)
        st = f"S{i % 3}"
        rows.append((st, f"201903{1 + i % 9:02d}", "TAVG", 10 * i - 50, None, None, None, None, ts))
        rows.append((st, f"201903{1 + i % 9:02d}", "TMAX", (i * 7) % 40 + i, None, None, None, "0700", ts))
    rows.append(("S0", "20190301", "TAVG", -40, None, None, None, None, T0 + dt.timedelta(hours=1)))
    rows.append(("S0", "20190301", "TAVG", -40, None, None, None, None, T0 + dt.timedelta(hours=1)))
    rows.append(("S1", "20180101", "TAVG", 99, None, None, None, None, T0 + dt.timedelta(hours=12)))
    rows.append(("S1", "20190302", "TMAX", -9999, None, None, None, "0700", T0 + dt.timedelta(hours=6)))
    rows.append(("S2", "20190303", "TMAX", 500, None, "X", None, "0700", T0 + dt.timedelta(hours=7)))
    rows.append(("S2", "20190304", "TMAX", 400, None, None, None, "0800", T0 + dt.timedelta(hours=7)))
    rows.append(("S2", "20190305", "TMAX", 401, None, None, None, "0800", T0 + dt.timedelta(hours=7)))
    return sorted(rows, key=lambda r: r[-1])


@pytest.fixture()
def feed(spark, scratch):
    df = spark.createDataFrame(_feed_rows(), OBSERVATIONS)
    landing = os.path.join(scratch, "landing")
    pdf = df.toPandas()
    chunks = [pdf.iloc[i : i + 20] for i in range(0, len(pdf), 20)]
    return df, landing, chunks


def _land(spark, landing, chunks, which):
    for i in which:
        spark.createDataFrame(chunks[i], OBSERVATIONS).coalesce(1).write.parquet(f"{landing}/part-{i:04d}")


def _run_with_restart(spark, scratch, landing, chunks, start):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    half = len(chunks) // 2
    _land(spark, landing, chunks, range(half))
    jobs.run_until_caught_up(start(jobs.feed_stream(spark, f"{landing}/part-*", 1), out, ckpt))
    _land(spark, landing, chunks, range(half, len(chunks)))
    jobs.run_until_caught_up(start(jobs.feed_stream(spark, f"{landing}/part-*", 1), out, ckpt))
    # a third start with nothing new changes nothing
    jobs.run_until_caught_up(start(jobs.feed_stream(spark, f"{landing}/part-*", 1), out, ckpt))
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_station_totals_stream(spark, scratch, feed):
    df, landing, chunks = feed
    out = _run_with_restart(spark, scratch, landing, chunks, jobs.station_totals_stream)
    assert _rows(jobs.read_station_totals(spark, out)) == _rows(station_totals(df))


def test_readings_merge_stream(spark, scratch, feed):
    df, landing, chunks = feed
    out = _run_with_restart(spark, scratch, landing, chunks, jobs.readings_merge_stream)
    got = jobs.read_merged_readings(spark, out)
    assert _rows(got) == _rows(latest_versions(df))


def test_redelivered_batch_of_readings_changes_nothing(spark, scratch, feed):
    df, _, chunks = feed
    merge = jobs.readings_writer(scratch)
    for k in [0, 1, 2, 1, *range(3, len(chunks))]:
        merge(spark.createDataFrame(chunks[k], OBSERVATIONS), k)
    assert _rows(jobs.read_merged_readings(spark, scratch)) == _rows(latest_versions(df))


def test_readings_merge_in_any_order(spark, scratch, feed):
    df, _, chunks = feed
    for name, order in {"forward": range(len(chunks)), "back": [*reversed(range(len(chunks))), 0]}.items():
        for k in order:
            table = merge_readings(spark.createDataFrame(chunks[k], OBSERVATIONS), os.path.join(scratch, name))
        assert _rows(table) == _rows(latest_versions(df))


def test_record_high_alerts_stream(spark, scratch, feed):
    df, landing, chunks = feed
    out = _run_with_restart(spark, scratch, landing, chunks, jobs.record_high_alerts_stream)
    got = _rows(jobs.read_record_high_alerts(spark, out))
    rows = [r for r in _feed_rows() if r[2] == "TMAX" and r[3] != -9999 and r[5] is None]
    expected = []
    for r in rows:
        earlier = [x[3] for x in rows if x[0] == r[0] and x[-1] < r[-1]]
        if earlier and r[3] > max(earlier):
            expected.append((r[0], r[1], r[7], r[3], r[-1], max(earlier)))
    assert got == sorted(expected)


def test_arrivals_per_hour_stream(spark, scratch, feed):
    df, landing, chunks = feed
    out = _run_with_restart(spark, scratch, landing, chunks, jobs.arrivals_per_hour_stream)
    expected = df.groupBy(F.date_trunc("hour", "ingest_ts").cast("timestamp_ntz").alias("hour"), "element").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    assert _rows(jobs.read_arrivals_per_hour(spark, out)) == _rows(expected)


def test_late_rows_are_dropped_after_the_watermark(spark, scratch, feed):
    df, landing, chunks = feed
    out = _run_with_restart(
        spark, scratch, landing, chunks, lambda f, o, c: jobs.late_rows_watermark_stream(f, o, c, delay="2 days")
    )
    got = spark.read.parquet(out)
    dates = {r.obs_date for r in got.collect()}
    # the 2018 reading arrives long after the watermark passed it
    assert dt.date(2018, 1, 1) not in dates
    assert all(d <= dt.date(2019, 3, 7) for d in dates)


def test_incremental_totals_restart(spark, scratch, feed):
    df, _, _ = feed
    store = os.path.join(scratch, "store")
    cut1 = T0 + dt.timedelta(hours=4)
    first = incremental.add_new_readings(df, store, cut1)
    again = incremental.add_new_readings(df, store, cut1)
    assert _rows(first) == _rows(again)
    final = incremental.add_new_readings(df, store, T0 + dt.timedelta(days=2))
    assert _rows(final) == _rows(station_totals(df))


def test_incremental_totals_after_a_stop_before_the_commit(spark, scratch, feed):
    df, _, _ = feed
    store = os.path.join(scratch, "store")
    first = _rows(incremental.add_new_readings(df, store, T0 + dt.timedelta(hours=4)))
    # What a stopped run can leave behind: a made-up snapshot without its commit.
    cut = T0 + dt.timedelta(days=2)
    half = spark.createDataFrame([("S0", 1, 1)], "station_id string, total bigint, n_obs bigint")
    half.write.parquet(f"{store}/totals/cutoff_us={incremental.to_micros(cut)}")
    assert _rows(incremental.read_store(spark, store)) == first
    assert _rows(incremental.add_new_readings(df, store, cut)) == _rows(station_totals(df))


def test_compacted_change_log_equals_current_table(spark, scratch, feed):
    from rankframe.streaming.tables import compact_keyed_table, read_keyed_table

    df, landing, chunks = feed
    out = _run_with_restart(spark, scratch, landing, chunks, jobs.station_totals_stream)
    snapshot = os.path.join(scratch, "snapshot")
    compact_keyed_table(spark, out, ["station_id"], snapshot)
    assert _rows(spark.read.parquet(snapshot)) == _rows(read_keyed_table(spark, out, ["station_id"]))


def _land_table_in_chunks(spark, obs, landing, chunks=3):
    """Write a table's rows as ``chunks`` files in arrival order."""
    from rankframe.operators.readings import ingest_micros

    lo, hi = obs.select(F.min(ingest_micros()), F.max(ingest_micros())).first()
    bounds = [lo + (hi - lo) * (i + 1) // chunks for i in range(chunks)]
    bounds[-1] = hi
    prev = None
    for i, b in enumerate(bounds):
        cond = ingest_micros() <= F.lit(b)
        if prev is not None:
            cond = cond & (ingest_micros() > F.lit(prev))
        obs.where(cond).coalesce(1).write.parquet(f"{landing}/part-{i:04d}")
        prev = b


def test_daily_state_means_and_continuous_index_on_tables(spark, sf0001, scratch):
    from rankframe.plans.features import features_from_tables
    from rankframe.plans.index import happiness_index
    from rankframe.sources import tables

    obs = tables.observations(spark, sf0001)
    stations = tables.stations(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    _land_table_in_chunks(spark, obs, landing)
    feed = jobs.feed_stream(spark, f"{landing}/part-*", 1)

    out = os.path.join(scratch, "state_means")
    jobs.run_until_caught_up(jobs.daily_state_means_stream(feed, stations, out, os.path.join(scratch, "c1")))
    rows = obs.where((F.col("element") == "TAVG") & (F.col("value") != -9999) & F.col("q_flag").isNull()).join(
        stations.where(F.col("state_id").isNotNull()).select("station_id", "state_id"), "station_id"
    )
    expected = rows.groupBy("state_id", "obs_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), (F.avg("value") / 10.0).alias("mean_c")
    )
    got = {(r.state_id, r.obs_date): (r.n, r.mean_c) for r in jobs.read_daily_state_means(spark, out).collect()}
    exp = {(r.state_id, r.obs_date): (r.n, r.mean_c) for r in expected.collect()}
    assert got.keys() == exp.keys()
    for k, (n, m) in exp.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(m)

    out2 = os.path.join(scratch, "continuous")
    jobs.run_until_caught_up(jobs.happiness_index_continuous(feed, sf0001, out2, os.path.join(scratch, "c2")))
    published = jobs.read_published_ranking(spark, out2)
    batch = happiness_index(features_from_tables(spark, sf0001))
    assert sorted((r.rank, r.city, r.state, r.station_id) for r in published.collect()) == sorted(
        (r.rank, r.city, r.state, r.station_id) for r in batch.collect()
    )
