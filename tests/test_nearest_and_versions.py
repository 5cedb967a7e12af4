"""Nearest rows against all pairs, and reading histories on hand-made rows.  All rows are made up."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import functions as F
from rankframe.operators.readings import latest_versions
from rankframe.plans.reading_versions import backfill_readings, known_at, read_lines, readings_as_of
from rankframe.sources.tables import OBS_LINES, OBSERVATIONS

PLACES = [
    (89.9, 0.0), (89.9, 180.0), (89.5, 90.0), (-90.0, 12.0), (-89.9, -60.0), (0.0, 179.9), (0.0, -179.9), (0.2, 180.0),
    (10.0, 10.0), (10.0, 10.0), (10.0, 10.5), (10.0, 9.5), (45.0, -120.0), (0.0, 0.0),
]


def stamp(day, hour=0):
    return datetime.datetime(2018, 1, day, hour)


def made_up_feed(spark):
    rows = [
        ("A", "20180101", "TAVG", 10, None, None, None, None, stamp(2)),
        ("A", "20180101", "TAVG", 10, None, None, None, None, stamp(2)),
        ("A", "20180101", "TAVG", 12, None, "X", None, None, stamp(2)),
        ("A", "20180101", "TAVG", 12, None, None, None, None, stamp(5)),
        ("A", "20180101", "TAVG", -9999, None, None, None, None, stamp(9)),
        ("A", "20180101", "TAVG", 7, None, None, None, "0700", stamp(3)),
        ("B", "20180101", "TMAX", 7, "m", None, None, None, stamp(4)),
    ]
    return spark.createDataFrame(rows, OBSERVATIONS)


def test_known_at_equals_latest_of_earlier_arrivals(spark):
    feed = made_up_feed(spark)
    versions = readings_as_of(feed).cache()
    assert versions.count() == 5
    columns = ["station_id", "obs_date", "element", "obs_time", "value", "m_flag", "q_flag", "s_flag"]
    for hour in range(0, 240, 7):
        at = stamp(1) + datetime.timedelta(hours=hour)
        known = sorted(map(str, known_at(versions, at).select(columns).collect()))
        arrived = feed.where(F.col("ingest_ts") <= F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"))
        assert known == sorted(map(str, latest_versions(arrived).select(columns).collect()))


def test_backfill_adds_missing_readings_once(spark, scratch):
    texts = [
        "A,20180101,TAVG,99", '"C",20180102,TAVG,5,,,s,0700,more\r', "C,20180102,TAVG,6,,,s,0700", "C,20180102,TAVG,+8", "",
        ",20180101,TAVG,1", "D,20180101", "D,20180230,TAVG,1", "D,2018011,TAVG,1", "D,20180101,TAVG,4O",
        "D,20180101,TAVG,99999999999999999999", "station,date,element,value", " E,20180101,TAVG ,-3",
    ]
    lines = spark.createDataFrame([(k, "f", k, t) for k, t in enumerate(texts)], OBS_LINES)
    reasons = [r.reason for r in read_lines(lines).orderBy("line_id").collect()]
    assert reasons == [
        None, None, None, None, "no_station", "no_station", "no_element", "bad_date", "bad_date", "bad_value", "bad_value", "bad_date", None,
    ]
    for _ in range(2):
        got = backfill_readings(made_up_feed(spark), lines, f"{scratch}/store")
        added = {(r.station_id, r.element, r.obs_time, r.value, r.s_flag, r.ingest_ts) for r in got.where("file_name = 'f'").collect()}
        assert added == {("C", "TAVG", "0700", 6, "s", None), ("C", "TAVG", None, 8, None, None), (" E", "TAVG ", None, -3, None, None)}
        assert got.count() == 3 + len(added)
        assert spark.read.parquet(f"{scratch}/store/rejected").count() == 8
