"""Operator edge cases on small invented inputs."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rankframe.functions.temperature import fahrenheit_from_tenths_c, temperature_feature
from rankframe.functions.text import feed_fields, is_integer_text, trim_to_null
from rankframe.operators.aggregate import one_row_per_key, sum_count_by_key
from rankframe.operators.joins import join_case_insensitive, join_name_contains
from rankframe.operators.ranking import rank_within_groups, row_numbers, top_k_per_group
from rankframe.operators.readings import current_readings, latest_versions
from rankframe.operators.scoring import combine_zscores, feature_statistics, standardize, zscore_by_id
from rankframe.plans.index import require_features
from rankframe.plans.totals import parse_feed_lines, station_totals

SERIES = [2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0]


def test_mean_and_population_deviation(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(SERIES)], "id int, x double")
    row = feature_statistics(df, {"x": "x"}).first()
    assert row.n == 8 and row.mean == pytest.approx(5.0) and row.stddev_pop == pytest.approx(2.0)


def test_zscores_of_series(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(SERIES)], "id int, x double")
    got = [r.z_x for r in standardize(df, {"x": "x"}).orderBy("id").collect()]
    assert got == pytest.approx([-1.5, -0.5, -0.5, -0.5, 0.0, 0.0, 1.0, 2.0])


def test_zscore_of_new_value_uses_fitted_statistics(spark):
    fit = spark.createDataFrame([(x,) for x in SERIES], "x double")
    other = spark.createDataFrame([(11.0,)], "x double")
    assert standardize(other, {"x": "x"}, fit_on=fit).first().z_x == pytest.approx(3.0)


def test_zscore_by_id_first_row_or_zero(spark):
    scored = spark.createDataFrame([("a", 1.0, 0), ("a", 3.0, 1)], "id string, v double, seq int")
    z = standardize(scored, {"v": "v"})
    ids = spark.createDataFrame([("a",), ("x",)], "id string")
    got = {r.id: r.z for r in zscore_by_id(ids, z, "id", "z_v", "seq").collect()}
    assert got == {"a": pytest.approx(-1.0), "x": 0.0}


@pytest.mark.parametrize(
    "values,partitions",
    [([0.5], 1), ([0.1, 0.1, 0.1], 1), ([0.1] * 44, 4)],
)
def test_constant_feature_has_null_z(spark, values, partitions):
    df = spark.createDataFrame([(x,) for x in values], "x double").repartition(partitions)
    assert {r.z_x for r in standardize(df, {"x": "x"}).collect()} == {None}


def test_combine_zscores_missing_and_repeated_ids(spark):
    a = spark.createDataFrame([("a", 1.0), ("b", -1.0)], "id string, z double")
    b = spark.createDataFrame([("a", 0.5), ("a", 0.25), ("c", 2.0)], "id string, z double")
    got = {r.id: r.score for r in combine_zscores([a, b], ["id"]).collect()}
    assert got == {"c": 2.0, "a": 1.75, "b": -1.0}


def test_row_numbers_break_ties_on_keys(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 0.0)], "k string, s double")
    got = row_numbers(df, [F.col("s").desc(), F.col("k").asc()]).orderBy("rank").collect()
    assert [(r.k, r.rank) for r in got] == [("a", 1), ("b", 2), ("c", 3)]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_row_numbers_match_global_numbering(spark, partitions):
    rows = [(i % 97, (i * 37) % 101) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(partitions)
    got = sorted((r.a, r.b, r.rank) for r in row_numbers(df, [F.col("a").desc(), F.col("b").asc()]).collect())
    ordered = sorted(rows, key=lambda t: (-t[0], t[1]))
    expected = sorted((a, b, i + 1) for i, (a, b) in enumerate(ordered))
    ranks = sorted(g[2] for g in got)
    assert ranks == list(range(1, 3001))
    # equal rows may swap numbers; compare numbers per distinct row as multisets
    by_row_got: dict = {}
    by_row_exp: dict = {}
    for a, b, r in got:
        by_row_got.setdefault((a, b), []).append(r)
    for a, b, r in expected:
        by_row_exp.setdefault((a, b), []).append(r)
    assert {k: sorted(v) for k, v in by_row_got.items()} == {k: sorted(v) for k, v in by_row_exp.items()}


def test_rank_within_groups_matches_per_group_numbering(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", float((i * 13) % 17), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, s double, id int")
    got = {r.id: r.pos for r in rank_within_groups(df, ["g"], [F.col("s").desc(), F.col("id").asc()], "pos").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("x", v) for v in range(50)] + [("y", 1)], "g string, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r.g, r.v, r.pos) for r in got) == [("x", 47, 3), ("x", 48, 2), ("x", 49, 1), ("y", 1, 1)]


def test_sums_do_not_wrap(spark):
    df = spark.createDataFrame([("S01", "TAVG", 2147483647), ("S01", "TAVG", 1)], "station_id string, element string, value bigint")
    r = station_totals(df).first()
    assert (r.total, r.n_obs) == (2147483648, 2)


def test_only_other_elements_give_no_rows(spark):
    df = spark.createDataFrame([("S01", "TMAX", 5), ("S02", "tavg", 5), ("S03", "TAVG ", 5)], "station_id string, element string, value bigint")
    assert station_totals(df).count() == 0


def test_sum_count_counts_repeats(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v bigint")
    assert sorted(tuple(r) for r in sum_count_by_key(df, ["k"], "v").collect()) == [("a", 2, 2), ("b", 2, 1)]


def test_fahrenheit_and_temperature_feature(spark):
    df = spark.createDataFrame([(0,), (250,), (1000,), (-400,)], "c bigint")
    assert [r.f for r in df.select(fahrenheit_from_tenths_c("c").alias("f")).collect()] == pytest.approx([32, 77, 212, -40])
    t = spark.createDataFrame([(75.0,), (41.0,), (86.0,), (-13.0,)], "t double")
    code = [r.x for r in t.select(temperature_feature("t").alias("x")).collect()]
    dist = [r.x for r in t.select(temperature_feature("t", "distance").alias("x")).collect()]
    assert code == pytest.approx([0, 34, -11, 62])
    assert dist == pytest.approx([0, -34, -11, -88])
    with pytest.raises(ValueError):
        temperature_feature("t", "other")


def test_trim_to_null(spark):
    df = spark.createDataFrame([("  a b ",), ("   ",), ("",), (None,)], "s string")
    assert [r.t for r in df.select(trim_to_null("s").alias("t")).collect()] == ["a b", None, None, None]


def test_feed_fields_and_integers(spark):
    # made-up feed lines
    lines = ["a,b,c,d\r", "a,b,,,", "", "x,y", '"Q",1,TAVG,5', "a,b,c\r\r"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.f for r in df.select(feed_fields("line").alias("f")).collect()]
    assert got == [["a", "b", "c", "d"], ["a", "b"], [""], ["x", "y"], ['"Q"', "1", "TAVG", "5"], ["a", "b", "c\r"]]
    vals = spark.createDataFrame([(s,) for s in ["12", "-3", "+4", "4O", "12.5", "NaN", " 1", "", None]], "v string")
    assert [r.ok for r in vals.select(is_integer_text("v").alias("ok")).collect()] == [
        True, True, True, False, False, False, False, False, False,
    ]


def test_feed_line_reasons(spark):
    # made-up feed lines: short, short TAVG, bad TAVG value, ignored TMAX, good
    rows = [(1, "f", 1, "S01,20190101"), (2, "f", 2, "S01,20190101,TAVG"), (3, "f", 3, "S01,20190101,TAVG,x"),
            (4, "f", 4, "S01,20190101,TMAX,x"), (5, "f", 5, "S01,20190101,TAVG,12"),
            (6, "f", 6, "S01,20190101,TAVG,99999999999999999999")]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    got = {r.line_id: r.reason for r in parse_feed_lines(df).collect()}
    assert got == {1: "too_few_fields", 2: "too_few_fields", 3: "bad_value", 4: None, 5: None, 6: "bad_value"}


def test_one_row_per_key_lowest_then_other_columns(spark):
    df = spark.createDataFrame(
        [("k", "S2", 1), ("k", "S1", 9), ("k", "S1", 3), ("j", None, 1), ("j", "S0", 0)], "key string, sid string, v int"
    )
    got = {r.key: (r.sid, r.v) for r in one_row_per_key(df, ["key"], ["sid"]).collect()}
    assert got == {"k": ("S1", 3), "j": (None, 1)}


def test_name_contains_join_is_plain_substring(spark):
    st = spark.createDataFrame(
        [("S1", "AA", "GRENOBLE RANCH"), ("S2", "AA", "NASHTON"), ("S3", "AA", "ÉCOLE"), ("S4", "BB", "RENO")],
        "sid string, st string, name string",
    )
    cities = spark.createDataFrame(
        [("Reno", "AA", 1), ("ash", "AA", 2), ("Ash", "AA", 3), ("Ecole", "AA", 4), ("école", "AA", 5), ("Reno", "CC", 6)],
        "city string, cst string, cid int",
    )
    got = sorted((r.sid, r.cid) for r in join_name_contains(st, cities, "st", "cst", "name", "city").collect())
    assert got == [("S1", 1), ("S2", 2), ("S2", 3), ("S3", 5)]


def test_case_insensitive_join_keeps_left_spelling(spark):
    left = spark.createDataFrame([("McKay", "Avalon")], "city string, state string")
    right = spark.createDataFrame([("MCKAY", "avalon", 5.0)], "c string, s string, d double")
    row = join_case_insensitive(left, right, [("city", "c"), ("state", "s")]).first()
    assert (row.city, row.d) == ("McKay", 5.0)


def test_latest_versions_rules(spark):
    # made-up readings: two versions, equal ingest time ties, null obs_time keys
    from datetime import datetime as dt

    rows = [
        ("S", "20190101", "TAVG", None, 5, None, None, None, dt(2019, 1, 2)),
        ("S", "20190101", "TAVG", None, 7, None, None, None, dt(2019, 1, 3)),
        ("S", "20190101", "TAVG", "0700", 1, "B", None, None, dt(2019, 1, 3)),
        ("S", "20190101", "TAVG", "0700", 1, None, None, None, dt(2019, 1, 3)),
        ("S", "20190101", "TAVG", "0700", 0, None, None, None, dt(2019, 1, 3)),
        ("S", "20190102", "TAVG", None, -9999, None, None, None, dt(2019, 1, 9)),
        ("S", "20190102", "TAVG", None, 3, None, None, None, dt(2019, 1, 4)),
    ]
    df = spark.createDataFrame(
        rows,
        "station_id string, obs_date string, element string, obs_time string, value bigint, m_flag string, "
        "q_flag string, s_flag string, ingest_ts timestamp_ntz",
    )
    got = {(r.obs_date, r.obs_time): (r.value, r.m_flag) for r in latest_versions(df).collect()}
    assert got == {("20190101", None): (7, None), ("20190101", "0700"): (1, None), ("20190102", None): (-9999, None)}
    cur = {(r.obs_date, r.obs_time) for r in current_readings(df).collect()}
    assert cur == {("20190101", None), ("20190101", "0700")}


def test_null_feature_fails(spark):
    df = spark.createDataFrame([("c", "s", "id", "st", 1.0, None, 1.0, 1.0, 1.0)],
                               "city string, state_name string, station_id string, state_id string, f_temp double, "
                               "f_cost double, f_density double, f_income double, f_population double")
    with pytest.raises(PySparkException):
        require_features(df).collect()


def test_small_helpers(spark):
    from rankframe.functions.text import composite_label
    from rankframe.operators.aggregate import mean_from_totals
    from rankframe.operators.ranking import sort_by_score

    df = spark.createDataFrame([("Alder", "AA", "S01", 10, 4), ("Reno", "BB", "S04", 5, 0)],
                               "city string, state string, sid string, total bigint, n bigint")
    labels = [r.l for r in df.select(composite_label("city", "state", "sid").alias("l")).orderBy("l").collect()]
    assert labels == ["Alder, AA, S01", "Reno, BB, S04"]
    means = {r.city: r.mean for r in mean_from_totals(df, "total", "n").collect()}
    assert means == {"Alder": 2.5, "Reno": None}
    scores = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0)], "k string, s double")
    assert [r.k for r in sort_by_score(scores, "s", ["k"]).collect()] == ["c", "a", "b"]


def test_ingest_micros_ignores_session_time_zone(spark):
    from datetime import datetime as dt

    from rankframe.operators.readings import ingest_micros

    # made-up arrival times, one inside a daylight-saving gap of New York
    rows = [(dt(2019, 3, 10, 2, 30, 0, 123456),), (dt(2019, 11, 3, 1, 30),), (dt(1970, 1, 1, 0, 0, 1),)]
    df = spark.createDataFrame(rows, "ingest_ts timestamp_ntz")
    expected = [(r[0] - dt(1970, 1, 1)) // __import__("datetime").timedelta(microseconds=1) for r in rows]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.us for r in df.select(ingest_micros().alias("us")).collect()] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_size_checked_broadcasts_respect_the_bound(spark):
    from rankframe.operators.joins import size_checked_broadcasts

    small = spark.createDataFrame([(i,) for i in range(3)], "k int")
    large = spark.createDataFrame([(i,) for i in range(10)], "k int")
    a, b = size_checked_broadcasts(small, large, max_rows=5)
    big = spark.createDataFrame([(i,) for i in range(20)], "k int")
    plan_a = big.join(a, "k")._jdf.queryExecution().optimizedPlan().toString()
    plan_b = big.join(b, "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan_a.lower()
    assert "broadcast" not in plan_b.lower()


def test_name_contains_join_matches_a_brute_force_substring_test(spark):
    import random

    rng = random.Random(7)
    letters = "abcé "
    # made-up names over a small alphabet so that many substrings collide
    stations = [(f"S{i}", rng.choice(["AA", "BB", None]), "".join(rng.choice(letters) for _ in range(rng.randint(0, 12))).upper())
                for i in range(60)]
    cities = [("".join(rng.choice(letters) for _ in range(rng.randint(1, 15))), rng.choice(["AA", "BB"]), i) for i in range(40)]
    st = spark.createDataFrame(stations, "sid string, st string, name string").select(
        "sid", "st", trim_to_null("name").alias("name")
    )
    ct = spark.createDataFrame(cities, "city string, cst string, cid int").select(
        trim_to_null("city").alias("city"), "cst", "cid"
    )
    got = sorted((r.sid, r.cid) for r in join_name_contains(st, ct, "st", "cst", "name", "city").collect())
    expected = []
    for sid, s_state, name in stations:
        name = name.strip()
        for city, c_state, cid in cities:
            city = city.strip()
            if name and city and s_state is not None and s_state == c_state and city.lower() in name.lower():
                expected.append((sid, cid))
    assert got == sorted(expected)


def test_one_row_per_key_matches_brute_force(spark):
    import random

    rng = random.Random(11)
    rows = [
        (rng.choice(["a", "b", "c", None]), rng.choice(["S1", "S2", "S3", None]), rng.choice([1, 2, None]), rng.random())
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "k string, sid string, n int, x double").repartition(5)
    got = {tuple(r)[0]: tuple(r) for r in one_row_per_key(df, ["k"], ["sid"]).collect()}

    def order(r):
        # nulls sort first, then values ascending, column by column
        return tuple((v is not None, v) for v in (r[1], r[2], r[3]))

    expected = {}
    for r in rows:
        if r[0] not in expected or order(r) < order(expected[r[0]]):
            expected[r[0]] = r
    assert got == expected
