"""End to end on a small hand-made data set: invented stations, cities and
readings that exercise each join rule, the per-city choice and the scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankframe.plans.features import city_features, city_station_candidates, stations_with_totals
from rankframe.plans.index import happiness_index
from rankframe.plans.totals import station_totals
from rankframe.sources.tables import CITIES, CITY_DENSITY, LIVING_COST, STATE_INCOME, STATIONS, clean_text

# Made-up readings: station, date, element, value.
READINGS = [
    ("S01", "20190101", "TAVG", 40),
    ("S01", "20190102", "TAVG", 60),
    ("S01", "20190102", "TMAX", 120),
    ("S02", "20190101", "TAVG", 80),
    ("S03", "20190101", "TAVG", 230),
    ("S03", "20190102", "TAVG", 250),
    ("S04", "20190101", "TAVG", 300),
    ("S05", "20190101", "TAVG", -250),
    ("S06", "20190101", "TAVG", 100),
    ("S07", "20190101", "TAVG", 150),
    ("S08", "20190101", "TMIN", -10),
    ("S09", "20190101", "TAVG", 110),
    ("S10", "20190101", "TAVG", 90),
    ("S11", "20190101", "TAVG", 70),
    ("S99", "20190101", "TAVG", 10),
]
# Made-up stations; S01 has padded fields, S09 has no state.
STATION_ROWS = [
    (" S01 ", 46.8, -92.2, 435.0, " AA ", " ALDER INTL AP"),
    ("S02", 46.7, -92.1, 190.0, "AA", "ALDER BAY HARBOR"),
    ("S03", 30.1, -97.0, 150.0, "BB", "ALDER 2 NW"),
    ("S04", 31.0, -98.0, 210.0, "BB", "GRENOBLE RANCH"),
    ("S05", 64.8, -147.9, 130.0, "CC", "FROST"),
    ("S06", 45.0, -93.0, 250.0, "AA", "MCKAY FIELD"),
    ("S07", 61.0, -150.0, 40.0, "CC", "RENO JUNCTION"),
    ("S08", 64.9, -147.7, 140.0, "CC", "FROST 3 E"),
    ("S09", 49.0, -95.0, 320.0, "", "ALDER POINT"),
    ("S10", 62.0, -149.0, 80.0, "CC", "BIRCH"),
    ("S11", 40.0, -80.0, 300.0, "DD", "CEDAR"),
]
CITY_ROWS = [
    ("Alder", "AA", "Avalon", 90000, 1),
    ("Alder Bay", "AA", "Avalon", 60000, 2),
    ("Alder", "BB", "Borland", 400000, 3),
    ("Reno", "BB", "Borland", 250000, 4),
    ("Frost", "CC", "Corvia", 55000, 5),
    ("McKay", "AA", "Avalon", 70000, 6),
    ("Birch", "CC", "Corvia", 52000, 7),
    ("Cedar", "DD", "Delmar", 80000, 8),
]
DENSITY_ROWS = [
    ("ALDER", "avalon", 1300.0),
    ("Alder Bay", "Avalon", 2100.0),
    ("Alder", "Borland", 4200.0),
    ("Reno", "Borland", 2400.0),
    ("Frost", "Corvia", 900.0),
    ("McKay", "Avalon", 1700.0),
    ("Cedar", "Delmar", 3000.0),
]
COST_ROWS = [
    ("Alder", "AA", 92.5),
    ("Alder Bay", "AA", 104.0),
    ("Alder", "BB", 118.0),
    ("Reno", "BB", 99.5),
    ("Frost", "CC", 126.0),
    ("Mckay", "AA", 88.0),
    ("Birch", "CC", 97.0),
    ("Cedar", "DD", 101.0),
]
INCOME_ROWS = [("Avalon", 68000), ("Borland", 59000), ("Corvia", 73000)]

EXPECTED_RANKING = [
    (1, "Alder", "AA", "S01", 2.338024),
    (2, "Frost", "CC", "S05", 1.679707),
    (3, "Alder Bay", "AA", "S02", 0.271104),
    (4, "Reno", "BB", "S04", -1.367926),
    (5, "Alder", "BB", "S03", -2.920909),
]
EXPECTED_DISTANCE = {
    ("Alder", "AA"): (1.847755, 1),
    ("Frost", "CC"): (-1.669266, 5),
    ("Alder Bay", "AA"): (0.166896, 3),
    ("Reno", "BB"): (0.633917, 2),
    ("Alder", "BB"): (-0.979303, 4),
}


def _widen(rows, schema_fields, given):
    out = []
    for r in rows:
        d = dict(zip(given, r))
        out.append(tuple(d.get(f.name) for f in schema_fields))
    return out


@pytest.fixture(scope="module")
def inputs(spark):
    obs = spark.createDataFrame(READINGS, "station_id string, obs_date string, element string, value bigint")
    stations = clean_text(spark.createDataFrame(STATION_ROWS, STATIONS))
    cities = clean_text(
        spark.createDataFrame(
            _widen(CITY_ROWS, CITIES.fields, ["city", "state_id", "state_name", "population", "id"]), CITIES
        )
    )
    density = clean_text(
        spark.createDataFrame(_widen(DENSITY_ROWS, CITY_DENSITY.fields, ["city", "state", "pop_density"]), CITY_DENSITY)
    )
    cost = clean_text(
        spark.createDataFrame(_widen(COST_ROWS, LIVING_COST.fields, ["city", "state", "cost_index"]), LIVING_COST)
    )
    income = clean_text(
        spark.createDataFrame(_widen(INCOME_ROWS, STATE_INCOME.fields, ["state", "median"]), STATE_INCOME)
    )
    return obs, stations, cities, density, cost, income


def test_totals(inputs):
    obs = inputs[0]
    got = {r.station_id: (r.total, r.n_obs) for r in station_totals(obs).collect()}
    assert got["S01"] == (100, 2)
    assert got["S03"] == (480, 2)
    assert "S08" not in got
    assert got["S99"] == (10, 1)
    assert len(got) == 11


def test_stage_counts(inputs):
    obs, stations, cities, density, cost, income = inputs
    totals = station_totals(obs)
    assert totals.count() == 11
    assert stations_with_totals(stations, totals).count() == 10
    cand = city_station_candidates(totals, stations, cities, density, cost, income)
    assert cand.count() == 6
    feats = city_features(cand)
    assert feats.count() == 5
    alder = feats.where((F.col("city") == "Alder") & (F.col("state_name") == "Avalon")).first()
    assert alder.station_id == "S01"
    assert alder.station_name == "ALDER INTL AP"


def test_ranking(inputs):
    obs, stations, cities, density, cost, income = inputs
    feats = city_features(city_station_candidates(station_totals(obs), stations, cities, density, cost, income))
    got = [tuple(r) for r in happiness_index(feats).orderBy("rank").collect()]
    assert [g[:4] for g in got] == [e[:4] for e in EXPECTED_RANKING]
    for g, e in zip(got, EXPECTED_RANKING):
        assert g[4] == pytest.approx(e[4], abs=1e-6)
    assert sum(g[4] for g in got) == pytest.approx(0.0, abs=1e-9)


def test_ranking_distance_mode(inputs):
    obs, stations, cities, density, cost, income = inputs
    feats = city_features(city_station_candidates(station_totals(obs), stations, cities, density, cost, income))
    got = {(r.city, r.state): (r.happiness_score, r.rank) for r in happiness_index(feats, mode="distance").collect()}
    for key, (score, rank) in EXPECTED_DISTANCE.items():
        assert got[key][0] == pytest.approx(score, abs=1e-6)
        assert got[key][1] == rank


def test_empty_ranking_keeps_schema(inputs):
    obs, stations, cities, density, cost, income = inputs
    none = obs.where(F.lit(False))
    feats = city_features(city_station_candidates(station_totals(none), stations, cities, density, cost, income))
    ranking = happiness_index(feats)
    assert ranking.columns == ["rank", "city", "state", "station_id", "happiness_score"]
    assert ranking.count() == 0
