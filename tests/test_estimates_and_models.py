"""Jobs without exact reference SQL, checked against brute-force versions in
pandas/numpy over the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from rankframe.plans import approximate, index, readings_reports
from rankframe.plans.features import features_from_tables
from rankframe.plans.index import feature_vectors
from tests.compare import duckdb_rows


def _frame(data_dir, sql):
    cols, rows = duckdb_rows(data_dir, sql)
    return pd.DataFrame(rows, columns=cols)


CURRENT_TAVG_BY_STATE = readings_reports.CURRENT_READINGS_CTE_SQL


def test_state_quantiles_rank_error(spark, sf001):
    got = approximate.approx_state_temperature_quantiles_job(spark, sf001).toPandas()
    vals = _frame(
        sf001,
        f"WITH {CURRENT_TAVG_BY_STATE} SELECT s.state_id, c.value FROM cur c JOIN sst s ON c.station_id = s.station_id "
        "WHERE c.element = 'TAVG' AND s.state_id IS NOT NULL",
    )
    states = set(vals.state_id)
    assert set(got.state_id) == states
    assert len(got) == 3 * len(states)
    for r in got.itertuples():
        v = np.sort(vals[vals.state_id == r.state_id].value.to_numpy())
        n = len(v)
        lo = np.searchsorted(v, r.value_tenths_c, side="left")
        hi = np.searchsorted(v, r.value_tenths_c, side="right")
        # some rank of this value lies within 0.01 n of q n
        target = r.q * n
        assert lo <= target + 0.01 * n + 1 and hi >= target - 0.01 * n - 1
        assert r.value_tenths_c in set(v)


def test_distinct_stations_per_day_error(spark, sf001):
    got = approximate.approx_distinct_stations_per_day_job(spark, sf001).toPandas().set_index("obs_date")
    exact = _frame(sf001, approximate.EXACT_DISTINCT_STATIONS_PER_DAY_SQL).set_index("obs_date")
    assert set(got.index) == set(exact.index)
    err = (got.n_stations - exact.n_stations.reindex(got.index)).abs() / exact.n_stations.reindex(got.index)
    assert (err <= 0.05).mean() >= 0.95
    assert err.max() <= 0.10


def _trimmed_brute_force(v: pd.DataFrame) -> tuple[pd.DataFrame, int]:
    cols = ["f_temp", "f_cost", "f_density", "f_income", "f_population"]
    cur, rounds = v.copy(), 0
    while True:
        out = np.zeros(len(cur), dtype=bool)
        for c in cols:
            x = cur[c].astype(float)
            if x.min() != x.max():
                out |= ((x - x.mean()) / x.std(ddof=0)).abs().to_numpy() > 3
        if not out.any():
            break
        cur, rounds = cur[~out], rounds + 1
    z = sum(
        ((cur[c] - cur[c].mean()) / cur[c].std(ddof=0)) if cur[c].min() != cur[c].max() else 0.0 for c in cols
    )
    cur = cur.assign(happiness_score=z)
    return cur, rounds


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_trimmed_outlier_index_matches_brute_force(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    v = feature_vectors(features_from_tables(spark, data_dir)).toPandas()
    expected, rounds = _trimmed_brute_force(v)
    got = index.trimmed_outlier_index_job(spark, data_dir).toPandas()
    assert len(got) == len(expected)
    assert set(got.rounds) <= {rounds}
    assert sorted(got["rank"]) == list(range(1, len(got) + 1))
    e = expected.set_index(["city", "state_id", "station_id"]).happiness_score
    for r in got.itertuples():
        assert r.happiness_score == pytest.approx(e.loc[(r.city, r.state, r.station_id)], abs=1e-9)


def test_a_season_ranks_like_its_readings_alone(spark, sf0001, scratch):
    for table in ["stations", "cities", "city_density", "living_cost", "state_income"]:
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    obs = spark.read.parquet(f"{sf0001}/observations.parquet")
    obs.where("substr(obs_date, 5, 2) IN ('06', '07', '08')").write.parquet(f"{scratch}/observations.parquet")
    summer = index.seasonal_index_job(spark, sf0001).where("season = 'summer'").drop("season")
    alone = {(r.city, r.state): tuple(r) for r in index.happiness_index_job(spark, scratch).collect()}
    got = {(r.city, r.state): tuple(r) for r in summer.collect()}
    assert got.keys() == alone.keys() and len(got) > 0
    for city, row in got.items():
        assert row[:4] == alone[city][:4] and row[4] == pytest.approx(alone[city][4])
