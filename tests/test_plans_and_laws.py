"""Laws of the scores and shape of the physical plans."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rankframe.plans import features, index, readings_reports
from rankframe.plans.features import features_from_tables
from rankframe.plans.index import FEATURES, feature_vectors, happiness_index, zscores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zscores_have_mean_zero_and_unit_deviation(spark, sf001):
    z = zscores(feature_vectors(features_from_tables(spark, sf001))).toPandas()
    for c in [f"z_{n}" for n in FEATURES]:
        col = z[c].dropna()
        assert col.mean() == pytest.approx(0.0, abs=1e-9)
        assert col.std(ddof=0) == pytest.approx(1.0, rel=1e-9)


def test_shift_and_scale_leave_ranking_unchanged(spark, sf001):
    feats = features_from_tables(spark, sf001)
    base = happiness_index(feats).toPandas().sort_values("rank")
    moved = feats.withColumn("cost_index", F.col("cost_index") * 3.5 + 40).withColumn(
        "population", F.col("population") * 2 - 7
    )
    other = happiness_index(moved).toPandas().sort_values("rank")
    assert base[["city", "state", "station_id"]].values.tolist() == other[["city", "state", "station_id"]].values.tolist()
    assert base.happiness_score.tolist() == pytest.approx(other.happiness_score.tolist(), abs=1e-9)


def test_ranking_laws(spark, sf001):
    r = index.happiness_index_job(spark, sf001).toPandas().sort_values("rank")
    assert r["rank"].tolist() == list(range(1, len(r) + 1))
    assert (r.happiness_score.diff().dropna() <= 1e-12).all()
    assert r.happiness_score.sum() == pytest.approx(0.0, abs=1e-9)


def test_ranking_does_not_depend_on_partitioning(spark, sf001):
    feats = features_from_tables(spark, sf001)
    a = happiness_index(feats.repartition(1)).toPandas().sort_values("rank").reset_index(drop=True)
    b = happiness_index(feats.repartition(7)).toPandas().sort_values("rank").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_index_plan_has_no_python_udf_or_cartesian_product(spark, sf001):
    df = index.happiness_index_job(spark, sf001)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_feature_plan_pushes_filter_and_prunes_columns(spark, sf001):
    df = features.city_features_job(spark, sf001)
    cand = features.candidates_from_tables(spark, sf001)
    plan = _plan(cand)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(element), EqualTo(element,TAVG)" in plan
    assert "ReadSchema: struct<station_id:string,element:string,value:bigint>" in plan
    assert df.count() > 0


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    df = readings_reports.hottest_days_by_state_job(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_window_over_all_rows_in_ranking(spark, sf001):
    plan = _plan(index.happiness_index_job(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # the only unpartitioned window runs over one row per sorted partition
    assert windows and all("_part" in line for line in windows)


def test_hot_keys_are_combined_before_the_shuffle(spark):
    from rankframe.operators.aggregate import one_row_per_key
    from rankframe.operators.readings import latest_versions
    from rankframe.plans.totals import station_totals

    # made-up feed where one station holds a third of the rows
    rows = [("HOT", "20190101", "TAVG", i % 7, None, None, None, "0700", None) for i in range(300)]
    rows += [(f"S{i}", "20190101", "TAVG", i, None, None, None, None, None) for i in range(600)]
    obs = spark.createDataFrame(
        rows,
        "station_id string, obs_date string, element string, value bigint, m_flag string, q_flag string, "
        "s_flag string, obs_time string, ingest_ts timestamp_ntz",
    ).repartition(4)
    # latest_versions deals its rows first and combines them after that, as the next test states
    for df in [station_totals(obs), latest_versions(obs), one_row_per_key(obs, ["station_id"], ["obs_date"])]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan
    hot = latest_versions(obs).where("station_id = 'HOT'").collect()
    assert len(hot) == 1 and hot[0].value == 6


def test_readings_are_dealt_before_they_are_sorted(spark, sf0001):
    from rankframe.operators.readings import latest_versions
    from rankframe.sources import tables

    plan = _plan(latest_versions(tables.observations(spark, sf0001)))
    assert plan.count("Exchange hashpartitioning") == 1
    before_the_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "Sort" not in before_the_shuffle and "Aggregate" not in before_the_shuffle


def test_daily_values_of_current_readings_need_one_shuffle(spark, sf0001):
    from rankframe.operators.readings import latest_versions
    from rankframe.sources import tables

    days = latest_versions(tables.observations(spark, sf0001)).groupBy("station_id", "obs_date").count()
    assert _plan(days).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "job", [readings_reports.latest_readings_job, readings_reports.heat_streaks_job, index.happiness_rank_within_state_job]
)
def test_results_do_not_depend_on_shuffle_partitions(spark, sf0001, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in job(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in job(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
