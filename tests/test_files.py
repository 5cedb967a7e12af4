"""Readers and writers: text feeds, trimmed CSV lookup tables, the positional
feature file, the ranking file and the totals text export, each as a round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rankframe.plans.features import features_from_tables
from rankframe.plans.index import happiness_index
from rankframe.plans.totals import station_totals, station_totals_from_lines, totals_text_lines
from rankframe.sources import files, tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_text_feed_round_trip(spark, sf0001, scratch):
    lines = tables.obs_lines(spark, sf0001)
    path = os.path.join(scratch, "feed")
    lines.orderBy("line_id").select("line").write.text(path)
    scanned = files.scan_text(spark, path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    got = station_totals_from_lines(scanned)
    assert _rows(got) == _rows(station_totals_from_lines(lines))


def test_csv_lookup_tables_are_trimmed(spark, sf0001, scratch):
    raw = tables.read_table(spark, sf0001, "living_cost")
    padded = raw.select(*[F.concat(F.lit("  "), F.col(c).cast("string"), F.lit(" ")).alias(c) for c in raw.columns])
    path = os.path.join(scratch, "cost_csv")
    padded.write.option("header", "true").csv(path)
    got = files.scan_csv_trimmed(spark, path, schema=tables.LIVING_COST)
    assert _rows(got) == _rows(tables.living_cost(spark, sf0001))


def test_feature_file_and_ranking_file_round_trip(spark, sf0001, scratch):
    feats = features_from_tables(spark, sf0001)
    feat_path = os.path.join(scratch, "features")
    files.write_csv(feats, feat_path)
    assert len([f for f in os.listdir(feat_path) if f.startswith("part-")]) == 1
    with pytest.raises(PySparkException):
        files.write_csv(feats, feat_path)
    back = files.scan_city_features_positional(spark, feat_path)
    assert _rows(back) == _rows(feats)

    ranking = happiness_index(back)
    rank_path = os.path.join(scratch, "ranking")
    files.write_ranking(ranking, rank_path)
    files.write_ranking(ranking, rank_path)  # overwrites
    ranks = []
    for part in sorted(f for f in os.listdir(rank_path) if f.startswith("part-")):
        with open(os.path.join(rank_path, part)) as fh:
            text = fh.read().splitlines()
        if text:
            assert text[0] == "RANK, CITY, STATE, STATION_ID, HAPPINESS_SCORE"
            ranks += [int(t.split(", ")[0]) for t in text[1:]]
    assert ranks == list(range(1, len(ranks) + 1))
    one = os.path.join(scratch, "ranking_one")
    files.write_ranking(ranking, one, single_file=True)
    assert len([f for f in os.listdir(one) if f.startswith("part-")]) == 1
    again = files.scan_ranking(spark, rank_path)
    assert _rows(again) == _rows(ranking)


def test_feature_file_rejects_bad_numbers_and_missing_path(spark, scratch):
    path = os.path.join(scratch, "bad_features")
    os.makedirs(path)
    header = ",".join(n for n, _ in files.CITY_FEATURE_COLUMNS)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        # made-up feature rows: the second has a non-numeric total
        fh.write(header + "\n")
        fh.write('S1,AA,"ALDER, AP",10,2,Alder,Avalon,100,5.0,90.0,50000\n')
        fh.write("S2,AA,X,ten,2,Bay,Avalon,100,5.0,90.0,50000\n")
    with pytest.raises(PySparkException):
        files.scan_city_features_positional(spark, path).collect()
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write(header + "\n")
        fh.write('S1,AA,"ALDER, AP",10,2,Alder,Avalon,100,5.0,90.0,50000\n')
        fh.write("S2,AA,X,,2,Bay,Avalon,100,5.0,90.0,50000\n")
    with pytest.raises(PySparkException):
        files.scan_city_features_positional(spark, path).collect()
    with pytest.raises(PySparkException):
        files.scan_city_features_positional(spark, os.path.join(scratch, "absent")).collect()


def test_totals_text_export(spark, sf0001, scratch):
    totals = station_totals(tables.observations(spark, sf0001))
    path = os.path.join(scratch, "totals_text")
    files.write_totals_text(totals, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert sorted(lines) == sorted(r.line for r in totals_text_lines(totals).collect())
    for line in lines:
        sid, total, n = line[1:-1].split(",")
        assert line.startswith("(") and line.endswith(")") and " " not in line
        int(total), int(n)


def test_bad_numbers_fail_without_ansi_mode(spark, scratch):
    path = os.path.join(scratch, "bad_features_lenient")
    os.makedirs(path)
    header = ",".join(n for n, _ in files.CITY_FEATURE_COLUMNS)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        # made-up feature row with a non-numeric population
        fh.write(header + "\n")
        fh.write("S2,AA,X,10,2,Bay,Avalon,many,5.0,90.0,50000\n")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        with pytest.raises(PySparkException):
            files.scan_city_features_positional(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_feature_file_keeps_quotes_commas_and_backslashes(spark, sf0001, scratch):
    feats = features_from_tables(spark, sf0001)
    names = ['OLD "MILL", FIELD', 'THE "X" Y', "BACK\\SLASH", 'ENDS "', "PLAIN"]
    pick = F.element_at(F.array(*[F.lit(n) for n in names]), (F.crc32("city") % len(names) + 1).cast("int"))
    named = feats.withColumn("city", F.concat_ws(" ", pick, "city", pick))
    files.write_csv(named, f"{scratch}/features")
    back = files.scan_city_features_positional(spark, f"{scratch}/features")
    assert {r.city for r in back.collect()} == {r.city for r in named.collect()}


def test_lookup_table_from_csv_keeps_names(spark, scratch):
    # Made-up places with every character that CSV treats specially.
    names = ['OLD "MILL", FIELD', "BACK\\SLASH", "Cañon O'X", "NA"]
    path = os.path.join(scratch, "state_income.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("moe,state,median\n")
        f.writelines('1," {} ",{}\n'.format(n.replace('"', '""'), 10 * k) for k, n in enumerate(names))
        f.write("2,,7\n")
    rows = tables.csv_table(spark, path, "state_income").orderBy("median").collect()
    assert [tuple(r) for r in rows] == [(names[0], 0, 1), (None, 7, 2)] + [(n, 10 * k, 1) for k, n in enumerate(names)][1:]
