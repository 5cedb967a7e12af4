"""The rule ensemble separates readable text from junk it has not seen. All texts are made up."""

import random

from pyspark.sql import functions as F

from rankframe.llm.quality import FEATURES, fit_quality_model, keep_good_documents, score_documents, text_statistics, tree_paths

DOCS = "doc_id long, text string, score string, stat_log_words string"


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), "###".join(words), " ".join(words[:1] * 60)])


def tables(spark):
    rng = random.Random(6)
    good = {i: i % 3 > 0 for i in range(900)}
    docs = spark.createDataFrame([(i, made_up(rng, g), "x", "y") for i, g in good.items()], DOCS)
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items()], "doc_id long, quality int")
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = tables(spark)
    scored = score_documents(docs, labels)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    unseen = scored.where("held_out").join(labels, "doc_id")
    n = unseen.count()
    assert 150 < n < 300
    assert unseen.where(F.col("predicted") == F.col("quality")).count() >= 0.95 * n


def test_rejected_documents_go_and_columns_stay(spark):
    docs, labels = tables(spark)
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert abs(kept.count() - 600) < 30


def test_odd_rows(spark):
    docs, labels = tables(spark)
    odd = spark.createDataFrame([(None, None, "", ""), (5, "", "", ""), (5, "", "", ""), (7, "a " * 200_000, "", "")], DOCS)
    odd_labels = labels.union(spark.createDataFrame([(None, 1), (8, None), (99_999, 0), (5, 1)], labels.schema))
    got = score_documents(docs.union(odd), odd_labels).where("score between 0 and 1")
    assert got.count() == 904
    no_labels = score_documents(odd, labels.limit(0)).collect()
    assert len(no_labels) == 4 and {r.score for r in no_labels} == {0.5}
    assert score_documents(docs.limit(0), labels).count() == 0


def test_paths_of_a_printed_tree():
    tree = """DecisionTreeClassificationModel
  If (feature 0 <= 1.5)
   If (feature 3 <= 0.25)
    Predict: 0.0
   Else (feature 3 > 0.25)
    Predict: 1.0
  Else (feature 0 > 1.5)
   Predict: 1.0
"""
    a, b = FEATURES[0], FEATURES[3]
    assert [r.conditions for r in tree_paths(tree)] == [
        ((a, True, 1.5),), ((a, True, 1.5), (b, True, 0.25)), ((a, True, 1.5), (b, False, 0.25)), ((a, False, 1.5),)]


def test_statistics_are_the_features(spark):
    assert list(text_statistics(*[F.lit("")] * 3)) == FEATURES
    assert fit_quality_model(*tables(spark)).rules
