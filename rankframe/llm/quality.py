"""Text quality as a sparse ensemble of readable rules.

Small trees are grown over text statistics, every path of a tree becomes a rule (a
conjunction of thresholds), a lasso logistic regression keeps the few rules that matter, and
these are compiled into one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.llm.storage import bounded_sample, read_table

#: Labelled documents used for training, at most about this many.
TRAINING_ROWS = 20_000
#: Score from which a text counts as good.
THRESHOLD = 0.7
#: Strength of the lasso penalty on rule weights.
PENALTY = 0.001

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SIGNS = "|#$%&*!<>{}[]=_~^\\/@+"


def text_statistics(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    """Statistics of a whole text, given its words and lines too."""
    chars = F.greatest(F.length(text), F.lit(1))
    n = F.size(words)
    removed = lambda signs: F.length(text) - F.length(F.translate(text, signs, ""))
    distinct = F.size(F.array_distinct(words))
    return {
        "log_words": F.log1p(n),
        "word_chars": F.length(text) / n,
        "upper_share": removed(_UPPER) / chars,
        "sign_share": removed(_SIGNS) / chars,
        "digit_share": removed("0123456789") / chars,
        "stop_share": removed(".,;:?") / chars,
        "distinct_words": distinct / n,
        "distinct_growth": distinct / F.pow(n, F.lit(0.75)),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": F.log1p(n / F.size(lines)),
    }


FEATURES = [
    "log_words", "word_chars", "upper_share", "sign_share", "digit_share", "stop_share",
    "distinct_words", "distinct_growth", "distinct_lines", "words_per_line",
]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` and a column of each statistic.

    Words, then statistics pass through a generator, so that the optimizer computes each once
    per text instead of copying it into every expression that uses it.
    """
    text = F.coalesce("text", F.lit(""))
    parts = F.struct(F.split(text, r"\s+").alias("stat_words"), F.split(text, "\n").alias("stat_lines"))
    split = docs.select("*", F.inline(F.array(parts)))
    stats = text_statistics(text, F.col("stat_words"), F.col("stat_lines"))
    values = F.struct(*[c.cast("double").alias(f"stat_{k}") for k, c in stats.items()])
    return split.select("*", F.inline(F.array(values))).drop("stat_words", "stat_lines")


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds: (statistic, whether at most, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, at_most, value in self.conditions:
            stat = F.col(f"stat_{name}")
            out = out & ((stat <= value) if at_most else (stat > value))
        return out


def tree_paths(tree: str) -> list[Rule]:
    """Every path of a tree from its root to an inner node or leaf, from its printed form."""
    rules, path = [], []
    for line in tree.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (FEATURES[int(m[2])], m[3] == "<=", float(m[4])))]
            rules.append(Rule(tuple(condition for _, condition in path)))
    return rules


@dataclass
class QualityModel:
    """Weighted rules; the score is the logistic function of their sum."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self) -> Column:
        """The score as an expression over the columns that :func:`with_statistics` adds."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1), on a sample of about ``most`` rows.

    The sampled labels are broadcast to the documents; their number is bounded by ``most``.
    Labels without a document, and null labels, are ignored.  With labels of one kind or none,
    the model is a constant.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = bounded_sample(known, "doc_id", most)
    sample = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).drop("text")
    sample = sample.repartition(8, "doc_id").cache()
    n, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        sample.unpersist()
        return QualityModel([], math.log((good + 1) / (n - good + 1)))
    inputs = VectorAssembler(inputCols=[f"stat_{f}" for f in FEATURES], outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=12, maxDepth=4, maxBins=64, seed=11)
    trees = forest.fit(inputs.transform(sample)).trees
    rules = list(dict.fromkeys(rule for tree in trees for rule in tree_paths(tree.toDebugString)))
    fired = sample.select("label", F.array(*[r.column().cast("double") for r in rules]).alias("fired"))
    lasso = LogisticRegression(
        labelCol="label", featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60
    )
    fitted = lasso.fit(fired.select("label", array_to_vector("fired").alias("rules")))
    sample.unpersist()
    kept = [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if abs(w) > 1e-6]
    return QualityModel(kept, float(fitted.intercept))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    The model learns from labels outside the held-out quarter and sees nothing but the text.
    A null text counts as empty; both get a score.  Repeated rows are scored one by one, a
    null ``doc_id`` is never held out, and extra columns are ignored.
    """
    model = fit_quality_model(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = with_statistics(docs.select("doc_id", "text")).select("doc_id", model.score().alias("score"))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least THRESHOLD."""
    model = fit_quality_model(docs, labels.where(~is_held_out(F.col("doc_id"))))
    whole = docs.select(F.struct("*").alias("document"), "text")
    return with_statistics(whole).where(model.score() >= THRESHOLD).select("document.*")


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
