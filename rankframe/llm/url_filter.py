"""URL filter: explicit host and path rules first, gradient-boosted trees for the rest.

The trees see only the shape of a URL: lengths, depth, digits, signs, character entropy,
parameters, and how often URLs of the same top-level domain are unwanted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.llm.storage import bounded_sample, read_table

#: (host and path prefix, verdict); a rule holds for the host and all its subdomains.
DEFAULT_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: Words in host names that mark a URL as unwanted for training.
UNWANTED_HOST_WORDS = [
    "adult", "ads", "bet", "bets", "casino", "cheap", "escort", "gambling", "loan", "loans",
    "pills", "poker", "porn", "sex", "spam", "track", "viagra", "xxx",
]
#: Labelled URLs used for training, at most about this many.
TRAINING_ROWS = 20_000
#: Top-level domains with statistics of their own, and the labelled URLs each must have.
MOST_SUFFIXES, SUFFIX_ROWS = 1_000, 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = [
    "url_chars", "host_chars", "path_chars", "host_labels", "depth", "digit_ratio", "host_digit_ratio",
    "hyphens", "entropy", "parameters", "longest_host_label", "suffix_rate",
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _count(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with ``url``, ``host``, ``path``) and the columns of FEATURES but ``suffix_rate``."""
    url = F.coalesce("url", F.lit(""))
    chars = F.length(url)
    labels = F.filter(F.split("host", r"\."), lambda x: x != "")
    of_each = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: _ratio(chars - F.length(F.replace(url, c, F.lit(""))), chars)
    )
    entropy = F.aggregate(of_each, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns(
        {
            "url_chars": chars.cast("double"),
            "host_chars": F.length("host").cast("double"),
            "path_chars": F.length("path").cast("double"),
            "host_labels": F.size(labels).cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
            "digit_ratio": _ratio(_count(url, "[^0-9]"), chars),
            "host_digit_ratio": _ratio(_count(F.col("host"), "[^0-9]"), F.length("host")),
            "hyphens": _count(F.col("host"), "[^-]").cast("double"),
            "entropy": F.coalesce(entropy, F.lit(0.0)),
            "parameters": F.size(F.filter(F.split(query, "&"), lambda x: x != "")).cast("double"),
            "longest_host_label": F.coalesce(F.array_max(F.transform(labels, F.length)), F.lit(0)).cast("double"),
            "suffix": F.coalesce(F.get(labels, F.size(labels) - 1), F.lit("")),
        }
    )


@dataclass
class UrlModel:
    """Boosted trees and the share of unwanted URLs of each frequent top-level domain."""

    trees: GBTClassificationModel
    suffix_rates: DataFrame
    usual_rate: float

    def probability(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with lexical features) and ``unwanted``, the probability of label 1."""
        rated = urls.join(F.broadcast(self.suffix_rates), "suffix", "left")
        rated = rated.withColumn("suffix_rate", F.coalesce("suffix_rate", F.lit(self.usual_rate)))
        scored = self.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated))
        return scored.withColumn("unwanted", vector_to_array("probability")[1])


def fit_url_model(labelled: DataFrame, most: int = TRAINING_ROWS) -> UrlModel | None:
    """Train on URLs with ``label`` 1 for unwanted ones; None if either label is absent.

    ``labelled`` has ``url``, ``host``, ``path`` and ``label``.  A sample of about ``most``
    rows is used.
    """
    sample = lexical_features(bounded_sample(labelled, "url", most)).repartition(8, "url").cache()
    counts = sample.agg(F.avg("label"), F.count_distinct("label")).first()
    if counts[1] < 2:
        sample.unpersist()
        return None
    by_suffix = sample.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
    frequent = by_suffix.where(F.col("n") >= SUFFIX_ROWS).orderBy(F.desc("n"), "suffix").limit(MOST_SUFFIXES)
    rates = sample.sparkSession.createDataFrame(
        [(r["suffix"], (r["bad"] + counts[0]) / (r["n"] + 1)) for r in frequent.collect()],
        "suffix string, suffix_rate double",
    )
    rated = sample.join(F.broadcast(rates), "suffix", "left").fillna({"suffix_rate": counts[0]})
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)
    trees = GBTClassifier(labelCol="label", maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(assembled)
    sample.unpersist()
    return UrlModel(trees, rates, counts[0])


def label_by_host_words(urls: DataFrame) -> DataFrame:
    """``urls`` with ``label``: 1 where a word of the host name is a known unwanted one.

    The model that learns from these labels sees no words, so it also judges unlisted hosts.
    """
    words = F.split("host", "[^a-z]+")
    bad = F.arrays_overlap(words, F.array(*[F.lit(w) for w in UNWANTED_HOST_WORDS]))
    return urls.where(F.col("host") != "").withColumn("label", bad.cast("double"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Judge every page's ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``unwanted``.

    The longest fitting rule decides; where none fits, a URL that the trees hold for unwanted
    with a probability of at least a half is blocked.  A null URL, or one without ``://``, has
    an empty host and path and is judged by the trees too.  If the table offers no examples of
    both kinds, URLs without a rule are allowed and ``unwanted`` is null.  Every row, repeated
    ones as well, gets a row; columns other than ``page_id`` and ``url`` are ignored.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    model = fit_url_model(label_by_host_words(urls))
    featured = lexical_features(urls)
    judged = model.probability(featured) if model else featured.withColumn("unwanted", F.lit(None).cast("double"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    by_trees = F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")
    return judged.withColumn("found", found).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_trees).alias("verdict"), "unwanted",
    )


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return filter_urls(read_table(spark, data_dir, "pages"))
