"""URL verdicts against a plain parser, and the trees' accuracy on hosts they have not seen.

All URLs are made up for the tests.
"""

import random
import re

from pyspark.sql import functions as F

from rankframe.llm.url_filter import (
    DEFAULT_RULES, filter_urls, fit_url_model, label_by_host_words, lexical_features, split_url,
)

URLS = [None, "", "no scheme", "http://", "HTTP://Ex.COM", "http://a.com?x=/en/", "https://example.com/en/1?a#b",
        "https://www.example.com/en/", "http://x.www.example.com/en/1", "ftp://b.net/es/", "http://net/fr/x/y",
        "http://notexample.com/en/", "http://É.org/ß\n/x#?", "a://b://c.com/d", "http://b.net/es", "x://user@h.net:80/fr/"]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule, verdict in DEFAULT_RULES:
        h, p = rule.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fitting.append((len(rule), rule, verdict))
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def test_urls_without_text_beside_both_labels(spark):
    hosts = [f"{'casino' if k % 2 else 'news'}-{k}.org" for k in range(80)]
    rows = [(k, f"http://{host}/{k}") for k, host in enumerate(hosts)] + [(100, None), (101, "")]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == len(rows) and got[1].unwanted is not None
    for k in (100, 101):
        assert (got[k].host, got[k].path, got[k].rule) == ("", "", None) and got[k].verdict in ("allow", "block")


def test_rules_on_odd_urls(spark):
    rows = [(i, u, "clash") for i, u in enumerate(URLS * 2)]
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = plain(rows[r.page_id][1])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or "allow")
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_trees_judge_unseen_hosts(spark):
    rng = random.Random(5)
    name = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(5, 9)))

    def url(bad, words):
        host = f"{rng.choice(words)}-{name()}{rng.randrange(99)}" if bad else name()
        return f"https://{host}.org/{name()}/{rng.randrange(999)}"

    def table(words):
        rows = [(i, url(i % 3 == 0, words), i % 3 == 0) for i in range(900)]
        df = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
        host, path = split_url(F.col("url"))
        return df.withColumns({"host": host, "path": path})

    model = fit_url_model(label_by_host_words(table(["casino", "pills", "poker"])))
    judged = model.probability(lexical_features(table(["lucky", "win", "deals"])))
    right = judged.where((F.col("unwanted") >= 0.5) == F.col("bad")).count()
    assert right >= 0.95 * 900
