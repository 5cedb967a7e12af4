"""Near-duplicate classes against brute force over all pairs. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from rankframe.llm import near_duplicates
from rankframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from rankframe.llm.words import word_hashes

DOCS = "doc_id long, text string, id string, class_id string"


def shingle_set(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def brute_classes(texts):
    """Classes by exact weighted Jaccard similarity, and pairs too close to the bound to tell."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    df = Counter(s for own in sets.values() for s in own)
    n = len(texts)
    idf = lambda s: 1 + near_duplicates.RARITY * math.log((1 + n) / (1 + df[s])) / math.log(2 + n)
    weights = {i: {s: (1 + math.log(c)) * idf(s) for s, c in own.items()} for i, own in sets.items()}
    root = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and weights[i].keys() & weights[j].keys():
                a, b = weights[i], weights[j]
                low = sum(min(a[s], b[s]) for s in a.keys() & b.keys())
                if low >= 0.8 * (sum(a.values()) + sum(b.values()) - low):
                    old, new = max(root[i], root[j]), min(root[i], root[j])
                    root = {k: new if v == old else v for k, v in root.items()}
    return root


@pytest.mark.parametrize("task_words", [800_000, 60_000])
def test_equals_brute_force(spark, monkeypatch, task_words):
    monkeypatch.setattr(near_duplicates, "TASK_WORDS", task_words)
    rng = random.Random(13)
    prose = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40)) for _ in range(n)]
    base = [prose(rng.randrange(60, 400)) for _ in range(12)]
    shared = prose(60)
    texts = {}
    for i in range(260):
        own = list(base[min(rng.randrange(30), 11)]) if i % 3 else prose(rng.randrange(1, 90)) + shared
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            own[rng.randrange(len(own))] = "new%d" % rng.randrange(999)
        texts[i] = " ".join(own)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], DOCS)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    want = brute_classes(texts)
    assert got.keys() == want.keys()
    wrong = [i for i in want if got[i] != want[i]]
    assert len(wrong) <= 3, wrong  # sampling may miss a link that stands alone
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(got.values())


def test_all_pairs_of_a_large_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_WORDS", 20_000)
    texts = [" ".join(f"w{i // 2}x{k}" for k in range(50)) + " end" * (i % 2) for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    members = spark.createDataFrame([(i, 50, 7, 0, 60) for i in range(60)], "id long, words long, bucket long, first long, n long")
    families = spark.createDataFrame([(i, 0) for i in range(60)], "id long, group long")
    weights = np.ones(near_duplicates.COUNTERS, dtype=np.float32)
    links = near_duplicates._verified_links(docs, members, families, weights).collect()
    assert {tuple(sorted(r)) for r in links} == {(i, i + 1) for i in range(0, 60, 2)}


def test_members_of_large_families_are_joined_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_WORDS", 20_000)
    docs = spark.createDataFrame([(i, f"only w{i} of these words") for i in range(60)], "doc_id long, text string")
    members = spark.createDataFrame([(i, 50, 7, 0, 60) for i in range(60)], "id long, words long, bucket long, first long, n long")
    families = spark.createDataFrame([(i, 0) for i in range(60)], "id long, group long")
    weights = np.ones(near_duplicates.COUNTERS, dtype=np.float32)
    links = near_duplicates._verified_links(docs, members, families, weights)
    assert links._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 8


def test_outsiders_meet_the_largest_class_of_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_WORDS", 20)
    rows = [(i, bucket, 4, 0 if i < 60 else i) for bucket in (1, 2) for i in range(60 + 10 * bucket)] + [(5, 3, 4, 0), (6, 3, 4, 0)]
    across, others = near_duplicates._across_classes(spark.createDataFrame(rows, "id long, bucket long, load long, known long"))
    tasks = {}
    for r in across.collect() + near_duplicates.paired_parts(others, 20).collect():
        tasks.setdefault((r.task, r.part, "known" in r), []).append(r.id)
    met = {(task, a, b) for (task, *_), own in tasks.items() for a in own for b in own}
    assert {t for t, *_ in met} == {1, 2}
    assert all((bucket, a, b) in met for bucket in (1, 2) for a in range(60, 60 + 10 * bucket) for b in range(60 + 10 * bucket))
    load = spark.createDataFrame([r[:3] for r in rows], "id long, bucket long, load long")
    assert 2 * sum(map(len, tasks.values())) < near_duplicates.paired_parts(load, 20).count()


def test_texts_without_words_are_told_by_all_their_signs():
    keys = near_duplicates._weighted_shingles(["?!........", "!?........", "?!........", None, ""], None)[3]
    assert keys[0] == keys[2] != keys[1] and keys[3] == keys[4]


def test_long_words_are_told_by_their_ends():
    words, bounds = word_hashes(["a" * 1_500_000 + end for end in ("b", "c", "b")] + ["a b"])
    assert words[0] == words[2] != words[1] and bounds.tolist() == [0, 1, 2, 3, 5]


def test_odd_rows(spark):
    long = " ".join("w%d" % k for k in range(200_000))
    rows = [(1, None), (2, ""), (3, "!?"), (4, "!?"), (5, "one two"), (6, "One, two!"), (7, long), (8, long + " end"),
            (9, "a b c d e"), (9, "a b c d e"), (None, "a b c d e")]
    docs = spark.createDataFrame([(*r, "", "") for r in rows], DOCS)
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicate_classes(docs).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 2), 4: (3, 2), 5: (5, 2), 6: (5, 2), 7: (7, 2), 8: (7, 2), 9: (9, 1)}
    assert near_duplicate_classes(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs).count() == 7
