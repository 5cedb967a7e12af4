"""Planted benchmark passages are found and clean documents are not. All texts are made up."""

import random

from rankframe.llm import decontamination
from rankframe.llm.decontamination import benchmark_overlaps, drop_contaminated

DOCS = "doc_id long, text string, item_id string"


def test_planted_passages(spark, monkeypatch):
    rng = random.Random(9)
    vocabulary = ["the", "of", "and", "to"] * 20 + ["w%d" % i for i in range(300)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(rng.randrange(12, 50)) for _ in range(60)]
    rows, planted = [], set()
    for i in range(600):
        text = prose(rng.randrange(0, 300))
        if i % 4 == 0:
            k = rng.randrange(60)
            copy = [w if rng.random() > 0.1 * (i % 3) / 2 else "new%d" % rng.randrange(99) for w in items[k]]
            if i % 12 == 4:
                del copy[len(copy) // 2]
            at = rng.randrange(len(text) + 1)
            text[at:at] = copy
            planted.add((i, k))
        rows.append((i, rng.choice([" ", "\n", ", "]).join(text).upper() if i % 8 == 0 else " ".join(text), "x"))
    rows += [(None, None, "x"), (900, "", "x"), (901, "word " * 300_000, "x"), (902, " ".join(items[0]), "x")]
    rows += [(902, " ".join(items[0]), "x")]
    planted.add((902, 0))
    bench = [(k, " ".join(w), "y") for k, w in enumerate(items)] * 2 + [(None, None, "y"), (70, "", "y"), (71, "the of", "y")]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame(bench, "item_id long, text string, doc_id string")
    found = benchmark_overlaps(docs, benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs <= planted
    assert len(pairs) >= 0.97 * len(planted)
    assert len(found) == len(pairs) + 1  # the repeated document

    monkeypatch.setattr(decontamination, "PASS_CHARS", 2_000)  # several passes, same result
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark).collect()} == pairs
    kept = drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert kept.count() == len(rows) - len({d for d, _ in pairs}) - 1
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == benchmark_overlaps(docs.limit(0), benchmark).count() == 0


def test_items_with_many_replaced_words():
    rng = random.Random(10)
    vocabulary = ["the", "of", "and", "to"] * 20 + ["w%d" % i for i in range(300)]
    for n in (8, 12, 20, 40, 100):
        items = [[rng.choice(vocabulary) for _ in range(n)] for _ in range(200)]
        texts = []
        for words in items:
            copy = list(words)
            for k in rng.sample(range(n), int(round((1 - decontamination.OVERLAP) * n - 0.5))):
                copy[k] = "new%d" % rng.randrange(10**6)
            texts.append(" ".join([*rng.choices(vocabulary, k=60), *copy, *rng.choices(vocabulary, k=60)]))
        seeds = decontamination._seeds([{"item_id": k, "text": " ".join(w)} for k, w in enumerate(items)])
        found = {(text, item) for text, item, _, _ in decontamination.find_items(texts, seeds)}
        assert sum((k, k) in found for k in range(200)) >= 0.9 * 200, n
        assert len(found) <= 1.02 * 200, n


def test_short_items_are_found_word_for_word():
    items = ["Who wrote the Iliad first?", "one two three four five six seven", "Yes.", "two words", ""]
    texts = [
        "He asked: who wrote the Iliad, first of all", "who wrote an Iliad first", "yes", "Yes, yes", "Two   WORDS!", "two words more",
        "zero one two three four five six seven eight", "one two three four five six eight", None, "", "...",
    ]
    seeds = decontamination._seeds([{"item_id": k, "text": t} for k, t in enumerate(items)])
    found = sorted((text, item, overlap) for text, item, overlap, _ in decontamination.find_items(texts, seeds))
    assert found == [(0, 0, 1.0), (2, 2, 1.0), (4, 3, 1.0), (6, 1, 1.0)]
