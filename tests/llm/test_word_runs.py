"""Periodic runs equal those that a search over all periods finds.  All texts are made up."""

import hashlib
import random

import numpy as np

from rankframe.llm.word_runs import periodic_runs, repeated_runs


def all_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smallest = not any(
                all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)
            )
            if length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = [rng.randrange(rng.randrange(1, 4)) for _ in range(rng.randrange(40))]
    return words + rng.choices(range(3), k=rng.randrange(9)) * rng.randrange(7)


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(700):
        texts = [made_up_words(rng) for _ in range(3)]
        starts = np.cumsum([0, *map(len, texts)])
        numbers = np.array([w for t in texts for w in t], dtype=np.int64)
        got = periodic_runs(numbers, np.repeat(np.arange(3), [*map(len, texts)]))
        want = [(s + int(first), n, p) for t, first in zip(texts, starts) for s, n, p in all_runs(t)]
        assert [*zip(*(x.tolist() for x in got))] == want, texts


def test_digests_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice([" ", "\n\t", "\x0b "]).join(f"w\u00a0{w}" for w in made_up_words(rng)), 0) for k in range(200)]
    rows += [(None, "a a a a a a", 0), (500, None, 0), (501, "", 0), (502, " \n", 0), (503, "b " * 100_000, 0), (503, "b " * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = sorted(map(tuple, repeated_runs(docs).collect()), key=lambda r: (str(r[0]), r[1:2]))
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        start, length, period = max(runs, key=lambda r: (r[1], -r[0], -r[2])) if runs else (None,) * 3
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        want.append((
            doc_id, len(runs), start, length, period, 1000 * length // period if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest(),
        ))
    assert got == sorted(want, key=lambda r: (str(r[0]), r[1:2]))
    assert repeated_runs(docs.limit(0)).count() == 0
