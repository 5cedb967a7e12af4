"""Recurring lines against brute force over all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from rankframe.llm import line_dedup
from rankframe.llm.components import connected_groups, paired_parts
from rankframe.llm.line_dedup import (
    _alike,
    _connected_in_buckets,
    _majority_bits,
    _within,
    _word_edits,
    drop_repeated_lines,
    repeated_lines,
)

DOCS = "doc_id long, text string, n_chars int, gone string, `group` string"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute_groups(lines):
    """Groups of lines near each other, compared pair by pair."""
    plain = sorted({re.sub(r"[\W_]+", " ", line.lower()).strip() for line in lines})
    root = {p: p for p in plain}
    for i, a in enumerate(plain):
        for j in range(i):
            b = plain[j]
            if min(len(a.split()), len(b.split())) >= 5 and abs(len(a) - len(b)) <= 0.2 * max(len(a), len(b)):
                if edit_distance(a, b) <= int(max(len(a), len(b)) * 0.2 + 1e-9):
                    old, new = root[a], root[b]
                    root = {k: new if v == old else v for k, v in root.items()}
    return root


def test_equals_brute_force(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 7)))
    base = [[word() for _ in range(rng.randrange(5, 60))] for _ in range(40)]

    def line():
        own = list(rng.choice(base))
        if rng.random() < 0.4:
            own[rng.randrange(len(own))] = word()
        if rng.random() < 0.3:
            own[0] = own[0].upper() + "!"
        return " ".join(own)

    rows = [(i, "\n".join(rng.choice([line(), line(), "short line", ""]) for _ in range(5)), 1, "x", "y") for i in range(80)]
    lines = {(i, k): t for i, text, *_ in rows for k, t in enumerate(text.split("\n")) if t}
    root = brute_groups(lines.values())
    of = {at: root[re.sub(r"[\W_]+", " ", t.lower()).strip()] for at, t in lines.items()}
    groups = {}
    for at in sorted(of):
        groups.setdefault(of[at], []).append(at)
    want = {(*at, at == own[0]) for own in groups.values() if len(own) > 1 for at in own}
    docs = spark.createDataFrame(rows, DOCS)
    got = repeated_lines(docs)
    assert {(r.doc_id, r.line_no, r.kept) for r in got.collect()} == want
    gone = {at[:2] for at in want if not at[2]}
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    for r in cleaned.collect():
        text = rows[r.doc_id][1]
        assert r.text == "\n".join(t for k, t in enumerate(text.split("\n")) if (r.doc_id, k) not in gone)
        assert (r.n_chars, r.gone) == (len(r.text) if r.text != text else r.n_chars, "x")


def test_lines_with_one_changed_word_are_found(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    rows = []
    for i in range(0, 1200, 2):
        own = [word(rng.randrange(3, 9)) for _ in range(5 + i % 56)]
        at = min(range(len(own)), key=lambda k: len(own[k])) if len(own) < 10 else rng.randrange(len(own))
        rows += [(i, " ".join(own)), (i + 1, " ".join([*own[:at], word(len(own[at])), *own[at + 1 :]]))]
    near = {i for (i, a), (_, b) in zip(rows[::2], rows[1::2]) if edit_distance(a, b) <= 0.2 * max(len(a), len(b))}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id for r in repeated_lines(docs).where("kept").collect()}
    assert len(near) > 550 and found <= near
    assert len(found) >= 0.98 * len(near), sorted(near - found)


def test_short_exact_copies_recur(spark):
    docs = spark.createDataFrame([(1, "All rights reserved."), (2, "x\nall rights reserved"), (3, "***\nx1"), (4, "***")], "doc_id long, text string")
    assert {(r.doc_id, r.line_no, r.kept) for r in repeated_lines(docs).collect()} == {(1, 0, True), (2, 1, False)}


def test_lines_of_a_bucket_connect_through_any_line():
    # The second line is near the first and the third, which are far from each other.
    sims = np.array([0, (1 << 20) - 1, (1 << 40) - 1, -1, 0, -1], dtype=np.int64)
    assert _connected_in_buckets(np.array([1, 1, 1, 1, 2, 2]), sims).tolist() == [0, 0, 0, 3, 4, 5]


@pytest.mark.parametrize("most", [4_000, 6])
def test_chains_of_near_lines_are_one_group(spark, monkeypatch, most):
    monkeypatch.setattr(line_dedup, "TASK_LINES", most)
    own = ["word%02d" % k for k in range(20)]
    rows = [(i, " ".join(["other%02d" % k for k in range(i)] + own[i:])) for i in range(20)]
    got = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 20 and [r.doc_id for r in got if r.kept] == [0]


def test_lines_are_compared_once_for_all_buckets_of_one_first_line(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(line_dedup, "paired_parts", lambda members, most: dealt.append(members) or paired_parts(members, most))
    own = ["word%02d" % k for k in range(24)]
    rows = [(i, " ".join(own[: 3 * i] + ["other%d" % i] + own[3 * i + 1 :])) for i in range(6)]
    got = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 6 and [r.doc_id for r in got if r.kept] == [0]
    # Six lines have five first lines at most, with 6, 5, 4, 3 and 2 lines.
    assert dealt[0].count() <= 20


def test_edit_similarity():
    rng = random.Random(8)
    for _ in range(600):
        a = "".join(rng.choices("abc ", k=rng.randrange(1, 90)))
        b = "".join(c for c in a if rng.random() > 0.1)
        b = "".join(rng.choice("abc ") + c if rng.random() < 0.08 else c for c in b)
        assert _alike(a, b) == (5 * edit_distance(a, b) <= max(len(a), len(b))), (a, b)


def test_edits_of_many_pairs_at_once():
    rng = random.Random(4)
    pairs = []
    for size in [3, 40, 120] * 50:
        a = "".join(rng.choices("abc \U0001d41a" if size == 40 else "abcé ", k=rng.randrange(1, size)))
        b = "".join(c for c in a if rng.random() > 0.15)
        pairs.append((a, "".join(rng.choice("abc ") + c if rng.random() < 0.1 else c for c in b)))
    pairs += [("a" * 90, "b" * 90), ("a" * 100 + "b" * 20, "b" * 20)]
    for own in (pairs, pairs[1::3], pairs[::3]):
        needed = [edit_distance(a, b) for a, b in own]
        for spare in (0, 5, -1):
            assert _within(own, np.maximum(np.array(needed) + spare, 0)).tolist() == [spare >= 0 or n == 0 for n in needed]


def test_edits_word_by_word_are_never_too_few():
    rng = random.Random(6)
    found = 0
    for _ in range(300):
        own = rng.choices(["ab", "abc", "d", "efgh", "xyz"], k=rng.randrange(1, 14))
        other = [rng.choice(["q", "ab"]) if rng.random() < 0.1 else w for w in own if rng.random() < 0.85]
        a, b = " ".join(own), " ".join(other)
        edits = _word_edits(a, b, 12)
        assert edits > 12 or edits >= edit_distance(a, b)
        found += edits <= 12
    assert found > 200


def test_odd_rows(spark):
    same = "one two three four five six"
    rows = [(None, same), (None, None), (1, ""), (2, same), (2, same), (3, same + "\n" + same), (4, "w " * 300_000)]
    docs = spark.createDataFrame([(*r, 0, "", "") for r in rows], DOCS)
    texts = sorted(((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs).collect()), key=str)
    assert len(texts) == len(rows)
    assert [t for t in texts if t[1] and t[0] != 4] == [(0, same)]
    assert repeated_lines(docs.limit(0)).count() == 0


def test_connected_groups(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 7), (3, 3), (2, 1), (1, 2)]
    got = {r.id: r.group for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 5: 5, 7: 5, 9: 5, 1: 1, 2: 1}


def test_simhash_bits_are_those_of_most_words():
    counts = np.array([1, 2, 5, 254, 255, 256, 1_000])
    words = np.random.default_rng(3).integers(0, 1 << 64, counts.sum(), dtype=np.uint64)
    words[-700:] |= np.uint64(1 << 63 | 1)
    starts = np.cumsum(counts) - counts
    found = _majority_bits(words, starts, counts)
    for bits, start, n in zip(found.tolist(), starts, counts):
        own = words[start : start + n].tolist()
        assert bits == sum(1 << b for b in range(64) if 2 * sum(w >> b & 1 for w in own) > n)
