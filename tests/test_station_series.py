"""Station series, groups of linked rows and name repairs against plain versions.  All rows are made up."""

from __future__ import annotations

import datetime
import itertools
import math
import random

import numpy as np
from rankframe.operators.ranking import count_above
from rankframe.operators.segments import TIE, steady_stretches
from rankframe.plans.name_repairs import lookup_name_repairs


def best_cuts(values, least):
    """All ways to cut the series, fewest cuts and earliest first among the cheapest."""
    n, steps = len(values), np.diff(values)
    penalty = 4 * math.log(n) * float(np.mean(steps**2)) / 2
    ways = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                ways.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k, k, [0, *cuts]))
    low = min(w[0] for w in ways)
    return min((w[1:] for w in ways if w[0] <= low + TIE))[1]


def test_stretches_against_all_cuts():
    rng = np.random.default_rng(3)
    for trial in range(60):
        n = int(rng.integers(6, 21))
        values = rng.normal(0, 0.2, n) + np.where(np.arange(n) > rng.integers(0, n), rng.choice([0, 1, 4]), 0)
        if trial % 4 == 0:
            values = np.round(values)  # ties
        assert steady_stretches(values, 3) == best_cuts(values, 3)
    assert steady_stretches(np.zeros(30), 6) == [0]
    assert steady_stretches(np.array([]), 6) == [] and steady_stretches(np.ones(3), 6) == [0]


def test_scores_above_a_value(spark):
    rng = random.Random(8)
    rows = [(k, float(rng.randrange(40)), float(rng.randrange(-3, 45))) for k in range(500)]
    table = spark.createDataFrame(rows, "id int, score double, bound double")
    for per_range in (30, 100_000):
        got = count_above(table, ["bound", "score"], "score", per_range).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r.bound_above == sum(s > r.bound for _, s, _ in rows)
            assert r.score_above == sum(s > r.score for _, s, _ in rows)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_repairs_against_all_cities(spark):
    rng = random.Random(9)
    name = lambda: "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 9))).title()
    cities = [(k, name(), rng.choice("ST"), rng.randrange(3)) for k in range(120)] + [(500, None, "S", 9)]
    asked = [(name(), rng.choice("stU")) for _ in range(80)] + [(None, "S"), ("Abc", None), (cities[0][1].upper(), cities[0][2])]
    asked += asked[:5]
    listed = spark.createDataFrame([(k, c, s, s, p) for k, c, s, p in cities], "id long, city string, state_name string, state_id string, population long")
    rows = spark.createDataFrame(asked, "city string, state string")
    got = {(r.source, r.city, r.state): r[3:] for r in lookup_name_repairs(listed, rows, rows).collect()}
    want = {}
    for source, fold in (("density", str.lower), ("cost", str)):
        known = {(fold(c), fold(s)) for _, c, s, _ in cities if c}
        for c, s in asked:
            if c is None or s is None or (fold(c), fold(s)) not in known:
                near = [(edits(c.lower(), o.lower()), -p, k, o) for k, o, t, p in cities if c and s and o and t.lower() == s.lower()]
                best = min(near) if near else (None,) * 4
                want[source, c, s] = (asked.count((c, s)), best[2], best[3], best[0])
    assert got == want
