"""Find licence notices in documents and name their licence family.

A sparse logistic regression over word pairs and triples tells the families apart.  It is
trained here on notices of each family, also shortened and damaged ones, against paragraphs of
the corpus; a paragraph counts as unknown unless its probability reaches a bound calibrated on
paragraphs kept aside.  What it finds is confirmed by comparison with the family's notices.
Every family is judged on its own, so a paragraph can name several.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankframe.llm.storage import bounded_sample, read_table

#: Usual notices of each licence family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Licensed under MIT.",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "Licensed under the AGPL v3 or later.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
        "Licensed under the LGPL v2 or later.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0.",
        "This work is dedicated to the public domain.",
    ],
    "Proprietary": [
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}
FAMILIES = [*NOTICES]
#: Corpus paragraphs that serve as examples without a licence, at most about this many documents' worth.
TRAINING_DOCUMENTS = 2_000
#: Words of a paragraph judged at once; longer ones are cut into overlapping windows.
WINDOW = 40
#: Share of a notice's word pairs that a paragraph must hold, or of its own that the notice holds.
CONFIRMATION = 0.6

_WORD = re.compile(r"[^\W_]+")


def word_runs(words: list[str]) -> set[str]:
    """Pairs and triples of neighbouring words."""
    return {" ".join(p) for p in zip(words, words[1:])} | {" ".join(p) for p in zip(words, words[1:], words[2:])}


@dataclass
class LicenceModel:
    """Weights of the word runs for each family and unknown (last), and the calibrated bound.

    ``pairs`` holds the word pairs of each family's notices, ``telling`` those of no other family.
    """

    weights: dict[str, np.ndarray]
    intercepts: np.ndarray
    bound: float
    pairs: dict[str, list[set[str]]]
    telling: dict[str, set[str]]

    def probabilities(self, runs: list[str]) -> np.ndarray:
        """For each family, how likely it is when the only other choice is unknown."""
        total = self.intercepts + sum(self.weights[r] for r in runs)
        return 1 / (1 + np.exp(np.clip(total[-1] - total[:-1], -700, 700)))

    def judge(self, words: list[str]) -> list[tuple[str, float, float]]:
        """Family, probability and likeness to its notices of every family found."""
        runs = [r for r in word_runs(words) if r in self.weights]
        if not runs:  # nothing that any notice says
            return []
        own = {" ".join(x) for x in zip(words, words[1:])}
        found = []
        for family, p in zip(FAMILIES, self.probabilities(runs)):
            # Related licences share most of their wording, so one pair must be this family's alone.
            if p >= self.bound and not own.isdisjoint(self.telling[family]):
                likeness = max(len(own & t) / min(len(own), len(t)) for t in self.pairs[family])
                if likeness >= CONFIRMATION:
                    found.append((family, float(p), likeness))
        return found


def _examples(rng: random.Random) -> list[tuple[int, list[str]]]:
    """Every notice and 30 damaged versions of it; single words and halves count as unknown."""
    out = []
    for label, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            words = _WORD.findall(notice.lower())
            out.append((label, words))
            for _ in range(30):
                damaged = [w for w in words if rng.random() > 0.08]
                out.append((label, damaged if len(damaged) > 2 else words))
    return out


def fit_licence_model(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LicenceModel:
    """Train on damaged notices and on paragraphs of about ``most`` documents."""
    spark, rng = docs.sparkSession, random.Random(17)
    notices = _examples(rng)
    vocabulary = sorted({r for _, words in notices[::31] for r in word_runs(words)})
    place = {r: k for k, r in enumerate(vocabulary)}
    unknown = len(FAMILIES)

    def vector(words: list[str]) -> SparseVector:
        return SparseVector(len(vocabulary), {place[r]: 1.0 for r in word_runs(words) if r in place})

    # Corpus paragraphs that repeat a whole notice are no examples of texts without a licence.
    whole = {" ".join(words) for _, words in notices[::31]}
    corpus = bounded_sample(docs.select("doc_id", "text"), "doc_id", most)
    lines = corpus.select(F.explode(F.split("text", "\n")).alias("line")).where(F.length("line") < 2_000)
    lines = [_WORD.findall(r["line"].lower()) for r in lines.distinct().orderBy(F.xxhash64("line")).limit(3_000).collect()]
    plain = [words for words in lines if not any(w in " ".join(words) for w in whole)]
    plain += [[w for w in rng.sample(words, len(words))] for _, words in notices[::5]]  # the words without their order
    rng.shuffle(plain)
    kept_aside, plain = plain[::5], [w for k, w in enumerate(plain) if k % 5]
    rows = [(float(label), vector(words)) for label, words in notices] + [(float(unknown), vector(w)) for w in plain]
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    fitted = LogisticRegression(
        family="multinomial", elasticNetParam=1.0, regParam=0.0005, standardization=False, maxIter=60
    ).fit(spark.createDataFrame(rows, schema).coalesce(2))
    matrix = fitted.coefficientMatrix.toArray()
    pairs = {f: [{" ".join(p) for p in zip(w, w[1:])} for w in (_WORD.findall(n.lower()) for n in NOTICES[f])] for f in FAMILIES}
    said = {f: set().union(*pairs[f]) for f in FAMILIES}
    model = LicenceModel(
        {r: matrix[:, k] for k, r in enumerate(vocabulary)},
        fitted.interceptVector.toArray(),
        0.5,
        pairs,
        {f: said[f].difference(*(said[o] for o in FAMILIES if o != f)) for f in FAMILIES},
    )
    # The bound lies above what 99 in 100 of the paragraphs kept aside reach.
    reached = [model.probabilities([r for r in word_runs(w) if r in place]).max() for w in kept_aside]
    model.bound = float(np.clip(np.quantile(reached, 0.99), 0.5, 0.9)) if reached else 0.5
    return model


def _windows(words: list[str], model: LicenceModel, known: set[tuple[str, str]]) -> dict[str, tuple]:
    """The best find of each family in ``words``, with the place of its window's first known pair."""
    held = [k for k, pair in enumerate(zip(words, words[1:])) if pair in known]
    best = {}
    for start in range(0, max(len(words) - WINDOW // 2, 1), WINDOW // 2) if held else ():
        window = words[start : start + WINDOW]
        # No notice can be confirmed by one pair of words, unless the line has no more.
        first = bisect_left(held, start)
        if bisect_left(held, start + len(window) - 1) - first >= min(2, len(window) - 1):
            for family, *rest in model.judge(window):
                best[family] = max(best.get(family, (0.0,)), (*rest, held[first]))
    return best


def _notices(text: str, model: LicenceModel, known: set[tuple[str, str]]) -> Iterator[tuple[int, str, float, float]]:
    """Line number, family, probability and likeness of each notice in a lower-case text."""
    lines = [_WORD.findall(line) for line in text.split("\n")]
    begin = 0
    for end in range(len(lines) + 1):
        if end < len(lines) and lines[end]:
            continue
        seen = set()
        for number in range(begin, end):
            for family, (p, likeness, _) in _windows(lines[number], model, known).items():
                seen.add(family)
                yield number, family, p, likeness
        if end - begin > 1:  # a paragraph of several lines
            starts = [0, *accumulate(len(line) for line in lines[begin:end])]
            for family, (p, likeness, at) in _windows([w for line in lines[begin:end] for w in line], model, known).items():
                if family not in seen:
                    yield begin + bisect_right(starts, at) - 1, family, p, likeness
        begin = end + 1


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of all documents: ``doc_id``, ``line_no``, ``family``, ``probability``, ``likeness``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A row for each line and
    family found.  A notice that is wrapped over several lines, none of which tells its family, is
    reported at the line where it begins.  Null and empty texts have no notices, and an empty table gives no
    rows; repeated rows are reported each, and a null ``doc_id`` stays null.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_licence_model(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {tuple(r.split(" ")) for r in model.value.weights if r.count(" ") == 1}
        names = ["doc_id", "line_no", "family", "probability", "likeness"]
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64()]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += [(doc_id, *found) for found in _notices((text.as_py() or "").lower(), model.value, known)]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)

    schema = "doc_id long, line_no int, family string, probability double, likeness double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def licence_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(read_table(spark, data_dir, "documents"))
