"""Notices among ordinary paragraphs are found and named. All texts are made up."""

import random

from rankframe.llm.licence_scan import NOTICES, scan_licences

DOCS = "doc_id long, text string, family string"
#: Wordings that are not among the notices the model learns from.
UNSEEN = {
    "Apache": "This code is licensed under the Apache License, Version 2.0.",
    "MIT": "Code released under the MIT License!",
    "GPL": "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE VERSION 3",
    "CC-BY-NC": "Text licensed under CC BY-NC 4.0.",
}


def test_notices_among_prose(spark):
    rng = random.Random(18)
    words = ["the", "of", "this", "is", "to", "in", "work", "license", "version", "under", "free"] + ["w%d" % k for k in range(90)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    notices = [(f, n) for f in NOTICES for n in NOTICES[f]] + [*UNSEEN.items()]
    rows, want = [], set()
    for i in range(400):
        lines = [prose(rng.randrange(1, 120)) for _ in range(3)]
        if i % 2 == 0:
            family, notice = notices[i // 2 % len(notices)]
            lines[1] = notice if i % 4 else prose(50) + " " + notice
            want.add((i, 1, family))
        rows.append((i, "\n".join(lines), "x"))
    rows += [(None, None, ""), (500, "", ""), (501, "license " * 100_000, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r.doc_id, r.line_no, r.family) for r in scan_licences(docs).collect()}
    assert len(got & want) >= 0.95 * len(want), sorted(want - got)[:9]
    assert len(got - want) <= 0.05 * len(want), sorted(got - want)[:9]
    assert scan_licences(docs.limit(0)).count() == 0


def test_several_wrapped_and_tagged_licences(spark):
    texts = {
        "Licensed under the MIT License or the Apache License, Version 2.0": {"MIT", "Apache"},
        "Dual licensed under MIT and GPL v2 or later": {"MIT", "GPL"},
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General\nPublic License as published by the Free Software Foundation": {"AGPL"},
        "This library is free software: you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public License": {"LGPL"},
        "# SPDX-License-Identifier: Apache-2.0": {"Apache"},
        "# SPDX-License-Identifier: MIT\nimport os": {"MIT"},
        "# SPDX-License-Identifier: Zlib": set(),
        "First words\nReleased under\nthe MIT\nLicense": {"MIT"},
        "Licensed under CC BY-NC-SA 4.0.": {"CC-BY-NC"},
        "The license of the driver was under version control": set(),
    }
    rng = random.Random(19)
    plain = [" ".join(rng.choice("the of a license work free under public version to all".split()) for _ in range(30)) for _ in range(200)]
    rows = [*enumerate([*texts, *plain])]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {k: {r.family for r in found if r.doc_id == k} for k in range(len(rows))}
    wrong = {text: got[k] for k, (text, families) in enumerate(texts.items()) if got[k] != families}
    assert not wrong
    assert sum(bool(got[k]) for k in range(len(texts), len(rows))) <= 2
