"""License notices against a direct search for their shingles. The texts are made up."""

import random
import re

from agrolens.llm.licenses import NOTICES, Notice, license_notices


def words(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def shingles(w):
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}


def test_notices_are_found_whole_or_slightly_changed(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "licensed", "the", "of", "under", "version"]) for _ in range(n))
    docs, want = [], {}
    for i in range(200):
        notice = rng.choice(NOTICES)
        inside = words(notice.text)
        if rng.random() < 0.4:
            inside[rng.choice([0, -1, len(inside) // 2])] = "changed"
        docs.append((i, f"{prose(rng.randrange(60))}\n{' '.join(inside).upper()}. {prose(rng.randrange(60))}", "clash"))
        for n in NOTICES:
            mine, there = shingles(words(n.text)), shingles(words(docs[-1][1]))
            share = len(mine & there) / len(mine)
            others = [mine - shingles(words(o.text)) for o in NOTICES if o.license != n.license and mine & shingles(words(o.text))]
            if share >= 0.8 and all(len(apart & there) >= len(apart) / 2 for apart in others):
                want[i, n.license] = max(share, want.get((i, n.license), 0))
    docs += [(300, None, ""), (301, "", ""), (302, "licensed", ""), (303, prose(60_000) + " " + NOTICES[0].text, ""), (0, docs[0][1], "")]
    got = {(r.doc_id, r.license): r.containment for r in license_notices(spark.createDataFrame(docs, "doc_id long, text string, license string")).collect()}
    assert got.pop((303, "Apache-2.0")) == 1
    assert got == want


def test_similar_notices_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        gnu.format("program", "General Public License", "2"): {"GPL-2.0"},
        gnu.format("program", "General Public License", "3"): {"GPL-3.0"},
        gnu.format("library", "Lesser General Public License", "2.1"): {"LGPL-2.1"},
        gnu.format("library", "Lesser General Public License", "3"): {"LGPL-3.0"},
        gnu.format("program", "Affero General Public License", "3"): {"AGPL-3.0"},
        "This project is licensed under the MIT License.": {"MIT"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": {"CC-BY-NC-4.0"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": {"CC-BY-4.0"},
        f"{fee}, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED AS IS": {"ISC"},
        f"{fee}. THE SOFTWARE IS PROVIDED AS IS": {"0BSD"},
        gnu.format("program", "General Public License", "2") + " Parts are licensed under the MIT License.": {"GPL-2.0", "MIT"},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {i: set() for i in range(len(texts))}
    for r in license_notices(docs).collect():
        got[r.doc_id].add(r.license)
    assert list(got.values()) == list(texts.values())


def test_without_rows_or_notices(spark):
    docs = spark.createDataFrame([(1, NOTICES[0].text)], "doc_id long, text string")
    assert license_notices(docs.limit(0)).count() == 0
    assert license_notices(docs, ()).count() == 0 and license_notices(docs, (Notice("x", "?"),)).count() == 0
    assert [r.license for r in license_notices(docs, (Notice("own", "the apache"),)).collect()] == []
