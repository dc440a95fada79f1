"""Licence notices against containment of every template in every window."""

from __future__ import annotations

import random
import string

from tracelens.llm.license_notices import CONTAINED, OPENINGS, license_notices, license_texts, templates

SPACES = str.maketrans({c: " " for c in string.punctuation})


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def contained(text, template):
    """Best containment of the template in any stretch of its length."""
    words, own = text.lower().translate(SPACES).split(), template.lower().translate(SPACES).split()
    return max(len(shingles(own) & shingles(words[i : i + len(own)])) / len(shingles(own)) for i in range(max(1, len(words) - len(own) + 1)))


def test_each_template_is_found_in_made_up_text(make_docs):
    rng = random.Random(1)
    noise = lambda n: " ".join("".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(n))
    cases = templates()
    rows = [(i, f"{noise(rng.randrange(300))}\n{t.upper() if i % 2 else t}.\n{noise(20)}") for i, (_, t) in enumerate(cases)]
    got = sorted((r.doc_id, r.license, r.notices, r.containment) for r in license_notices(make_docs(rows)).collect())
    assert got == sorted((i, license, 1, 1.0) for i, (names, _) in enumerate(cases) for license in names.split(" AND "))


def test_changed_notices_follow_containment(make_docs):
    rng = random.Random(2)
    text = OPENINGS["BSD"].split()
    rows = []
    for i in range(60):
        changed = list(text)
        for _ in range(i % 5):
            changed[rng.randrange(len(changed))] = "other"
        rows.append((i, "some words before it " + " ".join(changed) + " and after"))
    got = {r.doc_id for r in license_notices(make_docs(rows)).collect()}
    assert got == {i for i, t in rows if contained(t, OPENINGS["BSD"]) >= CONTAINED}


def test_odd_tables(make_docs):
    mit = "Released under the MIT License."
    rows = [(1, mit), (1, mit), (2, None), (3, ""), (4, "the MIT License"), (5, "word " * 60_000 + mit + " x. " + mit), (None, mit)]
    got = sorted((r.doc_id or 0, r.notices, r.first_word) for r in license_notices(make_docs(rows)).collect())
    assert got == [(0, 1, 0), (1, 1, 0), (1, 1, 0), (5, 2, 60_000)]
    assert license_notices(make_docs([])).count() == 0


def test_headers_texts_and_identifiers(make_docs):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; "
    later = "either version {} of the License, or (at your option) any later version."
    texts = license_texts()
    cases = [
        (header.format("library", "Lesser") + later.format("2.1"), ["LGPL-2.1"]),
        (header.format("program", "Affero") + later.format("3"), ["AGPL-3.0"]),
        (header.format("program", "") + later.format("2"), ["GPL-2.0"]),
        (header.format("program", "Affero"), ["AGPL"]),
        ("Available under the MIT License", ["MIT"]),
        ("Licensed under MIT", ["MIT"]),
        ("Released under the GNU GPL v3", ["GPL-3.0"]),
        ("Dual licensed under the MIT and GPL licenses", ["GPL", "MIT"]),
        ("This code is available under the BSD license.", ["BSD"]),
        ("The team worked under MIT professors and the BSD group", None),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR Zlib) and more", ["GPL-2.0", "Zlib"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        # A licence text without its beginning and its last part.
        *((" ".join(texts[k].split()[40:-40]), [k]) for k in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "Apache-2.0", "MPL-2.0")),
    ]
    got = {}
    for r in license_notices(make_docs([(i, t) for i, (t, _) in enumerate(cases)])).collect():
        got.setdefault(r.doc_id, []).append(r.license)
    assert got == {i: names for i, (_, names) in enumerate(cases) if names}
