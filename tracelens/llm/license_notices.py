"""Licence notices in documents, found by MinHash and confirmed by shingle containment.

Every notice template is compared with text windows of its own length that overlap by at least
seven eighths. MinHash values, each a band of its own, propose windows: a window that shares
60% of its shingles with a template is missed once in 60,000 times, and one that holds a whole
template shares at least 88%. A proposed window counts if it really contains four fifths of the
template's shingles. Templates are short notices, the headers of source files and whole licence
texts. Citations of three or four words, such as "licensed under MIT", are searched by shingles of
three words. SPDX lines are read as such, whatever licence they name.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.shingles import SHINGLE, folded, shingle_hashes

CONTAINED = 0.8
BANDS = 12
PUNCTUATION = bytes(32 if chr(b) in string.punctuation else b for b in range(256))
FACTORS = np.random.default_rng(3).integers(0, 2**63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)

LEADS = (
    "Licensed under", "Released under", "Distributed under", "This work is licensed under", "Available under", "Published under",
    "Provided under", "Covered by", "Governed by", "Subject to", "under the terms of", "under the terms and conditions of",
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Names under which notices cite each licence, by SPDX identifier.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "the GNU GPLv2", "the GPL v2", "the GPLv2 License"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "the GNU GPLv3", "the GPL v3", "the GPLv3 License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL": ["the GNU General Public License", "the GNU GPL", "the GPL License"],
    "LGPL": ["the GNU Lesser General Public License"],
    "AGPL": ["the GNU Affero General Public License"],
    **{
        f"CC-{k}-{v}": [f"CC {k} {v}", f"a Creative Commons {name} {v} {area} License", f"the Creative Commons {name} {v} {area} License"]
        for k, name in CREATIVE_COMMONS.items()
        for v, area in (("3.0", "Unported"), ("4.0", "International"))
    },
}
# Short names, for brief citations and for notices that offer two licences at once.
SHORT_NAMES = {"MIT": "MIT", "BSD": "BSD", "Apache": "Apache-2.0", "GPL": "GPL", "LGPL": "LGPL", "MPL": "MPL-2.0", "GPLv2": "GPL-2.0", "GPLv3": "GPL-3.0"}
BRIEF_LEADS = ("Licensed under", "Released under", "Distributed under")
BRIEF_SHINGLE = 3
# Opening words of licence texts and of the notices that go into source files.
OPENINGS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Apache-2.0": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


# Licence versions that the headers of GNU programs name.
GNU_VERSIONS = {"GPL": ("1", "2", "3"), "LGPL": ("2.1", "3"), "AGPL": ("3",)}
# All Creative Commons 4.0 texts share most of their words; this sentence tells them apart.
CREATIVE_COMMONS_TERMS = "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons {} 4.0 International Public License"
# The Affero licence has the terms of GPL 3 under its own name, and this section.
AFFERO_SECTION = """Notwithstanding any other provision of this License, if you modify the Program, your modified version
must prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding
Source from a network server at no charge, through some standard or customary means of facilitating copying of software."""
SPDX_NAME = r"\(*[a-z0-9][\w.+:-]*\)*"
SPDX_LINE = re.compile(rf"SPDX-License-Identifier:[ \t]*((?i:{SPDX_NAME})(?:[ \t]+(?:AND|OR|WITH)[ \t]+(?i:{SPDX_NAME}))*)")


def license_texts() -> dict[str, str]:
    """Whole licence texts by SPDX identifier."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files, key=lambda f: f.name) if f.name.endswith(".txt")}
    affero = re.sub(r"GNU\s+General", "GNU Affero General", texts["GPL-3.0"], flags=re.I)
    return texts | {"AGPL-3.0": affero.replace("  14. Revised", f"{AFFERO_SECTION}\n\n  14. Revised")}


def templates() -> list[tuple[str, str]]:
    """(licence, text) of every notice that is searched for; two licences are joined by AND."""
    short = [(k, f"{lead} {n}") for k, names in NAMES.items() for n in names for lead in LEADS]
    headers = [
        (f"{k}-{v if '.' in v else v + '.0'}", f"{OPENINGS[k]}, either version {v} of the License, or (at your option) any later version")
        for k, versions in GNU_VERSIONS.items()
        for v in versions
    ]
    terms = [(f"CC-{k}-4.0", CREATIVE_COMMONS_TERMS.format(name)) for k, name in CREATIVE_COMMONS.items()]
    brief = [(k, f"{lead} {the}{n}") for n, k in SHORT_NAMES.items() for lead in BRIEF_LEADS for the in ("", "the ")]
    dual = [
        (f"{SHORT_NAMES[a]} AND {SHORT_NAMES[b]}", f"licensed under the {a} {word} {b} {kind}")
        for a, b in permutations(SHORT_NAMES, 2)
        for word in ("and", "or")
        for kind in ("license", "licenses")
    ]
    return short + brief + dual + list(OPENINGS.items()) + headers + terms + list(license_texts().items())


def spdx_names(text: str) -> list[tuple[str, int]]:
    """(licence, first word) of each licence that the SPDX lines of a text name, without exceptions."""
    found = []
    for line in SPDX_LINE.finditer(text):
        first = len(_plain(text[: line.start()]).split())
        for name in re.sub(r"\s+WITH\s+\S+", "", line[1]).split():
            name = re.sub(r"(?:-only|-or-later|\+)$", "", name.strip("().:"))
            if name not in ("AND", "OR", "NONE", "NOASSERTION"):
                found.append((next((k for k in NAMES if k.lower() == name.lower()), name), first))
    return found


def _plain(text: str | None) -> bytes:
    return folded(text).translate(PUNCTUATION)


class Templates:
    """Shingles of ``width`` words and MinHash values of templates, and the shingles that can set a value."""

    def __init__(self, texts: list[tuple[str, str]], width: int) -> None:
        self.names, self.width = [name for name, _ in texts], width
        hashes = [shingle_hashes([_plain(t)], width)[0] for _, t in texts]
        self.sizes = [len(h) for h in hashes]
        self.shingles, self.places = zip(*(np.unique(h, return_index=True) for h in hashes))
        self.values = np.array([[(s * f).min() for f in FACTORS] for s in self.shingles])
        setters = defaultdict(list)
        for t, s in enumerate(self.shingles):
            for k, f in enumerate(FACTORS):
                setters[int(s[(s * f).argmin()])].append((t, k))
        self.setters = dict(setters)
        self.anchors = np.array(sorted(setters), np.uint64)

    def search(self, hashes: np.ndarray) -> list[tuple[int, int, float]]:
        """(template, where it begins, containment) for the shingles of one text.

        A window's value can equal a template's only if the shingle that sets it is there, so
        windows without any such shingle need no look.
        """
        place = np.searchsorted(self.anchors, hashes)
        hit = np.flatnonzero(self.anchors[np.minimum(place, len(self.anchors) - 1)] == hashes)
        proposed = set()
        for p in hit.tolist():
            for t, k in self.setters[int(hashes[p])]:
                size = self.sizes[t]
                step = max(1, size // 8)
                first = max(0, -(-(p - size + 1) // step)) * step
                for start in range(first, p + 1, step):
                    if (t, start) not in proposed and (hashes[start : start + size] * FACTORS[k]).min() == self.values[t, k]:
                        proposed.add((t, start))
        found = []
        for t, start in proposed:
            own = self.shingles[t]
            step = max(1, self.sizes[t] // 8)
            # The next window starts a step further on, so look that far past the edges.
            edge = max(0, start - step)
            window = hashes[edge : start + self.sizes[t] + step]
            share = np.isin(own, window).mean()
            if share >= CONTAINED:
                # Most shared shingles agree on where the template begins.
                at = np.flatnonzero(np.isin(window, own))
                begins = np.sort(edge + at - self.places[t][np.searchsorted(own, window[at])])
                found.append((t, max(0, int(begins[len(begins) // 2])), float(share)))
        return found


@lru_cache(maxsize=1)
def known() -> list[Templates]:
    """The templates to search for, brief ones apart."""
    texts = templates()
    brief = [len(_plain(t).split()) < SHINGLE for _, t in texts]
    return [
        Templates([t for t, b in zip(texts, brief) if not b], SHINGLE),
        Templates([t for t, b in zip(texts, brief) if b], BRIEF_SHINGLE),
    ]


def notices(text: bytes) -> list[tuple[str, float, int]]:
    """(licence, containment, first word) of the notices in one text, best matches first;
    where templates overlap, the one that shares most words stays, then the one contained best."""
    found = []
    for group in known():
        hashes, _ = shingle_hashes([text], group.width)
        for t, start, share in group.search(hashes) if len(hashes) else []:
            words = round(share * len(group.shingles[t])) + group.width - 1
            found.append((-words, -share, start, group.names[t], start + group.sizes[t] + group.width - 1))
    taken, result = [], []
    for _, share, start, name, end in sorted(found):
        if all(end <= a or b <= start for a, b in taken):
            taken.append((start, end))
            result += [(n, -share, start) for n in name.split(" AND ")]
    return result


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            found = notices(_plain(text)) + [(name, 1.0, start) for name, start in spdx_names(text)]
            best = {}
            for name, share, start in found:
                count, top, first = best.get(name, (0, 0.0, start))
                best[name] = (count + 1, max(top, share), min(first, start))
            rows += [(doc_id, name, *b) for name, b in sorted(best.items())]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "license", "notices", "containment", "first_word"]
        )


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per document and licence that it names.

    Case and punctuation don't matter. Null and empty texts have no notice; rows are
    independent, so repeated rows give repeated results. Returns doc_id, license (SPDX
    identifier or family), notices (how many), containment (of the best), first_word (where
    the first begins, from 0).
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("text is not null")
    return rows.mapInArrow(_scan, "doc_id bigint, license string, notices bigint, containment double, first_word bigint")
