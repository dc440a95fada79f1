"""Ranked search against scores of all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tracelens.llm import ranked_search
from tracelens.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_all_pairs(docs, items, best=10):
    found = [(i, Counter(words(t))) for i, t in docs]
    sizes = [c.total() for _, c in found]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in found for t in c)
    rows = set()
    texts = {}
    for item, text in items:
        texts.setdefault(item, set()).update(words(text))
    for item, own in texts.items():
        scores = []
        for (doc, counts), size in zip(found, sizes):
            score = 0
            for t in own & set(counts):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 8 * (10 + 90 * size * n // total)))
            if score:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)}
    return rows


def made_up_texts(rng, n, longest):
    vocabulary = [f"{w}{i}" for i in range(60) for w in ("a", "É", "漢")]
    draw = lambda: vocabulary[int(rng.paretovariate(0.6)) % len(vocabulary)]
    return [rng.choice([" ", ", ", "_"]).join(draw() for _ in range(rng.randint(0, longest))) for _ in range(n)]


@pytest.fixture
def make_items(spark):
    return lambda rows: spark.createDataFrame([(*r, 1) for r in rows], "item_id bigint, text string, doc_id int")


@pytest.mark.parametrize("block_chars", [200_000, 700])
def test_matches_all_pairs(make_docs, make_items, monkeypatch, block_chars):
    monkeypatch.setattr(ranked_search, "CELLS", 40_000)
    monkeypatch.setattr(ranked_search, "PORTION", 50)
    rng = random.Random(block_chars)
    docs = list(enumerate(made_up_texts(rng, 900, 60)))
    docs += [(1000 + i, docs[5][1].upper()) for i in range(15)] + [(2000, None), (2001, "?!"), (2002, "a1 É2 long " * 30_000)]
    items = list(enumerate(made_up_texts(rng, 50, 25))) + [(60, None), (61, "unheard of"), (62, docs[5][1]), (62, docs[6][1]), (None, "a1 a7")]
    rng.shuffle(docs)
    got = [tuple(r) for r in ranked_documents(make_docs(docs), make_items(items), block_chars=block_chars).collect()]
    assert len(got) == len(set(got)) and set(got) == by_all_pairs(docs, items)


def test_odd_tables(make_docs, make_items):
    assert ranked_documents(make_docs([]), make_items([(1, "a")])).count() == 0
    assert ranked_documents(make_docs([(1, "a b")]), make_items([])).count() == 0
    docs = make_docs([(None, "cat"), (3, "cat"), (3, "cat"), (2, "dog"), (1, None)])
    got = [tuple(r)[:3] for r in ranked_documents(docs, make_items([(1, "Cat!"), (1, "cat")])).collect()]
    assert sorted(got, key=str) == [(1, 1, 3), (1, 2, 3), (1, 3, None)]
