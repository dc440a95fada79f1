"""Near duplicates against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import pytest

from tracelens.llm import near_duplicates as module
from tracelens.llm.near_duplicates import near_duplicates, without_near_duplicates
from tracelens.llm.shingles import folded, shingle_hashes


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(rows, threshold=0.8):
    """doc_id -> (class_id, links), from plain sets and repeated merging."""
    texts = {}
    for i, t in sorted(rows):
        texts.setdefault(tuple((t or "").lower().split()), []).append(i)
    sets = {g[0]: shingle_set(" ".join(w)) for w, g in texts.items()}
    links = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])] for i in sets}
    label = {i: i for i in sets}
    while True:
        new = {i: min([label[i], *(label[j] for j in links[i])]) for i in sets}
        if new == label:
            break
        label = new
    return {i: (label[g[0]], len(links[g[0]])) for g in texts.values() for i in g}


def made_up_copies(seed, groups=40, copies=6):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeilnorst") for _ in range(rng.randint(2, 7)))
    rows = []
    for _ in range(groups):
        base = [word() for _ in range(rng.choice([3, 8, 40, 150, 400]))]
        for _ in range(rng.randint(1, copies)):
            text = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4, 9])):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
    return rows


def test_shingle_hashes_stand_for_shingles():
    texts = ["a b c d e f a b c d e", "  x\ty ", "", "É b c\nd e f g", "b c d e f"]
    hashes, counts = shingle_hashes([folded(t) for t in texts])
    assert counts.tolist() == [7, 1, 0, 3, 1]
    assert len(set(hashes.tolist())) == len(set().union(*map(shingle_set, texts)))
    assert hashes[0] == hashes[6] and hashes[1] == hashes[-1]


@pytest.mark.parametrize("block", [1000, 3])
def test_matches_all_pairs(make_docs, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_TEXTS", block)
    rows = made_up_copies(block)
    rows += [(9001, None), (9002, ""), (9003, " \n"), (9004, rows[5][1].upper()), (9005, rows[5][1]), (9006, "long words " * 20_000)]
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicates(make_docs(rows)).collect()}
    assert got == by_all_pairs(rows)


def test_odd_tables(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    docs = make_docs([(1, text), (1, text), (2, text + " end"), (None, text), (None, "alone here"), (5, "q")])
    got = sorted(((r.doc_id or 0, r.class_id, r.links) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(0, 1, 1), (0, None, 0), (1, 1, 1), (1, 1, 1), (2, 1, 1), (5, 5, 0)]
    left = without_near_duplicates(docs)
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 0, 1, 1, 5] and left.columns == docs.columns


def test_a_unique_text_with_a_repeated_id_stays(make_docs):
    left = without_near_duplicates(make_docs([(9, "unique text"), (9, "b"), (5, "B"), (7, "B ")]))
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(5, "B"), (9, "b"), (9, "unique text")]
