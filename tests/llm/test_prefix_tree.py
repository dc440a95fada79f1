"""The prefix tree against plain dictionaries of all beginnings."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tracelens.llm.prefix_tree import DoubleArray, prefix_tree


def by_dictionary(conversations):
    """Nodes of {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        children = sum(len(p) == len(path) + 1 for p in below)
        out.add((min(own), len(path), parent, len(own), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture
def make_turns(spark):
    """Builds turns, which are made up, with columns that clash on purpose."""

    def make(conversations):
        rows = [(c, i, r, t, 1, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
        random.Random(0).shuffle(rows)
        return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int, path string")

    return make


def made_up_conversations(seed, n):
    rng = random.Random(seed)
    texts = ["", "yes", "no  way\n", "tell me more", "tell me\x0bmore É"]
    draw = lambda: (rng.choice(["user", "assistant"]), rng.choice(texts))
    found = {}
    for c in rng.sample(range(-500, 50_000), n):
        start = rng.choice(list(found.values())) if found and rng.random() < 0.7 else []
        found[c] = start[: rng.randint(0, 6)] + [draw() for _ in range(rng.choice([0, 1, 3]))]
    return {c: t or [draw()] for c, t in found.items()}


def test_double_array_finds_every_child():
    rng = np.random.default_rng(1)
    tree, known, level = DoubleArray(), {}, np.zeros(1, np.int64)
    for _ in range(5):
        parents = np.repeat(level, rng.integers(1, 6, len(level)))
        turns = np.concatenate([rng.choice(40, int(n), replace=False) for n in np.unique(parents, return_counts=True)[1]])
        parents = np.sort(parents)
        tree.add(parents, turns)
        slots = tree.child(parents, turns)
        assert not set(slots.tolist()) & set(known)
        known |= dict.fromkeys(slots.tolist())
        level = np.sort(slots)
    assert len(tree.check) < 3 * len(known) + 80


@pytest.mark.parametrize(("seed", "batch"), [(1, 10_000), (2, 7), (3, 1)])
def test_matches_dictionary(spark, make_turns, seed, batch):
    conversations = made_up_conversations(seed, 120)
    conversations[60_001] = [("user", "on and on")] * 90
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in prefix_tree(make_turns(conversations)).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got)) and set(got) == by_dictionary(conversations)


def test_odd_tables(spark, make_turns):
    schema = "conv_id bigint, turn int, role string, text string"
    assert prefix_tree(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, 1, "", ""), (2, 0, "user", "a"), (None, 1, "user", "b"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    ids = spark.createDataFrame([(1,), (9,), (None,)], "conv_id int")
    got = {tuple(r) for r in prefix_tree(spark.createDataFrame(rows, schema), ids).collect()}
    first = ("user", "a")
    assert got == by_dictionary({1: [first, ("", "")], 2: [first, ("", "")], 3: [first, first], 9: []})
