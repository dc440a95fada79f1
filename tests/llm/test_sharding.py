"""Shard placement: proportions, movement on growth, gapless slots, odd rows."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tracelens.llm.sharding import Tree, assign_shards, shard_of


def test_columns_and_slots(make_docs):
    rows = [(i, "é" * (i % 50)) for i in range(3000)] + [(5000, None), (5001, ""), (None, "q"), (None, None), (7, "é" * 7)]
    got = assign_shards(make_docs(rows), Tree.even(2, 3, 4), rows_per_block=20).collect()
    assert len(got) == len(rows)
    text = dict(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        if r.doc_id is not None:
            raw = (text[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32, r.law) == (len(raw) + 8, zlib.crc32(raw), "key")
        assert r.grown_shard in (r.shard, 24)
    assert set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(make_docs([]), Tree.even(2, 3, 4)).count() == 0


def test_weights_and_confined_movement(spark):
    before = Tree((((1.0, 3.0), (2.0,)), ((2.0, 2.0),)))
    after = Tree((((1.0, 3.0), (2.0,)), ((2.0, 6.0),)))
    n = 40_000
    rows = spark.range(n).select(shard_of(F.col("id"), before).alias("a"), shard_of(F.col("id"), after).alias("b")).collect()
    share = Counter(r.a for r in rows)
    assert all(abs(share[s] / n - w / 10) < 0.01 for s, w in enumerate([1, 3, 2, 2, 2]))
    moved = {(r.a, r.b) for r in rows if r.a != r.b}
    # Only the second region gained weight: nothing moves within or into the first one.
    assert moved and all(b in (3, 4) for _, b in moved)
