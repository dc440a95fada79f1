"""SimHash groups against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tracelens.llm import simhash
from tracelens.llm.simhash import covering_masks, fingerprint, simhash_components
from tracelens.llm.storage import stored


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Label of each (id, fingerprint) row, by repeated merging over all pairs."""
    label = {p: min(i for i, q in prints if q == p) for _, p in prints}
    while True:
        new = {p: min(v for q, v in label.items() if (p ^ q).bit_count() <= 3) for p in label}
        if new == label:
            return {i: label[p] for i, p in prints}
        label = new


def test_some_mask_avoids_any_three_bits():
    masks = covering_masks(list(range(64)))
    assert len(masks) == 15 and all(30 <= m.bit_count() <= 36 for m in masks)
    for bits in combinations(range(64), 3):
        differing = sum(1 << b for b in bits)
        assert any(m & differing == 0 for m in masks)


def test_fingerprint_equals_plain_version():
    rng = random.Random(1)
    texts = ["", " \n", "One", "one TWO", "É b\x0bc d e", "a b c " * 50, "x" * 1000]
    texts += [" ".join(rng.choice(["aa", "Bb", "cç", "漢字"]) for _ in range(rng.randint(3, 90))) for _ in range(30)]
    assert [fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def made_up_copies(seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 60, 300]))]
        for _ in range(rng.randint(1, 25)):
            text = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                text[rng.randrange(len(text))] = f"w{rng.randrange(500)}"
            rows.append((len(rows) + 10, " ".join(text)))
    return rows


@pytest.mark.parametrize("bucket", [2000, 2])
def test_matches_all_pairs(make_docs, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rows = made_up_copies(bucket)
    rows += [(1, None), (2, ""), (3, "\t"), (4, rows[0][1].upper()), (5, "very long text " * 40_000)]
    rng = random.Random(3)
    rng.shuffle(rows)
    prints = [(i, plain_fingerprint(t) if len(t or "") < 10_000 else fingerprint(t.encode())) for i, t in rows]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(make_docs(rows)).collect()}
    label = components(prints)
    assert got == {i: (f"{p:016x}", label[i]) for i, p in prints}


def test_dense_fingerprints_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 5)
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    bits = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for _ in range(300)}
    rows = [(i, b) for i, b in enumerate(bits)]
    frame = spark.createDataFrame([(simhash._signed(b),) for b in bits], "bits bigint")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.fingerprint_links(frame).collect()]
    label = {b: b for b in bits}
    for a, b in links * 20:
        label[a] = label[b] = min(label[a], label[b])
    expected = components(rows)
    groups = lambda of: {frozenset(b for b in bits if of(b) == g) for g in map(of, bits)}
    by_bits = {b: expected[i] for i, b in rows}
    assert groups(label.get) == groups(by_bits.get)


def test_buckets_are_never_broadcast(spark):
    # There are 15 times as many rows in buckets as fingerprints in the file, which Spark does not expect.
    frame = stored(spark.createDataFrame([(b,) for b in range(50)], "bits bigint"), "fingerprints")
    assert "Broadcast" not in simhash.fingerprint_links(frame)._jdf.queryExecution().executedPlan().toString()


def test_odd_tables(make_docs):
    assert simhash_components(make_docs([])).count() == 0
    docs = make_docs([(7, "a b c d"), (7, "a b c d"), (None, "A b  c d"), (None, "alone here now")])
    got = sorted(((r.doc_id or 0, r.component_id) for r in simhash_components(docs).collect()), key=str)
    assert got == [(0, 7), (0, None), (7, 7), (7, 7)]
