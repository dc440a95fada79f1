"""Exact duplicates against a plain dictionary, with and without digest collisions."""

from __future__ import annotations

import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from tracelens.llm.exact_dedup import deliver, exact_duplicates, remember, sha256, without_exact_duplicates

ROWS = [(1, "Same Text"), (2, "same text"), (9, "SAME TEXT"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "x" * 50_000), (8, "X" * 50_000), (10, "alone")]


def by_length(text):
    """A digest that many different texts share."""
    return F.encode(F.length(text).cast("string"), "utf-8")


def expected(rows):
    fold = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(fold(t), []).append(i)
    return {
        i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }


@pytest.mark.parametrize("digest", [sha256, by_length])
def test_matches_a_dictionary(make_docs, digest):
    got = exact_duplicates(make_docs(ROWS), digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected(ROWS)
    assert len(got) == len(ROWS)


def test_later_deliveries_meet_the_remembered_texts(spark, make_docs):
    folder = tempfile.mkdtemp(prefix="tracelens-dedup-") + "/run"
    deliver(make_docs([(1, "a"), (2, "b")]), folder)
    remember(spark, folder)
    deliver(make_docs([(3, "A"), (4, "c")]), folder)
    remember(spark, folder)
    state = remember(spark, folder)
    assert sorted((r.copies, r.keep_id) for r in state.collect()) == [(1, 2), (1, 4), (2, 3)]


@pytest.mark.parametrize("from_files", [False, True])
@pytest.mark.parametrize("digest", [sha256, by_length])
def test_hits_are_compared_with_texts_of_earlier_deliveries(spark, make_docs, digest, from_files):
    folder = tempfile.mkdtemp(prefix="tracelens dedup-")

    def delivered(name, rows):
        docs = make_docs(rows)
        if from_files:
            docs.write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
        got = exact_duplicates(docs, f"{folder}/run", digest).collect()
        return sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got)

    whole = lambda rows: sorted((i or 0, *v) for i, v in expected(rows).items())
    assert delivered("first", ROWS) == whole(ROWS)
    later = [(20, "ALONE"), (21, "other"), (22, "new text!"), (1, "Same Text")]
    assert delivered("second", later) == whole(ROWS + later[:3])
    assert delivered("third", later) == whole(ROWS + later[:3])


def test_odd_tables(make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
    repeated = make_docs([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, "A")])
    left = without_exact_duplicates(repeated)
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "c"), (2, "b"), (3, "A")]
    assert left.columns == repeated.columns


def test_a_unique_text_with_a_repeated_id_stays(make_docs):
    left = without_exact_duplicates(make_docs([(5, "unique text"), (5, "b"), (9, "B")]))
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(5, "unique text"), (9, "B")]
