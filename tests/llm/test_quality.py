"""The byte network on made-up texts, and held-out accuracy on labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tracelens.llm.quality import accepted, learn_quality, score_documents
from tracelens.llm.quality_model import CHUNK, DEPTH, OVERLAP, STEP, WIDTH, ByteNetwork, chunks, train
from tracelens.llm.storage import read_corpus


def test_chunks_cover_every_stretch():
    for n in (0, 1, OVERLAP, CHUNK, CHUNK + OVERLAP, CHUNK + OVERLAP + 1, 1000):
        text = bytes(1 + i % 250 for i in range(n))
        rows = chunks(text)
        assert b"".join(r[:CHUNK].tobytes() for r in rows[:-1]) + rows[-1].tobytes().rstrip(b"\0") == text


def plain_score(net: ByteNetwork, text: bytes) -> float:
    """The network as loops over chunks, windows and filters."""
    text += bytes(-(len(text) - OVERLAP) % CHUNK if len(text) > OVERLAP else CHUNK + OVERLAP - len(text))
    starts = range(0, len(text) - OVERLAP, CHUNK)
    total = np.zeros(len(net.weights))
    for start in starts:
        for f in range(len(net.weights)):
            seen = [
                sum(net.vectors[text[w + k]] @ net.filters[k * DEPTH : (k + 1) * DEPTH, f] for k in range(WIDTH))
                for w in range(start, start + CHUNK + OVERLAP - WIDTH + 1, STEP)
            ]
            total[f] += max(0.0, max(seen) + net.offsets[f])
    return 1 / (1 + np.exp(-(total / len(starts) @ net.weights + net.bias)))


def test_scores_match_plain_loops_and_see_letters():
    # Made-up texts that differ only in which small letters they have.
    rng = np.random.default_rng(2)
    words = lambda letters: " ".join("".join(rng.choice(list(letters), 4)) for _ in range(60)).encode()
    texts = [words("aeinst" if i % 2 else "qxzjvk") for i in range(160)]
    net = train(texts, np.arange(160) % 2)
    samples = [words("aeinst"), words("qxzjvk"), b"", b"short", words("aeinst") * 40]
    scores = net.scores(samples)
    assert np.allclose(scores, [plain_score(net, t) for t in samples], atol=1e-4)
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[4] > 0.9


def test_held_out_accuracy(spark, data_dir):
    root = str(data_dir / "sf0.1")
    docs, labels = read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels")
    model = learn_quality(docs, labels)
    rows = score_documents(docs, model).join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    good = np.array([r.quality for r in rows]) == 1
    said = np.array([r.predicted for r in rows]) == 1
    assert said[good].mean() > 0.98 and said[~good].mean() < 0.12


def test_odd_tables(spark, make_docs):
    # Made-up noise and made-up clean text.
    rows = [(i, "#$%& !!@@ ##$$ " * 9 if i % 2 else "the small dog ran home and slept. " * 9) for i in range(200)]
    docs = make_docs(rows + [(900, None), (901, ""), (None, "plain words here"), (5, rows[5][1]), (902, "a very long text " * 60_000)])
    labels = spark.createDataFrame([*((i, 1 - i % 2, 0) for i in range(200)), (3, None, 1), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    model = learn_quality(docs, labels, max_rows=100)
    got = score_documents(docs, model).collect()
    assert len(got) == 205 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert all(r.predicted == 1 - r.doc_id % 2 for r in got if r.doc_id is not None and r.doc_id < 200)
    kept = accepted(docs, model)
    assert kept.columns == docs.columns and kept.where(F.col("doc_id") % 2 == 0).count() >= 100
    empty = learn_quality(make_docs([]), labels)
    assert [r.score for r in score_documents(make_docs([(1, "x")]), empty).collect()] == [0.5]
    assert score_documents(make_docs([]), model).count() == 0
