"""The corpus pipeline on normal, odd and empty tables. The small tables are made up for the test."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from tracelens.llm.storage import read_corpus


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_documents_only_get_fewer(spark, data_dir, dataset):
    root = str(data_dir / dataset)
    docs = read_corpus(spark, root, "documents")
    left = corpus_pipeline.run(spark, root)
    assert left.columns == [*docs.columns, "token_ids"]
    assert 0.3 * docs.count() < left.count() < docs.count()
    # What is left is unchanged, and each text is there once.
    assert left.drop("token_ids").exceptAll(docs).count() == 0
    texts = [(r.text or "").lower() for r in left.where("doc_id is not null").select("text").collect()]
    assert len(texts) == len(set(texts))


def test_empty_tables(spark, data_dir):
    root = tempfile.mkdtemp(prefix="tracelens-corpus-")
    for name in ("documents", "labels", "benchmark"):
        read_corpus(spark, str(data_dir / "sf0.001"), name).limit(0).write.parquet(f"{root}/{name}.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
