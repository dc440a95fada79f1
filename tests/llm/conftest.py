from __future__ import annotations

import pytest


@pytest.fixture
def make_docs(spark):
    """Builds a documents table from (doc_id, text) pairs, with columns that clash on purpose."""

    def make(rows):
        full = [(i, t, "en", "made up", None if t is None else len(t), 7, "x") for i, t in rows]
        return spark.createDataFrame(
            full, "doc_id bigint, text string, lang string, source string, n_chars bigint, shard int, digest string"
        )

    return make
