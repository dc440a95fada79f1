"""Section token counts against the spans that the tokenizers library reports."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelens.llm import token_counts
from tracelens.llm.token_counts import encode, lines, load, section_tokens, vocabulary

ROWS = [(1, "One line\n\n  then another\nlast"), (2, "ends with a break\n"), (3, None), (4, ""), (5, "é😀\n" * 400), (5, "\n\n\n"), (None, "a b\nc")]


def test_lines_of_documents(make_docs):
    got = section_tokens(make_docs(ROWS), "doc_id", lines(), vocabulary()).collect()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    want = []
    for i, text in ROWS:
        parts = (text or "").split("\n")
        parts = [p + "\n" for p in parts[:-1]] + ([parts[-1]] if parts[-1] or len(parts) == 1 else [])
        spans = library.encode(text or "", add_special_tokens=False).offsets
        at = 0
        for k, part in enumerate(parts):
            want.append((i, k, at, at + len(part), sum(at <= s < at + len(part) for s, _ in spans)))
            at += len(part)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_turns_and_empty_tables(spark, make_docs):
    talk = spark.createDataFrame([("c", ["user: hi", None, " there"]), ("d", None), ("e", [])], "conv string, turns array<string>")
    got = section_tokens(talk, "conv", F.col("turns"), vocabulary()).collect()
    assert [(r.conv, r.section, r.n_tokens) for r in got] == [("c", 0, 3), ("c", 1, 0), ("c", 2, 1)]
    assert section_tokens(make_docs([]), "doc_id", lines(), vocabulary()).count() == 0


def test_cutting_out_white_space_changes_nothing(monkeypatch):
    encoding, _ = load(vocabulary())
    texts = ["a" + s + e for s in (" " * 5, "\n\n \t\x85\u3000 ", " \n" * 9) for e in ("", "b", "7", "?", "  ")] + ["   x    y   "]
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("10000", "3")))
    assert [encode(encoding, t) for t in texts] == [encoding.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space(make_docs, space):
    got = section_tokens(make_docs([(1, "a" + space * 2_000_000 + "b")]), "doc_id", F.array("text"), vocabulary()).first()
    assert got.end_char == 2_000_002 and 3 <= got.n_tokens <= 2_000_002
