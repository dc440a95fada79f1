"""The backtracking encoder against the tokenizers library on the same vocabulary file."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tracelens.llm.word_bpe import load, token_digests, vocabulary, with_token_ids

ODD = [
    "", " \n\t ", "aaaaaaaaaaaaaaaaaaaaaaa", "hahahahahahaha ththththth", "It's I'll we've 'tis", "ΑΣ ΣΣ Σ", "İstanbul É é ß",
    "x<|endoftext|>y <|startoftext|><|endoftext|>", "</w> a</w>b <|end", "12345 ²½ ٣", "!!!???... ###$$$", "​﻿\x00\x1c\x85z", "日本語 한국어 😀👍🏽", "ing" * 3000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary())


def check(library, text):
    bpe = load(vocabulary())
    ids = library.encode(text, add_special_tokens=False).ids
    mine = bpe.encode(text)
    assert np.frombuffer(mine, "<u4").tolist() == ids
    assert bpe.decode(mine).decode() == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(library, text):
    check(library, text)


def test_every_character(library):
    bpe = load(vocabulary())
    characters = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 100_000):
        texts = [f"a{chr(c)}a" for c in characters[start : start + 100_000]]
        ids = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [t for t, i in zip(texts, ids) if bpe.encode(t) != i] == []


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(st.characters(exclude_categories=["Cs"]), max_size=60), st.text("aehintorsgwly' .", max_size=80)))
def test_generated_texts(library, text):
    check(library, text)


def test_tables(spark, make_docs, library):
    rows = [*enumerate(ODD), (99, None), (None, "a"), (3, ODD[3])]
    got = token_digests(make_docs(rows), vocabulary()).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            ids = library.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids
            assert r.n_tokens == len(ids)
            assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
            assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert token_digests(make_docs([]), vocabulary()).count() == 0
    wide = with_token_ids(make_docs(rows), vocabulary())
    assert {len(r.token_ids) for r in wide.where("doc_id = 3").collect()} == {len(library.encode(ODD[3], add_special_tokens=False).ids)}
