"""Token counts of the sections of a document, from one encoding of the whole.

Encoding sections one by one gives other tokens than encoding the document, because words and
runs of white space can cross a border. So the whole is encoded once, every token is mapped to
its span, and the spans are joined to the sections by position. A token that crosses a border
counts for the section that holds its first byte; the counts thus add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space that another character follows is one word but for its last character. The
# pattern engine fails on very long runs, so these are cut out before it sees the text.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def load(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Encoder and the byte length of every token, from a file of ranked tokens."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, with white space of any length."""
    tokens, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += encoding.encode_ordinary(text[at : run.start()])
        tokens += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])


def attribute(sections: list[str], path: str) -> np.ndarray:
    """Tokens of the joined sections, counted by the section in which each begins."""
    encoding, lengths = load(path)
    tokens = np.array(encode(encoding, "".join(sections)), np.int64)
    starts = np.cumsum(lengths[tokens]) - lengths[tokens]
    ends = np.cumsum([len(s.encode()) for s in sections])
    # The first section that ends after the token's start; empty sections get none.
    return np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(sections))


def lines(text: str = "text") -> Column:
    """A text's lines as sections, each with its line break; null counts as empty."""
    return F.split(F.coalesce(F.col(text), F.lit("")), r"(?<=\n)(?!\z)")


def section_tokens(rows: DataFrame, key: str, sections: Column, path: str) -> DataFrame:
    """One row per section: ``key``, section (from 0), start_char, end_char, n_tokens.

    ``sections`` is an array of strings that make up the document when joined; null sections
    count as empty, and a row without sections gives no result. Rows are independent, so
    repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [[s or "" for s in row or []] for row in part.column(1).to_pylist()]
                sizes = [len(t) for t in texts]
                counts = [attribute(t, path) for t in texts if t]
                ends = [np.cumsum([len(s) for s in t]) for t in texts if t]
                starts = [np.concatenate(([0], e[:-1])) for e in ends]
                flat = lambda xs: pa.array(np.concatenate(xs) if xs else [], pa.int64())
                owner = part.column(0).take(pa.array(np.repeat(np.arange(len(texts)), sizes), pa.int64()))
                numbers = flat([np.arange(n) for n in sizes if n])
                yield pa.RecordBatch.from_arrays(
                    [owner, numbers, flat(starts), flat(ends), flat(counts)],
                    [key, "section", "start_char", "end_char", "n_tokens"],
                )

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, sections.alias("sections")).mapInArrow(
        run, f"`{key}` {kind}, section bigint, start_char bigint, end_char bigint, n_tokens bigint"
    )


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
