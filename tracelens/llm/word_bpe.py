"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

Merging pairs one by one costs more the longer a word is. Instead, an Aho-Corasick automaton
finds every token in a word in one pass, and the encoder takes the longest token at each
position that may follow the one before it. Whether two tokens may stand side by side depends
on the pair alone: they may unless the merge rules would have joined pieces across their
border first. The outcome equals that of the merge rules.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vocabularies are applied with the letters and numbers of Unicode 16. Later versions add these ranges.
LATER = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2\U00016ff3"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    r"\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    r"\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    r"\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# Lower case of the capitals that Unicode 16 and 17 added; Python may not know them yet.
CAPITALS = (
    {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B}
    | {c: c + 0x20 for c in range(0x10D50, 0x10D66)}
    | {c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}
)
WORDS = regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}--[{LATER}]]+|[\p{{N}}--[{LATER}]]|[[^\p{{White_Space}}\p{{L}}\p{{N}}]||[{LATER}]]+")
SEPARATORS = regex.compile("[\x1c-\x1f]")
END = "\0"  # marks a word's end inside the automaton; no mapped byte is this character
WORD_CACHE = 500_000


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable in Latin-1, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe(dict):
    """Encoder and decoder for a BPE vocabulary with word ends, read from a tokenizer file.

    As a mapping it gives the token ids of text without white space as 32-bit integers; a piece
    of text is encoded when first asked for.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.symbols = dict(enumerate(_byte_symbols()))
        self.texts = {i: t.removesuffix("</w>") + END * t.endswith("</w>") for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # For merge products: their rank and halves. For pairs: the rank of their merge.
        self.halves: dict[int, tuple[int, int, int]] = {}
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            pair = vocab[a], vocab[b]
            self.ranks[pair] = rank
            self.halves.setdefault(vocab[a + b], (rank, *pair))
        self.automaton = ahocorasick.Automaton()
        base = {s for x in self.symbols.values() for s in (x, x + "</w>")}
        for text, i in vocab.items():
            if i in self.halves or text in base:
                self.automaton.add_word(self.texts[i], (len(self.texts[i]), i))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        # Decoding joins the vocabulary's own spellings by spaces.
        spelled = {**{i: t for t, i in vocab.items()}, **{i: t for t, i in self.special.items()}}
        pieces = [(spelled.get(i, "") + " ").encode() for i in range(max(spelled) + 1)]
        self.spelling = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.cumsum([0, *map(len, pieces)])

    def _side(self, token: int, half: int) -> list[tuple[int, float]]:
        """Pieces that stood at one end of ``token`` while it grew, with the rank that absorbed each."""
        pieces, absorbed = [], float("inf")
        while True:
            pieces.append((token, absorbed))
            if token not in self.halves:
                return pieces
            absorbed, token = self.halves[token][0], self.halves[token][half]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two tokens leaves exactly these two."""
        for a, a_gone in self._side(left, 2):
            for b, b_gone in self._side(right, 1):
                rank = self.ranks.get((a, b))
                # Of equal merges the leftmost comes first.
                if rank is not None and rank < a_gone and rank <= b_gone:
                    return False
        return True

    def tokens(self, word: str) -> list[int]:
        """Token ids of one word, given as UTF-8 text."""
        text = word.encode().decode("latin-1").translate(self.symbols) + END
        n = len(text)
        choices: list[list[tuple[int, int]]] = [[] for _ in range(n + 1)]
        for last, (length, token) in self.automaton.iter(text):
            choices[last + 1 - length].append((last + 1, token))  # the longest ends up last
        compatible = self.compatible
        # A stretch from the word's start has one encoding only, so no position is entered twice
        # and its choices can be used up.
        path, at, position, before = [], [], 0, None
        while position < n - 1:
            options = choices[position]
            while options:
                end, token = options.pop()
                if end == n - 1 or not (end == n or choices[end]):
                    continue
                if before is not None:
                    fits = compatible.get((before, token))
                    if fits is None:
                        fits = compatible[before, token] = self.may_follow(before, token)
                    if not fits:
                        continue
                path.append(token)
                at.append(position)
                position, before = end, token
                break
            else:
                position = at.pop()
                path.pop()
                before = path[-1] if path else None
        return path

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        words = WORDS.findall(chunk if chunk.isascii() else chunk.translate(CAPITALS))
        if words == [chunk]:
            ids = array("I", self.tokens(chunk)).tobytes()
        else:
            ids = b"".join([self[w] for w in words])
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            parts = self.special_pattern.split(text)
            return b"".join(
                np.array([self.special[p]], "<u4").tobytes() if p in self.special else self._plain(p) for p in parts
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        # Lower case is taken character by character, so a final sigma stays a plain one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # No word holds white space. These separators alone are white space to split() only.
        chunks = WORDS.findall(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        """The decoded text in UTF-8: each token's bytes are copied from the offset table."""
        tokens = np.frombuffer(ids, "<u4")
        starts, ends = self.offsets[tokens], self.offsets[tokens + 1]
        lengths = ends - starts
        shift = starts - np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(tokens) else starts
        return self.spelling[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()[:-1]


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The vocabulary at ``path``, loaded once per Python process."""
    return WordBpe(path)


def _digests(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            counts, ids, decoded = array("q"), [], []
            for text in batch.column(1):
                encoded = bpe.encode(text.as_py() or "")
                counts.append(len(encoded) // 4)
                ids.append(hashlib.sha256(encoded).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(encoded)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encodes and decodes every whole text; digests of both stand for the results.

    Null and empty texts have no tokens. Rows are independent of each other, so repeated rows,
    rows without an id and extra columns change nothing. Returns doc_id, n_tokens, ids_sha256,
    decoded_sha256.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(_digests(path), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _encoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            ids = [np.frombuffer(bpe.encode(t.as_py() or ""), "<u4").astype(np.int32) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32()))], [*batch.schema.names, "token_ids"]
            )

    return run


def with_token_ids(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with a further column ``token_ids`` (replacing one of that name)."""
    rows = docs.drop("token_ids")
    return rows.mapInArrow(_encoded(path), rows.withColumn("token_ids", F.lit(None).cast("array<int>")).schema)


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
