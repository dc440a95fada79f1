"""Benchmark passages in documents, found by greedy string tiling.

Test items are few and documents many, so the items travel to the documents, in blocks of
bounded size. A rolling (Karp-Rabin) hash over tokens finds every stretch that a document
shares with an item. Tiles are then laid greedily, the longest shared stretch first, and no
token is used twice. An item whose tokens are covered well enough counts as leaked, also when
its parts stand in another order. Short items must be covered nearly as a whole, since a stock
opening can make up half of them, and one or two words tell nothing unless a document has no others.

Tokens are words or, in scripts that put no spaces between words, characters. As several
characters make up a word there, each counts as a part of one.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_MATCH = 5  # shortest tile, in words
COVERAGE = 0.5  # share of a long item's words that makes it a leak
TELLING = 3  # an item with fewer words only leaks into a document that consists of it
NEARLY_ALL = 0.9  # the same for a short item
ENOUGH = 13  # so many shared words are no stock phrase, also where they are less than NEARLY_ALL
BASE = np.uint64(0x9E3779B97F4A7C15)
# Scripts without spaces: Chinese and Japanese; Thai, Lao, Burmese and Khmer.
IDEOGRAPHS = "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
LETTERS = "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u109f\u1780-\u17d3\u17d7\u17dc\u17dd\uaa60-\uaa7f"
UNSPACED = re.compile(f"[{IDEOGRAPHS}{LETTERS}]")
WORD = re.compile(r"\w+")
WORD_OR_CHARACTER = re.compile(rf"[{IDEOGRAPHS}{LETTERS}]|[^\W{IDEOGRAPHS}{LETTERS}]+")
PARTS = [(re.compile(f"[{IDEOGRAPHS}]"), 0.5), (re.compile(f"[{LETTERS}]"), 0.25)]


def words(text: str | None) -> list[str]:
    """The tokens of a text: words, and single characters of scripts without spaces."""
    text = (text or "").lower()
    return (WORD_OR_CHARACTER if UNSPACED.search(text) else WORD).findall(text)


def weight(token: str) -> float:
    """How much of a word a token stands for."""
    return next((part for script, part in PARTS if script.match(token)), 1.0)


def needed(item_words: float) -> float:
    """How many words of an item a document must share to hold it."""
    if item_words < MIN_MATCH:
        return item_words
    return max(COVERAGE * item_words, min(NEARLY_ALL * item_words, ENOUGH))


def _rolling(ids: np.ndarray, size: int) -> np.ndarray:
    """Hash of each stretch of ``size`` tokens."""
    n = len(ids) - size + 1
    value = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        value = value * BASE + ids[k : k + n].astype(np.uint64)
    return value


def tile(matches: list[tuple[int, int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Lays tiles greedily from maximal matches (length, start in item, start in document).

    ``weights`` has the part of a word that each token of the item stands for. A tile has at
    least MIN_MATCH words, or all of an item that has fewer.
    """
    before = np.concatenate(([0.0], np.cumsum(weights)))
    least = min(MIN_MATCH, before[-1])
    in_item, in_doc = np.zeros(len(weights), bool), set()
    queue = [(-n, i, d) for n, i, d in matches if before[i + n] - before[i] >= least]
    heapq.heapify(queue)
    tiles = []
    while queue:
        n, i, d = heapq.heappop(queue)
        n = -n
        free = [not in_item[i + k] and d + k not in in_doc for k in range(n)]
        if all(free):
            tiles.append((n, i, d))
            in_item[i : i + n] = True
            in_doc.update(range(d, d + n))
            # Without room for another tile, the other matches can't add anything.
            taken = np.flatnonzero(np.concatenate(([True], in_item, [True])))
            if np.diff(taken).max() <= MIN_MATCH:
                break
            continue
        # Partly covered by a longer tile: what is left returns to the queue.
        start = None
        for k, ok in enumerate([*free, False]):
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if before[i + k] - before[i + start] >= least:
                    heapq.heappush(queue, (start - k, i + start, d + start))
                start = None
    return tiles


class Items:
    """A block of test items, indexed by the hashes of their token stretches."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.vocabulary: dict[str, int] = {}
        self.names, self.texts, self.weights = [], [], []
        for name, text in items:
            if tokens := words(text):
                self.names.append(name)
                self.texts.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in tokens], np.int64))
                self.weights.append(np.array([weight(w) for w in tokens]))
        # Items with fewer than MIN_MATCH tokens are looked up as a whole.
        self.sizes = np.array([min(MIN_MATCH, len(t)) for t in self.texts], np.int64)
        self.indexes = [self._index(size) for size in np.unique(self.sizes).tolist()]

    def _index(self, size: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of ``size`` tokens, with the item and the place of each."""
        own = np.flatnonzero(self.sizes == size)
        hashes = [_rolling(self.texts[n], size) for n in own]
        seeds = np.concatenate(hashes)
        order = np.argsort(seeds, kind="stable")
        owner = np.repeat(own, [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        return size, seeds[order], owner[order], place[order]

    def leaks(self, text: str | None) -> list[tuple[int, float, list[tuple[int, int, int]]]]:
        """Items that ``text`` holds: id, covered share, tiles (length, start in item, start in text)."""
        ids = np.fromiter(map(self.vocabulary.get, found := words(text), [0] * len(found)), np.int64, len(found))
        return [leak for index in self.indexes for leak in self._search(ids, *index)]

    def _search(self, ids: np.ndarray, size: int, seeds: np.ndarray, owners: np.ndarray, places: np.ndarray) -> list[tuple]:
        hashes = _rolling(ids, size)
        left = np.searchsorted(seeds, hashes, "left")
        count = np.searchsorted(seeds, hashes, "right") - left
        if not count.any():
            return []
        doc = np.repeat(np.arange(len(hashes)), count)
        seed = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
        order = np.argsort(owners[seed], kind="stable")
        seed, doc = seed[order], doc[order]
        owner, place = owners[seed], places[seed]
        borders = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(owner)]
        result = []
        for start, end in zip(borders, borders[1:]):
            item = owner[start]
            if self.weights[item].sum() < TELLING and len(ids) > len(self.texts[item]):
                continue
            d, i, own, weights = doc[start:end], place[start:end], self.texts[item], self.weights[item]
            same = np.all([ids[d + k] == own[i + k] for k in range(size)], axis=0)
            d, i = d[same], i[same]
            # Tiles cover no more of the item than its seeds do.
            reached = np.zeros(len(own), bool)
            for k in range(size):
                reached[i + k] = True
            if weights[reached].sum() < needed(weights.sum()):
                continue
            # Seeds that follow each other on one diagonal make up one longer match.
            order = np.lexsort((d, d - i))
            d, i = d[order], i[order]
            breaks = np.flatnonzero((np.diff(d) != 1) | (np.diff(d - i) != 0)) + 1
            runs = [(len(r) + size - 1, int(i[r[0]]), int(d[r[0]])) for r in np.split(np.arange(len(d)), breaks) if len(r)]
            tiles = tile(runs, weights)
            covered = sum(float(weights[i : i + n].sum()) for n, i, _ in tiles)
            if covered >= needed(weights.sum()):
                result.append((self.names[item], covered / float(weights.sum()), tiles))
        return result


def item_blocks(benchmark: DataFrame, block_chars: int = 8_000_000) -> Iterator[Items]:
    """The test items in blocks of about ``block_chars`` characters, each small enough to send
    to every executor; one block at a time passes through the driver."""
    known = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    total = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    for b in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).distinct().collect()
        yield Items([(r.item_id, r.text) for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and test item that it holds.

    Words are compared without case and punctuation. An item with fewer than MIN_MATCH words
    must stand in the document as a whole, and with fewer than TELLING it must be the whole document. Null texts hold nothing, repeated documents are
    reported each, repeated items once. Returns doc_id, item_id, coverage (share of the item's
    words), tiles (in tokens). Empty tables give an empty result; extra columns are ignored.
    """
    schema = "doc_id bigint, item_id bigint, coverage double, tiles array<struct<length int, item_start int, doc_start int>>"

    def search(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    for name, share, tiles in items.leaks(text):
                        rows.append((doc_id, name, share, [{"length": n, "item_start": i, "doc_start": d} for n, i, d in tiles]))
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "tiles"])

        return run

    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = [texts.mapInPandas(search(items), schema) for items in item_blocks(benchmark)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item."""

    def clean(items: Items):
        @F.pandas_udf("boolean")
        def holds_none(texts: pd.Series) -> pd.Series:
            return pd.Series([not items.leaks(t) for t in texts], dtype=bool)

        return holds_none(F.col("text"))

    for items in item_blocks(benchmark):
        docs = docs.where(clean(items))
    return docs
