"""Ranked lexical search: the documents that fit each item of a query table best.

A document's score for an item sums, over the item's terms, the term's weight times its
impact, which grows with its occurrences and falls with the document's length.

Items and documents are searched as two trees. A node holds, for each term, the largest
value below it, so the product of an item node and a document node is a bound on the score of
every pair below them. Where the bound is less than the weakest of the best scores that each
item already has, all these pairs are passed over; nothing is lost by it. All values are
integers below 2**53, so products of matrices are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.llm.storage import stored

BEST = 10
BLOCK_CHARS = 200_000
PORTION = 4_000_000
CELLS = 4_000_000
FAN = 16
TERM_BYTES = [b for b in range(256) if b >= 0x80 or chr(b).isalnum()]
FOLD = bytes(ord(chr(b).lower()) if b < 0x80 and b in TERM_BYTES else b if b in TERM_BYTES else ord(" ") for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in portions: runs of ASCII letters (in lower case), digits and
    all characters beyond ASCII."""
    start = 0
    while start < len(text):
        end = start + PORTION
        while end < len(text) and FOLD[text[end]] != ord(" "):
            end += 1
        yield text[start:end].translate(FOLD).split()
        start = end


class Items:
    """A block of items and the terms they consist of."""

    def __init__(self, rows: list[tuple[int | None, list[str]]]) -> None:
        self.names = [name for name, _ in rows]
        own = [{t for text in texts for part in terms(text.encode()) for t in part} for _, texts in rows]
        self.terms = sorted(set().union(*own))
        self.index = {t: i for i, t in enumerate(self.terms)}
        self.holds = np.zeros((len(rows), len(self.terms)))
        for i, found in enumerate(own):
            self.holds[i, [self.index[t] for t in found]] = 1

    def vectors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document the number of its terms, and which terms of the items it holds how often."""
        known = self.index.__contains__
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                size, counts = 0, Counter()
                for part in terms(text.as_py() or b""):
                    size += len(part)
                    counts.update(filter(known, part))
                sizes.append(size)
                found.append(counts)
            places = [[self.index[t] for t in counts] for counts in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(places, pa.list_(pa.int32())),
                    pa.array([list(counts.values()) for counts in found], pa.list_(pa.int64())),
                ],
                ["doc_id", "size", "terms", "counts"],
            )


def maxima(values: np.ndarray) -> np.ndarray:
    """One row for each FAN rows: their largest value in every column."""
    return np.maximum.reduceat(values, np.arange(0, len(values), FAN))


class Search:
    """The best documents for each item among those seen so far."""

    def __init__(self, weights: np.ndarray, best: int) -> None:
        # Items with the same heaviest term are neighbours, so that nodes have low maxima.
        self.order = np.argsort(weights.argmax(1) if weights.size else np.zeros(len(weights)), kind="stable")
        self.weights = weights[self.order]
        self.nodes = maxima(self.weights)
        self.most = best
        self.best: list[list[tuple]] = [[] for _ in weights]
        self.weakest = np.ones(len(weights))

    def add(self, ids: list[int | None], impacts: np.ndarray) -> None:
        """Searches documents given by their terms' impacts, one row each."""
        order = np.argsort((impacts * self.weights.max(0)).argmax(1), kind="stable")
        impacts = impacts[order]
        leaves = maxima(impacts)
        branches = maxima(leaves)
        bounds = self.nodes @ branches.T
        for branch in np.argsort(-bounds.max(0)):
            nodes = np.flatnonzero(bounds[:, branch] >= self._weakest_of_nodes())
            if not len(nodes):
                continue
            first = branch * FAN
            below = self.nodes[nodes] @ leaves[first : first + FAN].T
            for leaf in np.argsort(-below.max(0)):
                open_nodes = nodes[below[:, leaf] >= self._weakest_of_nodes()[nodes]]
                if not len(open_nodes):
                    continue
                items = (open_nodes[:, None] * FAN + np.arange(FAN)).ravel()
                items = items[items < len(self.weights)]
                items = items[self.weights[items] @ leaves[first + leaf] >= self.weakest[items]]
                start = (first + leaf) * FAN
                scores = self.weights[items] @ impacts[start : start + FAN].T
                for i, d in zip(*np.nonzero(scores >= self.weakest[items][:, None])):
                    self._keep(items[i], int(scores[i, d]), ids[order[start + d]])

    def _weakest_of_nodes(self) -> np.ndarray:
        return np.minimum.reduceat(self.weakest, np.arange(0, len(self.weakest), FAN))

    def _keep(self, item: int, score: int, doc_id: int | None) -> None:
        found = self.best[item]
        # Of equal scores the smallest id is best, and rows without an id are last.
        entry = (score, -math.inf if doc_id is None else -doc_id)
        if len(found) < self.most:
            heapq.heappush(found, entry)
        else:
            heapq.heappushpop(found, entry)
        if len(found) == self.most:
            self.weakest[item] = max(1, found[0][0])

    def results(self) -> pa.RecordBatch:
        rows = [(self.order[i], None if d == -math.inf else -d, s) for i, found in enumerate(self.best) for s, d in found]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["item", "doc_id", "score"])


def _search(weights: np.ndarray, best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(weights, best)
        portion = max(FAN, CELLS // max(1, weights.shape[1]))
        for batch in batches:
            for start in range(0, batch.num_rows, portion):
                part = batch.slice(start, portion)
                places, counts = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy()
                owner = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                length = part["length"].to_numpy()[owner]
                impacts = np.zeros((part.num_rows, weights.shape[1]))
                impacts[owner, places] = 1_000_000_000 * counts // (1000 * counts + 8 * length)
                search.add(part["doc_id"].to_pylist(), impacts)
        yield search.results()

    return run


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[Items]:
    """The items in blocks of about ``block_chars`` characters, small enough to send to every
    executor; only one block at a time is held."""
    known = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = (known.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for b in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b)
        rows = part.groupBy("item_id").agg(F.collect_set("text").alias("texts")).collect()
        if rows:
            yield Items([(r.item_id, r.texts) for r in rows])


def search_block(docs: DataFrame, items: Items, best: int) -> DataFrame:
    """:func:`ranked_documents` for one block of items."""
    spark = docs.sparkSession
    vectors = stored(docs.mapInArrow(items.vectors, "doc_id bigint, size bigint, terms array<int>, counts array<bigint>"), "term-vectors")
    filled, total = vectors.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = [math.floor(1000 * math.log((2 * filled + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(items.terms))]
    length = F.expr(f"cast(10 + (90 * cast(size as decimal(20, 0)) * {filled}) div {total or 1} as bigint)")
    found = (
        vectors.where(F.size("terms") > 0)
        .select("doc_id", "terms", "counts", length.alias("length"))
        .mapInArrow(_search(items.holds * np.array(rarity), best), "item bigint, doc_id bigint, score bigint")
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = spark.createDataFrame(list(enumerate(items.names)), "item bigint, item_id bigint")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``best`` documents for each item, with scores above 0.

    A term's weight is floor(1000 * ln((2N + 2) / (2df + 1))), where N documents have terms and df
    hold this one. Its impact in a document is 10**9 * tf div (1000 * tf + 8m), with tf its
    occurrences and m = 10 + 90 * (terms of the document) * N div (terms of all).

    Each term of an item counts once; rows with the same item_id are one item. Null texts have no
    terms. Equal scores are ranked by ascending doc_id, rows without an id last; repeated
    documents are ranked each. Empty tables give an empty result; extra columns are ignored.

    Returns item_id, rank (from 1), doc_id, score.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # Written block by block, so that no more than one is held at a time.
    found = [stored(search_block(texts, block, best), "ranked") for block in item_blocks(items, block_chars)]
    result = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for part in found:
        result = result.unionByName(part)
    return result
