"""Similarity join of documents on the Jaccard index of their word shingles.

1. Every text gets MinHash values and a digest; equal texts form one class, and only one
   document stands for it from here on.
2. Bands of MinHash values bring similar texts together. Within a band's bucket, pairs are
   compared a few values at a time and dropped once it has become improbable (Bayesian
   posterior under a uniform prior) that they reach the threshold.
3. The pairs left connect texts to clusters. In each cluster the shingle sets themselves are
   compared, for all pairs, so that only true links count.

Buckets and clusters of any size are split into blocks, and pairs of blocks are compared in
tasks of their own. Tasks return counts and one link per text, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.shingles import folded, shingle_hashes
from tracelens.llm.storage import stored
from tracelens.operators.graph import connected_components

THRESHOLD = 0.8
BANDS, ROWS = 24, 4  # a pair at the threshold shares a bucket but for 3 in a million
VALUES = BANDS * ROWS
TOLERANCE = 1e-6
STEP = 16
BLOCK_TEXTS, BLOCK_WORDS = 1000, 1_000_000
FACTORS = np.random.default_rng(20).integers(0, 2**63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which a pair goes on.

    With m of n values equal and a uniform prior, the posterior probability that the
    similarity reaches t is that of at most m successes in n + 1 trials of probability t.
    """
    need = {}
    for n in range(STEP, VALUES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        need[n] = m
    return need


def minhash(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """16-bit MinHash values (text, value) and the number of shingles of each text."""
    hashes, counts = shingle_hashes(texts)
    values = np.zeros((len(texts), VALUES), np.uint16)
    filled = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[filled]
    for k, factor in enumerate(FACTORS if len(filled) else []):
        lowest = np.minimum.reduceat(hashes * factor, starts)
        values[filled, k] = (lowest * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)
    return values, counts


def _portions(texts: list, most: int = 4_000_000) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [folded(t.as_py()) for t in batch.column(1)]
        for part in _portions(texts):
            own = texts[part]
            values, counts = minhash(own)
            digests = [hashlib.blake2b(b" ".join(t.split()), digest_size=16).digest() for t in own]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[part],
                    pa.array(digests, pa.binary()),
                    pa.array(counts, pa.int64()),
                    pa.array([v.tobytes() if n else None for v, n in zip(values, counts)], pa.binary()),
                ],
                ["doc_id", "digest", "shingles", "sketch"],
            )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroups sorted batches so that no group of equal ``key`` is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest


class Links:
    """Disjoint sets over positions; a set is known by its lowest position."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        apart = self.root[a] != self.root[b]
        for x, y in zip(a[apart].tolist(), b[apart].tolist()):
            x, y = self._find(x), self._find(y)
            self.root[max(x, y)] = min(x, y)
        while not np.array_equal(up := self.root[self.root], self.root):
            self.root = up

    def _find(self, x: int) -> int:
        while self.root[x] != x:
            x = self.root[x]
        return x


def likely_links(groups: np.ndarray, values: np.ndarray, need: dict[int, int]) -> np.ndarray:
    """For each row, the first row of its group that it is linked to by pairs likely to be similar."""
    links, n = Links(len(groups)), len(groups)
    left, distance = np.arange(n), 0
    while len(left):
        distance += 1
        left = left[left + distance < n]
        left = left[groups[left] == groups[left + distance]]
        # Pairs already linked through others add nothing.
        a = left[links.root[left] != links.root[left + distance]]
        matches = np.zeros(len(a), int)
        for seen, least in need.items():
            matches += (values[a, seen - STEP : seen] == values[a + distance, seen - STEP : seen]).sum(1)
            a, matches = a[matches >= least], matches[matches >= least]
        links.join(a, a + distance)
    return links.root


def _prune(need: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            values = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, VALUES)
            root = likely_links(table["task"].to_numpy(), values, need)
            text = table["text_id"].to_numpy()
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(text[linked]), pa.array(text[root[linked]])], ["a", "b"])

    return run


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # the rest adds to no intersection
    item, owner = (np.cumsum(shared) - 1)[item][shared[item]], owner[shared[item]]
    order = np.argsort(item, kind="stable")
    item, owner = item[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(shared.sum()), columns):
        part = slice(*np.searchsorted(item, [start, start + columns]))
        table = np.zeros((len(sets), columns), np.float32)
        table[owner[part], item[part] - start] = 1
        total += table @ table.T
    return total


def _verify(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            keys = table["task"].to_numpy()
            out = [[], [], []]
            for group in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1):
                rows = table.slice(int(group[0]), len(group))
                # Rows that repeat an id count once.
                ids, first = np.unique(rows["text_id"].to_numpy(), return_index=True)
                sets = [np.unique(shingle_hashes([folded(rows["text"][int(i)].as_py())])[0]) for i in first]
                size = np.array([len(s) for s in sets])
                common = overlaps(sets)
                similar = common >= threshold * (size[:, None] + size - common) - 1e-9
                block, cross = rows["block"].to_numpy()[first], rows["lower"][0].as_py() != rows["upper"][0].as_py()
                if cross:  # pairs within a block are another task's
                    similar &= block[:, None] != block
                np.fill_diagonal(similar, False)
                links = Links(len(ids))
                for i in range(len(ids)):
                    others = np.flatnonzero(similar[i])
                    links.join(np.full(len(others), i), others)
                for column, values in zip(out, (ids, similar.sum(1), ids[links.root])):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in out], ["text_id", "links", "linked"])

    return run


def _in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Sends every row of a group to one task per pair of blocks that its block is part of."""
    return (
        rows.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumn("lower", F.least("block", "other"))
        .withColumn("upper", F.greatest("block", "other"))
        .withColumn("task", F.xxhash64(key, "lower", "upper"))
        .drop("blocks", "other")
    )


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its class of near duplicates.

    Two texts are linked when the Jaccard index of their sets of five-word shingles is at least
    ``threshold``; classes are connected through links and known by their smallest ``doc_id``.
    Texts that differ in case or white space only are equal; null and blank texts are equal to
    each other. Rows that repeat an id count once in ``links``. Rows without an id join the
    class of an equal text, else have no class. An empty table gives an empty result; extra
    columns are ignored.

    Returns doc_id, text_id (smallest id with an equal text), class_id, links (number of other
    texts linked to this one).
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(rows.mapInArrow(_sketch, "doc_id bigint, digest binary, shingles bigint, sketch binary"), "sketches")
    texts = stored(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.max("shingles").alias("shingles"), F.max("sketch").alias("sketch")),
        "texts",
    )

    width = 2 * ROWS
    band = lambda b: F.xxhash64(b, F.substring(F.col("sketch"), b * width + 1, F.lit(width)))
    compared = texts.where("text_id is not null and sketch is not null")
    keys = compared.select("text_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    meetings = _in_blocks(keys.join(shared.hint("merge"), "bucket"), "bucket", F.ceil(F.col("n") / BLOCK_TEXTS)).select("text_id", "task")
    likely = (
        meetings.join(compared.select("text_id", "sketch"), "text_id")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_prune(least_matches(threshold)), "a bigint, b bigint")
    )

    clusters = connected_components(likely, "a", "b").withColumnRenamed("node", "text_id")
    sized = clusters.join(compared.select("text_id", "shingles"), "text_id")
    size = sized.groupBy("component").agg(F.count("*").alias("n"), F.sum("shingles").alias("words"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("words") / BLOCK_WORDS))
    tasks = _in_blocks(clusters.join(size, "component"), "component", blocks).select("text_id", "task", "block", "lower", "upper")
    found = stored(
        rows.withColumnRenamed("doc_id", "text_id")
        .join(tasks, "text_id")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_verify(threshold), "text_id bigint, links bigint, linked bigint"),
        "links",
    )
    classes = connected_components(found, "text_id", "linked").select(F.col("node").alias("text_id"), F.col("component").alias("class_id"))
    links = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    return (
        sketches.select("doc_id", "digest")
        .join(texts.select("digest", "text_id"), "digest")
        .join(links.join(classes, "text_id", "left"), "text_id", "left")
        .select("doc_id", "text_id", F.coalesce("class_id", "text_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the document of smallest id of every class.

    Rows without an id stay, and so do rows that share one, as it doesn't say which text is meant.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    dropped = near_duplicates(docs, threshold).where("doc_id != class_id").select("doc_id").join(shared, "doc_id", "left_anti")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
