"""The tree of conversation beginnings: who shares which opening turns, and what sharing saves.

1. Turns become digests, and equal conversations one sequence with its number of members.
2. Sequences are dealt out in lexicographic order, so that a shard holds neighbours in the tree
   and has the same number of rows however popular an opening is.
3. Each shard packs its part of the tree into a double array: the child of node s by turn t is
   slot BASE[s] + t, and it exists if CHECK of that slot is s. The sequences are then walked
   through the array, and counts are added up from the leaves.
4. Nodes on the first and last path of a shard can go on in its neighbours. Their figures are
   sums over shards, as every sequence knows how much of its path the one before it has made.

A task holds 16 bytes for each turn of the conversations that it works on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.llm.skew import join_lookup
from tracelens.llm.storage import stored
from tracelens.sources.storage import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256(b"").hexdigest()
ID_BLOCK_BITS = 10
NODE = (
    "key binary, parent_key binary, conv_id bigint, parent_conv_id bigint, depth bigint, n_convs bigint,"
    " n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


class DoubleArray:
    """A tree over turn numbers in two arrays; the root is slot 0."""

    def __init__(self) -> None:
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, np.iinfo(np.int64).max)  # taken, but nobody's child
        self.end = 1  # behind the last slot taken

    def _reserve(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            more = max(more, len(self.check) // 2)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1)))

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Gives nodes their children; the children of a node stand together and are all there."""
        borders = np.flatnonzero(np.diff(parents, prepend=-1, append=-1))
        sizes = np.diff(borders)
        for i in np.flatnonzero(sizes > 1):
            part = slice(borders[i], borders[i + 1])
            self._place(int(parents[borders[i]]), np.sort(turns[part]))
        only = borders[:-1][sizes == 1]
        self._reserve(self.end + len(only))
        slots = np.flatnonzero(self.check[: self.end + len(only)] < 0)[: len(only)]
        self._take(parents[only], slots, turns[only])

    def _place(self, parent: int, turns: np.ndarray, tried: int = 256) -> None:
        """Fits several children between the slots taken, or behind them all."""
        span = turns - turns[0]
        self._reserve(self.end + int(span[-1]) + 1)
        free = np.flatnonzero(self.check[: self.end] < 0)[:tried]
        fits = np.flatnonzero((self.check[free[:, None] + span] < 0).all(1))
        first = free[fits[0]] if len(fits) else self.end
        self._take(parent, first + span, turns)

    def _take(self, parents: np.ndarray | int, slots: np.ndarray, turns: np.ndarray) -> None:
        self.check[slots] = parents
        self.base[parents] = (slots - turns)[0] if np.isscalar(parents) else slots - turns
        self.end = max(self.end, int(slots.max(initial=0)) + 1)

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        slots = self.base[nodes] + turns
        if not np.array_equal(self.check[slots], nodes):
            raise KeyError("no such child")
        return slots


def _dense(digests: pa.Array, depth: np.ndarray) -> np.ndarray:
    """Numbers turns by where they first occur, level by level, so that siblings have close numbers."""
    turns = digests.dictionary_encode().indices.to_numpy()
    _, first = np.unique(turns[np.argsort(depth, kind="stable")], return_index=True)
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    return number[turns]


def _shared(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _prefix_keys(path: list[bytes]) -> list[bytes]:
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in path:
        digest.update(turn)
        keys.append(digest.digest())
    return keys


def shard_nodes(rows: pa.Table, shared: int, follows: bool) -> pa.RecordBatch:
    """The nodes on the paths of ``rows``, which are distinct and in order.

    ``shared`` is the depth to which the first path was already there (-1: not even the root),
    ``follows`` whether the sequence before it ended there.
    """
    paths = rows["path"].combine_chunks()
    lengths = paths.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    turns = _dense(paths.flatten(), np.arange(lengths.sum()) - np.repeat(starts, lengths))
    words = rows["words"].combine_chunks().flatten().to_numpy()
    convs, members = rows["conv_id"].to_numpy(), rows["members"].to_numpy()

    tree, place = DoubleArray(), np.zeros(len(lengths), np.int64)
    made = np.zeros(len(lengths), np.int64)  # how much of its path the sequence before a row has made
    levels, figures = [np.zeros(1, np.int64)], [(convs.min(keepdims=True), members.sum(keepdims=True), np.zeros(1, np.int64))]
    first_path, last_path = [0], [0]
    active, depth = np.flatnonzero(lengths), 0
    while len(active):
        parents, own = place[active], turns[starts[active] + depth]
        differs = (np.diff(parents, prepend=-1) != 0) | (np.diff(own, prepend=-1) != 0)
        heads = np.flatnonzero(differs)
        made[active] += ~differs
        tree.add(parents[heads], own[heads])
        place[active] = tree.child(parents, own)
        levels.append(place[active[heads]])
        figures.append(
            (
                np.minimum.reduceat(convs[active], heads),
                np.add.reduceat(members[active], heads),
                words[starts[active[heads]] + depth],
            )
        )
        if active[0] == 0:
            first_path.append(int(place[0]))
        if active[-1] == len(lengths) - 1:
            last_path.append(int(place[-1]))
        depth += 1
        active = active[lengths[active] > depth]

    size = len(tree.check)
    conv, count, length, children, leaves, saved = np.zeros((6, size), np.int64)
    nodes = np.concatenate(levels)
    conv[nodes], count[nodes], length[nodes] = (np.concatenate(c) for c in zip(*figures))
    new = np.ones(size, np.int64)
    new[first_path[: shared + 1]] = 0
    saved[nodes] = (count[nodes] - new[nodes]) * length[nodes]
    # A sequence ends in a leaf unless the next one goes on from there.
    leaves[place] = 1
    leaves[place[:-1][made[1:] == lengths[:-1]]] = 0
    if follows:
        leaves[first_path[shared]] -= 1
    for level in reversed(levels[1:]):
        above = tree.check[level]
        np.add.at(children, above, new[level])
        np.add.at(leaves, above, leaves[level])
        np.add.at(saved, above, saved[level])

    keys = dict(zip(first_path[: shared + 1], _prefix_keys(rows["path"][0].as_py())))
    keys |= dict(zip(last_path, _prefix_keys(rows["path"][-1].as_py())))
    parents = tree.check[nodes[1:]]
    ends = dict(zip(place.tolist(), rows["ends"].to_pylist()))
    inner = [None if p in keys else c for p, c in zip(parents.tolist(), conv[parents].tolist())]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([keys.get(n) for n in nodes.tolist()], pa.binary()),
            pa.array([None, *(keys.get(p) for p in parents.tolist())], pa.binary()),
            pa.array(conv[nodes]),
            pa.array([None, *inner], pa.int64()),
            pa.array(np.repeat(np.arange(len(levels)), [len(level) for level in levels])),
            *(pa.array(x[nodes]) for x in (count, children, leaves, saved)),
            pa.array([ends.get(n) for n in nodes.tolist()], pa.string()),
        ],
        [column.split()[0] for column in NODE.split(", ")],
    )


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if last is None:
            shared, follows = rows["shared"][0].as_py(), rows["follows"][0].as_py()
        else:
            shared = _shared(last, rows["path"][0].as_py())
            follows = shared == len(last)
        last = rows["path"][-1].as_py()
        yield shard_nodes(rows, shared, follows)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, smallest id and digest of all ids of each sequence, from sorted blocks of ids."""
    names = ["a", "b", "members", "conv_id", "ends"]
    key, state = None, None

    def row():
        return [*key, state[0], state[1], state[2].hexdigest()]

    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
            text = ",".join(map(str, ids)).encode()
            if key == (a, b):
                state[0] += len(ids)
                state[2].update(b"," + text)
                continue
            if key is not None:
                done.append(row())
            key, state = (a, b), [len(ids), ids[0], hashlib.sha256(text)]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row()], names)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Distinct sequences: path (digests of the turns), words, members, conv_id (smallest), ends."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    known = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"),
    )
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id"))
        known = known.unionByName(ids, allowMissingColumns=True)
    ordered = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = stored(
        ordered.select(
            "conv_id",
            F.col("t.digest").alias("path"),
            F.col("t.words").alias("words"),
            F.xxhash64("t.digest").alias("a"),
            F.xxhash64(F.lit(1), "t.digest").alias("b"),
        ),
        "conversation-paths",
    )
    blocks = paths.groupBy("a", "b", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    members = (
        blocks.repartition("a", "b")
        .sortWithinPartitions("a", "b", "block")
        .mapInArrow(_members, "a bigint, b bigint, members bigint, conv_id bigint, ends string")
    )
    distinct = paths.groupBy("a", "b").agg(F.any_value("path").alias("path"), F.any_value("words").alias("words"))
    return distinct.join(members, ["a", "b"]).drop("a", "b")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    A node of depth d stands for the first d turns (role and text); its members are the
    conversations that begin so. The root, with depth 0, has all conversations.
    ``conversations`` can name further ones, which may have no turns.

    Turns are ordered by ``turn``, nulls first; equal ones by role, then in a fixed order. A null role or text
    counts as empty, a repeated row as a further turn; rows without a conv_id are left out. Without
    conversations there are no nodes. Extra columns are ignored.

    Returns conv_id (smallest member), depth, parent_conv_id (that of the parent, null for the
    root), n_convs (members), n_children, n_leaves (childless nodes in the subtree, which
    includes its top), saved_tokens (over the subtree, the words of each node's last turn times
    its members but one), ends_sha256 (of the ascending, comma-joined ids of members that end here).
    """
    checkpoint_root(turns.sparkSession)
    ordered = (
        _sequences(turns, conversations)
        .repartitionByRange("path")
        .sortWithinPartitions("path")
        .withColumn("shard", F.spark_partition_id())
        .checkpoint()
    )
    before = F.lag("last").over(Window.orderBy("shard"))
    edges = ordered.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    differs = F.array_position(F.zip_with("before", "first", lambda x, y: x.eqNullSafe(y)), False)
    shared = F.when(F.col("before").isNull(), -1).when(differs == 0, F.size("before")).otherwise(differs - 1)
    edges = edges.withColumn("before", before).select(
        "shard", shared.cast("int").alias("shared"), F.coalesce(shared == F.size("before"), F.lit(False)).alias("follows")
    )
    nodes = stored(ordered.join(F.broadcast(edges), "shard").mapInArrow(_trees, NODE), "tree-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = stored(
        nodes.where("key is not null")
        .groupBy("key", "depth")
        .agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")),
        "upper-nodes",
    )
    merged = nodes.where("key is null").unionByName(upper, allowMissingColumns=True)
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper_conv_id"), F.col("n_children").alias("copies"))
    below = join_lookup(merged.where("parent_key is not null"), parents, "parent_key", "copies").withColumn("parent_conv_id", F.col("upper_conv_id"))
    return merged.where("parent_key is null").unionByName(below.drop("upper_conv_id")).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )
