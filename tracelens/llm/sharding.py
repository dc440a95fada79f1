"""Placement of documents in shards by a weighted tree of regions, racks and shards.

A document descends the tree: at each node every child draws a number from a hash of the
document's id and the child's name, scaled by the child's weight, and the lowest draw wins.
A child is chosen in proportion to its weight, and a change of weights moves documents only
out of or into the subtrees whose weights changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tree:
    """Shard weights by region and rack: ``regions[region][rack][shard]`` is a weight above 0.

    Shards are numbered from 0 in the order they are listed.
    """

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> Tree:
        return cls((((1.0,) * shards,) * racks,) * regions)

    def grown(self, weight: float = 1.0) -> Tree:
        """This tree with one more shard, in a region of its own.

        No existing subtree changes its weight, so documents move only into the new shard.
        """
        return Tree((*self.regions, ((weight,),)))

    def levels(self) -> list[list[tuple[str, list[tuple[str, float]]]]]:
        """Per level, each node with its children's names and weights; leaves are shard numbers."""
        top, middle, bottom, n = [], [], [], 0
        for i, racks in enumerate(self.regions):
            top.append((f"region {i}", sum(map(sum, racks))))
            middle.append((f"region {i}", [(f"region {i} rack {j}", sum(s)) for j, s in enumerate(racks)]))
            for j, shards in enumerate(racks):
                bottom.append((f"region {i} rack {j}", [(str(n + k), w) for k, w in enumerate(shards)]))
                n += len(shards)
        return [[("", top)], middle, bottom]


def _draw(key: Column, child: Column) -> Column:
    """Exponential draw: the minimum over children falls on each in proportion to its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
    return -F.log((bits.cast("double") + 0.5) / F.lit(2.0**53)) / child["weight"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number for ``key``; it depends on nothing but the key and the tree."""
    node = F.lit("")
    for level in tree.levels():
        children = F.create_map(
            *(
                x
                for name, own in level
                for x in (
                    F.lit(name),
                    F.array(*(F.struct(F.lit(c).alias("name"), F.lit(float(w)).alias("weight")) for c, w in own)),
                )
            )
        )
        draws = F.transform(F.element_at(children, node), lambda c: F.struct(_draw(key, c).alias("draw"), c["name"].alias("name")))
        node = F.array_min(draws)["name"]
    return node.cast("int")


def assign_shards(docs: DataFrame, tree: Tree, rows_per_block: int = 200_000) -> DataFrame:
    """Shard, slot and size of every document, and its shard if one more is added.

    The law is ``key``: id and tree alone decide, and a further shard takes documents only
    into itself. ``size`` is the UTF-8 length of the text plus 8 (null text counts as empty);
    slots number a shard's documents from 0 without gaps, in blocks of about
    ``rows_per_block`` so that no task numbers a whole shard. Documents without an id share
    one shard; rows that repeat an id share its shard and get slots of their own. An empty
    table gives an empty result, and extra columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    shards = sum(len(rack) for region in tree.regions for rack in region)
    blocks = docs.count() // (shards * rows_per_block) + 1
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), tree.grown()).alias("grown_shard"),
    ).withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "doc_id", "text_crc32"), F.lit(blocks)))
    # A block starts after all rows of the shard's earlier blocks; the counts are few.
    starts = (
        placed.groupBy("shard", "block")
        .agg(F.count("*").alias("n"))
        .withColumn("start", F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n"))
        .drop("n")
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "block"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("start") + F.col("place")).alias("slot"),
        "grown_shard",
    )
