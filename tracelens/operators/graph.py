"""Connected components by alternating large-star and small-star steps.

Each step rewires edges towards the smallest node known so far, which needs few rounds even
where a component is one long chain, so there is no limit on rounds. A step is an
aggregation (combined map-side, so a node with very many neighbours costs one row per input
partition) and a join, which adaptive execution splits when one node's edges are many. The
join is always a merge join: Spark can't foresee how many edges there are, and a broadcast of
them would have to fit into the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.sources.storage import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row.n, row.x


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Labels every node of ``edges`` with the smallest node it is connected to.

    ``left`` and ``right`` name two columns of one orderable type; rows with a null end or
    with equal ends are ignored, so a node appears only if it has an edge to another node.
    The edges of each round are checkpointed to the shared checkpoint folder.

    Returns ``node, component``.
    """
    checkpoint_root(edges.sparkSession)
    current = (
        edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where((F.col(left).isNotNull()) & (F.col(right).isNotNull()) & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    before, now = None, _fingerprint(current)
    while now != before:
        # Large star: a node's larger neighbours move to the smallest node around it.
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
        current = moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        before, now = now, _fingerprint(current)
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Labels every ``left`` node with the smallest ``left`` value in its component.

    ``edges`` holds (left, right) pairs. Returns ``left, label, size`` where ``size`` is the
    number of left nodes with that label.
    """
    # Left nodes sort before right ones, so a component's smallest node is a left one.
    side = lambda k, c: F.struct(F.lit(k).alias("side"), F.col(c).cast("string").alias("name"))
    known = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    nodes = connected_components(known.select(side(0, left).alias("a"), side(1, right).alias("b")), "a", "b")
    labels = nodes.where(F.col("node.side") == 0).select(
        F.col("node.name").alias(left), F.col("component.name").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(left, "label", "size")
