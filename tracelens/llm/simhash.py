"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are compared only where they meet under one of a fixed family of bit masks
(covering locality-sensitive hashing). The masks are built so that any two fingerprints
within the radius agree under at least one of them: nothing is missed, whatever the data.

1. Equal fingerprints become one node, known by the fingerprint.
2. Each mask deals the fingerprints into buckets. A large bucket is dealt again by masks over
   the bits that are still free in it. What then remains together agrees in all but some 14
   bits, so no bucket outgrows a task.
3. Tasks compare the fingerprints of a bucket and return one link for each, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tracelens.llm.near_duplicates import Links, whole_groups
from tracelens.llm.skew import join_lookup
from tracelens.llm.storage import stored
from tracelens.operators.graph import connected_components

BITS = 64
RADIUS = 3
SHINGLE = 3
SEED = 42
BUCKET = 2000
PORTION = 1_000_000


def covering_masks(positions: list[int], radius: int = RADIUS) -> list[int]:
    """Bit masks of which at least one avoids any ``radius`` of the ``positions``.

    Every position has a label, a nonzero vector of radius + 1 bits, and every nonzero vector
    makes a mask of the positions whose label has an odd number of ones in common with it.
    The labels of ``radius`` positions can't span all radius + 1 dimensions, so some vector is
    orthogonal to all of them, and its mask holds none of these positions.
    """
    vectors = range(1, 2 ** (radius + 1))
    labels = {p: i % len(vectors) + 1 for i, p in enumerate(positions)}
    return [sum(1 << p for p, label in labels.items() if (label & v).bit_count() % 2) for v in vectors]


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's word shingles: a bit is one if over half of their hashes have it.

    Words are runs of bytes between ASCII white space, A-Z in lower case. A text with fewer words
    than a shingle is hashed as a whole; one without words gives 0.
    """
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" "))
    ends = np.append(gaps, len(words))
    ends = ends[min(SHINGLE, len(ends)) - 1 :]
    starts = np.concatenate(([0], gaps + 1))[: len(ends)]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), PORTION):
        spans = zip(starts[i : i + PORTION].tolist(), ends[i : i + PORTION].tolist())
        hashes = np.array([xxh64_intdigest(words[a:b], SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends), bitorder="little").tobytes(), "little")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [_signed(fingerprint(t.as_py() or b"")) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "bits"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each fingerprint to the first one of its bucket that it is connected to."""
    for table in whole_groups(batches, "bucket"):
        buckets, bits = table["bucket"].to_numpy(), table["bits"].to_numpy()
        links, left, distance = Links(len(bits)), np.arange(len(bits)), 0
        while len(left):
            distance += 1
            left = left[left + distance < len(bits)]
            left = left[buckets[left] == buckets[left + distance]]
            near = left[np.bitwise_count((bits[left] ^ bits[left + distance]).view(np.uint64)) <= RADIUS]
            links.join(near, near + distance)
        linked = np.flatnonzero(links.root != np.arange(len(bits)))
        yield pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(bits[links.root[linked]])], ["a", "b"])


def _under(masks: list[int]) -> F.Column:
    """The buckets of column ``bits`` under each of ``masks``."""
    return F.array(*[F.xxhash64(F.lit(_signed(m)), F.col("bits").bitwiseAND(F.lit(_signed(m)))) for m in masks])


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``bits`` within the radius, directly or through others."""
    masks = covering_masks(list(range(BITS)))
    dealt = fingerprints.select("bits", F.posexplode(_under(masks)).alias("mask", "bucket"))
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # Spark expects exploded rows to be no more than the fingerprints and would broadcast them.
    met = dealt.join(sizes.hint("merge"), "bucket")
    free = [[p for p in range(BITS) if not m >> p & 1] for m in masks]
    finer = F.array(*[_under([m | more for more in covering_masks(f)]) for m, f in zip(masks, free)])
    small = met.where(F.col("n") <= BUCKET).select("bucket", "bits")
    large = met.where(F.col("n") > BUCKET).select(F.explode(finer[F.col("mask")]).alias("bucket"), "bits")
    return (
        small.unionByName(large)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_compare, "a bigint, b bigint")
    )


def simhash_components(docs: DataFrame) -> DataFrame:
    """One row per document with its fingerprint and the group of near duplicates it belongs to.

    Documents are linked when their fingerprints differ in at most RADIUS bits. Null texts count as
    empty; all texts without words have fingerprint 0 and are linked. Repeated rows are returned
    each. A row without an id takes part like any other and belongs to the smallest id of its
    group, or to none if no row of the group has one. An empty table gives an empty result; extra
    columns are ignored.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id (smallest doc_id that links lead to).
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = stored(rows.mapInArrow(_fingerprints, "doc_id bigint, bits bigint"), "fingerprints")
    nodes = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(nodes), "a", "b").withColumnRenamed("node", "bits")
    grouped = nodes.join(groups.hint("merge"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    lookup = stored(grouped.join(lowest.hint("merge"), "component").select("bits", "component_id", "copies"), "components")
    return join_lookup(rows, lookup, "bits", "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
