"""Running counts and sums within groups of any size.

A window reads each group in one task. Where one key holds a large share of a log, that task
would hold up the rest, so the rows of such keys are dealt out by ranges of their order: each
range counts on its own, and what earlier ranges counted is carried into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.sources.storage import checkpoint_root

# A key with fewer rows is left to one task; of larger ones, only those that hold over a
# ten-thousandth of all rows are spread, so there are at most 10,000.
LARGE_GROUP = 1_000_000
LARGE_SHARE = 1 / 10_000


def large_groups(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """The keys that hold so many of ``rows`` that one task should not read them all, or None."""
    total = rows.count()
    if total <= LARGE_GROUP:
        return None
    found = rows.groupBy(*keys).count().where(F.col("count") > max(LARGE_GROUP, total * LARGE_SHARE)).select(*keys).collect()
    return rows.sparkSession.createDataFrame(found, rows.select(*keys).schema) if found else None


def running_count(
    rows: DataFrame, keys: list[str], order: list[Column | str], counted: Column, name: str, log: DataFrame | None = None
) -> DataFrame:
    """``rows`` with column ``name``: how many rows of its group, up to and including this one, are ``counted``.

    ``log`` is a cheaper table with at least as many rows of each key, from which large groups
    are told; keys must not be null. Rows tied in ``order`` are counted in a fixed order of
    their values where the group is large, else in any.
    """
    step = counted.cast("int")
    whole = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    large = large_groups(rows if log is None else log, keys)
    if large is None:
        return rows.withColumn(name, F.sum(step).over(whole))
    usual = rows.join(F.broadcast(large), keys, "left_anti").withColumn(name, F.sum(step).over(whole))
    spread = running_sums(rows.join(F.broadcast(large), keys, "left_semi"), keys, order, {name: step})
    return usual.unionByName(spread)


def running_sums(rows: DataFrame, keys: list[str], order: list[Column | str], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with running sums in ``order``, worked out over ranges of rows whose totals are carried forward.

    ``keys`` must not be null; the ranges are checkpointed to the shared checkpoint folder.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    total_order = [*order, *rows.columns]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range borders come from a sample, so the dealt rows are kept for all that reads them.
    dealt = rows.repartitionByRange(parts, *keys, *total_order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*keys, "_range").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    carry = totals.select(*keys, "_range", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in sums])
    within = Window.partitionBy(*keys, "_range").orderBy(*total_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dealt.select("*", *[F.sum(c).over(within).alias(n) for n, c in sums.items()])
        .join(carry, [*keys, "_range"])
        .select(*rows.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in sums])
    )
