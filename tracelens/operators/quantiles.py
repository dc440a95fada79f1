"""Exact quantiles with linear interpolation, computed without gathering a group.

``percentile`` collects every value of a group into one buffer, which is fine for
bounded groups (the windows of one machine) but not for groups that grow with the data
(all submissions of a scheduling class). :func:`exact_quantiles` instead counts equal values,
deals the counts out by (group, value) ranges, adds them up within each range and across
ranges, and then fetches only the values at the two neighbouring ranks each quantile needs. No
task holds more than its own range, and a hot group simply spans several. The dealt counts are
checkpointed to the shared checkpoint folder, so an executor lost later recomputes nothing
before that point and every branch sees the same ranges.

The offset and target tables hold one row per (group, partition) and per (group, rank
wanted); they are joined without a broadcast hint so that adaptive execution broadcasts
them only when their measured size is small and shuffles them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.sources.storage import checkpoint_root


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, quantiles: list[float], num_partitions: int | None = None
) -> DataFrame:
    """Returns ``group_cols, quantile, value`` for every group with at least one non-null value.

    The value at quantile ``q`` of ``n`` sorted values is the linear interpolation at
    position ``q * (n - 1)`` (0-based), as in ``percentile``.
    """
    counts = counted_values(df.where(F.col(value_col).isNotNull()), group_cols, value_col, num_partitions)
    return quantiles_of_counts(counts, group_cols, value_col, quantiles)


def counted_values(df: DataFrame, group_cols: list[str], value_col: str, num_partitions: int | None = None) -> DataFrame:
    """How often each value, null included, occurs in each group, dealt out by ranges and checkpointed.

    Returns ``group_cols``, ``value_col``, n and the range ``_pid``.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Equal values travel as one row with their count, so a common value can't fill a partition.
    values = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"))
    # Ranks and totals must see the same partitions; the range bounds come from sampling
    # rows whose order after a shuffle is not fixed, so the partitioned values are written once
    # to the shared checkpoint folder and both branches read that copy.
    checkpoint_root(spark)
    return values.repartitionByRange(n_parts, *group_cols, value_col).withColumn("_pid", F.spark_partition_id()).checkpoint()


def quantiles_of_counts(counts: DataFrame, group_cols: list[str], value_col: str, quantiles: list[float]) -> DataFrame:
    """:func:`exact_quantiles` of values counted by :func:`counted_values`; null values are left out."""
    ordered = counts.where(F.col(value_col).isNotNull()).select(
        *group_cols, F.col(value_col).alias("_v"), F.col("n").alias("_n"), "_pid"
    )
    counts = ordered.groupBy(*group_cols, "_pid").agg(F.sum("_n").alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols,
        "_pid",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(whole).alias("_total"),
    )
    upto = Window.partitionBy(*group_cols, "_pid").orderBy("_v")
    # A value holds the ranks from _first to _last.
    ranked = ordered.withColumn("_upto", F.sum("_n").over(upto)).join(offsets, [*group_cols, "_pid"]).select(
        *group_cols,
        "_v",
        (F.col("_offset") + F.col("_upto") - F.col("_n")).alias("_first"),
        (F.col("_offset") + F.col("_upto") - 1).alias("_last"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    totals = offsets.select(*group_cols, "_total").distinct()
    targets = (
        totals.select(*group_cols, "_total", F.explode(qs).alias("quantile"))
        .withColumn("_pos", F.col("quantile") * (F.col("_total") - 1))
        .withColumn("_lo", F.floor("_pos").cast("bigint"))
        .withColumn("_hi", F.ceil("_pos").cast("bigint"))
    )
    wanted = targets.select(*group_cols, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank")).distinct()
    picked = ranked.join(wanted, group_cols).where(F.col("_rank").between(F.col("_first"), F.col("_last"))).select(*group_cols, "_rank", "_v")
    lo = picked.select(*group_cols, F.col("_rank").alias("_lo"), F.col("_v").alias("_lo_v"))
    hi = picked.select(*group_cols, F.col("_rank").alias("_hi"), F.col("_v").alias("_hi_v"))
    out = targets.join(lo, [*group_cols, "_lo"]).join(hi, [*group_cols, "_hi"])
    return out.select(
        *group_cols,
        "quantile",
        (F.col("_lo_v") + (F.col("_pos") - F.col("_lo")) * (F.col("_hi_v") - F.col("_lo_v"))).alias("value"),
    )
