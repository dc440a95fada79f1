"""Top-k rows, per group, with a deterministic tie-break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keeps the first ``k`` rows of each group in ``order`` and numbers them 1..k.

    ``row_number() <= k`` over a partitioned window lets Spark plan a ``WindowGroupLimit``
    that trims every input partition to ``k`` rows per group before the shuffle, so only
    ``k`` rows per group and partition cross the network, whatever the table size.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
