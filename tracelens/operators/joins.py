"""Joins whose strategy depends on a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Machine-side tables describe the cluster, not the workload: a 12,000-machine cluster has a
# few hundred thousand rows of machine history. Above this many rows a side is shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    size_source: DataFrame | None = None,
    rows_per_source_row: int = 1,
) -> DataFrame:
    """Marks ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a large side costs little.
    When ``df`` is derived from a raw table with at most ``rows_per_source_row`` output
    rows per input row (a per-machine history derived from the machine log, say), pass
    that table as ``size_source``: counting the raw table bounds ``df`` without computing
    it. Beyond the bound the side is returned unmarked and the join falls back to a
    shuffled (sort-merge or shuffled-hash) join, which adaptive execution can still turn
    into a broadcast when runtime statistics show it is small.
    """
    probe = df if size_source is None else size_source
    if has_at_most(probe, max_rows // rows_per_source_row):
        return F.broadcast(df)
    return df
