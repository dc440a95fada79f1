"""Splitting time intervals at fixed window boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.columns import overlap_us, traced_time, window_of
from tracelens.schemas import WINDOW_US


def split_into_windows(
    df: DataFrame, start: str = "start_us", end: str = "end_us", window_us: int = WINDOW_US
) -> DataFrame:
    """One row per (interval, window it overlaps) with ``window_id`` and ``overlap_us``.

    Only intervals with ``0 <= start < end < 2**63-1`` are kept: empty or reversed
    intervals would make ``sequence`` count down, and an end at the sentinel would expand
    into billions of windows. An interval of at most one window length yields one or two
    rows, so the explode is a narrow, per-row step.
    """
    kept = df.where(traced_time(F.col(start), allow_zero=True) & (F.col(end) > F.col(start)) & traced_time(end))
    first = window_of(F.col(start), window_us)
    last = window_of(F.col(end) - 1, window_us)
    exploded = kept.withColumn("window_id", F.explode(F.sequence(first, last)))
    return exploded.withColumn("overlap_us", overlap_us(start, end, "window_id", window_us))
