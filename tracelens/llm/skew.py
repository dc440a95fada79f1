"""Joins with a lookup table whose frequent keys would overload single tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 10_000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, copies: str) -> DataFrame:
    """``rows`` with the columns of ``lookup``, whose column ``copies`` says how many rows have a key.

    Keys that hold over a ten-thousandth of all rows are joined by broadcast, which cannot be
    more than ``FREQUENT`` keys however many rows there are; the others are shuffled. Rows whose
    key is null or not in ``lookup`` are left out.
    """
    total = lookup.agg(F.sum(copies)).first()[0] or 0
    often = F.col(copies) * FREQUENT > total
    frequent = rows.join(F.broadcast(lookup.where(often)), key)
    others = rows.join(F.broadcast(lookup.where(often).select(key)), key, "left_anti")
    return frequent.unionByName(others.join(lookup.where(~often), key)).drop(copies)
