"""Machines that no other machine beats in size and in what was left free at their busiest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.plans.load import load_cells
from tracelens.plans.machines import machine_inventory_latest

VALUES = ["cpus", "memory", "free_cpus", "free_memory"]


def unbeaten(values: np.ndarray, block: int = 256) -> np.ndarray:
    """Positions of the rows for which no other row has as much in every column and more in one."""
    # A row that beats another also comes before it in descending order of the columns.
    order = np.lexsort(-values.T[::-1])
    frontier = order[:0]
    for start in range(0, len(order), block):
        own = order[start : start + block]
        rivals = np.concatenate((frontier, own))
        as_much = (values[rivals] >= values[own][:, None]).all(2)
        more = (values[rivals] > values[own][:, None]).any(2)
        frontier = np.concatenate((frontier, own[~(as_much & more).any(1)]))
    return frontier


def _frontier(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    kept = None
    for part in parts:
        both = part if kept is None else pd.concat([kept, part])
        kept = both.iloc[unbeaten(both[VALUES].to_numpy())]
    if kept is not None:
        yield kept


def machine_frontier(machine_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Machines that are up and that no other beats in CPUs, memory, and the least that was free of both.

    Each task drops the machines that another one in its part beats, and one task compares
    what is left, which is less than the cluster has machines. Columns: machine_id, cpus, memory, free_cpus, free_memory.
    """
    machines = machine_inventory_latest(machine_events).where("state = 'up' and cpus is not null and memory is not null")
    busiest = load_cells(task_usage).groupBy("machine_id").agg(F.max("cpu").alias("cpu"), F.max("memory").alias("used"))
    free = machines.join(busiest, "machine_id", "left").select(
        "machine_id",
        "cpus",
        "memory",
        (F.col("cpus") - F.coalesce("cpu", F.lit(0.0))).alias("free_cpus"),
        (F.col("memory") - F.coalesce("used", F.lit(0.0))).alias("free_memory"),
    )
    return free.mapInPandas(_frontier, free.schema).coalesce(1).mapInPandas(_frontier, free.schema)
