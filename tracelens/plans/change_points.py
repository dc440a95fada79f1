"""When the level of a machine's load shifts: the best division of its series into steady stretches."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tracelens.plans.load import load_cells

STRETCHES = "machine_id bigint, first_window bigint, last_window bigint, cells bigint, mean_load double"


def best_division(series: np.ndarray) -> list[int]:
    """The starts of the stretches of the cheapest division of ``series``.

    A division costs the squared distances of all values from the mean of their stretch, and
    2 ln(n) v for each cut, v being half the mean squared step between neighbours. The cheapest
    one up to each value is found from those before it. A start is given up once a division
    without its cut is no dearer, since no later value can make up for that. Of equally cheap
    divisions one with the fewest cuts is taken.
    """
    n = len(series)
    if n < 2:
        return [0]
    penalty = math.log(n) * float(np.mean(np.diff(series) ** 2))
    values = series - series[0]
    sums, squares = np.concatenate(([0.0], np.cumsum(values))), np.concatenate(([0.0], np.cumsum(values**2)))
    best, cuts, previous = np.full(n + 1, -penalty), np.full(n + 1, -1), np.zeros(n + 1, int)
    starts = np.array([0])
    for end in range(1, n + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        unpaid = best[starts] + np.maximum(spread, 0)
        lowest = unpaid.min()
        equal = np.flatnonzero(unpaid <= lowest + 1e-12 * abs(lowest))
        chosen = starts[equal[np.argmin(cuts[starts[equal]])]]
        best[end], cuts[end], previous[end] = lowest + penalty, cuts[chosen] + 1, chosen
        starts = np.append(starts[unpaid <= best[end]], end)
    found, at = [], n
    while at:
        at = int(previous[at])
        found.append(at)
    return found[::-1]


def _stretches(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("window_id")
    load, windows = cells["cpu"].to_numpy(), cells["window_id"].to_numpy()
    starts = best_division(load)
    ends = [*starts[1:], len(load)]
    return pd.DataFrame(
        {
            "machine_id": cells["machine_id"].iloc[0],
            "first_window": windows[starts],
            "last_window": windows[[e - 1 for e in ends]],
            "cells": np.subtract(ends, starts),
            "mean_load": [load[a:b].mean() for a, b in zip(starts, ends)],
        }
    )


def load_change_points(task_usage: DataFrame) -> DataFrame:
    """The steady stretches of each machine's CPU load per window; see :func:`best_division`.

    A machine has at most one cell per window of the trace, so a task holds little.
    Columns: machine_id, first_window, last_window, cells, mean_load.
    """
    cells = load_cells(task_usage).where("cpu is not null and machine_id is not null").select("machine_id", "window_id", "cpu")
    return cells.groupBy("machine_id").applyInPandas(_stretches, STRETCHES)
