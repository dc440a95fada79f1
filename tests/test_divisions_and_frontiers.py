"""Load stretches and machine frontiers against exhaustive search."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from tracelens import jobs
from tracelens.plans.change_points import best_division
from tracelens.plans.frontier import unbeaten


def _cost(series, starts):
    n = len(series)
    parts = np.split(series, starts[1:])
    steps = np.diff(series) ** 2
    penalty = 2 * math.log(n) * steps.mean() / 2 if n > 1 else 0.0
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(parts) - 1)


@pytest.mark.parametrize("seed", range(60))
def test_division_is_as_cheap_as_any(seed):
    rng = random.Random(seed)
    n = rng.randint(1, 11)
    levels = [rng.choice([0.1, 0.4, 3.0]) for _ in range(3)]
    series = np.array([levels[3 * i // n] + rng.choice([0, 0, 0.05, rng.random() / 5]) for i in range(n)])
    every = [[0, *cuts] for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
    cheapest = min(_cost(series, s) for s in every)
    found = best_division(series)
    assert _cost(series, found) <= cheapest * (1 + 1e-9) + 1e-12
    assert len(found) == min(len(s) for s in every if _cost(series, s) <= cheapest + 1e-12)


def test_long_series_is_cut_where_its_level_shifts():
    rng = np.random.default_rng(5)
    series = np.concatenate([rng.normal(level, 0.05, 900) for level in (0.2, 0.9, 0.5)])
    assert best_division(series) == pytest.approx([0, 900, 1800], abs=3)
    assert best_division(np.full(500, 0.1)) == [0]


def test_stretches_hold_every_cell_once(spark, data_dir):
    root = str(data_dir / "sf0.01")
    cells = {(r.machine_id, r.window_id): r.load for r in jobs.machine_load(spark, root).where("resource = 'cpu'").collect()}
    stretches = jobs.load_change_points(spark, root).collect()
    for r in stretches:
        own = [cells.pop(k) for k in sorted(k for k in cells if k[0] == r.machine_id and r.first_window <= k[1] <= r.last_window)]
        assert len(own) == r.cells and math.isclose(sum(own) / len(own), r.mean_load, rel_tol=1e-9, abs_tol=1e-12)
    assert not cells


@pytest.mark.parametrize("seed", range(20))
def test_frontier_matches_all_pairs(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 4 + seed, (300, 4)) / 7
    beaten = [any((b >= a).all() and (b > a).any() for b in values) for a in values]
    assert sorted(unbeaten(values, block=17).tolist()) == [i for i, lost in enumerate(beaten) if not lost]
