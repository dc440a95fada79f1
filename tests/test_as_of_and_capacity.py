"""Values as of a time, the retirement check and the workload lines, against plain loops and worked examples."""

from __future__ import annotations

import random

import pytest

from tracelens.operators.as_of import with_latest
from tracelens.plans.joined import workload_jobs, workload_lines
from tracelens.plans.retirement import platform_retirement_check
from tracelens.schemas import JOB_EVENTS, MACHINE_EVENTS, TASK_EVENTS

S = 1_000_000


@pytest.mark.parametrize("span", [7, 10_000])
def test_latest_values_match_a_loop(spark, span):
    rng = random.Random(span)
    maybe = lambda v: None if rng.random() < 0.3 else v
    facts = [(maybe(rng.randrange(3)), maybe(rng.randrange(60)), maybe(rng.randrange(9)), maybe(rng.choice("abc"))) for _ in range(60)]
    rows = [(n, maybe(rng.randrange(4)), maybe(rng.randrange(80))) for n in range(200)]
    found = with_latest(
        spark.createDataFrame(rows, "n int, k int, at bigint"),
        spark.createDataFrame(facts, "k int, t bigint, x int, y string"),
        ["k"], "at", "t", ["x", "y"], span,
    )

    def latest(k, at, column):
        known = [(f[1], f[column]) for f in facts if None not in (k, at, f[1], f[column]) and f[0] == k and f[1] <= at]
        return max(known)[1] if known else None

    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [(n, k, at, latest(k, at, 2), latest(k, at, 3)) for n, k, at in rows]


def _tasks(spark, rows):
    """Task events from (time in s, job, task, event type, CPU request)."""
    full = [(t * S, None, j, i, None, e, None, None, 0, r, None, None, None) for t, j, i, e, r in rows]
    return spark.createDataFrame(full, TASK_EVENTS)


def test_a_platform_is_missed_while_demand_exceeds_the_rest(spark):
    machines = spark.createDataFrame(
        [(0, 1, 0, "A", 1.0, 1.0), (0, 2, 0, "B", 0.5, 1.0), (0, 3, 0, None, 0.25, 1.0), (900 * S, 2, 1, None, None, None)], MACHINE_EVENTS
    )
    events = _tasks(spark, [(100, 1, 0, 1, 0.5), (100, 1, 0, 1, 0.5), (400, 2, 0, 1, 0.5), (700, 1, 0, 4, None), (1000, 2, 0, 4, None)])
    got = {r.platform_id: tuple(r)[1:] for r in platform_retirement_check(machines, events).collect()}
    # Without A, 0.75 is left until 900 s and 0.25 then; demand is 0.5, from 400 to 700 s 1.0, then 0.5 again.
    assert got == {"A": (400.0, -0.25, 1.0), "B": (0.0, 0.25, 1.0)}
    none = platform_retirement_check(machines, events.limit(0)).collect()
    assert sorted(tuple(r) for r in none) == [("A", 0.0, None, None), ("B", 0.0, None, None)]


def test_workload_lines_hold_eighteen_fields_in_order(spark):
    job = lambda t, j, e, user: (t, None, j, e, user, 2, None, f"program {user}")
    jobs = [job(9 * S, 7, 0, "b"), job(5 * S, 8, 0, "a"), job(5 * S, 8, 0, "a"), job(7 * S + 1, 8, 1, "a"), job(9 * S, 8, 4, "a"), job(0, 9, 0, "a")]
    exported = workload_jobs(spark.createDataFrame(jobs, JOB_EVENTS), _tasks(spark, [(5, 8, 0, 0, None), (5, 8, 1, 0, None)]))
    assert [r.line for r in workload_lines(exported).collect()] == [
        "1 0 2 1 2 -1 -1 2 -1 -1 1 1 -1 1 2 -1 -1 -1",
        "2 4 -1 -1 -1 -1 -1 -1 -1 -1 -1 2 -1 2 2 -1 -1 -1",
    ]
