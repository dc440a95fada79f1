"""A small hand-written trace (made up for the test) with expected results worked out by hand.

Machine 1 has one outage with a repeated REMOVE, 2 shrinks, 3 has no capacity, 4 never
returns and 5 has capacity zero. Job 10 changes class and one job ID exceeds 32 bits. Task
(10,0) repeats its request, two rows have no request, one eviction falls on a window
boundary and one time is the largest bigint.
"""

from __future__ import annotations

import pytest

from helpers import rows_equal
from tracelens.plans import colocation, load, machines, resources, scheduling
from tracelens.schemas import JOB_EVENTS, MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE

MACHINE_ROWS = """\
0,1,0,pa,0.5,0.5
0,2,0,pa,1,1
0,3,0,pb,,
0,4,0,pb,0.25,0.25
0,5,0,pb,0,0.25
100000000,1,1,pa,0.5,0.5
150000000,1,1,pa,,
300000000,1,0,pa,0.5,0.5
400000000,2,2,pa,0.5,1
800000000,4,1,pb,0.25,0.25
1000000000,2,2,pa,0.5,0.5"""

JOB_ROWS = """\
0,,10,0,u1,2,j10,l10
5000000,,10,1,u1,0,j10,l10
0,,20,0,u2,1,j20,l20
0,,30,0,u2,1,j30,l30
0,,6000000000,0,u3,3,j60,l60"""

TASK_ROWS = """\
0,,10,0,,0,u1,1,0,0.5,0.125,0.25,0
5000000,,10,0,1,1,u1,1,0,0.5,0.125,0.25,0
350000000,,10,0,1,2,u1,1,0,0.5,0.125,0.25,0
5000000,,10,1,1,1,u1,1,0,0.25,0.5,0.0625,0
5000000,,10,2,2,1,u1,1,0,,,,
5000000,,20,0,2,1,u2,2,9,0.125,0.25,0.5,1
300000000,,20,0,2,2,u2,2,9,0.125,0.25,0.5,1
5000000,,30,0,4,1,u2,2,9,0.0625,0.0625,0.125,0
9223372036854775807,,6000000000,3,4,5,u3,3,9,,,,0"""

USAGE_ROWS = """\
0,300000000,10,0,1,0.25,0.125,,,,,,0.0625,,,,,,,
300000000,600000000,10,0,1,0.75,0.125,,,,,,0.0625,,,,,,,
0,300000000,10,1,1,0.125,0.5,,,,,,0.25,,,,,,,
150000000,450000000,10,2,2,0.25,0.0625,,,,,,0.5,,,,,,,
0,300000000,20,0,2,0.125,0.25,,,,,,0.125,,,,,,,
300000000,600000000,20,0,4,0.125,0.25,,,,,,0.125,,,,,,,
0,300000000,30,0,4,0.0625,0.03125,,,,,,0.03125,,,,,,,"""


def _frame(spark, text, schema):
    kinds = {"bigint": int, "int": int, "double": float, "string": str}
    rows = []
    for line in text.splitlines():
        parts = line.split(",")
        rows.append(
            tuple(None if p == "" else kinds[f.dataType.simpleString()](p) for p, f in zip(parts, schema.fields))
        )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def trace(spark):
    return {
        "machine_events": _frame(spark, MACHINE_ROWS, MACHINE_EVENTS),
        "job_events": _frame(spark, JOB_ROWS, JOB_EVENTS),
        "task_events": _frame(spark, TASK_ROWS, TASK_EVENTS),
        "task_usage": _frame(spark, USAGE_ROWS, TASK_USAGE),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cpu_distribution(trace):
    assert rows_equal(rows(machines.machine_cpu_distribution(trace["machine_events"])), [(0.0, 1), (0.25, 1), (0.5, 2)])


def test_outages_and_loss(trace):
    assert rows(machines.machine_outages(trace["machine_events"])) == [(1, 100000000, 300000000, 200000000)]
    assert rows_equal(rows(machines.maintenance_loss(trace["machine_events"])), [(100.0, 1400.0, 100.0 / 1400.0)])


def test_classes(trace):
    assert rows_equal(rows(scheduling.jobs_per_class(trace["job_events"])), [(0, 1), (1, 2), (3, 1)])
    assert rows_equal(rows(scheduling.task_indexes_per_class(trace["task_events"])), [(1, 3), (3, 1)])
    assert rows_equal(rows(scheduling.tasks_per_class(trace["task_events"])), [(1, 3), (2, 2), (3, 1)])


def test_evictions(trace):
    assert rows_equal(rows(scheduling.evicted_lowest_class_share(trace["task_events"])), [(1, 2, 1, 0.5, "No")])
    assert rows_equal(
        rows(scheduling.eviction_rate_by_class(trace["task_events"])),
        [(1, 3, 1, 1 / 3), (2, 2, 1, 0.5), (3, 1, 0, 0.0)],
    )


def test_colocation(trace):
    u = trace["task_usage"]
    assert rows_equal(rows(colocation.job_colocation(u)), [(10, 3, 2, 2 / 3), (20, 2, 1, 0.5)])
    assert rows_equal(rows(colocation.colocation_summary(u)), [(2, (2 / 3 + 0.5) / 2, "Yes")])
    assert rows_equal(rows(colocation.colocation_summary_multitask(u)), [(1, 2 / 3, "Yes")])


def test_request_usage_overlap(trace):
    e, u = trace["task_events"], trace["task_usage"]
    assert rows_equal(
        rows(resources.request_usage_overlap(e, u, k=2)),
        [("cpu", 2, 2, 1.0, "Yes"), ("memory", 2, 2, 1.0, "Yes"), ("disk", 0, 2, 0.0, "No")],
    )
    assert rows_equal(
        rows(resources.request_usage_overlap_distinct(e, u, k=2)),
        [("cpu", 1, 2, 0.5, "No"), ("memory", 2, 2, 1.0, "Yes"), ("disk", 0, 2, 0.0, "No")],
    )
    # With k larger than the number of tasks, repeated request rows push coverage above 1.
    for r in rows(resources.request_usage_overlap(e, u, k=100)):
        assert r[1:] == (7, 5, 1.4, "Yes")
    for r in rows(resources.request_usage_overlap_distinct(e, u, k=100)):
        assert r[1:] == (4, 5, 0.8, "Yes")


def test_load_and_peaks(trace):
    peaks = load.load_peaks(trace["task_usage"]).where("resource = 'cpu'").select("machine_id", "window_id", "load", "is_peak")
    assert rows_equal(
        rows(peaks),
        [(1, 0, 0.375, False), (1, 1, 0.75, True), (2, 0, 0.25, True), (2, 1, 0.125, False),
         (4, 0, 0.0625, False), (4, 1, 0.125, True)],
    )
    assert len(rows(load.eviction_timeline(trace["task_events"]))) == 2


def test_peak_eviction_correlation(trace):
    got = rows(load.peak_eviction_correlation(trace["task_events"], trace["task_usage"]))
    want = [
        ("cpu", 6, 3, 2, 1, 1 / 3, 1 / 3, 0.473868),
        ("memory", 6, 3, 2, 0, 0.0, 2 / 3, -0.506337),
        ("disk", 6, 3, 2, 0, 0.0, 2 / 3, -0.201236),
    ]
    assert rows_equal(got, want, rel=1e-5)


def test_preemption_needs_a_recent_higher_priority_scheduling(spark):
    # Made-up events on machine 5: evictions at 100 s and 61 s, schedulings around them.
    s = 1_000_000
    rows = [
        (100 * s, 1, 0, 5, 2, 0),  # evicted, priority 0
        (70 * s, 2, 0, 5, 1, 9),  # higher priority, 30 s before: preemption
        (61 * s, 3, 0, 5, 2, 4),  # evicted, priority 4, in the next 60 s bucket
        (10 * s, 4, 0, 5, 1, 5),  # higher priority, 51 s before, previous bucket: preemption
        (200 * s, 5, 0, 5, 2, 4),  # evicted, priority 4
        (130 * s, 6, 0, 5, 1, 9),  # 70 s before: too early
        (200 * s, 7, 0, 5, 1, 4),  # same priority, same time: not higher
        (200 * s, 8, 0, 6, 1, 9),  # other machine
    ]
    df = spark.createDataFrame(
        [(t, None, j, i, m, e, "u", 0, p, None, None, None, 0) for t, j, i, m, e, p in rows], TASK_EVENTS
    )
    got = {r.priority: (r.evictions, r.preempted) for r in scheduling.preemption_share_by_priority(df).collect()}
    assert got == {0: (1, 1), 4: (2, 1)}
