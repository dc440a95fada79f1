"""Running counts in groups that one task would not read alone."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tracelens.operators import scan
from tracelens.plans import lifecycle
from tracelens.schemas import TASK_EVENTS


def _events(seed: int):
    """Events of a few ordinary tasks and of one that has a third of all, with ties and repeats."""
    rng = random.Random(seed)
    rows = []
    for task in [0] * 1500 + list(range(1, 61)) * 50:
        # The middle fields are those that attempts don't depend on.
        rows.append((rng.randrange(0, 2000), None, 9, task, rng.choice([None, 1, 2]), rng.randrange(0, 9), None, None, 1, 0.5, None, None, None))
    return rows + rows[:200]


def _attempts_by_loop(rows):
    out = []
    for task in {r[3] for r in rows}:
        number, current = 0, None
        own = sorted({r for r in rows if r[3] == task}, key=lambda r: (r[0], r[5], r[4] is not None, r[4] or 0))
        for time, _, job, _, machine, kind, *_ in own:
            if kind == 1:
                number += 1
                current = [job, task, number, machine, time, None, None]
                out.append(current)
            elif kind in (2, 3, 4, 5, 6) and current and current[5] is None:
                current[5:] = [time, kind]
    return {tuple(r) for r in out}


@pytest.mark.parametrize("limit", [10**6, 400])
def test_attempts_of_large_tasks_match_a_plain_loop(spark, monkeypatch, limit):
    monkeypatch.setattr(scan, "LARGE_GROUP", limit)
    rows = _events(limit)
    events = spark.createDataFrame(rows, TASK_EVENTS)
    assert (scan.large_groups(events, ["job_id", "task_index"]) is None) == (limit == 10**6)
    got = [tuple(r) for r in lifecycle.task_attempts(events).collect()]
    assert len(got) == len(set(got)) and set(got) == _attempts_by_loop(rows)


def test_a_large_group_is_spread_over_tasks(spark):
    rows = spark.range(4000).select(F.lit(7).alias("k"), F.col("id").alias("t"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counted = scan.running_sums(rows, ["k"], ["t"], {"n": (F.col("t") % 3 == 0).cast("int")})
        got = counted.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(r.n == r.t // 3 + 1 for r in got) and len(got) == 4000
    assert len({r.task for r in got}) > 3
