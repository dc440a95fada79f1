"""Empty tables, repeated merges, logs without classes, tied events and very long integers."""

from __future__ import annotations

import inspect
import tempfile

import pytest
from pyspark.sql import functions as F

from tracelens import jobs
from tracelens.functions.columns import integer_order, window_of
from tracelens.operators.quantiles import exact_quantiles
from tracelens.plans.attributes import constraint_satisfying_machines
from tracelens.plans.machines import machine_capacity_history, machine_inventory_latest
from tracelens.plans.scheduling import evicted_lowest_class_share
from tracelens.schemas import ALL_TABLES, JOB_EVENTS, MACHINE_ATTRIBUTES, MACHINE_EVENTS, SHARD_LINES, TASK_CONSTRAINTS, TASK_EVENTS

JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and n[0] != "_"]


@pytest.fixture(scope="module")
def empty_root(spark):
    root = tempfile.mkdtemp(prefix="tracelens-empty-")
    for name, schema in ALL_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty_root, name):
    for row in getattr(jobs, name)(spark, empty_root).collect():
        # Summaries of nothing count nothing and have no ratio.
        assert all(v in (0, None) or isinstance(v, str) or k == "line" for k, v in row.asDict().items()), row


def test_rows_added_to_the_log_between_merges_arrive(spark):
    root = tempfile.mkdtemp(prefix="tracelens-merge-")
    job = lambda i: (100 + i, None, i, 0, "u", 1, "n", "l")
    spark.createDataFrame([job(1), job(1)], JOB_EVENTS).write.parquet(f"{root}/job_events.parquet")
    spark.createDataFrame([("job_events/part-00001-of-00500.csv", 1, "103,,3,0,u,1,n,l")], SHARD_LINES).write.parquet(f"{root}/shard_lines.parquet")
    ids = lambda: sorted(r.job_id for r in jobs.merge_job_event_shards(spark, root).collect())
    assert ids() == [1, 3]
    spark.createDataFrame([job(2), job(1)], JOB_EVENTS).write.mode("append").parquet(f"{root}/job_events.parquet")
    assert ids() == [1, 2, 3]
    assert ids() == [1, 2, 3]


def test_no_class_at_all(spark):
    row = (5, None, 1, 0, 7, 2, "u", None, 0, 0.1, 0.1, 0.1, 0)
    got = evicted_lowest_class_share(spark.createDataFrame([row], TASK_EVENTS)).first()
    assert tuple(got) == (None, 0, 0, None, None)


def test_tied_machine_events_have_one_order(spark):
    tied = [(5, 1, 0, "a", 0.5, 0.9), (5, 1, 0, "b", 0.5, 0.1), (5, 1, 0, None, 0.5, None)]
    for rows in (tied, tied[::-1]):
        events = spark.createDataFrame(rows, MACHINE_EVENTS)
        last = machine_capacity_history(events).first()
        now = machine_inventory_latest(events).first()
        assert (last.memory, last.platform_id) == (now.memory, now.platform_id) == (0.9, "a")


def test_integers_of_any_length(spark):
    numbers = [0, -0, 7, -7, 12, -12, 10**40, 10**40 + 1, -(10**40), -(10**40) - 1, 99]
    texts = [str(n) for n in numbers] + ["007", "-0", "-0012"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").orderBy(integer_order("t"))
    assert [int(r.t) for r in df.collect()] == sorted(map(int, texts))
    assert spark.createDataFrame([("1.5",)], "t string").select(integer_order("t").isNull().alias("x")).first().x

    machines = spark.createDataFrame([(0, m, 0, "p", 0.5, 0.5) for m in (1, 2, 3)], MACHINE_EVENTS)
    values = spark.createDataFrame([(0, 1, "a", "9" * 40, 0), (0, 2, "a", "3", 0), (50, 2, "a", "6", 0)], MACHINE_ATTRIBUTES)
    asked = [(10, 1, 0, 3, "a", "5"), (60, 1, 0, 3, "a", "5"), (60, 2, 0, 2, "a", "7"), (60, 3, 0, 0, "a", None), (60, 4, 0, 1, "a", None), (60, 5, 0, 1, "a", "6"), (60, 6, 0, 3, "a", "x")]
    got = constraint_satisfying_machines(spark.createDataFrame(asked, TASK_CONSTRAINTS), values, machines)
    assert {(r.time_us, r.job_id): r.machines for r in got.collect()} == {
        (10, 1): 1, (60, 1): 2, (60, 2): 1, (60, 3): 1, (60, 4): 2, (60, 5): 2, (60, 6): 0,
    }


def test_quantiles_where_half_of_all_values_are_equal(spark):
    values = [3.0] * 500 + [float(i) for i in range(500)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    got = {r.quantile: r.value for r in exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    want = df.agg(F.percentile("v", [0.0, 0.25, 0.5, 0.75, 1.0]).alias("p")).first().p
    assert [got[q] for q in (0.0, 0.25, 0.5, 0.75, 1.0)] == want


def test_windows_of_negative_and_large_times(spark):
    df = spark.createDataFrame([(-5,), (2**62 + 1,), (300_000_000,)], "t bigint")
    assert [r.w for r in df.select(window_of("t").alias("w")).collect()] == [0, (2**62 + 1) // 300_000_000, 1]
