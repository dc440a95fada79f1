"""Laws the analyses must obey whatever the data: repeated rows, repartitioning, bounds."""

from __future__ import annotations

import pytest

from helpers import rows_equal
from tracelens import jobs
from tracelens.plans import colocation, machines, resources, scheduling
from tracelens.sources import tables as t

ROOT = "sf0.01"


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def logs(spark, data_dir):
    root = str(data_dir / ROOT)
    return {
        "machine_events": t.machine_events(spark, root),
        "job_events": t.job_events(spark, root),
        "task_events": t.task_events(spark, root),
        "task_usage": t.task_usage(spark, root),
    }


CASES = [
    (machines.machine_cpu_distribution, "machine_events"),
    (scheduling.jobs_per_class, "job_events"),
    (scheduling.task_indexes_per_class, "task_events"),
    (scheduling.tasks_per_class, "task_events"),
    (scheduling.evicted_lowest_class_share, "task_events"),
    (scheduling.eviction_rate_by_class, "task_events"),
    (colocation.job_colocation, "task_usage"),
    (colocation.colocation_summary, "task_usage"),
    (colocation.colocation_summary_multitask, "task_usage"),
]


@pytest.mark.parametrize("analysis,table", CASES, ids=[c[0].__name__ for c in CASES])
def test_repeated_rows_change_nothing(logs, analysis, table):
    df = logs[table]
    doubled = df.unionByName(df).unionByName(df.limit(50))
    assert rows_equal(_rows(analysis(doubled)), _rows(analysis(df)))


@pytest.mark.parametrize("analysis,table", CASES, ids=[c[0].__name__ for c in CASES])
def test_repartitioning_changes_nothing(logs, analysis, table):
    df = logs[table]
    assert rows_equal(_rows(analysis(df.repartition(17))), _rows(analysis(df.coalesce(1))))


def test_histograms_sum_to_entity_counts(logs):
    te = logs["task_events"]
    tasks = te.where("scheduling_class IS NOT NULL").select("job_id", "task_index").distinct().count()
    assert sum(r.tasks for r in scheduling.tasks_per_class(te).collect()) == tasks
    jobs_n = logs["job_events"].where("scheduling_class IS NOT NULL").select("job_id").distinct().count()
    assert sum(r.jobs for r in scheduling.jobs_per_class(logs["job_events"]).collect()) == jobs_n
    machines_n = logs["machine_events"].where("cpus IS NOT NULL").select("machine_id").distinct().count()
    assert sum(r.machines for r in machines.machine_cpu_distribution(logs["machine_events"]).collect()) == machines_n


def test_distinct_overlap_is_a_proportion(logs):
    for r in resources.request_usage_overlap_distinct(logs["task_events"], logs["task_usage"]).collect():
        assert r.coverage is None or 0.0 <= r.coverage <= 1.0


def test_termination_shares_sum_to_one(spark, data_dir):
    by_class = {}
    for r in jobs.termination_mix_by_class(spark, str(data_dir / ROOT)).collect():
        by_class[r.scheduling_class] = by_class.get(r.scheduling_class, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in by_class.values())


def test_usage_validation_accounts_for_every_row(spark, data_dir):
    root = str(data_dir / "odd")
    total = sum(r.rows for r in jobs.usage_sample_validation(spark, root).collect())
    assert total == t.task_usage(spark, root).count()


def test_merge_reruns_add_nothing(spark, data_dir):
    root = str(data_dir / "odd")
    from collections import Counter

    first = Counter(tuple(r) for r in jobs.merge_task_event_shards(spark, root).collect())
    second = Counter(tuple(r) for r in jobs.merge_task_event_shards(spark, root).collect())
    assert first == second
    assert max(first.values()) == 1


def test_inventory_merged_from_batches_in_any_order(logs):
    from functools import reduce

    events = logs["machine_events"]
    bounds = [int(b) for b in events.selectExpr("percentile(time_us, array(0.3, 0.7))").first()[0]]
    batches = [
        events.where(f"time_us < {bounds[0]}"),
        events.where(f"time_us >= {bounds[0]} AND time_us < {bounds[1]}"),
        events.where(f"time_us >= {bounds[1]}"),
    ]
    states = [machines.inventory_state(b) for b in batches]
    whole = _rows(machines.machine_inventory_latest(events))
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0]):
        merged = reduce(machines.merge_inventory, [states[i] for i in order])
        assert rows_equal(_rows(merged.select(*machines.INVENTORY_COLUMNS)), whole)
        again = machines.merge_inventory(merged, states[order[0]])
        assert rows_equal(_rows(again.select(*machines.INVENTORY_COLUMNS)), whole)
