"""Physical-plan checks: analyses stay on the JVM, never pair all rows, and push work down."""

from __future__ import annotations

import re

import pytest

from tracelens import jobs
from tracelens.plans.lifecycle import distinct_task_events
from tracelens.schemas import TASK_EVENTS

BATCH_ANALYSES = [
    "machine_cpu_distribution", "machine_outages", "maintenance_loss", "machine_churn_by_day",
    "jobs_per_class", "task_indexes_per_class", "tasks_per_class", "evicted_lowest_class_share",
    "eviction_rate_by_class", "priority_class_crosstab", "job_class_changes", "job_colocation",
    "colocation_summary", "colocation_summary_multitask", "job_machine_spread", "top_requests",
    "top_consumers", "request_usage_overlap", "request_usage_overlap_distinct", "machine_load",
    "load_peaks", "eviction_timeline", "peak_eviction_correlation", "cluster_usage_by_window",
    "machine_utilization", "memory_overcommit_windows", "load_anomaly_windows", "job_lifecycle",
    "task_lifecycle", "task_attempts", "scheduling_delay_by_class", "termination_mix_by_class",
    "eviction_rate_by_priority", "resubmission_histogram", "job_duration_histogram",
    "tasks_per_job_histogram", "user_usage_totals", "top_users_by_cpu", "task_request_usage_ratio",
    "usage_by_platform", "task_burstiness", "wasted_cpu_by_outcome", "different_machines_violations",
    "orphan_usage_tasks", "unknown_machine_references", "usage_on_offline_machines",
    "machine_attribute_state", "attribute_coverage", "constraint_satisfying_machines",
    "constraint_violations", "constrained_tasks_by_class", "approx_distinct_tasks_per_machine",
    "approx_top_jobs_by_cpu", "approx_usage_quantiles_by_class", "late_usage_samples",
    "scheduling_delay_by_priority", "platform_capacity", "eviction_hotspots",
    "outage_duration_histogram", "preemption_share_by_priority", "request_overcommit_by_machine",
    "daily_cluster_utilization", "outage_task_impact", "suggested_requests_by_template", "neighbour_slowdown",
]

# Windows without a partition key, allowed only over tables of bounded size:
# one row per collection of samples (every 300 s), or at most k rows after a limit.
BOUNDED_GLOBAL_WINDOWS = {"late_usage_samples", "top_users_by_cpu"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_ANALYSES)
def test_plan_is_jvm_only_and_pair_free(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} uses {node}"
    if name not in BOUNDED_GLOBAL_WINDOWS:
        assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), f"{name} has an unpartitioned window"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.machine_cpu_distribution(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(cpus)]" in plan
    assert "ReadSchema: struct<machine_id:bigint,cpus:double>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.top_requests(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_repeats_of_a_hot_task_are_dropped_before_the_shuffle(spark):
    # Made-up log: one task holds a third of all rows, nearly all of them repeats.
    rows = [(i % 40, None, 1 if i % 3 == 0 else i, 0, 7, 1, "u", 0, 0, 0.1, 0.1, 0.1, 0) for i in range(9000)]
    events = spark.createDataFrame(rows, TASK_EVENTS).coalesce(2)
    result = distinct_task_events(events)
    assert result.where("job_id = 1").count() == 40
    plan = _plan(result)
    assert plan.rindex("HashAggregate") > plan.index("Exchange hashpartitioning")
