"""Approximate and heavy-hitter summaries of usage.

Sketches (HyperLogLog for distinct counts, KLL for quantiles) merge partial states
across partitions and keys, so a machine, task or class that holds a third of all rows
costs one small sketch per partition instead of one large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.columns import seconds, traced_time, window_of
from tracelens.schemas import DAY_US, END_OF_TRACE_US, SUBMIT, TASK_KEY

# A day's sketch is exact up to 2**15 users.
USER_SKETCH_BITS = 15


def approx_distinct_tasks_per_machine(task_usage: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct (job, task) pairs per machine.

    Uses the DataSketches HLL sketch (``hll_sketch_agg``): while a machine has few tasks the
    sketch keeps their hashed coupons and is exact up to rare coupon collisions; beyond that
    its relative standard error is about 1.04 / sqrt(2 ** lg_config_k), 0.4% at the default,
    so a 5% bound holds with a wide margin. Partial sketches merge across partitions, so a
    machine with a third of all samples costs one sketch per partition.
    Columns: machine_id, distinct_tasks.
    """
    task_hash = F.xxhash64(*TASK_KEY)
    per_machine = task_usage.groupBy("machine_id").agg(F.hll_sketch_agg(task_hash, lg_config_k).alias("_sketch"))
    return per_machine.select("machine_id", F.hll_sketch_estimate("_sketch").cast("double").alias("distinct_tasks"))


def approx_top_jobs_by_cpu(task_usage: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Jobs that each consumed at least ``min_share`` of all CPU-seconds.

    Per-job totals are exact: the aggregation is partial per partition, so only one row
    per job and partition is shuffled, and only jobs above the threshold are returned.
    Columns: job_id, cpu_seconds, share.
    """
    kept = task_usage.where(
        F.col("cpu_rate").isNotNull()
        & (F.col("start_us") >= 0)
        & (F.col("end_us") > F.col("start_us"))
        & (F.col("end_us") < F.lit(END_OF_TRACE_US))
    )
    cpu_seconds = F.col("cpu_rate") * seconds(F.col("end_us") - F.col("start_us"))
    per_job = kept.groupBy("job_id").agg(F.sum(cpu_seconds).alias("cpu_seconds"))
    # The grand total is a second, shuffle-free scan (one partial sum per partition).
    total = kept.agg(F.sum(cpu_seconds)).scalar()
    share = F.try_divide(F.col("cpu_seconds"), total)
    return per_job.select("job_id", "cpu_seconds", share.alias("share")).where(F.col("share") >= min_share)


def approx_usage_quantiles_by_class(task_events: DataFrame, task_usage: DataFrame, k: int = 2000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of CPU rate per smallest task class.

    Each task's samples are first folded into a KLL quantile sketch (with their count), so
    a task with a huge share of the samples becomes one sketch before anything is joined;
    the per-task sketches are joined with the per-task classes and merged per class. With
    ``k`` = 2000 the rank error of a KLL sketch stays well below 1% of the samples.
    Columns: scheduling_class, samples, p50, p90, p99.
    """
    classes = task_events.groupBy(*TASK_KEY).agg(F.min("scheduling_class").alias("scheduling_class")).where(
        F.col("scheduling_class").isNotNull()
    )
    per_task = (
        task_usage.where(F.col("cpu_rate").isNotNull())
        .groupBy(*TASK_KEY)
        .agg(F.count("*").alias("n"), F.kll_sketch_agg_double("cpu_rate", k).alias("sketch"))
    )
    per_class = per_task.join(classes, list(TASK_KEY)).groupBy("scheduling_class").agg(
        F.sum("n").alias("samples"), F.kll_merge_agg_double("sketch", k).alias("sketch")
    )
    q = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return per_class.select(
        "scheduling_class",
        "samples",
        q[0].alias("p50"),
        q[1].alias("p90"),
        q[2].alias("p99"),
    )


def daily_users(job_events: DataFrame) -> DataFrame:
    """A sketch of the users who submitted jobs on each day. Columns: day, users (binary)."""
    known = job_events.where((F.col("event_type") == SUBMIT) & F.col("user_name").isNotNull() & traced_time("time_us"))
    return known.groupBy(window_of("time_us", DAY_US).alias("day")).agg(
        F.theta_sketch_agg("user_name", F.lit(USER_SKETCH_BITS)).alias("users")
    )


def merge_daily_users(current: DataFrame | None, update: DataFrame) -> DataFrame:
    """Adds users to the days' sketches; a user added again changes nothing."""
    if current is None:
        return update
    return current.unionByName(update).groupBy("day").agg(F.theta_union_agg("users", F.lit(USER_SKETCH_BITS)).alias("users"))


def returning_users(days: DataFrame) -> DataFrame:
    """Estimated users active on both of any two days, from the sketches of :func:`daily_users`.

    Exact up to 32,768 users a day; beyond that the standard error is about 0.6% of the users
    active on either day. Columns: first_day, second_day, users.
    """
    first = days.select(F.col("day").alias("first_day"), F.col("users").alias("a"))
    second = days.select(F.col("day").alias("second_day"), F.col("users").alias("b"))
    return first.join(second, F.col("first_day") < F.col("second_day")).select(
        "first_day", "second_day", F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("users")
    )
