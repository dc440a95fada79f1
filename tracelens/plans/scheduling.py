"""Jobs and tasks by scheduling class, and the eviction questions.

A task is the pair (job_id, task_index). Logs repeat entities many times, so analyses
first collapse them to one row per job or task with partial-combining aggregates; the
shuffle is keyed by the entity, never by the scheduling class, so a class that holds most
of the tasks does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.columns import traced_time, verdict
from tracelens.schemas import EVICT, SCHEDULE, TASK_KEY


def jobs_per_class(job_events: DataFrame) -> DataFrame:
    """Jobs counted by their smallest non-null scheduling class. Columns: scheduling_class, jobs."""
    per_job = (
        job_events.where(F.col("scheduling_class").isNotNull())
        .groupBy("job_id")
        .agg(F.min("scheduling_class").alias("scheduling_class"))
    )
    return per_job.groupBy("scheduling_class").agg(F.count("*").alias("jobs"))


def task_indexes_per_class(task_events: DataFrame) -> DataFrame:
    """Task index values, pooled across all jobs, counted by smallest class.

    Index 0 of every job forms one group: a pooled view of index values, kept beside the
    per-task count of :func:`tasks_per_class`.
    Columns: scheduling_class, task_indexes.
    """
    per_index = (
        task_events.where(F.col("scheduling_class").isNotNull())
        .groupBy("task_index")
        .agg(F.min("scheduling_class").alias("scheduling_class"))
    )
    return per_index.groupBy("scheduling_class").agg(F.count("*").alias("task_indexes"))


def task_classes(task_events: DataFrame) -> DataFrame:
    """One row per task: smallest non-null class (null if none), smallest priority and
    whether any row is an eviction. Columns: job_id, task_index, scheduling_class,
    priority, evicted."""
    return task_events.groupBy(*TASK_KEY).agg(
        F.min("scheduling_class").alias("scheduling_class"),
        F.min("priority").alias("priority"),
        F.bool_or(F.col("event_type") == EVICT).alias("evicted"),
    )


def tasks_per_class(task_events: DataFrame) -> DataFrame:
    """Tasks counted by their smallest non-null class. Columns: scheduling_class, tasks."""
    tasks = task_classes(task_events).where(F.col("scheduling_class").isNotNull())
    return tasks.groupBy("scheduling_class").agg(F.count("*").alias("tasks"))


def evicted_lowest_class_share(task_events: DataFrame) -> DataFrame:
    """Share of evicted tasks that ever appear in the lowest scheduling class seen.

    The lowest class is the smallest in the whole log; a task is "low" when any of its
    rows has it, which is the same as its own smallest class being that class. Counts are
    taken per class on the per-task table (a handful of rows), and the lowest class is
    picked from that small table, so no join or cross product is needed.
    Columns: lowest_class, evicted, evicted_lowest, share, verdict.
    """
    by_class = task_classes(task_events).groupBy("scheduling_class").agg(
        F.count_if("evicted").alias("evicted")
    )
    one = by_class.agg(
        F.min("scheduling_class").alias("lowest_class"),
        F.coalesce(F.sum("evicted"), F.lit(0)).cast("bigint").alias("evicted"),
        F.coalesce(F.min_by("evicted", "scheduling_class"), F.lit(0)).cast("bigint").alias("evicted_lowest"),
    )
    # A log without any class has no lowest one to ask about.
    some = lambda c: F.when(F.col("lowest_class").isNull(), 0).otherwise(F.col(c)).alias(c)
    one = one.select("lowest_class", some("evicted"), some("evicted_lowest"))
    share = F.try_divide(F.col("evicted_lowest"), F.col("evicted"))
    return one.select(
        F.col("lowest_class").cast("int"), "evicted", "evicted_lowest", share.alias("share"), verdict(share).alias("verdict")
    )


def eviction_rate_by_class(task_events: DataFrame) -> DataFrame:
    """Share of tasks ever evicted, per smallest class. Columns: scheduling_class, tasks, evicted, rate."""
    tasks = task_classes(task_events).where(F.col("scheduling_class").isNotNull())
    out = tasks.groupBy("scheduling_class").agg(F.count("*").alias("tasks"), F.count_if("evicted").alias("evicted"))
    return out.withColumn("rate", F.col("evicted") / F.col("tasks"))


def priority_class_crosstab(task_events: DataFrame) -> DataFrame:
    """Tasks counted by (smallest priority, smallest class). Columns: priority, scheduling_class, tasks."""
    tasks = task_classes(task_events).where(F.col("scheduling_class").isNotNull())
    return tasks.groupBy("priority", "scheduling_class").agg(F.count("*").alias("tasks"))


def job_class_changes(job_events: DataFrame) -> DataFrame:
    """Jobs whose rows carry at least two distinct non-null classes.

    Columns: job_id, classes, min_class, max_class.
    """
    per_job = job_events.groupBy("job_id").agg(
        F.count_distinct("scheduling_class").alias("classes"),
        F.min("scheduling_class").alias("min_class"),
        F.max("scheduling_class").alias("max_class"),
    )
    return per_job.where(F.col("classes") >= 2)


def preemption_share_by_priority(task_events: DataFrame, lookback_us: int = 60_000_000) -> DataFrame:
    """How many evictions look like preemption, per priority of the evicted row.

    An eviction (distinct row with a machine, inside the trace) counts as preempted when a
    task of strictly higher priority was scheduled on the same machine within
    ``lookback_us`` before it (inclusive). The time-range join is an equi-join on
    (machine, time bucket of ``lookback_us``) against the schedulings of the same and the
    previous bucket, so each eviction meets only schedulings near it in time.
    Columns: priority, evictions, preempted, share.
    """
    rows = task_events.where(F.col("machine_id").isNotNull() & traced_time("time_us")).select(
        "time_us", "job_id", "task_index", "machine_id", "event_type", "priority"
    )
    evictions = rows.where(F.col("event_type") == EVICT).distinct()
    bucket = F.floor(F.col("time_us") / F.lit(lookback_us)).cast("bigint")
    schedules = (
        rows.where(F.col("event_type") == SCHEDULE)
        .select("machine_id", F.col("time_us").alias("s_time"), F.col("priority").alias("s_priority"))
        .withColumn("bucket", F.floor(F.col("s_time") / F.lit(lookback_us)).cast("bigint"))
        # Reduce to the highest priority per (machine, bucket, time) before the join.
        .groupBy("machine_id", "bucket", "s_time")
        .agg(F.max("s_priority").alias("s_priority"))
    )
    probes = evictions.withColumn("_b", bucket).withColumn(
        "bucket", F.explode(F.array(F.col("_b") - 1, F.col("_b")))
    )
    near = probes.join(schedules, ["machine_id", "bucket"]).where(
        (F.col("s_time") <= F.col("time_us"))
        & (F.col("s_time") >= F.col("time_us") - F.lit(lookback_us))
        & (F.col("s_priority") > F.col("priority"))
    )
    keys = ["time_us", "job_id", "task_index", "machine_id", "event_type", "priority"]
    preempted = near.select(*keys).distinct().withColumn("_pre", F.lit(True))
    flagged = evictions.join(preempted, keys, "left")
    out = flagged.groupBy("priority").agg(
        F.count("*").alias("evictions"), F.count_if(F.col("_pre").isNotNull()).alias("preempted")
    )
    return out.withColumn("share", F.col("preempted") / F.col("evictions"))
