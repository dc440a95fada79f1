"""The logs joined into single tables: usage with its context, and jobs as a workload to replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.functions.columns import traced_time
from tracelens.operators.as_of import with_latest
from tracelens.operators.scan import running_sums
from tracelens.plans.lifecycle import job_lifecycle
from tracelens.plans.machines import machine_capacity_history
from tracelens.plans.usage import distinct_usage
from tracelens.schemas import EVICT, FAIL, FINISH, KILL, LOST, MICROS_PER_SECOND, TASK_KEY

SAMPLE_COLUMNS = ["start_us", "end_us", "job_id", "task_index", "machine_id", "cpu_rate", "canonical_memory"]


def _earliest(column: str) -> Column:
    """The value of a job's earliest row that has one, the smallest of several at that time."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct("time_us", column)))[column].alias(column)


def enriched_usage_samples(task_usage: DataFrame, job_events: DataFrame, task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Every distinct usage sample with its job's names, and its task's requests and its machine
    as they stood when the sample began.

    Samples stay whether or not the other logs know their job, task or machine; what isn't found is
    null. Columns: start_us, end_us, job_id, task_index, machine_id, cpu_rate, canonical_memory,
    user_name, logical_job_name, priority, cpu_request, memory_request, platform_id, machine_cpus,
    machine_memory.
    """
    samples = distinct_usage(task_usage).select(*SAMPLE_COLUMNS)
    requests = ["priority", "cpu_request", "memory_request"]
    with_requests = with_latest(samples, task_events, list(TASK_KEY), "start_us", "time_us", requests)
    # One version holds at a time, so its fields are taken together, nulls included.
    versions = machine_capacity_history(machine_events).select(
        "machine_id", "valid_from_us", F.struct("platform_id", "cpus", "memory").alias("_machine")
    )
    placed = with_latest(with_requests, versions, ["machine_id"], "start_us", "valid_from_us", ["_machine"])
    names = job_events.groupBy("job_id").agg(_earliest("user_name"), _earliest("logical_job_name"))
    return placed.join(names, "job_id", "left").select(
        *SAMPLE_COLUMNS,
        "user_name",
        "logical_job_name",
        *requests,
        F.col("_machine.platform_id").alias("platform_id"),
        F.col("_machine.cpus").alias("machine_cpus"),
        F.col("_machine.memory").alias("machine_memory"),
    )


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` numbered from 1 in ``order``, by many tasks at once."""
    one_group = rows.withColumn("_all", F.lit(0))
    return running_sums(one_group, ["_all"], order, {name: F.lit(1)}).drop("_all")


def _whole_seconds(micros: Column) -> Column:
    return F.when(micros >= 0, F.call_function("div", micros, F.lit(int(MICROS_PER_SECOND)))).otherwise(F.lit(-1)).cast("bigint")


def workload_jobs(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """The jobs submitted within the trace, in the terms of the standard workload format.

    Jobs are numbered from 1 by submission, then ID; users and programs (logical job names) from 1
    by their first job. Times are whole seconds, submissions since the first one. Status is 1 for
    finished, 5 for killed and 0 for evicted, failed or lost jobs. Unknown values are -1.
    Columns: job_number, job_id, submit_s, wait_s, run_s, tasks, status, user_number,
    program_number, queue (scheduling class).
    """
    programs = job_events.groupBy("job_id").agg(_earliest("logical_job_name"))
    tasks = task_events.select(*TASK_KEY).distinct().groupBy("job_id").agg(F.count("task_index").alias("tasks"))
    jobs = job_lifecycle(job_events).where(traced_time("submit_us")).join(programs, "job_id").join(tasks, "job_id", "left")
    numbered = _numbered(jobs, ["submit_us", "job_id"], "job_number")
    for column, number in (("user_name", "user_number"), ("logical_job_name", "program_number")):
        first = numbered.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("job_number").alias("_first"))
        numbered = numbered.join(_numbered(first, ["_first"], number).drop("_first"), column, "left")
    began = numbered.agg(F.min("submit_us")).scalar()
    wait = F.when(traced_time("first_schedule_us"), F.col("first_schedule_us") - F.col("submit_us"))
    final = F.col("final_event")
    status = F.when(final == FINISH, 1).when(final == KILL, 5).when(final.isin(EVICT, FAIL, LOST), 0).otherwise(-1)
    known = lambda c: F.greatest(F.coalesce(c, F.lit(-1)), F.lit(-1)).alias(c)
    return numbered.select(
        "job_number",
        "job_id",
        _whole_seconds(F.col("submit_us") - began).alias("submit_s"),
        _whole_seconds(wait).alias("wait_s"),
        _whole_seconds(F.col("duration_us")).alias("run_s"),
        F.when(F.col("tasks") > 0, F.col("tasks")).otherwise(-1).alias("tasks"),
        status.alias("status"),
        known("user_number"),
        known("program_number"),
        known("scheduling_class").alias("queue"),
    )


def workload_lines(jobs: DataFrame) -> DataFrame:
    """One line of the standard workload format per job, in order of their numbers.

    A task counts as one processor, allocated and requested. Fields that the trace can't fill are -1.
    """
    fields = [
        "job_number", "submit_s", "wait_s", "run_s",
        "tasks",  # processors allocated
        None, None,  # mean CPU time and memory used
        "tasks",  # processors requested
        None, None,  # time and memory requested
        "status", "user_number",
        None,  # group
        "program_number", "queue",
        None, None, None,  # partition, preceding job, think time after it
    ]
    line = F.concat_ws(" ", *[F.lit("-1") if f is None else F.col(f).cast("string") for f in fields])
    return jobs.orderBy("job_number").select(line.alias("line"))
