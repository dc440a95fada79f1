"""Job and task lifecycles: submissions, schedulings, attempts and how they end.

Repeated rows are dropped first, in a shuffle that spreads a task's rows by their values. What
then needs a task's rows in order is shuffled by task; the histories of tasks that hold a large
share of the log are spread over several Spark tasks (:mod:`tracelens.operators.scan`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import bit_length_bucket, seconds
from tracelens.operators.quantiles import counted_values, quantiles_of_counts
from tracelens.operators.scan import running_count
from tracelens.schemas import END_OF_TRACE_US, EVICT, FAIL, KILL, SCHEDULE, SUBMIT, TASK_KEY, TERMINAL_EVENTS


def _terminal() -> F.Column:
    return F.col("event_type").isin(*TERMINAL_EVENTS)


def distinct_task_events(task_events: DataFrame) -> DataFrame:
    """Distinct task-event rows; repeats are dropped before the shuffle, which spreads a task's
    rows by their values."""
    return task_events.distinct()


def _final(time_col: str = "time_us") -> F.Column:
    """Latest terminal row as (time, type), ties to the larger type; null when none."""
    return F.max(F.when(_terminal(), F.struct(F.col(time_col).alias("t"), F.col("event_type").alias("e"))))


def job_lifecycle(job_events: DataFrame) -> DataFrame:
    """One row per job: submission, first scheduling, end, final state, class and user.

    Only minima and maxima are taken, so repeated rows need no separate distinct step.
    Columns: job_id, submit_us, first_schedule_us, end_us, final_event, scheduling_class,
    user_name, duration_us.
    """
    per_job = job_events.groupBy("job_id").agg(
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time_us"))).alias("submit_us"),
        F.min(F.when(F.col("event_type") == SCHEDULE, F.col("time_us"))).alias("first_schedule_us"),
        _final().alias("_final"),
        F.min("scheduling_class").alias("scheduling_class"),
        F.min(F.when(F.col("user_name").isNotNull(), F.struct("time_us", "user_name"))).alias("_user"),
    )
    end = F.col("_final.t")
    duration = F.when(
        (F.col("first_schedule_us") > 0) & end.isNotNull() & (end < F.lit(END_OF_TRACE_US)),
        end - F.col("first_schedule_us"),
    )
    return per_job.select(
        "job_id",
        "submit_us",
        "first_schedule_us",
        end.alias("end_us"),
        F.col("_final.e").alias("final_event"),
        "scheduling_class",
        F.col("_user.user_name").alias("user_name"),
        duration.alias("duration_us"),
    )


def changed_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` (both as from :func:`job_lifecycle`) that ``before`` lacks or has otherwise.

    Columns: those of ``after``, and change ('new' or 'changed').
    """
    values = [c for c in after.columns if c != "job_id"]
    old = before.select("job_id", F.struct(*values).alias("_old"))
    return (
        after.join(old, "job_id", "left")
        .where(~F.struct(*values).eqNullSafe(F.col("_old")))
        .select(*after.columns, F.when(F.col("_old").isNull(), "new").otherwise("changed").alias("change"))
    )


def task_lifecycle(task_events: DataFrame) -> DataFrame:
    """One row per task: counts of distinct submit/schedule/evict/fail/kill rows, machines,
    first submission, end and final event, and smallest class.

    Columns: job_id, task_index, submits, schedules, evictions, failures, kills, machines,
    first_submit_us, end_us, final_event, scheduling_class.
    """
    d = distinct_task_events(task_events)
    per_task = d.groupBy(*TASK_KEY).agg(
        F.count_if(F.col("event_type") == SUBMIT).alias("submits"),
        F.count_if(F.col("event_type") == SCHEDULE).alias("schedules"),
        F.count_if(F.col("event_type") == EVICT).alias("evictions"),
        F.count_if(F.col("event_type") == FAIL).alias("failures"),
        F.count_if(F.col("event_type") == KILL).alias("kills"),
        F.count_distinct("machine_id").alias("machines"),
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time_us"))).alias("first_submit_us"),
        _final().alias("_final"),
        F.min("scheduling_class").alias("scheduling_class"),
    )
    return per_task.select(
        *TASK_KEY,
        "submits",
        "schedules",
        "evictions",
        "failures",
        "kills",
        "machines",
        "first_submit_us",
        F.col("_final.t").alias("end_us"),
        F.col("_final.e").alias("final_event"),
        "scheduling_class",
    )


def _numbered(task_events: DataFrame, event_type: int, name: str) -> DataFrame:
    """Distinct events with ``name``: the task's events of one type so far.

    A task's events are ordered by time, event type, then machine with nulls first to settle ties.
    """
    order = ["time_us", "event_type", F.col("machine_id").asc_nulls_first()]
    opens = F.col("event_type") == event_type
    rows = running_count(distinct_task_events(task_events), list(TASK_KEY), order, opens, name, log=task_events)
    return rows.where(F.col(name) > 0)


def task_attempts(task_events: DataFrame) -> DataFrame:
    """Splits each task's history into attempts, one per SCHEDULE row.

    Rows are ordered by (time, event type, machine with nulls first). An attempt ends at
    the first terminal row (evict, fail, finish, kill, lost) after its SCHEDULE and before
    the next one. Columns: job_id, task_index, attempt, machine_id, start_us, end_us, outcome.
    """
    return attempts_with_requests(task_events).drop("cpu_request", "memory_request")


def attempts_with_requests(task_events: DataFrame) -> DataFrame:
    """:func:`task_attempts` plus the CPU and memory request carried by each SCHEDULE row."""
    numbered = _numbered(task_events, SCHEDULE, "attempt")
    per_attempt = numbered.groupBy(*TASK_KEY, "attempt").agg(
        F.min(
            F.when(F.col("event_type") == SCHEDULE, F.struct("time_us", "machine_id", "cpu_request", "memory_request"))
        ).alias("_open"),
        F.min(F.when(_terminal(), F.struct(F.col("time_us").alias("t"), F.col("event_type").alias("e")))).alias("_end"),
    )
    return per_attempt.select(
        *TASK_KEY,
        F.col("attempt").cast("int").alias("attempt"),
        F.col("_open.machine_id").alias("machine_id"),
        F.col("_open.time_us").alias("start_us"),
        F.col("_end.t").alias("end_us"),
        F.col("_end.e").alias("outcome"),
        F.col("_open.cpu_request").alias("cpu_request"),
        F.col("_open.memory_request").alias("memory_request"),
    )


def task_submissions(task_events: DataFrame) -> DataFrame:
    """Each in-trace SUBMIT row with the delay until the SCHEDULE that served it.

    A submission is served by the task's first SCHEDULE at or after it and before its next
    SUBMIT. Columns: job_id, task_index, submit_us, delay_s (null when never served).
    """
    numbered = _numbered(task_events, SUBMIT, "_n")
    per_submission = numbered.groupBy(*TASK_KEY, "_n").agg(
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time_us"))).alias("submit_us"),
        F.min(F.when(F.col("event_type") == SCHEDULE, F.col("time_us"))).alias("schedule_us"),
    )
    in_trace = (F.col("submit_us") > 0) & (F.col("submit_us") < F.lit(END_OF_TRACE_US))
    return per_submission.where(in_trace).select(
        *TASK_KEY, "submit_us", seconds(F.col("schedule_us") - F.col("submit_us")).alias("delay_s")
    )


def scheduling_delay_by_class(task_events: DataFrame) -> DataFrame:
    """Wait from submission to scheduling per smallest task class.

    Quantiles are exact (linear interpolation at q * (n - 1)) and computed with a range
    sort, so a class holding most submissions is not gathered into one task.
    Columns: scheduling_class, submissions, unscheduled, mean_delay_s, median_delay_s,
    p90_delay_s.
    """
    return _delay_by(task_events, "scheduling_class")


def scheduling_delay_by_priority(task_events: DataFrame) -> DataFrame:
    """As :func:`scheduling_delay_by_class`, grouped by each task's smallest priority.

    Columns: priority, submissions, unscheduled, mean_delay_s, median_delay_s, p90_delay_s.
    """
    return _delay_by(task_events, "priority")


def _delay_by(task_events: DataFrame, attribute: str) -> DataFrame:
    groups = task_events.groupBy(*TASK_KEY).agg(F.min(attribute).alias(attribute)).where(
        F.col(attribute).isNotNull()
    )
    subs = task_submissions(task_events).join(groups, list(TASK_KEY))
    # All figures come from the same counts, so the submissions are worked out once.
    counts = counted_values(subs, [attribute], "delay_s")
    stats = counts.groupBy(attribute).agg(
        F.sum("n").alias("submissions"),
        F.coalesce(F.sum(F.when(F.col("delay_s").isNull(), F.col("n"))), F.lit(0)).alias("unscheduled"),
        (F.sum(F.col("delay_s") * F.col("n")) / F.sum(F.when(F.col("delay_s").isNotNull(), F.col("n")))).alias("mean_delay_s"),
    )
    q = quantiles_of_counts(counts, [attribute], "delay_s", [0.5, 0.9])
    qs = q.groupBy(attribute).agg(
        F.max(F.when(F.col("quantile") == 0.5, F.col("value"))).alias("median_delay_s"),
        F.max(F.when(F.col("quantile") == 0.9, F.col("value"))).alias("p90_delay_s"),
    )
    return stats.join(qs, attribute, "left").select(
        attribute, "submissions", "unscheduled", "mean_delay_s", "median_delay_s", "p90_delay_s"
    )


def termination_mix_by_class(task_events: DataFrame) -> DataFrame:
    """How tasks end in each class, null final event meaning still running.

    Columns: scheduling_class, final_event, tasks, share.
    """
    life = task_lifecycle(task_events).where(F.col("scheduling_class").isNotNull())
    mix = life.groupBy("scheduling_class", "final_event").agg(F.count("*").alias("tasks"))
    per_class = Window.partitionBy("scheduling_class")
    return mix.withColumn("share", F.col("tasks") / F.sum("tasks").over(per_class))


def eviction_rate_by_priority(task_events: DataFrame) -> DataFrame:
    """Tasks, evicted tasks and distinct eviction rows per smallest task priority.

    Columns: priority, tasks, evicted, evictions, rate.
    """
    d = distinct_task_events(task_events)
    per_task = d.groupBy(*TASK_KEY).agg(
        F.min("priority").alias("priority"), F.count_if(F.col("event_type") == EVICT).alias("evictions")
    )
    out = per_task.groupBy("priority").agg(
        F.count("*").alias("tasks"),
        F.count_if(F.col("evictions") > 0).alias("evicted"),
        F.sum("evictions").alias("evictions"),
    )
    return out.withColumn("rate", F.col("evicted") / F.col("tasks"))


def resubmission_histogram(task_events: DataFrame) -> DataFrame:
    """Tasks by their number of distinct SUBMIT rows (0 included). Columns: submits, tasks."""
    d = distinct_task_events(task_events)
    per_task = d.groupBy(*TASK_KEY).agg(F.count_if(F.col("event_type") == SUBMIT).alias("submits"))
    return per_task.groupBy("submits").agg(F.count("*").alias("tasks"))


def job_duration_histogram(job_events: DataFrame) -> DataFrame:
    """Jobs by final state and power-of-two bucket of run time in seconds.

    Columns: final_event, bucket, jobs, total_s.
    """
    jobs = job_lifecycle(job_events).where(F.col("duration_us").isNotNull())
    whole_s = F.floor(F.col("duration_us") / F.lit(1_000_000))
    return jobs.groupBy("final_event", bit_length_bucket(whole_s).alias("bucket")).agg(
        F.count("*").alias("jobs"), F.sum(seconds("duration_us")).alias("total_s")
    )


def tasks_per_job_histogram(task_events: DataFrame) -> DataFrame:
    """Jobs by power-of-two bucket of their distinct task count. Columns: bucket, jobs, tasks."""
    per_job = task_events.select(*TASK_KEY).distinct().groupBy("job_id").agg(F.count("*").alias("n"))
    return per_job.groupBy(bit_length_bucket("n").alias("bucket")).agg(
        F.count("*").alias("jobs"), F.sum("n").alias("tasks")
    )
