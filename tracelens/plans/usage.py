"""Who consumes the cluster: usage per user, task, platform and attempt outcome.

Usage samples are by far the largest table. Every analysis here first reduces them to one
row per task or per machine with map-side partial aggregation, and only then joins with
the (much smaller) per-task or per-machine tables, so the big table is never joined row
by row with another large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import seconds
from tracelens.operators.joins import broadcast_if_small
from tracelens.plans.lifecycle import attempts_with_requests, task_attempts
from tracelens.plans.machines import machine_capacity_history, machine_inventory_latest
from tracelens.schemas import END_OF_TRACE_US, TASK_KEY


def _in_trace_interval() -> F.Column:
    return (F.col("start_us") >= 0) & (F.col("end_us") > F.col("start_us")) & (F.col("end_us") < F.lit(END_OF_TRACE_US))


def _length_s() -> F.Column:
    return seconds(F.col("end_us") - F.col("start_us"))


def distinct_usage(task_usage: DataFrame) -> DataFrame:
    """Distinct samples with a proper in-trace interval.

    The distinct step hashes whole rows, so a task that holds a third of all samples is
    still spread over every partition; per-task sums that follow combine map-side before
    their own (small) shuffle. Partitioning by task first would save that second shuffle
    but put a hot task's samples into a single partition.
    """
    return task_usage.where(_in_trace_interval()).distinct()


def task_users(task_events: DataFrame) -> DataFrame:
    """Each task's user: of its earliest row with a user, ties to the smallest name."""
    first = task_events.where(F.col("user_name").isNotNull()).groupBy(*TASK_KEY).agg(
        F.min(F.struct("time_us", "user_name")).alias("_u")
    )
    return first.select(*TASK_KEY, F.col("_u.user_name").alias("user_name"))


def user_usage_totals(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """CPU-seconds and memory-seconds per user, with task and job counts.

    Tasks without a known user group under a null user. Columns: user_name, tasks, jobs,
    cpu_seconds, memory_seconds.
    """
    per_task = distinct_usage(task_usage).groupBy(*TASK_KEY).agg(
        F.sum(F.col("cpu_rate") * _length_s()).alias("cpu_seconds"),
        F.sum(F.col("canonical_memory") * _length_s()).alias("memory_seconds"),
    )
    with_user = per_task.join(task_users(task_events), list(TASK_KEY), "left")
    return with_user.groupBy("user_name").agg(
        F.count("*").alias("tasks"),
        F.count_distinct("job_id").alias("jobs"),
        F.sum("cpu_seconds").alias("cpu_seconds"),
        F.sum("memory_seconds").alias("memory_seconds"),
    )


def usage_totals_by_level(task_events: DataFrame, task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """CPU-seconds by smallest task class, smallest priority and machine platform, with all subtotals.

    Samples are summed per task and machine before any join. A task counts at its first
    platform where platforms are summed over, so levels need no distinct step of their own.

    Columns: level (4 if classes are summed over, 2 if priorities, 1 if platforms, added up),
    scheduling_class, priority, platform_id (null where summed over or unknown), tasks, cpu_seconds.
    """
    levels = ["scheduling_class", "priority", "platform_id"]
    used = distinct_usage(task_usage).where(F.col("cpu_rate").isNotNull())
    per_machine = used.groupBy(*TASK_KEY, "machine_id").agg(F.sum(F.col("cpu_rate") * _length_s()).alias("cpu_seconds"))
    platforms = machine_inventory_latest(machine_events).select("machine_id", "platform_id")
    per_platform = (
        per_machine.join(platforms, "machine_id", "left").groupBy(*TASK_KEY, "platform_id").agg(F.sum("cpu_seconds").alias("cpu_seconds"))
    )
    tasks = task_events.groupBy(*TASK_KEY).agg(F.min("scheduling_class").alias("scheduling_class"), F.min("priority").alias("priority"))
    first = F.row_number().over(Window.partitionBy(*TASK_KEY).orderBy("platform_id")) == 1
    rows = per_platform.withColumn("first", first).join(tasks, list(TASK_KEY), "left")
    totals = rows.cube(*levels).agg(
        F.grouping_id().cast("int").alias("level"),
        F.count("*").alias("placed"),
        F.count_if("first").alias("counted"),
        F.sum("cpu_seconds").alias("cpu_seconds"),
    )
    by_platform = F.col("level").bitwiseAND(1) == 0
    return totals.where("placed > 0").select(
        "level", *levels, F.when(by_platform, F.col("placed")).otherwise(F.col("counted")).alias("tasks"), "cpu_seconds"
    )


def top_users_by_cpu(task_events: DataFrame, task_usage: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` named users with the most CPU-seconds and their share of all CPU-seconds.

    Columns: rank, user_name, cpu_seconds, share.
    """
    totals = user_usage_totals(task_events, task_usage).select("user_name", "cpu_seconds")
    with_total = totals.withColumn("_all", totals.agg(F.sum("cpu_seconds")).scalar())
    top = with_total.where(F.col("user_name").isNotNull()).orderBy(
        F.col("cpu_seconds").desc_nulls_last(), F.col("user_name").asc()
    ).limit(k)
    w = Window.orderBy(F.col("cpu_seconds").desc_nulls_last(), F.col("user_name").asc())
    # The window orders only the k rows left after the limit.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_name",
        "cpu_seconds",
        F.try_divide(F.col("cpu_seconds"), F.col("_all")).alias("share"),
    )


def task_request_usage_ratio(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per task present in both logs: largest requests, mean usage and their ratios.

    Columns: job_id, task_index, cpu_request, mean_cpu, cpu_ratio, memory_request,
    mean_memory, memory_ratio.
    """
    req = task_events.groupBy(*TASK_KEY).agg(
        F.max("cpu_request").alias("cpu_request"), F.max("memory_request").alias("memory_request")
    )
    use = task_usage.groupBy(*TASK_KEY).agg(
        F.avg("cpu_rate").alias("mean_cpu"), F.avg("canonical_memory").alias("mean_memory")
    )
    both = req.join(use, list(TASK_KEY))

    def ratio(mean: str, request: str) -> F.Column:
        return F.when(F.col(request) != 0, F.col(mean) / F.col(request))

    return both.select(
        *TASK_KEY,
        "cpu_request",
        "mean_cpu",
        ratio("mean_cpu", "cpu_request").alias("cpu_ratio"),
        "memory_request",
        "mean_memory",
        ratio("mean_memory", "memory_request").alias("memory_ratio"),
    )


def usage_by_platform(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Samples and mean CPU rate, CPI and MAI per machine platform (current inventory).

    Sums and counts are formed per machine first, then combined per platform after a join
    with the cluster-sized inventory. Columns: platform_id, machines, samples,
    mean_cpu_rate, mean_cpi, mean_mai.
    """
    metrics = {"cpu": "cpu_rate", "cpi": "cycles_per_instruction", "mai": "memory_accesses_per_instruction"}
    per_machine = task_usage.groupBy("machine_id").agg(
        F.count("*").alias("samples"),
        *[F.sum(c).alias(f"{m}_sum") for m, c in metrics.items()],
        *[F.count(c).alias(f"{m}_n") for m, c in metrics.items()],
    )
    platforms = machine_inventory_latest(machine_events).select("machine_id", "platform_id")
    joined = per_machine.join(broadcast_if_small(platforms, size_source=machine_events), "machine_id", "left")
    per_platform = joined.groupBy("platform_id").agg(
        F.count("*").alias("machines"),
        F.sum("samples").alias("samples"),
        *[F.sum(f"{m}_sum").alias(f"{m}_sum") for m in metrics],
        *[F.sum(f"{m}_n").alias(f"{m}_n") for m in metrics],
    )
    return per_platform.select(
        "platform_id",
        "machines",
        "samples",
        *[
            F.try_divide(F.col(f"{m}_sum"), F.col(f"{m}_n")).alias(name)
            for m, name in (("cpu", "mean_cpu_rate"), ("cpi", "mean_cpi"), ("mai", "mean_mai"))
        ],
    )


def task_burstiness(task_usage: DataFrame) -> DataFrame:
    """Peak against mean CPU rate per task. Columns: job_id, task_index, samples, burstiness, peak."""
    kept = task_usage.where(F.col("max_cpu_rate").isNotNull() & (F.col("cpu_rate") > 0))
    return kept.groupBy(*TASK_KEY).agg(
        F.count("*").alias("samples"),
        F.avg(F.col("max_cpu_rate") / F.col("cpu_rate")).alias("burstiness"),
        F.max("max_cpu_rate").alias("peak"),
    )


def wasted_cpu_by_outcome(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """CPU-seconds spent in task attempts, by how the attempt ended (null: unfinished).

    A distinct sample belongs to the latest-starting attempt of the same task on the same
    machine that covers it. Attempts and samples of a task on a machine form one sequence in
    time, in which each sample sees the attempts started so far. A task's attempt with an end
    ends before the next one starts, so a sample that outlasts the latest attempt can only
    belong to one without an end. Columns: outcome, attempts, cpu_seconds.
    """
    place = [*TASK_KEY, "machine_id"]
    interval = [*place, "start_us", "end_us"]
    # One measurement interval of one task on one machine has only its own copies, so
    # hashing by it is safe from hot keys and serves both the distinct and the sums.
    samples = (
        task_usage.where(F.col("cpu_rate").isNotNull() & F.col("machine_id").isNotNull() & _in_trace_interval())
        .repartition(*interval)
        .distinct()
        .groupBy(*interval)
        .agg(F.sum(F.col("cpu_rate") * _length_s()).alias("cpu_seconds"))
        .withColumnRenamed("end_us", "sample_end_us")
    )
    attempts = task_attempts(task_events).select(*place, "start_us", "attempt", F.struct("end_us", "outcome").alias("ran"))
    sequence = attempts.unionByName(samples, allowMissingColumns=True)
    so_far = (
        Window.partitionBy(*place)
        .orderBy("start_us", F.col("ran").isNull(), "attempt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seen = sequence.select(
        "sample_end_us",
        "cpu_seconds",
        F.last("ran", ignorenulls=True).over(so_far).alias("latest"),
        F.max(F.col("ran").isNotNull() & F.col("ran.end_us").isNull()).over(so_far).alias("any_unended"),
    ).where(F.col("latest").isNotNull())
    is_attempt = F.col("sample_end_us").isNull()
    in_latest = is_attempt | F.col("latest.end_us").isNull() | (F.col("latest.end_us") >= F.col("sample_end_us"))
    return seen.where(in_latest | F.col("any_unended")).groupBy(F.when(in_latest, F.col("latest.outcome")).alias("outcome")).agg(
        F.count_if(is_attempt).alias("attempts"), F.coalesce(F.sum("cpu_seconds"), F.lit(0.0)).alias("cpu_seconds")
    )


def different_machines_violations(task_events: DataFrame) -> DataFrame:
    """Jobs that asked for tasks on different machines but ran two tasks on one machine at once.

    Each task's attempts on a machine are first merged into disjoint intervals, so any two
    overlapping intervals that remain belong to different tasks. An interval is in a
    violating pair exactly when the running maximum end of the intervals sorted before it
    passes its start, or the next interval starts before it ends; this sweep replaces a
    pairwise comparison. Columns: job_id, machine_id, tasks.
    """
    restricted = task_events.where(F.col("different_machines") == 1).select("job_id").distinct()
    inf = F.lit(END_OF_TRACE_US)
    att = (
        task_attempts(task_events.join(restricted, "job_id", "left_semi"))
        .where(F.col("machine_id").isNotNull())
        .select("job_id", "task_index", "machine_id", "start_us", F.coalesce("end_us", inf).alias("end_us"))
        .where(F.col("end_us") > F.col("start_us"))
    )
    per_task = Window.partitionBy("job_id", "machine_id", "task_index").orderBy("start_us", "end_us")
    prev_end = F.max("end_us").over(per_task.rowsBetween(Window.unboundedPreceding, -1))
    starts = att.withColumn("_new", F.when(prev_end.isNull() | (F.col("start_us") >= prev_end), 1).otherwise(0))
    grouped = starts.withColumn("_grp", F.sum("_new").over(per_task.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy("job_id", "machine_id", "task_index", "_grp").agg(
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us")
    )
    per_machine = Window.partitionBy("job_id", "machine_id").orderBy("start_us", "end_us", "task_index")
    before = F.max("end_us").over(per_machine.rowsBetween(Window.unboundedPreceding, -1))
    after = F.lead("start_us").over(per_machine)
    flagged = merged.withColumn(
        "_bad", F.coalesce(before > F.col("start_us"), F.lit(False)) | F.coalesce(after < F.col("end_us"), F.lit(False))
    )
    return (
        flagged.where("_bad")
        .groupBy("job_id", "machine_id")
        .agg(F.count_distinct("task_index").alias("tasks"))
    )


def orphan_usage_tasks(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Tasks with usage samples but no task event. Columns: job_id, task_index, samples."""
    per_task = task_usage.groupBy(*TASK_KEY).agg(F.count("*").alias("samples"))
    return per_task.join(task_events.select(*TASK_KEY), list(TASK_KEY), "left_anti")


def unknown_machine_references(task_events: DataFrame, task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Machine IDs named by task events or usage samples but absent from the machine log.

    Columns: source, machine_id, rows.
    """
    refs = (
        task_events.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.count("*").alias("rows"))
        .withColumn("source", F.lit("task_events"))
        .unionByName(
            task_usage.groupBy("machine_id").agg(F.count("*").alias("rows")).withColumn("source", F.lit("task_usage"))
        )
    )
    known = broadcast_if_small(machine_events.select("machine_id").distinct(), size_source=machine_events)
    return refs.join(known, "machine_id", "left_anti").select("source", "machine_id", "rows")


def usage_on_offline_machines(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Samples reported while the machine log says the machine was removed.

    Down periods come from the machine history (cluster-sized, broadcast behind a size
    check). Samples are first semi-joined to the periods, so only the few overlapping
    rows are deduplicated. Columns: machine_id, samples, overlap_s.
    """
    down = machine_capacity_history(machine_events).where(F.col("state") == "down").select(
        "machine_id", F.col("valid_from_us").alias("d_from"), F.coalesce("valid_to_us", F.lit(END_OF_TRACE_US)).alias("d_to")
    )
    periods = broadcast_if_small(down, size_source=machine_events)
    overlap = F.least("end_us", "d_to") - F.greatest("start_us", "d_from")
    hits = task_usage.where(_in_trace_interval()).join(periods, "machine_id").where(overlap > 0)
    rows = hits.select(*task_usage.columns).distinct()
    samples = rows.groupBy("machine_id").agg(F.count("*").alias("samples"))
    overlap_s = (
        rows.join(periods, "machine_id")
        .where(overlap > 0)
        .groupBy("machine_id")
        .agg(F.sum(seconds(overlap)).alias("overlap_s"))
    )
    return samples.join(overlap_s, "machine_id")


def request_overcommit_by_machine(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """How far the CPU requested by running tasks exceeds each machine's capacity.

    Each attempt with a machine holds the CPU request of its SCHEDULE row (null counts as
    0) from its start until its end, or until the horizon (the last in-trace task event)
    when it never ends. Requests committed on a machine form a step function: +request at
    each start, -request at each end, applied in time order with ends before starts at the
    same time, summed by a running window per machine (a sweep, not an explosion into
    windows). Capacity is the machine's largest recorded CPUs.
    Columns: machine_id, attempts, peak_committed_cpu, capacity, peak_ratio, over_capacity_s.
    """
    events = task_events.where(F.col("time_us") < F.lit(END_OF_TRACE_US))
    horizon = events.agg(F.max("time_us")).scalar()
    att = attempts_with_requests(task_events).where(
        F.col("machine_id").isNotNull() & (F.col("start_us") < F.lit(END_OF_TRACE_US))
    ).select(
        "machine_id",
        "start_us",
        F.when(F.col("end_us") < F.lit(END_OF_TRACE_US), F.col("end_us")).alias("end_us"),
        F.coalesce("cpu_request", F.lit(0.0)).alias("req"),
    ).where(F.col("end_us").isNull() | (F.col("end_us") > F.col("start_us")))
    steps = att.select("machine_id", F.col("start_us").alias("t"), F.col("req").alias("d")).unionByName(
        att.where(F.col("end_us").isNotNull()).select(
            "machine_id", F.col("end_us").alias("t"), (-F.col("req")).alias("d")
        )
    )
    per_time = steps.groupBy("machine_id", "t").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("machine_id").orderBy("t")
    committed = per_time.select(
        "machine_id",
        "t",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("committed"),
        (F.coalesce(F.lead("t").over(w), F.greatest(F.lit(horizon), F.col("t"))) - F.col("t")).alias("length_us"),
    )
    capacity = machine_events.groupBy("machine_id").agg(F.max("cpus").alias("capacity"))
    counts = att.groupBy("machine_id").agg(F.count("*").alias("attempts"))
    joined = committed.join(broadcast_if_small(capacity, size_source=machine_events), "machine_id", "left")
    over = F.when(F.col("committed") > F.col("capacity") + F.lit(1e-9), F.col("length_us")).otherwise(F.lit(0))
    per_machine = joined.groupBy("machine_id").agg(
        F.max("committed").alias("peak_committed_cpu"),
        F.first("capacity").alias("capacity"),
        F.sum(over).alias("_over_us"),
    )
    return per_machine.join(counts, "machine_id").select(
        "machine_id",
        "attempts",
        "peak_committed_cpu",
        "capacity",
        F.when(F.col("capacity") > 0, F.col("peak_committed_cpu") / F.col("capacity")).alias("peak_ratio"),
        F.when(F.col("capacity").isNotNull(), seconds("_over_us")).alias("over_capacity_s"),
    )
