"""Machine load per measurement window, load peaks, and how they relate to evictions.

Window ``w`` covers ``[w * W, (w + 1) * W)`` with ``W`` = 300 s, the trace's sampling
period. A sample is split at window boundaries and contributes ``usage * overlap / W`` to
each window it overlaps. The three resources are aggregated in one pass over the usage
table, keyed by (machine, window), with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import seconds, window_of
from tracelens.operators.intervals import split_into_windows
from tracelens.operators.joins import broadcast_if_small
from tracelens.plans.machines import machine_capacity_history, machine_segments
from tracelens.operators.topk import top_k_per_group
from tracelens.schemas import DAY_US, END_OF_TRACE_US, EVICT, HOUR_US, RESOURCES, SCHEDULE, TASK_KEY, WINDOW_US


def load_cells(
    task_usage: DataFrame, window_us: int = WINDOW_US, by: tuple[str, ...] = ("machine_id", "window_id")
) -> DataFrame:
    """Consumption per machine and window, one column per resource.

    A resource is null where no sample with a value of it overlaps the window.
    Columns: those of ``by``, cpu, memory, disk.
    """
    usage_cols = {r: use for r, (_, use) in RESOURCES.items()}
    pieces = split_into_windows(
        task_usage.select("machine_id", "start_us", "end_us", *usage_cols.values()), window_us=window_us
    )
    return pieces.groupBy(*by).agg(
        *[(F.sum(F.col(col) * F.col("overlap_us")) / F.lit(window_us)).alias(r) for r, col in usage_cols.items()]
    )


def _per_resource(cells: DataFrame, keep: list[str], *more: str) -> DataFrame:
    """One row per cell and resource with a load. Column ``x`` of ``more`` comes from ``cpu_x``, ``memory_x``, ``disk_x``."""
    values = [
        F.struct(F.lit(r).alias("resource"), F.col(r).alias("load"), *[F.col(f"{r}_{x}").alias(x) for x in more]) for r in RESOURCES
    ]
    return cells.select(*keep, F.inline(F.array(*values))).where(F.col("load").isNotNull())


def machine_load(task_usage: DataFrame, window_us: int = WINDOW_US) -> DataFrame:
    """Consumption per resource, machine and window.

    A cell exists for a resource when at least one sample with a non-null value of that
    resource overlaps it. Columns: resource, machine_id, window_id, load.
    """
    return _per_resource(load_cells(task_usage, window_us), ["machine_id", "window_id"]).select("resource", "machine_id", "window_id", "load")


def _with_thresholds(cells: DataFrame, quantile: float) -> DataFrame:
    """Adds each machine's ``quantile`` of load per resource.

    The threshold interpolates linearly between closest ranks. A machine has at most one
    cell per window of the trace (8,352 over 29 days), so the exact per-machine percentile
    works on a bounded group, and each cell travels as one row for all resources.
    """
    per_machine = Window.partitionBy("machine_id")
    return cells.select("*", *[F.percentile(r, F.lit(quantile)).over(per_machine).alias(f"{r}_threshold") for r in RESOURCES])


def load_peaks(task_usage: DataFrame, window_us: int = WINDOW_US, quantile: float = 0.95) -> DataFrame:
    """Flags cells whose load is strictly above the machine's ``quantile`` of load.

    Columns: resource, machine_id, window_id, load, is_peak.
    """
    marked = _with_thresholds(load_cells(task_usage, window_us), quantile)
    cells = _per_resource(marked, ["machine_id", "window_id"], "threshold")
    return cells.select("resource", "machine_id", "window_id", "load", (F.col("load") > F.col("threshold")).alias("is_peak"))


def eviction_timeline(task_events: DataFrame) -> DataFrame:
    """Every eviction event in time order. Columns: time_us, machine_id, job_id, task_index."""
    return (
        task_events.where(F.col("event_type") == EVICT)
        .select("time_us", "machine_id", *TASK_KEY)
        .orderBy("time_us")
    )


def evictions_per_cell(task_events: DataFrame, window_us: int = WINDOW_US) -> DataFrame:
    """Eviction rows per (machine, window), repeats counted. Columns: machine_id, window_id, evictions."""
    ev = task_events.where(
        (F.col("event_type") == EVICT) & F.col("machine_id").isNotNull() & (F.col("time_us") < F.lit(END_OF_TRACE_US))
    )
    return ev.groupBy("machine_id", window_of("time_us", window_us).alias("window_id")).agg(
        F.count("*").alias("evictions")
    )


def peak_eviction_correlation(
    task_events: DataFrame, task_usage: DataFrame, window_us: int = WINDOW_US, quantile: float = 0.95
) -> DataFrame:
    """Eviction rates in peak and other cells, and the correlation of load with evictions.

    Evictions fall in cell (machine, time div W); evictions outside every cell are
    ignored. ``pearson`` is null when load or eviction count is constant.
    Columns: resource, cells, peak_cells, evictions, peak_evictions, peak_rate,
    offpeak_rate, pearson.
    """
    counts = evictions_per_cell(task_events, window_us)
    # Evictions join before the cells split by resource.
    marked = _with_thresholds(load_cells(task_usage, window_us), quantile).join(counts, ["machine_id", "window_id"], "left")
    cells = _per_resource(marked, ["evictions"], "threshold").select(
        "resource",
        "load",
        (F.col("load") > F.col("threshold")).alias("is_peak"),
        F.coalesce("evictions", F.lit(0)).cast("double").alias("evictions"),
    )
    per_resource = cells.groupBy("resource").agg(
        F.count("*").alias("cells"),
        F.count_if("is_peak").alias("peak_cells"),
        F.sum("evictions").cast("bigint").alias("evictions"),
        F.coalesce(F.sum(F.when(F.col("is_peak"), F.col("evictions"))), F.lit(0.0)).cast("bigint").alias("peak_evictions"),
        F.covar_pop("load", "evictions").alias("_cov"),
        F.stddev_pop("load").alias("_sl"),
        F.stddev_pop("evictions").alias("_se"),
    )
    return per_resource.select(
        "resource",
        "cells",
        "peak_cells",
        "evictions",
        "peak_evictions",
        F.try_divide(F.col("peak_evictions"), F.col("peak_cells")).alias("peak_rate"),
        F.try_divide(F.col("evictions") - F.col("peak_evictions"), F.col("cells") - F.col("peak_cells")).alias(
            "offpeak_rate"
        ),
        F.try_divide(F.col("_cov"), F.col("_sl") * F.col("_se")).alias("pearson"),
    )


def cluster_usage_by_window(task_usage: DataFrame, window_us: int = WINDOW_US) -> DataFrame:
    """Cluster-wide load per resource and running tasks per window.

    Columns: window_id, cpu_load, memory_load, disk_load, tasks.
    """
    loads = load_cells(task_usage, window_us, by=("window_id",)).where(F.coalesce(*RESOURCES).isNotNull())
    totals = loads.select("window_id", *[F.coalesce(r, F.lit(0.0)).alias(f"{r}_load") for r in RESOURCES])
    pieces = split_into_windows(task_usage.select(*TASK_KEY, "start_us", "end_us"), window_us=window_us)
    tasks = pieces.select("window_id", *TASK_KEY).distinct().groupBy("window_id").agg(F.count("*").alias("tasks"))
    return totals.join(tasks, "window_id", "left").select(
        "window_id", "cpu_load", "memory_load", "disk_load", F.coalesce("tasks", F.lit(0)).alias("tasks")
    )


def machine_utilization(task_usage: DataFrame, machine_events: DataFrame, window_us: int = WINDOW_US) -> DataFrame:
    """CPU load against each machine's largest recorded capacity.

    Columns: machine_id, cells, mean_load, capacity, utilization, overloaded_cells.
    """
    capacity = machine_events.groupBy("machine_id").agg(F.max("cpus").alias("capacity")).where(
        F.col("capacity").isNotNull()
    )
    cpu = machine_load(task_usage, window_us).where(F.col("resource") == "cpu")
    cells = cpu.join(broadcast_if_small(capacity, size_source=machine_events), "machine_id")
    out = cells.groupBy("machine_id").agg(
        F.count("*").alias("cells"),
        F.avg("load").alias("mean_load"),
        F.first("capacity").alias("capacity"),
        F.count_if(F.col("load") > F.col("capacity")).alias("overloaded_cells"),
    )
    return out.select(
        "machine_id",
        "cells",
        "mean_load",
        "capacity",
        F.try_divide(F.col("mean_load"), F.col("capacity")).alias("utilization"),
        "overloaded_cells",
    )


def memory_overcommit_windows(
    task_usage: DataFrame, machine_events: DataFrame, window_us: int = WINDOW_US
) -> DataFrame:
    """Memory cells whose load exceeds the machine's memory at the window start.

    The capacity comes from the machine history version containing the window start, an
    as-of join evaluated as a broadcast equi-join on machine with a range condition (the
    history is cluster-sized). Columns: machine_id, window_id, load, capacity.
    """
    history = machine_capacity_history(machine_events).select(
        "machine_id", "valid_from_us", "valid_to_us", F.col("memory").alias("capacity")
    )
    mem = machine_load(task_usage, window_us).where(F.col("resource") == "memory")
    h = broadcast_if_small(history, size_source=machine_events).alias("h")
    start = F.col("m.window_id") * F.lit(window_us)
    cond = (
        (F.col("m.machine_id") == F.col("h.machine_id"))
        & (F.col("h.valid_from_us") <= start)
        & (F.col("h.valid_to_us").isNull() | (F.col("h.valid_to_us") > start))
    )
    joined = mem.alias("m").join(h, cond)
    return joined.where(F.col("capacity").isNotNull() & (F.col("m.load") > F.col("capacity"))).select(
        F.col("m.machine_id").alias("machine_id"), "m.window_id", "m.load", "capacity"
    )


def load_anomaly_windows(task_usage: DataFrame, threshold: float = 3.0, window_us: int = WINDOW_US) -> DataFrame:
    """CPU cells whose load is more than ``threshold`` population standard deviations
    above the machine's mean. Machines with constant load are left out.

    Columns: machine_id, window_id, load, z.
    """
    cpu = machine_load(task_usage, window_us).where(F.col("resource") == "cpu")
    per_machine = Window.partitionBy("machine_id")
    z = F.try_divide(F.col("load") - F.avg("load").over(per_machine), F.stddev_pop("load").over(per_machine))
    scored = cpu.select("machine_id", "window_id", "load", F.stddev_pop("load").over(per_machine).alias("_sd"), z.alias("z"))
    return scored.where((F.col("_sd") > 0) & (F.col("z") > threshold)).select("machine_id", "window_id", "load", "z")


def usage_rollup_hourly(task_usage: DataFrame) -> DataFrame:
    """Hourly per-machine rollup of distinct samples, assigned to the hour of their start.

    Columns: machine_id, hour, samples, tasks, cpu_seconds, memory_seconds, peak_cpu, day.
    """
    kept = task_usage.where(
        (F.col("start_us") >= 0) & (F.col("end_us") > F.col("start_us")) & (F.col("end_us") < F.lit(END_OF_TRACE_US))
    ).distinct()
    length_s = seconds(F.col("end_us") - F.col("start_us"))
    hour = F.floor(F.col("start_us") / F.lit(HOUR_US)).cast("bigint")
    out = kept.groupBy("machine_id", hour.alias("hour")).agg(
        F.count("*").alias("samples"),
        F.count_distinct("job_id", "task_index").alias("tasks"),
        F.sum(F.col("cpu_rate") * length_s).alias("cpu_seconds"),
        F.sum(F.col("canonical_memory") * length_s).alias("memory_seconds"),
        F.max("max_cpu_rate").alias("peak_cpu"),
    )
    return out.withColumn("day", F.floor(F.col("hour") / 24).cast("bigint"))


def eviction_hotspots(task_events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` machines with the most evictions, with their scheduling count and rate.

    Counts are of distinct event rows on each machine; ties go to the smaller machine id.
    Columns: rank, machine_id, schedules, evictions, rate.
    """
    rows = task_events.where(F.col("machine_id").isNotNull() & F.col("event_type").isin(SCHEDULE, EVICT)).distinct()
    per_machine = rows.groupBy("machine_id").agg(
        F.count_if(F.col("event_type") == SCHEDULE).alias("schedules"),
        F.count_if(F.col("event_type") == EVICT).alias("evictions"),
    ).where(F.col("evictions") > 0)
    ranked = top_k_per_group(
        per_machine.withColumn("_all", F.lit(0)), ["_all"], [F.col("evictions").desc(), F.col("machine_id").asc()], k
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "machine_id",
        "schedules",
        "evictions",
        F.try_divide(F.col("evictions"), F.col("schedules")).alias("rate"),
    )


def daily_cluster_utilization(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Mean CPU in use against mean CPU capacity online, per day.

    Both sides are time integrals split at day boundaries with the same interval operator:
    usage samples (non-null CPU rate) contribute rate x overlap, and the up segments of the
    machine timelines (as in :func:`tracelens.plans.machines.maintenance_loss`) contribute
    capacity x overlap; each sum is divided by the length of a day.
    Columns: day, cpu_used, cpus_up, utilization.
    """
    used = (
        split_into_windows(
            task_usage.where(F.col("cpu_rate").isNotNull()).select("start_us", "end_us", "cpu_rate"), window_us=DAY_US
        )
        .groupBy(F.col("window_id").alias("day"))
        .agg((F.sum(F.col("cpu_rate") * F.col("overlap_us")) / F.lit(DAY_US)).alias("cpu_used"))
    )
    segments = machine_segments(machine_events).where((F.col("state") == "up") & F.col("capacity").isNotNull())
    online = (
        split_into_windows(segments.select("start_us", "end_us", "capacity"), window_us=DAY_US)
        .groupBy(F.col("window_id").alias("day"))
        .agg((F.sum(F.col("capacity") * F.col("overlap_us")) / F.lit(DAY_US)).alias("cpus_up"))
    )
    days = used.join(online, "day", "full")
    return days.select(
        "day",
        F.coalesce("cpu_used", F.lit(0.0)).alias("cpu_used"),
        F.coalesce("cpus_up", F.lit(0.0)).alias("cpus_up"),
        F.try_divide(F.col("cpu_used"), F.col("cpus_up")).alias("utilization"),
    )
