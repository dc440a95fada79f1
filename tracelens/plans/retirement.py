"""Whether the cluster could do without one of its machine platforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import seconds, window_of
from tracelens.plans.lifecycle import task_attempts
from tracelens.plans.machines import machine_capacity_history
from tracelens.schemas import END_OF_TRACE_US, TASK_KEY, WINDOW_US

EXACT = "decimal(28,15)"  # sums don't depend on the order of their terms
TOLERANCE = 1e-6


def _changes(spans: DataFrame, amount: str, horizon: Column) -> DataFrame:
    """+amount where a span begins and -amount where it ends, within 0 and the horizon. Adds t and ``amount``."""
    start = F.greatest("start_us", F.lit(0))
    end = F.least(F.coalesce("end_us", horizon), horizon)
    exact = F.col(amount).cast(EXACT)
    steps = F.array(F.struct(start.alias("t"), exact.alias(amount)), F.struct(end.alias("t"), (-exact).cast(EXACT).alias(amount)))
    others = [c for c in spans.columns if c not in ("start_us", "end_us", amount)]
    return spans.where(start < end).select(*others, F.inline(steps))


def _levels(changes: DataFrame, owners: DataFrame, amounts: list[str], horizon: Column) -> DataFrame:
    """Running sums of changes, as stretches of time that no window border crosses.

    ``owners`` holds one row per group. Each window starts from the sums of all earlier ones, so
    windows are worked out independently. Columns: those of ``owners``, window_id, start_us, end_us
    and ``amounts``.
    """
    keys = owners.columns
    sums = [F.coalesce(F.sum(a), F.lit(0)).cast(EXACT).alias(a) for a in amounts]
    moments = changes.where(F.col("t") < horizon).groupBy(*keys, "t").agg(*sums).withColumn("window_id", window_of("t"))
    windows = owners.withColumn("window_id", F.explode(F.sequence(F.lit(0).cast("bigint"), window_of(horizon - 1))))
    totals = moments.groupBy(*keys, "window_id").agg(*sums)
    earlier = Window.partitionBy(*keys).orderBy("window_id").rowsBetween(Window.unboundedPreceding, -1)
    carried = windows.join(totals, [*keys, "window_id"], "left").select(
        *keys,
        (F.col("window_id") * WINDOW_US).alias("t"),
        *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).cast(EXACT).alias(a) for a in amounts],
        "window_id",
    )
    within = Window.partitionBy(*keys, "window_id").orderBy("t")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    border = F.least((F.col("window_id") + 1) * WINDOW_US, horizon)
    return (
        moments.unionByName(carried)
        .groupBy(*keys, "window_id", "t")
        .agg(*sums)
        .select(
            *keys,
            "window_id",
            F.col("t").alias("start_us"),
            F.coalesce(F.lead("t").over(within), border).alias("end_us"),
            *[F.sum(a).over(upto).cast("double").alias(a) for a in amounts],
        )
    )


def platform_retirement_check(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """For each machine platform, whether the other machines had enough CPU for everything that ran.

    Demand is what all attempts running at a moment request, each its task's largest CPU request;
    the rest is the capacity of the machines up on other platforms. Both are followed from 0 to the
    last task event. Columns: platform_id, short_seconds (time in which demand exceeded the rest),
    lowest_spare (smallest rest minus demand), peak_demand.
    """
    horizon = task_events.where(F.col("time_us") < F.lit(END_OF_TRACE_US)).agg(F.max("time_us")).scalar()
    requests = task_events.groupBy(*TASK_KEY).agg(F.coalesce(F.max("cpu_request"), F.lit(0.0)).alias("demand"))
    attempts = task_attempts(task_events).join(requests, list(TASK_KEY)).select("start_us", "end_us", "demand")
    history = machine_capacity_history(machine_events)
    up = history.where("state = 'up' and cpus is not null").select(
        "platform_id", F.col("valid_from_us").alias("start_us"), F.col("valid_to_us").alias("end_us"), F.col("cpus").alias("own")
    )
    capacity = _changes(up, "own", horizon)

    cluster = machine_events.sparkSession.range(1).withColumnRenamed("id", "cluster")
    changes = _changes(attempts, "demand", horizon).unionByName(
        capacity.select("t", F.col("own").alias("capacity")), allowMissingColumns=True
    )
    overall = _levels(changes.withColumn("cluster", F.lit(0)), cluster, ["demand", "capacity"], horizon)
    platforms = history.where("platform_id is not null").select("platform_id").distinct()
    retired = _levels(capacity, platforms, ["own"], horizon)

    start, end = F.greatest("o.start_us", "r.start_us"), F.least("o.end_us", "r.end_us")
    met = (
        overall.alias("o")
        .join(retired.alias("r"), "window_id")
        .where(start < end)
        .select("platform_id", "demand", (F.col("capacity") - F.col("own") - F.col("demand")).alias("spare"), (end - start).alias("us"))
    )
    figures = met.groupBy("platform_id").agg(
        F.sum(F.when(F.col("spare") < -TOLERANCE, F.col("us"))).alias("short_us"),
        F.min("spare").alias("lowest_spare"),
        F.max("demand").alias("peak_demand"),
    )
    return platforms.join(figures, "platform_id", "left").select(
        "platform_id", seconds(F.coalesce("short_us", F.lit(0))).alias("short_seconds"), "lowest_spare", "peak_demand"
    )
