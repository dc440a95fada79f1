"""What machine outages do to the tasks that run there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import seconds
from tracelens.operators.joins import broadcast_if_small
from tracelens.plans.lifecycle import task_attempts
from tracelens.plans.machines import machine_outages
from tracelens.schemas import TASK_KEY


def outage_task_impact(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Task attempts that each machine outage hit, and what became of them.

    An attempt is hit when it runs as the machine goes down, stopped when it ends before the
    machine is back, resumed when its task is scheduled again afterwards, and moved when that
    happens on another machine. An attempt counts in every outage that hits it.
    Columns: machine_id, down_us, up_us, hit, stopped, resumed, moved, mean_wait_s (from the end
    of an attempt to the next one, null if none was resumed).
    """
    outages = machine_outages(machine_events).select("machine_id", "down_us", "up_us")
    by_attempt = Window.partitionBy(*TASK_KEY).orderBy("attempt")
    attempts = task_attempts(task_events).select(
        "machine_id",
        "start_us",
        "end_us",
        F.lead("start_us").over(by_attempt).alias("next_start_us"),
        F.lead("machine_id").over(by_attempt).alias("next_machine_id"),
    )
    hits = attempts.join(broadcast_if_small(outages, size_source=machine_events), "machine_id").where(
        (F.col("start_us") < F.col("down_us")) & (F.col("end_us").isNull() | (F.col("end_us") >= F.col("down_us")))
    )
    stopped = F.col("end_us") <= F.col("up_us")
    resumed = stopped & F.col("next_start_us").isNotNull()
    per_outage = hits.groupBy("machine_id", "down_us").agg(
        F.count("*").alias("hit"),
        F.count_if(stopped).alias("stopped"),
        F.count_if(resumed).alias("resumed"),
        F.count_if(resumed & (F.col("next_machine_id") != F.col("machine_id"))).alias("moved"),
        F.avg(F.when(resumed, seconds(F.col("next_start_us") - F.col("end_us")))).alias("mean_wait_s"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("hit", "stopped", "resumed", "moved")]
    return outages.join(per_outage, ["machine_id", "down_us"], "left").select(
        "machine_id", "down_us", "up_us", *counts, "mean_wait_s"
    )
