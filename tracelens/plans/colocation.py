"""Whether the tasks of a job share machines.

All analyses start from distinct placements (job, task, machine) of the usage samples.
The distinct step combines map-side, so the hot service job that holds a tenth of all
samples is reduced to its placements before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.columns import verdict


def placements_per_job_machine(task_usage: DataFrame) -> DataFrame:
    """Distinct placements counted per (job, machine), with the smallest and largest task index.

    Columns: job_id, machine_id, placements, min_task, max_task.
    """
    placements = task_usage.select("job_id", "task_index", "machine_id").distinct()
    return placements.groupBy("job_id", "machine_id").agg(
        F.count("*").alias("placements"),
        F.min("task_index").alias("min_task"),
        F.max("task_index").alias("max_task"),
    )


def _per_job(task_usage: DataFrame) -> DataFrame:
    per_machine = placements_per_job_machine(task_usage)
    per_job = per_machine.groupBy("job_id").agg(
        F.sum("placements").alias("placements"),
        F.max("placements").alias("on_top_machine"),
        # Two distinct task indexes exist exactly when the smallest differs from the largest.
        (F.min("min_task") < F.max("max_task")).alias("multitask"),
    )
    return per_job.where(F.col("placements") > 1).withColumn(
        "share", F.col("on_top_machine") / F.col("placements")
    )


def job_colocation(task_usage: DataFrame) -> DataFrame:
    """For each job with several placements, the share of them on its most used machine.

    Placements, not tasks, are counted, so a job whose only task ran on two machines
    qualifies (share 0.5). Columns: job_id, placements, on_top_machine, share.
    """
    return _per_job(task_usage).select("job_id", "placements", "on_top_machine", "share")


def _summary(per_job: DataFrame) -> DataFrame:
    one = per_job.agg(F.count("*").alias("jobs"), F.avg("share").alias("mean_share"))
    return one.withColumn("verdict", verdict("mean_share"))


def colocation_summary(task_usage: DataFrame) -> DataFrame:
    """Unweighted mean of the per-job shares, with a verdict. Columns: jobs, mean_share, verdict."""
    return _summary(_per_job(task_usage))


def colocation_summary_multitask(task_usage: DataFrame) -> DataFrame:
    """As :func:`colocation_summary`, over jobs with at least two distinct task indexes."""
    return _summary(_per_job(task_usage).where("multitask"))


def job_machine_spread(task_usage: DataFrame) -> DataFrame:
    """Per job: distinct tasks, distinct machines, and most distinct tasks on one machine.

    Columns: job_id, tasks, machines, max_tasks_per_machine.
    """
    placements = task_usage.select("job_id", "task_index", "machine_id").distinct()
    tasks_per_machine = placements.groupBy("job_id", "machine_id").agg(F.count("*").alias("n"))
    machines = tasks_per_machine.groupBy("job_id").agg(
        F.count("*").alias("machines"), F.max("n").alias("max_tasks_per_machine")
    )
    # Distinct tasks come from the (much smaller) distinct placements, not the samples.
    tasks = placements.select("job_id", "task_index").distinct().groupBy("job_id").agg(F.count("*").alias("tasks"))
    return tasks.join(machines, "job_id").select("job_id", "tasks", "machines", "max_tasks_per_machine")
