"""How jobs that share a machine slow each other down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.operators.intervals import split_into_windows
from tracelens.plans.usage import distinct_usage
from tracelens.schemas import WINDOW_US


def neighbour_slowdown(task_usage: DataFrame) -> DataFrame:
    """Cycles per instruction of each job's samples, alone on a machine and next to other jobs.

    A sample is shared when any sample of another job on the same machine overlaps it. Instead
    of pairing samples, the time that each spends next to all samples of its machine, less that
    next to samples of its own job, is read off running sums over starts and ends. These run
    per machine and measurement window, so no group grows with the length of the trace.
    Columns: job_id, samples, shared_samples, alone_cpi, shared_cpi, slowdown.
    """
    interval = ["machine_id", "job_id", "start_us", "end_us"]
    samples = distinct_usage(task_usage).groupBy(*interval).agg(
        F.count("cycles_per_instruction").alias("samples"), F.sum("cycles_per_instruction").alias("cpi")
    )
    pieces = split_into_windows(samples).withColumn("window_us", F.col("window_id") * F.lit(WINDOW_US))
    edges = F.array(
        F.struct((F.greatest("start_us", "window_us") - F.col("window_us")).alias("t"), F.lit(1).alias("step")),
        F.struct((F.least("end_us", F.col("window_us") + WINDOW_US) - F.col("window_us")).alias("t"), F.lit(-1).alias("step")),
    )
    points = pieces.select(*interval, "samples", "cpi", "window_id", F.inline(edges))

    def running(*keys: str) -> F.Column:
        """Sample time up to ``t``, summed over the samples of a group."""
        upto = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.col("t") * F.sum("step").over(upto) - F.sum(F.col("step") * F.col("t")).over(upto)

    others = running("machine_id", "window_id") - running("machine_id", "window_id", "job_id")
    met = points.withColumn("others_us", others).groupBy(*interval).agg(
        F.first("samples").alias("samples"), F.first("cpi").alias("cpi"), F.sum(-F.col("step") * F.col("others_us")).alias("others_us")
    )
    shared = F.col("others_us") > 0
    per_job = met.groupBy("job_id").agg(
        F.sum("samples").alias("samples"),
        F.sum(F.when(shared, F.col("samples")).otherwise(0)).alias("shared_samples"),
        F.sum(F.when(~shared, F.col("cpi"))).alias("alone"),
        F.sum(F.when(shared, F.col("cpi"))).alias("shared"),
    ).where("samples > 0")
    means = per_job.select(
        "job_id",
        "samples",
        "shared_samples",
        F.try_divide("alone", F.col("samples") - F.col("shared_samples")).alias("alone_cpi"),
        F.try_divide("shared", "shared_samples").alias("shared_cpi"),
    )
    return means.withColumn("slowdown", F.try_divide("shared_cpi", "alone_cpi"))
