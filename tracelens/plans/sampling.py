"""Small traces that stay whole: everything about some jobs instead of a part of every log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOB_TABLES = {"job_events": "job_rows", "task_events": "task_rows", "task_constraints": "constraint_rows", "task_usage": "usage_rows"}
MACHINE_TABLES = ("machine_events", "machine_attributes")
STEPS = 1_000_000


def is_drawn(fraction: float) -> Column:
    """Whether a job belongs to the sample. It depends on the hashed job ID alone, so that all
    logs agree without a join and a rerun draws the same jobs."""
    return F.pmod(F.xxhash64(F.lit("trace sample"), F.col("job_id")), F.lit(STEPS)) < round(fraction * STEPS)


def on_sampled_machines(machine_table: DataFrame, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Rows of a machine log for the machines that sampled tasks name."""
    named = task_events.select("machine_id").union(task_usage.select("machine_id")).distinct()
    return machine_table.join(named, "machine_id", "left_semi").select(*machine_table.columns)


def rows_per_job(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that each job has in each log. Columns: job_id, job_rows, task_rows, constraint_rows, usage_rows."""
    counts = [
        tables[name].groupBy("job_id").agg(*[(F.count("*") if c == column else F.lit(0).cast("bigint")).alias(c) for c in JOB_TABLES.values()])
        for name, column in JOB_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, counts).groupBy("job_id").agg(*[F.sum(c).alias(c) for c in JOB_TABLES.values()])
