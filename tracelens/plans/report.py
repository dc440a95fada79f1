"""The trace questions answered in one run, as figures with yes/no verdicts.

q4: share of evicted tasks that ever appear in the lowest scheduling class.
q5: mean share of a job's placements on its most used machine.
q6_<resource>: share of the top request rows whose task is a top consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import percent, verdict
from tracelens.plans.colocation import colocation_summary
from tracelens.plans.machines import machine_cpu_distribution
from tracelens.plans.resources import request_usage_overlap
from tracelens.plans.scheduling import evicted_lowest_class_share, jobs_per_class, task_indexes_per_class


def trace_questions_report(task_events: DataFrame, task_usage: DataFrame, k: int = 100) -> DataFrame:
    """One row per question: question, value (unrounded ratio), verdict."""
    q4 = evicted_lowest_class_share(task_events).select(F.lit("q4").alias("question"), F.col("share").alias("value"))
    q5 = colocation_summary(task_usage).select(F.lit("q5").alias("question"), F.col("mean_share").alias("value"))
    q6 = request_usage_overlap(task_events, task_usage, k).select(
        F.concat(F.lit("q6_"), F.col("resource")).alias("question"), F.col("coverage").alias("value")
    )
    answers = q4.unionByName(q5).unionByName(q6)
    return answers.select("question", "value", verdict("value").alias("verdict"))


def trace_answers_printout(
    machine_events: DataFrame, job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """All answers as lines to print, ordered by question and line.

    Distributions come in ascending order: machines by CPU capacity in percent of the largest
    machine (q1), jobs and task indexes by scheduling class (q3_jobs, q3_tasks). The questions
    of :func:`trace_questions_report` have one line each, with the share in percent at two
    decimals and the verdict on the exact share.
    Columns: question, line, scheduling_class, amount, percent, verdict.
    """
    nothing = lambda kind: F.lit(None).cast(kind)

    def lines(rows, question, key, scheduling_class=None, amount=None, share=None, digits=0, says=None):
        return rows.select(
            question.alias("question"),
            key.cast("double").alias("key"),
            (nothing("int") if scheduling_class is None else F.col(scheduling_class).cast("int")).alias("scheduling_class"),
            (nothing("bigint") if amount is None else F.col(amount)).alias("amount"),
            (nothing("double") if share is None else percent(share, digits)).alias("percent"),
            (nothing("string") if says is None else F.col(says)).alias("verdict"),
        )

    by_class = {"q3_jobs": (jobs_per_class(job_events), "jobs"), "q3_tasks": (task_indexes_per_class(task_events), "task_indexes")}
    out = lines(machine_cpu_distribution(machine_events), F.lit("q1"), F.col("cpus"), amount="machines", share="cpus")
    for name, (rows, amount) in by_class.items():
        out = out.unionByName(lines(rows, F.lit(name), F.col("scheduling_class"), "scheduling_class", amount))
    answers = trace_questions_report(task_events, task_usage)
    out = out.unionByName(lines(answers, F.col("question"), F.lit(0), share="value", digits=2, says="verdict"))
    # A question has a line per capacity or class at most.
    line = F.row_number().over(Window.partitionBy("question").orderBy("key"))
    return out.select("question", line.alias("line"), *out.columns[2:]).orderBy("question", "line")
