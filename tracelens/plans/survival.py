"""How long tasks run before they are evicted, and which tasks hold up their job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.columns import seconds, traced_time
from tracelens.operators.quantiles import exact_quantiles
from tracelens.operators.scan import running_sums
from tracelens.plans.lifecycle import task_attempts
from tracelens.schemas import END_OF_TRACE_US, EVICT, FINISH, TASK_KEY


def eviction_survival_by_priority(task_events: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long attempts last without eviction, per smallest task priority.

    Attempts that ended otherwise, or still run when the log ends, are known to have lasted
    their run time and count as at risk until then. Attempts of equal run time travel as one
    row, and a priority's run times are spread over tasks by ranges.

    Columns: priority, run_us, at_risk, evicted, survival (one row per run time with evictions).
    """
    priorities = task_events.groupBy(*TASK_KEY).agg(F.min("priority").alias("priority"))
    horizon = task_events.where(F.col("time_us") < F.lit(END_OF_TRACE_US)).agg(F.max("time_us")).scalar()
    ended = F.col("end_us") < F.lit(END_OF_TRACE_US)
    runs = task_attempts(task_events).where(traced_time("start_us")).select(
        *TASK_KEY,
        (F.when(ended, F.col("end_us")).otherwise(horizon) - F.col("start_us")).alias("run_us"),
        F.coalesce(ended & (F.col("outcome") == EVICT), F.lit(False)).alias("evicted"),
    )
    times = runs.join(priorities, list(TASK_KEY)).groupBy("priority", "run_us").agg(
        F.count("*").alias("attempts"), F.count_if("evicted").alias("evicted")
    )
    # From the longest run time down, the attempts so far are those at risk.
    risk = running_sums(times, ["priority"], [F.desc("run_us")], {"at_risk": F.col("attempts")}).where("evicted > 0").drop("attempts")
    # A product of shares is a sum of logarithms, but for the share 0, which stays 0 for good.
    left = 1 - F.col("evicted") / F.col("at_risk")
    logs = {"_log": F.when(left > 0, F.ln(left)).otherwise(0.0), "_none": F.when(left > 0, 0).otherwise(1)}
    return running_sums(risk, ["priority"], ["run_us"], logs).select(
        "priority", "run_us", "at_risk", "evicted", F.when(F.col("_none") > 0, 0.0).otherwise(F.exp("_log")).alias("survival")
    )


def straggler_tasks(task_events: DataFrame, factor: float = 1.5) -> DataFrame:
    """Finished tasks that ran over ``factor`` times as long as is typical (the median) for their job.

    Columns: job_id, task_index, machine_id, run_s, typical_s, delay_s (how much later the task
    ended than the last of its job's other tasks).
    """
    finished = task_attempts(task_events).where((F.col("outcome") == FINISH) & (F.col("start_us") > 0) & (F.col("end_us") < F.lit(END_OF_TRACE_US)))
    last = finished.groupBy(*TASK_KEY).agg(F.max(F.struct("attempt", "machine_id", "start_us", "end_us")).alias("a")).select(*TASK_KEY, "a.*")
    runs = last.select(*TASK_KEY, "machine_id", "end_us", (F.col("end_us") - F.col("start_us")).alias("run_us"))
    typical = exact_quantiles(runs, ["job_id"], "run_us", [0.5]).select("job_id", F.col("value").alias("typical_us"))
    judged = runs.join(typical, "job_id").withColumn("slow", F.col("run_us") > factor * F.col("typical_us"))
    others = judged.where(~F.col("slow")).groupBy("job_id").agg(F.max("end_us").alias("others_end_us"))
    return judged.where("slow").join(others, "job_id").select(
        *TASK_KEY,
        "machine_id",
        seconds("run_us").alias("run_s"),
        seconds("typical_us").alias("typical_s"),
        seconds(F.greatest(F.col("end_us") - F.col("others_end_us"), F.lit(0))).alias("delay_s"),
    )
