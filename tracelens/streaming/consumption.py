"""What each task attempt consumed, kept up to date while task events and usage samples arrive.

Spark's state holds the distinct events and samples of every task. The attempts of the tasks
that a batch brought rows of are worked out anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import seconds
from tracelens.schemas import END_OF_TRACE_US, SCHEDULE, TASK_KEY, TERMINAL_EVENTS
from tracelens.streaming.common import batch_writer, latest_per_key, run_until_caught_up, state_on_disk, stream_table

# ``attempt`` names the folders of a sink, so totals call it ``number``.
TOTALS = "job_id bigint, task_index int, number int, samples bigint, cpu_seconds double, last_end_us bigint"


def _with_digest(rows: DataFrame) -> DataFrame:
    """A row's digest tells apart rows that differ only in columns not kept."""
    return rows.withColumns({"a": F.xxhash64(*rows.columns), "b": F.xxhash64(F.lit(1), *rows.columns)})


def task_histories(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Each task's distinct events that begin or end attempts, and its distinct samples, which have no event_type."""
    events = _with_digest(task_events).where(F.col("event_type").isin(SCHEDULE, *TERMINAL_EVENTS))
    inside = (F.col("start_us") >= 0) & (F.col("end_us") > F.col("start_us")) & (F.col("end_us") < F.lit(END_OF_TRACE_US))
    samples = (
        _with_digest(task_usage)
        .where(inside & F.col("cpu_rate").isNotNull() & F.col("machine_id").isNotNull())
        .withColumn("cpu_seconds", F.col("cpu_rate") * seconds(F.col("end_us") - F.col("start_us")))
        .withColumnRenamed("start_us", "time_us")
    )
    shared = [*TASK_KEY, "time_us", "machine_id", "a", "b"]
    both = events.select(*shared, "event_type").unionByName(
        samples.select(*shared, "end_us", "cpu_seconds"), allowMissingColumns=True
    )
    row = F.struct("event_type", "time_us", "machine_id", "end_us", "cpu_seconds", "a", "b")
    return both.groupBy(*TASK_KEY).agg(F.collect_set(row).alias("rows"))


def attempt_totals(histories: DataFrame) -> DataFrame:
    """For each attempt of every task: its number, samples, CPU-seconds and the last sample's end.

    A sample belongs to the latest attempt on its machine that covers it. An attempt that has
    ended did so before the next one began, so that is the latest one begun, or else one without an end.
    """
    sample, begins = F.col("event_type").isNull(), F.col("event_type") == SCHEDULE
    # Events come first, so the row after a SCHEDULE tells whether and when its attempt ended.
    in_order = Window.partitionBy(*TASK_KEY).orderBy(sample, "time_us", "event_type", "machine_id", "a", "b")
    following = F.lead(F.when(F.col("event_type").isin(*TERMINAL_EVENTS), F.col("time_us"))).over(in_order)
    begun = F.count_if(begins).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (
        histories.select(*TASK_KEY, F.inline("rows"))
        .withColumns({"number": begun.cast("int"), "ended_us": following})
        .where(sample | begins)
    )
    on_machine = Window.partitionBy(*TASK_KEY, "machine_id").orderBy("time_us", sample, "number")
    so_far = on_machine.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(begins, F.struct("number", "ended_us")), ignorenulls=True).over(so_far)
    unended = F.last(F.when(begins & F.col("ended_us").isNull(), F.col("number")), ignorenulls=True).over(so_far)
    placed = runs.select(*TASK_KEY, "event_type", "end_us", "cpu_seconds", latest.alias("latest"), unended.alias("unended"))
    outlasts = F.col("latest.ended_us") < F.col("end_us")
    return (
        placed.withColumn("number", F.when(outlasts, F.col("unended")).otherwise(F.col("latest.number")))
        .where("number is not null")
        .groupBy(*TASK_KEY, "number")
        .agg(
            F.count_if(sample).alias("samples"),
            F.coalesce(F.sum("cpu_seconds"), F.lit(0.0)).alias("cpu_seconds"),
            F.max("end_us").alias("last_end_us"),
        )
    )


def run_usage_by_attempt(
    spark: SparkSession, root: str, workspace: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Matches usage samples to task attempts as both logs arrive, in any order.

    An event that comes after the samples it concerns moves them to the right attempt, so both
    logs' rows stay in state for good. Columns: job_id, task_index, attempt, samples,
    cpu_seconds, last_end_us; attempts without samples are left out.
    """
    events = stream_table(spark, root, "task_events", max_files_per_trigger)
    usage = stream_table(spark, root, "task_usage", max_files_per_trigger)
    with state_on_disk(spark):
        query = (
            task_histories(events, usage)
            .writeStream.queryName("usage_by_attempt")
            .outputMode("update")
            .foreachBatch(batch_writer(f"{workspace}/totals", attempt_totals))
            .option("checkpointLocation", f"{workspace}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    run_until_caught_up(query)
    totals = latest_per_key(spark, f"{workspace}/totals", [*TASK_KEY, "number"], ["samples", "cpu_seconds", "last_end_us"])
    if totals is None:
        totals = spark.createDataFrame([], TOTALS)
    return totals.where("samples > 0").withColumnRenamed("number", "attempt")
