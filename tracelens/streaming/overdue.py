"""Submitted tasks that are not scheduled in time, reported while task events arrive.

Spark's state holds the distinct events of every task. Each batch writes the submissions of the
tasks that it brought events of, and then the reports that these events or the advanced clock
change. The clock is the largest event time so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import traced_time
from tracelens.schemas import SCHEDULE, SUBMIT, TASK_KEY, TERMINAL_EVENTS
from tracelens.sources.storage import read_batches
from tracelens.streaming.common import batch_writer, latest_per_key, run_until_caught_up, state_on_disk, stream_table

PATIENCE_US = 300_000_000
SUBMISSION = [*TASK_KEY, "submit_us"]
REPORT = "job_id bigint, task_index int, submit_us bigint, scheduled_us bigint, overdue boolean"


def task_histories(task_events: DataFrame) -> DataFrame:
    """Each task's distinct events that submit or settle it, and the time of its last event of any type."""
    kept = F.col("event_type").isin(SUBMIT, SCHEDULE, *TERMINAL_EVENTS)
    return task_events.where(traced_time("time_us")).groupBy(*TASK_KEY).agg(
        F.collect_set(F.when(kept, F.struct("time_us", "event_type"))).alias("events"), F.max("time_us").alias("last_us")
    )


def submissions(histories: DataFrame) -> DataFrame:
    """Every submission with the time of the event that settled it and whether that was a SCHEDULE.

    A submission is settled by the first SCHEDULE at or after it or terminal event after it; at
    equal times the SCHEDULE counts. A task without submissions has a row without ``submit_us``,
    since its last event moves the clock too.
    """
    among = lambda *kinds: F.coalesce(F.max(F.col("event_type").isin(*kinds)), F.lit(False))
    times = histories.select(*TASK_KEY, "last_us", F.inline_outer("events")).groupBy(*TASK_KEY, "last_us", "time_us").agg(
        among(SUBMIT).alias("submitted"), among(SCHEDULE).alias("scheduled"), among(*TERMINAL_EVENTS).alias("ended")
    )
    backwards = Window.partitionBy(*TASK_KEY).orderBy(F.desc("time_us"))
    settling = F.when(F.col("scheduled") | F.col("ended"), F.struct("time_us", "scheduled"))
    later = F.last(settling, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    return times.select(
        *TASK_KEY,
        F.when(F.col("submitted"), F.col("time_us")).alias("submit_us"),
        F.when(F.col("scheduled"), settling).otherwise(later).alias("settled"),
        "last_us",
        (F.row_number().over(backwards) == 1).alias("last"),
        F.max("submitted").over(Window.partitionBy(*TASK_KEY)).alias("any"),
    ).where("submit_us is not null or last and not any").select(*SUBMISSION, "settled.time_us", "settled.scheduled", "last_us")


def changed_reports(spark: SparkSession, workspace: str, batch_id: int) -> DataFrame:
    """New, changed and withdrawn reports (``overdue`` false) after batch ``batch_id``."""
    log = read_batches(spark, f"{workspace}/submissions")
    arrived = F.col("batch") == batch_id
    now, before = log.agg(F.max("last_us"), F.max(F.when(~arrived, F.col("last_us")))).first()
    deadline = F.col("submit_us") + PATIENCE_US
    # Of tasks without new events, only submissions whose deadline had not passed before can change.
    known = log.where(F.col("submit_us").isNotNull() & (arrived | (F.col("submit_us") >= (before or 0) - PATIENCE_US)))
    newest = known.groupBy(*SUBMISSION).agg(F.max_by(F.struct("time_us", "scheduled"), "batch").alias("settled"))
    late = F.col("settled.time_us").isNull() | (F.col("settled.time_us") > deadline)
    found = newest.withColumn("overdue", late & (deadline < F.lit(now or 0))).select(
        *SUBMISSION, F.when(F.col("overdue") & F.col("settled.scheduled"), F.col("settled.time_us")).alias("scheduled_us"), "overdue"
    )
    reported = latest_per_key(spark, f"{workspace}/reports", SUBMISSION, ["scheduled_us", "overdue"])
    if reported is None:
        return found.where("overdue")
    earlier = reported.where("overdue").select(*SUBMISSION, F.struct("scheduled_us").alias("earlier"))
    same = F.col("earlier").isNotNull() & F.col("scheduled_us").eqNullSafe(F.col("earlier.scheduled_us"))
    changed = F.when(F.col("overdue"), ~same).otherwise(F.col("earlier").isNotNull())
    return found.join(earlier, SUBMISSION, "left").where(changed).drop("earlier")


def run_overdue_tasks(
    spark: SparkSession, root: str, workspace: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reports submissions that were not settled within five minutes.

    A report is made once the log has passed the deadline, not when the task's next event
    comes; a late event that settles the submission in time withdraws it. Columns: job_id,
    task_index, submit_us, scheduled_us (null if another event settled it, or none).
    """
    write_submissions, write_reports = batch_writer(f"{workspace}/submissions", submissions), batch_writer(f"{workspace}/reports")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_submissions(batch, batch_id)
        write_reports(changed_reports(batch.sparkSession, workspace, batch_id), batch_id)

    histories = task_histories(stream_table(spark, root, "task_events", max_files_per_trigger))
    with state_on_disk(spark):
        query = (
            histories.writeStream.queryName("overdue_tasks")
            .outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", f"{workspace}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    run_until_caught_up(query)
    reports = latest_per_key(spark, f"{workspace}/reports", SUBMISSION, ["scheduled_us", "overdue"])
    if reports is None:
        return spark.createDataFrame([], REPORT).drop("overdue")
    return reports.where("overdue").drop("overdue")
