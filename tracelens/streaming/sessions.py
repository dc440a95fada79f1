"""Sessions in which users submit jobs, merged in state as submissions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.columns import traced_time
from tracelens.schemas import SUBMIT
from tracelens.sources.storage import read_batches
from tracelens.streaming.common import run_until_caught_up, state_on_disk, stream_table
from tracelens.streaming.jobs import start_updates

GAP = "1800 seconds"


def submission_sessions(job_events: DataFrame, gap: str = GAP) -> DataFrame:
    """Each user's submissions, split where more than ``gap`` lies between two.

    Works on a stream and on a table. Columns: user_name, start_us, end_us, jobs.
    """
    known = job_events.where((F.col("event_type") == SUBMIT) & F.col("user_name").isNotNull() & traced_time("time_us"))
    stamped = known.withColumn("at", F.timestamp_micros("time_us"))
    return (
        stamped.groupBy("user_name", F.session_window("at", gap))
        .agg(F.min("time_us").alias("start_us"), F.max("time_us").alias("end_us"), F.size(F.collect_set("job_id")).cast("bigint").alias("jobs"))
        .drop("session_window")
    )


def run_submission_sessions(
    spark: SparkSession, root: str, workspace: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keeps the submission sessions of all users current; a late submission can extend a session or join two.

    No session is ever closed, so every batch writes all of them. Columns: user_name, start_us, end_us, jobs.
    """
    source = stream_table(spark, root, "job_events", max_files_per_trigger)
    with state_on_disk(spark):
        query = start_updates(
            submission_sessions(source), "complete", f"{workspace}/sessions", f"{workspace}/checkpoint", "submission_sessions"
        )
    run_until_caught_up(query)
    written = read_batches(spark, f"{workspace}/sessions")
    if written is None:
        return spark.createDataFrame([], "user_name string, start_us bigint, end_us bigint, jobs bigint")
    return written.where(F.col("batch") == written.agg(F.max("batch")).scalar()).drop("batch")
