"""Newly delivered job and task event shards: validation and merge into the logs.

Merging is a set union: the merged log holds each distinct row once, whether it came
from the existing log, from a re-delivered shard, or from a rerun of the same merge.
That makes the merge idempotent, so a rerun or a restart after a failure gives the same
table.

The merged log is stored as a sequence of versions partitioned by day; each version holds
only rows that no earlier version has, so the log is the union of its versions. A merge
compares the given log and the new rows with it and writes just the rows that it lacks, so
rows appended to the given log between two merges arrive as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.schemas import DAY_US
from tracelens.sources.shard_lines import quarantined_event_lines, valid_event_lines


def parse_job_event_lines(shard_lines: DataFrame) -> DataFrame:
    """Typed rows of valid job-event shard lines: shard, line_no and the 8 job columns."""
    return valid_event_lines(shard_lines, "job_events")


def parse_task_event_lines(shard_lines: DataFrame) -> DataFrame:
    """Typed rows of valid task-event shard lines: shard, line_no and the 13 task columns."""
    return valid_event_lines(shard_lines, "task_events")


def job_line_quarantine(shard_lines: DataFrame) -> DataFrame:
    return quarantined_event_lines(shard_lines, "job_events")


def task_line_quarantine(shard_lines: DataFrame) -> DataFrame:
    return quarantined_event_lines(shard_lines, "task_events")


def log_day() -> F.Column:
    """Partition column of a merged log: the day of the event (sentinel times included)."""
    return F.floor(F.col("time_us") / F.lit(DAY_US)).cast("bigint")


def rows_to_add(current_log: DataFrame | None, base_log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Distinct rows of the base log and the new rows that the merged log lacks, with their ``day``."""
    cols = base_log.columns
    known = base_log.select(*cols).unionByName(new_rows.select(*cols)).withColumn("day", log_day())
    # A null-safe set difference; both sides are shuffled by whole rows.
    return known.distinct() if current_log is None else known.subtract(current_log.select(*cols, "day"))
