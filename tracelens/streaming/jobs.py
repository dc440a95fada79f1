"""Streaming versions of trace analyses.

Each ``*_updates`` function turns a streaming DataFrame into the stream of changed state
rows (update output mode); each ``run_*`` function wires source, state, checkpoint and
sink, runs until the available input is consumed, and returns the current result table.
Run them again with the same folders to resume after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelens.functions.columns import traced_time, window_of
from tracelens.operators.intervals import split_into_windows
from tracelens.schemas import EVICT, TASK_EVENTS, WINDOW_US
from tracelens.sources.shard_lines import parse_event_lines
from tracelens.sources.storage import read_batches, write_new_version
from tracelens.streaming.common import batch_writer, latest_per_key, run_until_caught_up, stream_table


_LOADED_TYPES = [("shard", "string"), ("line_no", "bigint")] + [
    (f.name, f.dataType.simpleString()) for f in TASK_EVENTS.fields
]


def start_updates(
    updates: DataFrame, mode: str, sink_path: str, checkpoint: str, name: str, every: str | None = None
):
    """Starts a query; ``every`` (e.g. '1 minute') keeps it running, None drains the input."""
    writer = (
        updates.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(batch_writer(sink_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def start_continuous(
    spark: SparkSession, kind: str, root: str, workspace: str, every: str = "1 minute"
) -> StreamingQuery:
    """Starts one of the stateful streams as a long-running query with a processing-time
    trigger; ``kind`` is 'eviction_counts', 'machine_load' or 'job_state'. Results are read
    with :func:`current_result` from the same ``workspace`` while it runs."""
    table, updates = {
        "eviction_counts": ("task_events", eviction_count_updates),
        "machine_load": ("task_usage", machine_load_updates),
        "job_state": ("job_events", job_state_updates),
    }[kind]
    source = stream_table(spark, root, table)
    return start_updates(updates(source), "update", f"{workspace}/state", f"{workspace}/checkpoint", kind, every)


def current_result(spark: SparkSession, kind: str, workspace: str) -> DataFrame | None:
    """The current result of a stream started with :func:`start_continuous` (or ``run_*``)."""
    sink = f"{workspace}/state"
    if kind == "eviction_counts":
        cells = latest_per_key(spark, sink, ["window_id", "machine_id"], ["evictions"])
        if cells is None:
            return None
        return cells.groupBy("window_id").agg(
            F.sum("evictions").alias("evictions"), F.count("machine_id").alias("machines")
        )
    if kind == "machine_load":
        return latest_per_key(spark, sink, ["machine_id", "window_id"], ["load"])
    return latest_per_key(spark, sink, ["job_id"], ["event_type", "time_us", "events"])


def _bounded_by_watermark(df: DataFrame, window_us: int, late_limit: str | None) -> tuple[DataFrame, list]:
    """Adds an event-time column (the window start) and, with ``late_limit``, a watermark.

    Without a limit every late row is kept and state grows with the number of windows; with
    one (e.g. '6 hours') Spark drops rows later than the limit and evicts finished windows
    from its state store, which bounds state for a stream that runs for months.
    """
    if late_limit is None:
        return df, []
    stamped = df.withColumn("window_start", F.timestamp_micros(F.col("window_id") * F.lit(window_us)))
    return stamped.withWatermark("window_start", late_limit), ["window_start"]


def eviction_count_updates(
    task_events: DataFrame, window_us: int = WINDOW_US, late_limit: str | None = None
) -> DataFrame:
    """Running eviction counts per (window, machine); late rows are counted unless
    ``late_limit`` sets a watermark."""
    ev = task_events.where((F.col("event_type") == EVICT) & traced_time("time_us")).withColumn(
        "window_id", window_of("time_us", window_us)
    )
    ev, extra = _bounded_by_watermark(ev, window_us, late_limit)
    return ev.groupBy("window_id", "machine_id", *extra).agg(F.count("*").alias("evictions")).drop(*extra)


def run_eviction_counts(
    spark: SparkSession, root: str, workspace: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Counts evictions per 300-second window as task events arrive.

    Columns: window_id, evictions, machines (distinct non-null machines).
    """
    sink = f"{workspace}/state"
    source = stream_table(spark, root, "task_events", max_files_per_trigger)
    q = start_updates(eviction_count_updates(source), "update", sink, f"{workspace}/checkpoint", "eviction_counts")
    run_until_caught_up(q)
    return current_result(spark, "eviction_counts", workspace)


def machine_load_updates(
    task_usage: DataFrame, window_us: int = WINDOW_US, late_limit: str | None = None
) -> DataFrame:
    """Running CPU load per (machine, window), split at window boundaries; late samples are
    added unless ``late_limit`` sets a watermark."""
    pieces = split_into_windows(
        task_usage.where(F.col("cpu_rate").isNotNull()).select("machine_id", "start_us", "end_us", "cpu_rate"),
        window_us=window_us,
    )
    pieces, extra = _bounded_by_watermark(pieces, window_us, late_limit)
    return (
        pieces.groupBy("machine_id", "window_id", *extra)
        .agg((F.sum(F.col("cpu_rate") * F.col("overlap_us")) / F.lit(window_us)).alias("load"))
        .drop(*extra)
    )


def run_machine_load(
    spark: SparkSession, root: str, workspace: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintains per-machine CPU load per window. Columns: machine_id, window_id, load."""
    sink = f"{workspace}/state"
    source = stream_table(spark, root, "task_usage", max_files_per_trigger)
    q = start_updates(machine_load_updates(source), "update", sink, f"{workspace}/checkpoint", "machine_load")
    run_until_caught_up(q)
    return current_result(spark, "machine_load", workspace)


def job_state_updates(job_events: DataFrame) -> DataFrame:
    """Each job's newest (time, type) and the number of distinct rows seen so far."""
    current = F.max(F.struct("time_us", "event_type"))
    return job_events.dropDuplicates().groupBy("job_id").agg(current.alias("_cur"), F.count("*").alias("events")).select(
        "job_id", F.col("_cur.event_type").alias("event_type"), F.col("_cur.time_us").alias("time_us"), "events"
    )


def run_job_state(spark: SparkSession, root: str, workspace: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps each job's latest state; a late, older row never replaces a newer one.

    After the input is consumed, the state is written as the next version of a table keyed
    by job_id under ``workspace/jobs`` and returned. Columns: job_id, event_type, time_us,
    events.
    """
    sink = f"{workspace}/state"
    source = stream_table(spark, root, "job_events", max_files_per_trigger)
    q = start_updates(job_state_updates(source), "update", sink, f"{workspace}/checkpoint", "job_state")
    run_until_caught_up(q)
    # Materialize the upserted state as a table with one row per job, as a new version.
    path = write_new_version(current_result(spark, "job_state", workspace), f"{workspace}/jobs")
    return spark.read.parquet(path)


def run_task_line_ingest(
    spark: SparkSession, root: str, workspace: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Loads valid task-event shard lines exactly once, quarantining invalid ones.

    Returns the loaded table: shard, line_no and the 13 task-event columns.
    """
    valid_path, quarantine_path = f"{workspace}/task_events", f"{workspace}/quarantine"
    lines = stream_table(spark, root, "shard_lines", max_files_per_trigger)
    parsed = parse_event_lines(lines, "task_events")
    cols = ["shard", "line_no", *TASK_EVENTS.fieldNames()]

    write_valid, write_quarantine = batch_writer(valid_path), batch_writer(quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_valid(batch.where(F.col("reason").isNull()).select(*cols), batch_id)
        write_quarantine(batch.where(F.col("reason").isNotNull()).select("shard", "line_no", "line", "reason"), batch_id)
        batch.unpersist()

    q = (
        parsed.writeStream.queryName("task_line_ingest")
        .foreachBatch(write)
        .option("checkpointLocation", f"{workspace}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    loaded = read_batches(spark, valid_path)
    if loaded is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in _LOADED_TYPES))
    return loaded.select(*cols)
