"""Runnable jobs: one function ``name(spark, root)`` per analysis.

``root`` is a folder holding the trace tables (``<root>/<table>.parquet`` or
``<root>/<table>/``). Each job reads the tables it needs with their fixed schemas and
returns the result as a lazy DataFrame. Jobs whose purpose includes writing a table
(a report, a cleaned copy, a merged log, a rollup) write it under the job's folder in the
shared output location (see :mod:`tracelens.sources.storage`) and return the written
table read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tracelens.functions.columns import window_of
from tracelens.plans import (
    approx,
    arrival,
    attributes,
    change_points,
    colocation,
    families,
    frontier,
    joined,
    learning,
    lifecycle,
    load,
    machines,
    neighbours,
    outages,
    quality,
    report,
    resources,
    retirement,
    sampling,
    scheduling,
    shards,
    survival,
    usage,
)
from tracelens.schemas import DAY_US, JOB_EVENTS, TASK_EVENTS, TRACE_TABLES
from tracelens.sources import storage
from tracelens.sources import tables as t
from tracelens.streaming import consumption, overdue, sessions
from tracelens.streaming import jobs as streams


# Machines


def machine_cpu_distribution(spark: SparkSession, root: str) -> DataFrame:
    return machines.machine_cpu_distribution(t.machine_events(spark, root))


def machine_outages(spark: SparkSession, root: str) -> DataFrame:
    return machines.machine_outages(t.machine_events(spark, root))


def maintenance_loss(spark: SparkSession, root: str) -> DataFrame:
    return machines.maintenance_loss(t.machine_events(spark, root))


def machine_churn_by_day(spark: SparkSession, root: str) -> DataFrame:
    return machines.machine_churn_by_day(t.machine_events(spark, root))


# Scheduling classes and evictions


def jobs_per_class(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.jobs_per_class(t.job_events(spark, root))


def task_indexes_per_class(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.task_indexes_per_class(t.task_events(spark, root))


def tasks_per_class(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.tasks_per_class(t.task_events(spark, root))


def evicted_lowest_class_share(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.evicted_lowest_class_share(t.task_events(spark, root))


def eviction_rate_by_class(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.eviction_rate_by_class(t.task_events(spark, root))


def priority_class_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.priority_class_crosstab(t.task_events(spark, root))


def job_class_changes(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.job_class_changes(t.job_events(spark, root))


# Co-location


def job_colocation(spark: SparkSession, root: str) -> DataFrame:
    return colocation.job_colocation(t.task_usage(spark, root))


def colocation_summary(spark: SparkSession, root: str) -> DataFrame:
    return colocation.colocation_summary(t.task_usage(spark, root))


def colocation_summary_multitask(spark: SparkSession, root: str) -> DataFrame:
    return colocation.colocation_summary_multitask(t.task_usage(spark, root))


def job_machine_spread(spark: SparkSession, root: str) -> DataFrame:
    return colocation.job_machine_spread(t.task_usage(spark, root))


# Requests against usage


def top_requests(spark: SparkSession, root: str) -> DataFrame:
    return resources.top_requests(t.task_events(spark, root))


def top_consumers(spark: SparkSession, root: str) -> DataFrame:
    return resources.top_consumers(t.task_usage(spark, root))


def request_usage_overlap(spark: SparkSession, root: str) -> DataFrame:
    return resources.request_usage_overlap(t.task_events(spark, root), t.task_usage(spark, root))


def request_usage_overlap_distinct(spark: SparkSession, root: str) -> DataFrame:
    return resources.request_usage_overlap_distinct(t.task_events(spark, root), t.task_usage(spark, root))


# Load


def machine_load(spark: SparkSession, root: str) -> DataFrame:
    return load.machine_load(t.task_usage(spark, root))


def load_peaks(spark: SparkSession, root: str) -> DataFrame:
    return load.load_peaks(t.task_usage(spark, root))


def eviction_timeline(spark: SparkSession, root: str) -> DataFrame:
    return load.eviction_timeline(t.task_events(spark, root))


def peak_eviction_correlation(spark: SparkSession, root: str) -> DataFrame:
    return load.peak_eviction_correlation(t.task_events(spark, root), t.task_usage(spark, root))


def cluster_usage_by_window(spark: SparkSession, root: str) -> DataFrame:
    return load.cluster_usage_by_window(t.task_usage(spark, root))


def machine_utilization(spark: SparkSession, root: str) -> DataFrame:
    return load.machine_utilization(t.task_usage(spark, root), t.machine_events(spark, root))


def memory_overcommit_windows(spark: SparkSession, root: str) -> DataFrame:
    return load.memory_overcommit_windows(t.task_usage(spark, root), t.machine_events(spark, root))


def load_anomaly_windows(spark: SparkSession, root: str) -> DataFrame:
    return load.load_anomaly_windows(t.task_usage(spark, root))


# Lifecycles


def job_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.job_lifecycle(t.job_events(spark, root))


def task_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.task_lifecycle(t.task_events(spark, root))


def task_attempts(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.task_attempts(t.task_events(spark, root))


def scheduling_delay_by_class(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.scheduling_delay_by_class(t.task_events(spark, root))


def termination_mix_by_class(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.termination_mix_by_class(t.task_events(spark, root))


def eviction_rate_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.eviction_rate_by_priority(t.task_events(spark, root))


def resubmission_histogram(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.resubmission_histogram(t.task_events(spark, root))


def job_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.job_duration_histogram(t.job_events(spark, root))


def tasks_per_job_histogram(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.tasks_per_job_histogram(t.task_events(spark, root))


# Usage


def user_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    return usage.user_usage_totals(t.task_events(spark, root), t.task_usage(spark, root))


def top_users_by_cpu(spark: SparkSession, root: str) -> DataFrame:
    return usage.top_users_by_cpu(t.task_events(spark, root), t.task_usage(spark, root))


def task_request_usage_ratio(spark: SparkSession, root: str) -> DataFrame:
    return usage.task_request_usage_ratio(t.task_events(spark, root), t.task_usage(spark, root))


def usage_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return usage.usage_by_platform(t.task_usage(spark, root), t.machine_events(spark, root))


def task_burstiness(spark: SparkSession, root: str) -> DataFrame:
    return usage.task_burstiness(t.task_usage(spark, root))


def wasted_cpu_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    return usage.wasted_cpu_by_outcome(t.task_events(spark, root), t.task_usage(spark, root))


def different_machines_violations(spark: SparkSession, root: str) -> DataFrame:
    return usage.different_machines_violations(t.task_events(spark, root))


def orphan_usage_tasks(spark: SparkSession, root: str) -> DataFrame:
    return usage.orphan_usage_tasks(t.task_usage(spark, root), t.task_events(spark, root))


def unknown_machine_references(spark: SparkSession, root: str) -> DataFrame:
    return usage.unknown_machine_references(
        t.task_events(spark, root), t.task_usage(spark, root), t.machine_events(spark, root)
    )


def usage_on_offline_machines(spark: SparkSession, root: str) -> DataFrame:
    return usage.usage_on_offline_machines(t.task_usage(spark, root), t.machine_events(spark, root))


# Attributes and constraints


def machine_attribute_state(spark: SparkSession, root: str) -> DataFrame:
    return attributes.machine_attribute_state(t.machine_attributes(spark, root))


def attribute_coverage(spark: SparkSession, root: str) -> DataFrame:
    return attributes.attribute_coverage(t.machine_attributes(spark, root))


def constraint_satisfying_machines(spark: SparkSession, root: str) -> DataFrame:
    return attributes.constraint_satisfying_machines(
        t.task_constraints(spark, root), t.machine_attributes(spark, root), t.machine_events(spark, root)
    )


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return attributes.constraint_violations(
        t.task_events(spark, root), t.task_constraints(spark, root), t.machine_attributes(spark, root)
    )


def constrained_tasks_by_class(spark: SparkSession, root: str) -> DataFrame:
    return attributes.constrained_tasks_by_class(t.task_events(spark, root), t.task_constraints(spark, root))


# Quality, raw shards and merges (these write tables under the job's folder)


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as the next version of the table at ``path`` and reads it back."""
    version = storage.write_new_version(df, path, partition_by)
    reader = df.sparkSession.read
    return reader.schema(df.schema).parquet(version)


def dedup_trace_logs(spark: SparkSession, root: str) -> DataFrame:
    """Writes a deduplicated copy of each trace log and reports rows, distinct rows and repeats.

    Each log is shuffled once, for its distinct copy; the counts are then read from the
    source and the written copy.
    """
    ws = storage.job_workspace(spark, "dedup_trace_logs", root)
    reports = []
    for name in TRACE_TABLES:
        df = t.read_table(spark, root, name)
        copy = _write(df.distinct(), f"{ws}/{name}")
        rows = df.agg(F.count("*").alias("rows"))
        reports.append(
            rows.select(
                F.lit(name).alias("table_name"),
                "rows",
                copy.agg(F.count("*")).scalar().alias("distinct_rows"),
            ).withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def usage_sample_validation(spark: SparkSession, root: str) -> DataFrame:
    """Writes clean and quarantined usage tables and returns rows per reason.

    The grouping of valid samples is computed once and kept on disk for both writes.
    """
    ws = storage.job_workspace(spark, "usage_sample_validation", root)
    usage = t.task_usage(spark, root)
    groups = quality.valid_usage_groups(usage).persist(StorageLevel.DISK_ONLY)
    clean, quarantined = quality.classify_usage(usage, groups)
    clean_t = _write(clean, f"{ws}/clean")
    quarantine_t = _write(quarantined, f"{ws}/quarantine")
    groups.unpersist()
    valid = clean_t.agg(F.lit("valid").alias("reason"), F.count("*").alias("rows"))
    bad = quarantine_t.groupBy("reason").agg(F.count("*").alias("rows"))
    return valid.unionByName(bad).where(F.col("rows") > 0)


def parse_job_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Writes valid job lines as a typed table and invalid lines to a quarantine table."""
    ws = storage.job_workspace(spark, "parse_job_event_lines", root)
    lines = t.shard_lines(spark, root)
    _write(shards.job_line_quarantine(lines), f"{ws}/quarantine")
    return _write(shards.parse_job_event_lines(lines), f"{ws}/valid")


def parse_task_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Writes valid task lines as a typed table and invalid lines to a quarantine table."""
    ws = storage.job_workspace(spark, "parse_task_event_lines", root)
    lines = t.shard_lines(spark, root)
    _write(shards.task_line_quarantine(lines), f"{ws}/quarantine")
    return _write(shards.parse_task_event_lines(lines), f"{ws}/valid")


def _merge(spark: SparkSession, root: str, job: str, table: str, schema, parse, quarantine) -> DataFrame:
    ws = storage.job_workspace(spark, job, root)
    lines = t.shard_lines(spark, root)
    _write(quarantine(lines), f"{ws}/quarantine")
    log_root = f"{ws}/{table}"
    stored = StructType([*schema.fields, StructField("day", LongType())])
    current = storage.read_all_versions(spark, log_root, stored)
    added = shards.rows_to_add(current, t.read_table(spark, root, table), parse(lines))
    # Rebalancing splits large days and merges small pieces, so files follow the data volume.
    storage.write_new_version(added.hint("rebalance", "day"), log_root, partition_by=["day"])
    return storage.read_all_versions(spark, log_root, stored).select(*schema.fieldNames())


def merge_job_event_shards(spark: SparkSession, root: str) -> DataFrame:
    """Merges valid new job lines into the job log, written as its next version."""
    return _merge(
        spark,
        root,
        "merge_job_event_shards",
        "job_events",
        JOB_EVENTS,
        shards.parse_job_event_lines,
        shards.job_line_quarantine,
    )


def merge_task_event_shards(spark: SparkSession, root: str) -> DataFrame:
    """Merges valid new task lines into the task log, written as its next version."""
    return _merge(
        spark,
        root,
        "merge_task_event_shards",
        "task_events",
        TASK_EVENTS,
        shards.parse_task_event_lines,
        shards.task_line_quarantine,
    )


def refresh_job_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Merges delivered job lines and brings the table of job summaries up to date.

    The table holds one row per job, the newest version counting; a refresh adds rows for new
    and changed jobs only, and none when nothing has changed. Returns the summaries that the
    delivered lines add to the job log or change.
    """
    ws = storage.job_workspace(spark, "refresh_job_summaries", root)
    before = lifecycle.job_lifecycle(t.job_events(spark, root))
    after = lifecycle.job_lifecycle(merge_job_event_shards(spark, root))
    if not storage.committed_versions(spark, f"{ws}/summaries"):
        storage.write_new_version(before, f"{ws}/summaries")
    current = job_summaries(spark, root)
    # Written first: it is both the update and what tells whether there is one.
    updates = _write(lifecycle.changed_summaries(current, after), f"{ws}/updates")
    if not updates.isEmpty():
        storage.write_new_version(updates.drop("change"), f"{ws}/summaries")
    return lifecycle.changed_summaries(before, after)


def job_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The table that :func:`refresh_job_summaries` keeps, one row per job."""
    ws = storage.job_workspace(spark, "refresh_job_summaries", root)
    schema = lifecycle.job_lifecycle(spark.createDataFrame([], JOB_EVENTS)).schema
    versions = storage.read_all_versions(spark, f"{ws}/summaries", schema)
    if versions is None:
        return spark.createDataFrame([], schema)
    newest = versions.groupBy("job_id").agg(F.max_by(F.struct(*schema.fieldNames()), "v").alias("_row"))
    return newest.select("_row.*")


# Machine history and inventory


def machine_capacity_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the versioned machine history keyed by machine and valid_from_us."""
    ws = storage.job_workspace(spark, "machine_capacity_history", root)
    history = machines.machine_capacity_history(t.machine_events(spark, root))
    return _write(history.repartition("machine_id").sortWithinPartitions("machine_id", "valid_from_us"), f"{ws}/history")


def machine_inventory_latest(spark: SparkSession, root: str) -> DataFrame:
    """Upserts the current machine inventory into a table keyed by machine_id."""
    ws = storage.job_workspace(spark, "machine_inventory_latest", root)
    current = storage.read_latest(spark, f"{ws}/inventory")
    update = machines.inventory_state(t.machine_events(spark, root))
    path = storage.write_new_version(machines.merge_inventory(current, update), f"{ws}/inventory")
    return spark.read.parquet(path).select(*machines.INVENTORY_COLUMNS)


def usage_rollup_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Writes the hourly per-machine rollup partitioned by day and returns it."""
    ws = storage.job_workspace(spark, "usage_rollup_hourly", root)
    rollup = load.usage_rollup_hourly(t.task_usage(spark, root))
    written = _write(rollup.hint("rebalance", "day"), f"{ws}/rollup", partition_by=["day"])
    return written.select("machine_id", "hour", "samples", "tasks", "cpu_seconds", "memory_seconds", "peak_cpu")


def enriched_usage_samples(spark: SparkSession, root: str) -> DataFrame:
    """Writes usage samples with their job, requests and machine, partitioned by day."""
    ws = storage.job_workspace(spark, "enriched_usage_samples", root)
    samples = joined.enriched_usage_samples(
        t.task_usage(spark, root), t.job_events(spark, root), t.task_events(spark, root), t.machine_events(spark, root)
    )
    by_day = samples.withColumn("day", window_of("start_us", DAY_US))
    return _write(by_day.hint("rebalance", "day"), f"{ws}/samples", partition_by=["day"]).select(*samples.columns)


def workload_replay_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the jobs as a table and as text in the standard workload format, for scheduler simulators."""
    ws = storage.job_workspace(spark, "workload_replay_export", root)
    exported = _write(joined.workload_jobs(t.job_events(spark, root), t.task_events(spark, root)), f"{ws}/jobs")
    joined.workload_lines(exported).write.text(storage.next_version_path(spark, f"{ws}/lines"))
    return exported


def hourly_usage_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Writes the hourly CPU totals as published on time, and restated totals for the hours
    with late samples."""
    ws = storage.job_workspace(spark, "hourly_usage_restatements", root)
    hours = _write(arrival.hourly_cpu_by_delivery(t.usage_deliveries(spark, root)), f"{ws}/hours")
    on_time = hours.where("samples_in_time > 0").select("machine_id", "hour", F.col("cpu_seconds_in_time").alias("cpu_seconds"))
    late = hours.where("late_samples > 0").select("machine_id", "hour", "cpu_seconds", "late_samples")
    return arrival.with_restatements(_write(on_time, f"{ws}/published"), _write(late, f"{ws}/restated"))


def consistent_trace_sample(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """Writes a small trace with everything about a ``fraction`` of the jobs, and counts its rows per job.

    Each run writes its own trace folder ``sample/v=...``, on which every job here can run.
    """
    ws = storage.job_workspace(spark, "consistent_trace_sample", root)
    sample = storage.next_version_path(spark, f"{ws}/sample")
    for name in sampling.JOB_TABLES:
        t.read_table(spark, root, name).where(sampling.is_drawn(fraction)).write.parquet(f"{sample}/{name}")
    drawn = {name: t.read_table(spark, sample, name) for name in sampling.JOB_TABLES}
    for name in sampling.MACHINE_TABLES:
        rows = sampling.on_sampled_machines(t.read_table(spark, root, name), drawn["task_events"], drawn["task_usage"])
        rows.write.parquet(f"{sample}/{name}")
    return sampling.rows_per_job(drawn)


# The trace questions


def trace_questions_report(spark: SparkSession, root: str) -> DataFrame:
    """Answers the eviction, co-location and request/usage questions in one run and
    writes the report as a table."""
    ws = storage.job_workspace(spark, "trace_questions_report", root)
    report_df = report.trace_questions_report(t.task_events(spark, root), t.task_usage(spark, root))
    return _write(report_df.coalesce(1), f"{ws}/report")


def trace_answers_printout(spark: SparkSession, root: str) -> DataFrame:
    """The answers to the trace questions as lines to print."""
    return report.trace_answers_printout(
        t.machine_events(spark, root), t.job_events(spark, root), t.task_events(spark, root), t.task_usage(spark, root)
    )


# Approximate summaries, families and models


def approx_distinct_tasks_per_machine(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_tasks_per_machine(t.task_usage(spark, root))


def approx_top_jobs_by_cpu(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_jobs_by_cpu(t.task_usage(spark, root))


def approx_usage_quantiles_by_class(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_usage_quantiles_by_class(t.task_events(spark, root), t.task_usage(spark, root))


def user_job_family_components(spark: SparkSession, root: str) -> DataFrame:
    return families.user_job_family_components(t.job_events(spark, root))


def eviction_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Trains the eviction model on the training tasks, saves it, and scores held-out tasks."""
    ws = storage.job_workspace(spark, "eviction_predictor", root)
    events = t.task_events(spark, root)
    if learning.eviction_examples(events).where(~learning.is_holdout(F.col("job_id"))).isEmpty():
        return learning.base_rate_scores(events)
    model = learning.train_eviction_model(events)
    model.write().save(storage.next_version_path(spark, f"{ws}/model"))
    return learning.score_evictions(model, events)


def machine_capacity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.machine_capacity_clusters(t.machine_events(spark, root))


def machine_load_forecast(spark: SparkSession, root: str) -> DataFrame:
    return learning.machine_load_forecast(t.task_usage(spark, root))


def late_usage_samples(spark: SparkSession, root: str) -> DataFrame:
    """Usage samples that arrive behind the watermark of earlier collections."""
    return arrival.late_usage_samples(t.usage_deliveries(spark, root))


# Streaming jobs (resume from their checkpoint when run again)


def eviction_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    ws = storage.job_workspace(spark, "eviction_counts_stream", root)
    return streams.run_eviction_counts(spark, root, ws)


def machine_load_stream(spark: SparkSession, root: str) -> DataFrame:
    ws = storage.job_workspace(spark, "machine_load_stream", root)
    return streams.run_machine_load(spark, root, ws)


def job_state_stream(spark: SparkSession, root: str) -> DataFrame:
    ws = storage.job_workspace(spark, "job_state_stream", root)
    return streams.run_job_state(spark, root, ws)


def task_events_incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    ws = storage.job_workspace(spark, "task_events_incremental_ingest", root)
    return streams.run_task_line_ingest(spark, root, ws)


def overdue_tasks_stream(spark: SparkSession, root: str) -> DataFrame:
    ws = storage.job_workspace(spark, "overdue_tasks_stream", root)
    return overdue.run_overdue_tasks(spark, root, ws)


def usage_by_attempt_stream(spark: SparkSession, root: str) -> DataFrame:
    ws = storage.job_workspace(spark, "usage_by_attempt_stream", root)
    return consumption.run_usage_by_attempt(spark, root, ws)


def submission_sessions(spark: SparkSession, root: str) -> DataFrame:
    ws = storage.job_workspace(spark, "submission_sessions", root)
    return sessions.run_submission_sessions(spark, root, ws)


# Further analyses of the same trace


def scheduling_delay_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.scheduling_delay_by_priority(t.task_events(spark, root))


def platform_capacity(spark: SparkSession, root: str) -> DataFrame:
    return machines.platform_capacity(t.machine_events(spark, root))


def eviction_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return load.eviction_hotspots(t.task_events(spark, root))


def outage_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return machines.outage_duration_histogram(t.machine_events(spark, root))


def preemption_share_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return scheduling.preemption_share_by_priority(t.task_events(spark, root))


def request_overcommit_by_machine(spark: SparkSession, root: str) -> DataFrame:
    return usage.request_overcommit_by_machine(t.task_events(spark, root), t.machine_events(spark, root))


def daily_cluster_utilization(spark: SparkSession, root: str) -> DataFrame:
    return load.daily_cluster_utilization(t.task_usage(spark, root), t.machine_events(spark, root))


def outage_task_impact(spark: SparkSession, root: str) -> DataFrame:
    return outages.outage_task_impact(t.machine_events(spark, root), t.task_events(spark, root))


def suggested_requests_by_template(spark: SparkSession, root: str) -> DataFrame:
    return resources.suggested_requests_by_template(
        t.job_events(spark, root), t.task_events(spark, root), t.task_usage(spark, root)
    )


def neighbour_slowdown(spark: SparkSession, root: str) -> DataFrame:
    return neighbours.neighbour_slowdown(t.task_usage(spark, root))


def eviction_survival_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return survival.eviction_survival_by_priority(t.task_events(spark, root))


def straggler_tasks(spark: SparkSession, root: str) -> DataFrame:
    return survival.straggler_tasks(t.task_events(spark, root))


def load_change_points(spark: SparkSession, root: str) -> DataFrame:
    return change_points.load_change_points(t.task_usage(spark, root))


def platform_retirement_check(spark: SparkSession, root: str) -> DataFrame:
    return retirement.platform_retirement_check(t.machine_events(spark, root), t.task_events(spark, root))


def machine_frontier(spark: SparkSession, root: str) -> DataFrame:
    return frontier.machine_frontier(t.machine_events(spark, root), t.task_usage(spark, root))


def usage_totals_by_level(spark: SparkSession, root: str) -> DataFrame:
    return usage.usage_totals_by_level(t.task_events(spark, root), t.task_usage(spark, root), t.machine_events(spark, root))


def returning_users(spark: SparkSession, root: str) -> DataFrame:
    """Adds the log's users to the table of daily sketches and compares all days in it.

    A log that holds only new rows is enough to bring the table up to date.
    """
    ws = storage.job_workspace(spark, "returning_users", root)
    days = approx.merge_daily_users(storage.read_latest(spark, f"{ws}/days"), approx.daily_users(t.job_events(spark, root)))
    return approx.returning_users(_write(days, f"{ws}/days"))
