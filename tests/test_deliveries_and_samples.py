"""Job summaries after deliveries, samples that stay consistent, and overlaps between jobs."""

from __future__ import annotations

import tempfile
from math import sqrt

from pyspark.sql import functions as F

from tracelens import jobs
from tracelens.plans.neighbours import neighbour_slowdown
from tracelens.schemas import JOB_EVENTS, SHARD_LINES, TASK_USAGE, TRACE_TABLES
from tracelens.sources import storage, tables


def test_summaries_follow_deliveries_and_ignore_repeats(spark):
    root = tempfile.mkdtemp(prefix="tracelens-summaries-")
    event = lambda job, time, kind: (time, None, job, kind, "u", 1, "n", "l")
    spark.createDataFrame([event(1, 10, 0), event(2, 10, 0)], JOB_EVENTS).write.parquet(f"{root}/job_events.parquet")

    def deliver(*lines):
        rows = [("job_events/part-00001-of-00500.csv", i, line) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, SHARD_LINES).write.mode("append").parquet(f"{root}/shard_lines.parquet")

    refresh = lambda: {r.job_id: r.change for r in jobs.refresh_job_summaries(spark, root).collect()}
    folder = f"{storage.job_workspace(spark, 'refresh_job_summaries', root)}/summaries"
    # The first line is in the log already.
    deliver("10,,1,0,u,1,n,l", "20,,2,1,u,1,n,l", "30,,3,0,u,1,n,l")
    assert refresh() == {2: "changed", 3: "new"}
    versions = storage.committed_versions(spark, folder)
    assert {r.job_id for r in spark.read.parquet(versions[-1]).collect()} == {2, 3}
    deliver("20,,2,1,u,1,n,l")
    assert refresh() == {2: "changed", 3: "new"}
    assert storage.committed_versions(spark, folder) == versions
    deliver("40,,3,4,u,1,n,l")
    assert refresh() == {2: "changed", 3: "new"}
    kept = {r.job_id: (r.submit_us, r.first_schedule_us, r.end_us) for r in jobs.job_summaries(spark, root).collect()}
    assert kept == {1: (10, None, None), 2: (10, 20, None), 3: (30, None, 40)}


def test_sample_holds_everything_about_its_jobs(spark, data_dir):
    root = str(data_dir / "sf0.01")
    counts = {r.job_id: r for r in jobs.consistent_trace_sample(spark, root).collect()}
    folder = f"{storage.job_workspace(spark, 'consistent_trace_sample', root)}/sample"
    sample = f"{folder}/{storage.list_children(spark, folder)[-1]}"
    full = {n: tables.read_table(spark, root, n) for n in TRACE_TABLES}
    part = {n: tables.read_table(spark, sample, n) for n in TRACE_TABLES}
    job_ids = set()
    for name, column in {"job_events": "job_rows", "task_events": "task_rows", "task_constraints": "constraint_rows", "task_usage": "usage_rows"}.items():
        rows = {r.job_id: r["count"] for r in full[name].groupBy("job_id").count().collect()}
        job_ids |= set(rows)
        assert {j: n for j, n in rows.items() if j in counts} == {j: r[column] for j, r in counts.items() if r[column]}
        assert part[name].count() == sum(r[column] for r in counts.values())
    n = len(job_ids)
    assert abs(len(counts) - 0.1 * n) <= 5 * sqrt(0.09 * n) + 1
    machines = {r.machine_id for t in ("task_events", "task_usage") for r in part[t].select("machine_id").distinct().collect()}
    for name in ("machine_events", "machine_attributes"):
        assert part[name].count() == full[name].where(F.col("machine_id").isin([m for m in machines if m is not None])).count()
    assert {r.job_id for r in jobs.consistent_trace_sample(spark, root).collect()} == set(counts)


def test_neighbours_are_other_jobs_that_overlap(spark):
    window = 300_000_000
    # Made-up samples: start, end, job, task, machine, cycles per instruction.
    samples = [
        (0, window, 1, 0, 7, 2.0),
        (0, window, 1, 1, 7, 4.0),  # the same job is no neighbour
        (window, 3 * window, 1, 0, 7, 6.0),  # spans windows and meets job 2 in the last one
        (3 * window - 1, 3 * window + 5, 2, 0, 7, 1.0),
        (3 * window + 5, 3 * window + 9, 3, 0, 7, 3.0),  # touches job 2 only
        (0, window, 4, 0, 8, None),
    ]
    blank = [None] * len(TASK_USAGE)
    place = {n: i for i, n in enumerate(TASK_USAGE.names)}
    rows = []
    for values in [*samples, samples[0]]:
        row = list(blank)
        for name, value in zip(("start_us", "end_us", "job_id", "task_index", "machine_id", "cycles_per_instruction"), values):
            row[place[name]] = value
        rows.append(tuple(row))
    got = {r.job_id: tuple(r)[1:] for r in neighbour_slowdown(spark.createDataFrame(rows, TASK_USAGE)).collect()}
    assert got == {1: (3, 1, 3.0, 6.0, 2.0), 2: (1, 1, None, 1.0, None), 3: (1, 0, 3.0, None, None)}
