"""Streaming jobs stopped and restarted over arriving files give the batch answer exactly once."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from helpers import rows_equal
from tracelens.plans import load
from tracelens.schemas import JOB_EVENTS, TASK_EVENTS, TASK_USAGE
from tracelens.sources import tables as t
from tracelens.streaming import consumption, overdue, sessions
from tracelens.streaming import jobs as streams


def _deliver(df, folder: str, parts: int) -> list[str]:
    """Writes ``df`` as ``parts`` separate part folders, to be moved into the stream one by one."""
    ordered = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    out = []
    for p in range(parts):
        path = f"{folder}/staging/p{p}"
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _arrive(spark, staged: str, table_dir: str, name: str) -> None:
    spark.read.parquet(staged).write.mode("append").parquet(table_dir)


def test_machine_load_stream_resumes_without_double_counting(spark, data_dir):
    root = str(data_dir / "sf0.01")
    usage = t.task_usage(spark, root)
    scratch = tempfile.mkdtemp(prefix="tracelens-stream-")
    staged = _deliver(usage, scratch, 4)
    live = f"{scratch}/live"
    table_dir = f"{live}/task_usage"
    ws = f"{scratch}/ws"
    for part in staged[:2]:
        _arrive(spark, part, table_dir, "task_usage")
    streams.run_machine_load(spark, live, ws, max_files_per_trigger=1)
    # Run again with nothing new: must not add anything.
    streams.run_machine_load(spark, live, ws, max_files_per_trigger=1)
    for part in staged[2:]:
        _arrive(spark, part, table_dir, "task_usage")
    got = streams.run_machine_load(spark, live, ws, max_files_per_trigger=1)
    want = load.machine_load(usage).where("resource = 'cpu'").select("machine_id", "window_id", "load")
    assert rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_eviction_counts_and_job_state_resume(spark, data_dir):
    root = str(data_dir / "odd")
    scratch = tempfile.mkdtemp(prefix="tracelens-stream-")
    for name, run in (("task_events", streams.run_eviction_counts), ("job_events", streams.run_job_state)):
        df = t.read_table(spark, root, name)
        staged = _deliver(df, f"{scratch}/{name}", 3)
        live = f"{scratch}/{name}/live"
        ws = f"{scratch}/{name}/ws"
        # Deliver the newest part first so that older rows arrive late.
        order = [staged[2], staged[0], staged[1]]
        results = []
        for part in order:
            _arrive(spark, part, f"{live}/{name}", name)
            results.append(run(spark, live, ws, max_files_per_trigger=1))
        whole = run(spark, root, f"{scratch}/{name}/ws_once")
        assert rows_equal([tuple(r) for r in results[-1].collect()], [tuple(r) for r in whole.collect()])


def test_task_line_ingest_loads_each_line_once(spark, data_dir):
    root = str(data_dir / "sf0.1")
    lines = t.shard_lines(spark, root)
    scratch = tempfile.mkdtemp(prefix="tracelens-stream-")
    staged = _deliver(lines, scratch, 3)
    live = f"{scratch}/live"
    ws = f"{scratch}/ws"
    for part in staged:
        _arrive(spark, part, f"{live}/shard_lines", "shard_lines")
        got = streams.run_task_line_ingest(spark, live, ws, max_files_per_trigger=1)
    again = streams.run_task_line_ingest(spark, live, ws, max_files_per_trigger=1)
    from tracelens.plans.shards import parse_task_event_lines

    want = [tuple(r) for r in parse_task_event_lines(lines).collect()]
    assert rows_equal([tuple(r) for r in again.collect()], want)
    assert got.count() == again.count() == len(want)
    keys = again.groupBy("shard", "line_no").count().where("count > 1").count()
    assert keys == 0


def test_continuous_query_serves_current_results(spark, data_dir):
    root = str(data_dir / "sf0.01")
    ws = tempfile.mkdtemp(prefix="tracelens-stream-")
    q = streams.start_continuous(spark, "eviction_counts", root, ws, every="1 second")
    try:
        q.processAllAvailable()
        got = streams.current_result(spark, "eviction_counts", ws)
    finally:
        q.stop()
    once = streams.run_eviction_counts(spark, root, tempfile.mkdtemp(prefix="tracelens-stream-"))
    assert rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in once.collect()])


def test_watermarked_load_matches_when_nothing_is_late(spark, data_dir):
    # With a lateness limit longer than the whole trace nothing is dropped.
    root = str(data_dir / "sf0.001")
    ws = tempfile.mkdtemp(prefix="tracelens-stream-")
    source = streams.stream_table(spark, root, "task_usage")
    q = streams.start_updates(
        streams.machine_load_updates(source, late_limit="60 days"), "update", f"{ws}/state", f"{ws}/ck", "wm_load"
    )
    streams.run_until_caught_up(q)
    got = streams.current_result(spark, "machine_load", ws)
    want = load.machine_load(t.task_usage(spark, root)).where("resource = 'cpu'").select("machine_id", "window_id", "load")
    assert rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_arriving_events_and_samples_give_the_same_totals_in_any_order(spark, data_dir):
    root = str(data_dir / "odd")
    scratch = tempfile.mkdtemp(prefix="tracelens-stream-")
    live, ws = f"{scratch}/live", f"{scratch}/ws"
    events = _deliver(t.task_events(spark, root), f"{scratch}/events", 2)
    usage = _deliver(t.task_usage(spark, root), f"{scratch}/usage", 2)
    spark.createDataFrame([], TASK_EVENTS).write.parquet(f"{live}/task_events")
    for folder, parts in (("task_usage", usage), ("task_events", events)):
        for part in parts:
            _arrive(spark, part, f"{live}/{folder}", folder)
            got = consumption.run_usage_by_attempt(spark, live, ws, max_files_per_trigger=1)
    _arrive(spark, events[0], f"{live}/task_events", "task_events")  # a repeated delivery
    got = consumption.run_usage_by_attempt(spark, live, ws)
    want = consumption.run_usage_by_attempt(spark, root, f"{scratch}/ws_once")
    assert rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_sessions_merge_when_late_submissions_arrive(spark):
    scratch = tempfile.mkdtemp(prefix="tracelens-stream-")
    gap = 1_800_000_000
    job = lambda t, j, user="u": (t, None, j, 0, user, None, None, None)
    steps = [
        ([job(10, 1), job(10 + 2 * gap, 2), job(5, 3, "U")], {("u", 10, 10, 1), ("u", 10 + 2 * gap, 10 + 2 * gap, 1), ("U", 5, 5, 1)}),
        ([job(10 + gap, 1), job(10, 1)], {("u", 10, 10 + 2 * gap, 2), ("U", 5, 5, 1)}),
        ([job(11 + 3 * gap, 4)], {("u", 10, 10 + 2 * gap, 2), ("u", 11 + 3 * gap, 11 + 3 * gap, 1), ("U", 5, 5, 1)}),
    ]
    for rows, want in steps:
        spark.createDataFrame(rows, JOB_EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/in/job_events")
        got = sessions.run_submission_sessions(spark, f"{scratch}/in", f"{scratch}/ws")
        assert {tuple(r) for r in got.collect()} == want


def test_overdue_tasks_are_reported_by_the_clock_and_withdrawn_by_late_events(spark):
    scratch = tempfile.mkdtemp(prefix="tracelens-stream-")
    wait = 300_000_000
    event = lambda t, task, kind: (t, None, 1, task, None, kind, None, None, 1, None, None, None, None)
    steps = [
        # The deadline of task 0 has come, but not passed.
        ([event(10, 0, 0), event(10 + wait, 9, 7)], set()),
        # Another task's event moves the clock past it; task 2 is scheduled too late.
        ([event(11 + wait, 9, 8), event(8, 2, 0), event(9 + wait, 2, 1)], {(1, 0, 10, None), (1, 2, 8, 9 + wait)}),
        # Late: task 0 was scheduled in time. Task 3 was submitted early on and ended at once.
        ([event(11, 0, 1), event(9, 3, 0), event(9, 3, 2)], {(1, 2, 8, 9 + wait), (1, 3, 9, None)}),
        ([event(9, 3, 1), event(2**63 - 1, 2, 1)], {(1, 2, 8, 9 + wait)}),
    ]
    for rows, want in steps:
        spark.createDataFrame(rows, TASK_EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/in/task_events")
        got = overdue.run_overdue_tasks(spark, f"{scratch}/in", f"{scratch}/ws")
        assert {tuple(r) for r in got.collect()} == want, rows
    # Each report was made once: one of task 0 and of task 3, each withdrawn once, and one of task 2.
    log = spark.read.parquet(f"{scratch}/ws/reports").groupBy("task_index", "overdue").count().collect()
    assert {tuple(r) for r in log} == {(0, True, 1), (0, False, 1), (2, True, 1), (3, True, 1), (3, False, 1)}


def test_submissions_are_settled_for_all_tasks_at_once(spark):
    event = lambda t, task, kind: (t, None, 1, task, None, kind, None, None, 1, None, None, None, None)
    rows = [event(5, 0, 0), event(5, 0, 1), event(9, 0, 0), event(12, 0, 3), event(12, 0, 1), event(20, 1, 0), event(20, 1, 2), event(30, 2, 8)]
    found = overdue.submissions(overdue.task_histories(spark.createDataFrame(rows + rows, TASK_EVENTS)))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    want = {(1, 0, 5, 5, True, 12), (1, 0, 9, 12, True, 12), (1, 1, 20, None, None, 20), (1, 2, None, None, None, 30)}
    assert {tuple(r) for r in found.collect()} == want and found.count() == 4


def test_samples_find_their_attempts_for_all_tasks_at_once(spark):
    event = lambda t, task, kind, machine: (t, None, 1, task, machine, kind, None, None, 1, None, None, None, None)
    sample = lambda start, end, task, machine: (start, end, 1, task, machine, 1e6, *[None] * 14)
    events = [event(10, 0, 1, 7), event(20, 0, 1, 7), event(30, 0, 4, 7), event(10, 1, 1, None)]
    samples = [sample(10, 12, 0, 7), sample(20, 30, 0, 7), sample(25, 31, 0, 7), sample(20, 21, 0, 8), sample(5, 9, 0, 7), sample(10, 12, 1, 7)]
    both = spark.createDataFrame(events * 2, TASK_EVENTS), spark.createDataFrame(samples * 2, TASK_USAGE)
    found = consumption.attempt_totals(consumption.task_histories(*both))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    # The sample that outlasts the second attempt belongs to the first, which has no end.
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, 1, 2, 8.0, 31), (1, 0, 2, 1, 10.0, 30), (1, 1, 1, 0, 0.0, None)]
