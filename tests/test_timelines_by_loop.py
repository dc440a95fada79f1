"""Machine timelines recomputed with a plain per-machine loop over the rows, as an
independent check of the windowed plans."""

from __future__ import annotations

import math
import random

import pyarrow.parquet as pq
import pytest

from helpers import rows_equal
from tracelens import jobs
from tracelens.schemas import TASK_EVENTS

END = 2**63 - 1


def _timelines(root):
    rows = pq.read_table(f"{root}/machine_events.parquet").to_pylist()
    rows = [r for r in {tuple(sorted(r.items())): r for r in rows}.values() if r["time_us"] != END]
    horizon = max((r["time_us"] for r in rows), default=None)
    rank = {1: 0, 0: 1, 2: 2}
    by_machine = {}
    for r in rows:
        by_machine.setdefault(r["machine_id"], []).append(r)
    outages, lost, up_total = [], 0.0, 0.0
    for m, events in by_machine.items():
        events.sort(key=lambda r: (r["time_us"], rank.get(r["event_type"], 2), (r["cpus"] is not None, r["cpus"] or 0.0)))
        state, cap, segments = None, None, []
        for i, r in enumerate(events):
            if r["event_type"] in (0, 1):
                state = "up" if r["event_type"] == 0 else "down"
            if r["cpus"] is not None:
                cap = r["cpus"]
            end = events[i + 1]["time_us"] if i + 1 < len(events) else horizon
            next_add = next((e["time_us"] for e in events[i + 1 :] if e["event_type"] == 0), None)
            segments.append((r["time_us"], end, state, cap, next_add))
        groups = {}
        for start, end, state, cap, next_add in segments:
            if state == "down" and next_add is not None:
                groups[next_add] = min(groups.get(next_add, start), start)
                if cap is not None:
                    lost += cap * (end - start) / 1e6
            elif state == "up" and cap is not None:
                up_total += cap * (end - start) / 1e6
        outages += [(m, down, up, up - down) for up, down in groups.items() if up - down > 0]
    total = lost + up_total
    return outages, (lost, total, lost / total if total else None)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_outages_and_loss_match_a_plain_loop(spark, data_dir, dataset):
    root = data_dir / dataset
    outages, loss = _timelines(root)
    got = [tuple(r) for r in jobs.machine_outages(spark, str(root)).collect()]
    assert sorted(got) == sorted(outages)
    (lost, total, share), = [tuple(r) for r in jobs.maintenance_loss(spark, str(root)).collect()]
    assert math.isclose(lost, loss[0], rel_tol=1e-9) and math.isclose(total, loss[1], rel_tol=1e-9)
    assert rows_equal([(share,)], [(loss[2],)])


def _attempts(root):
    rows = pq.read_table(f"{root}/task_events.parquet").to_pylist()
    rows = list({tuple(sorted(r.items(), key=lambda kv: kv[0])): r for r in rows}.values())
    by_task = {}
    for r in rows:
        by_task.setdefault((r["job_id"], r["task_index"]), []).append(r)
    out = []
    for (job, task), events in by_task.items():
        events.sort(key=lambda r: (r["time_us"], r["event_type"], r["machine_id"] is not None, r["machine_id"] or 0))
        n, current = 0, None
        for r in events:
            if r["event_type"] == 1:
                if current is not None:
                    out.append(tuple(current))
                n += 1
                current = [job, task, n, r["machine_id"], r["time_us"], None, None]
            elif current is not None and current[5] is None and 2 <= r["event_type"] <= 6:
                current[5], current[6] = r["time_us"], r["event_type"]
        if current is not None:
            out.append(tuple(current))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_attempts_match_a_plain_loop(spark, data_dir, dataset):
    root = data_dir / dataset
    got = [tuple(r) for r in jobs.task_attempts(spark, str(root)).collect()]
    assert sorted(got, key=str) == sorted(_attempts(root), key=str)


def test_machines_shared_against_the_rules_match_all_pairs(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for _ in range(1500):
        job, machine = rng.randrange(12), rng.choice([None, 1, 2, 3])
        apart = int(job % 3 > 0 and rng.random() < 0.3)
        rows.append((rng.randrange(400), None, job, rng.randrange(6), machine, rng.choice([1, 1, 2, 4]), None, 0, 0, 0.1, 0.1, 0.1, apart))
    spark.createDataFrame(rows, TASK_EVENTS).coalesce(1).write.parquet(f"{tmp_path}/task_events.parquet")
    restricted = {r[2] for r in rows if r[-1] == 1}
    attempts = [(j, t, m, s, END if e is None else e) for j, t, _, m, s, e, _ in _attempts(tmp_path) if m is not None and j in restricted]
    tasks = {}
    for a in attempts:
        for b in attempts:
            if a[0] == b[0] and a[2] == b[2] and a[1] != b[1] and max(a[3], b[3]) < min(a[4], b[4]):
                tasks.setdefault((a[0], a[2]), set()).add(a[1])
    got = {(r.job_id, r.machine_id): r.tasks for r in jobs.different_machines_violations(spark, str(tmp_path)).collect()}
    assert tasks and got == {k: len(v) for k, v in tasks.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_task_lifecycles_match_a_plain_loop(spark, data_dir, dataset):
    root = data_dir / dataset
    rows = {tuple(sorted(r.items())): r for r in pq.read_table(f"{root}/task_events.parquet").to_pylist()}.values()
    by_task = {}
    for r in rows:
        by_task.setdefault((r["job_id"], r["task_index"]), []).append(r)
    want = []
    for task, events in by_task.items():
        counts = [sum(r["event_type"] == e for r in events) for e in (0, 1, 2, 3, 5)]
        machines = len({r["machine_id"] for r in events} - {None})
        submitted = min((r["time_us"] for r in events if r["event_type"] == 0), default=None)
        end = max(((r["time_us"], r["event_type"]) for r in events if 2 <= r["event_type"] <= 6), default=(None, None))
        klass = min((r["scheduling_class"] for r in events if r["scheduling_class"] is not None), default=None)
        want.append((*task, *counts, machines, submitted, *end, klass))
    got = [tuple(r) for r in jobs.task_lifecycle(spark, str(root)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _delays(root):
    import numpy as np

    rows = pq.read_table(f"{root}/task_events.parquet").to_pylist()
    rows = list({tuple(sorted(r.items(), key=lambda kv: kv[0])): r for r in rows}.values())
    by_task, klass = {}, {}
    for r in rows:
        key = (r["job_id"], r["task_index"])
        by_task.setdefault(key, []).append(r)
        if r["scheduling_class"] is not None:
            klass[key] = min(klass.get(key, r["scheduling_class"]), r["scheduling_class"])
    per_class = {}
    for key, events in by_task.items():
        if key not in klass:
            continue
        events.sort(key=lambda r: (r["time_us"], r["event_type"], r["machine_id"] is not None, r["machine_id"] or 0))
        for i, r in enumerate(events):
            if r["event_type"] != 0 or not 0 < r["time_us"] < END:
                continue
            delay = None
            for later in events[i + 1 :]:
                if later["event_type"] == 0:
                    break
                if later["event_type"] == 1:
                    delay = (later["time_us"] - r["time_us"]) / 1e6
                    break
            per_class.setdefault(klass[key], []).append(delay)
    out = {}
    for c, delays in per_class.items():
        served = np.array([d for d in delays if d is not None])
        stats = (len(delays), sum(d is None for d in delays))
        if len(served):
            stats += (served.mean(), np.quantile(served, 0.5), np.quantile(served, 0.9))
        else:
            stats += (None, None, None)
        out[c] = stats
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scheduling_delay_matches_a_plain_loop(spark, data_dir, dataset):
    root = data_dir / dataset
    want = _delays(root)
    got = {r[0]: tuple(r[1:]) for r in jobs.scheduling_delay_by_class(spark, str(root)).collect()}
    assert rows_equal([(c, *v) for c, v in got.items()], [(c, *v) for c, v in want.items()], rel=1e-9)


def _history(root):
    rows = pq.read_table(f"{root}/machine_events.parquet").to_pylist()
    rows = [r for r in {tuple(sorted(r.items())): r for r in rows}.values() if r["time_us"] != END]
    rank = {1: 0, 0: 1, 2: 2}
    by_machine = {}
    for r in rows:
        by_machine.setdefault(r["machine_id"], []).append(r)
    out = []
    for m, events in by_machine.items():
        events.sort(key=lambda r: (r["time_us"], rank.get(r["event_type"], 2), (r["cpus"] is not None, r["cpus"] or 0.0)))
        state = cpus = memory = platform = None
        versions = []
        for i, r in enumerate(events):
            if r["event_type"] in (0, 1):
                state = "up" if r["event_type"] == 0 else "down"
            cpus = r["cpus"] if r["cpus"] is not None else cpus
            memory = r["memory"] if r["memory"] is not None else memory
            platform = r["platform_id"] if r["platform_id"] is not None else platform
            if i + 1 == len(events) or events[i + 1]["time_us"] != r["time_us"]:
                versions.append([m, r["time_us"], None, state, cpus, memory, platform])
        for a, b in zip(versions, versions[1:]):
            a[2] = b[1]
        out += [tuple(v) for v in versions]
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_capacity_history_matches_a_plain_loop(spark, data_dir, dataset):
    root = data_dir / dataset
    got = [tuple(r) for r in jobs.machine_capacity_history(spark, str(root)).collect()]
    assert rows_equal(got, _history(root))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_colocation_and_overlap_match_plain_python(spark, data_dir, dataset):
    from collections import Counter, defaultdict

    root = data_dir / dataset
    usage = pq.read_table(f"{root}/task_usage.parquet").to_pylist()
    events = pq.read_table(f"{root}/task_events.parquet").to_pylist()

    placements = {(r["job_id"], r["task_index"], r["machine_id"]) for r in usage}
    per_job = defaultdict(Counter)
    for job, _, machine in placements:
        per_job[job][machine] += 1
    shares = {j: max(c.values()) / sum(c.values()) for j, c in per_job.items() if sum(c.values()) > 1}
    got = {r.job_id: r.share for r in jobs.job_colocation(spark, str(root)).collect()}
    assert got.keys() == shares.keys() and all(math.isclose(got[j], shares[j]) for j in got)

    columns = {"cpu": ("cpu_request", "cpu_rate"), "memory": ("memory_request", "canonical_memory"),
               "disk": ("disk_request", "local_disk_usage")}
    want = {}
    for resource, (req, use) in columns.items():
        values = defaultdict(list)
        for r in usage:
            if r[use] is not None:
                values[(r["job_id"], r["task_index"])].append(r[use])
        means = sorted(((-sum(v) / len(v), k) for k, v in values.items()))[:100]
        consumers = {k for _, k in means}
        requests = sorted((-r[req], r["job_id"], r["task_index"]) for r in events if r[req] is not None)[:100]
        matched = sum((j, t) in consumers for _, j, t in requests)
        want[resource] = (matched, len(consumers))
    got = {r.resource: (r.matched, r.consumers) for r in jobs.request_usage_overlap(spark, str(root)).collect()}
    assert got == want


def test_machine_load_matches_plain_python(spark, data_dir):
    from collections import defaultdict

    root = data_dir / "odd"
    w = 300_000_000
    want = defaultdict(float)
    seen = set()
    for r in pq.read_table(f"{root}/task_usage.parquet").to_pylist():
        s, e = r["start_us"], r["end_us"]
        if r["cpu_rate"] is None or not (0 <= s < e < END):
            continue
        for window in range(s // w, (e - 1) // w + 1):
            overlap = min(e, (window + 1) * w) - max(s, window * w)
            want[(r["machine_id"], window)] += r["cpu_rate"] * overlap / w
            seen.add((r["machine_id"], window))
    got = {
        (r.machine_id, r.window_id): r.load
        for r in jobs.machine_load(spark, str(root)).where("resource = 'cpu'").collect()
    }
    assert got.keys() == seen
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12) for k in got)
