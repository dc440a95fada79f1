"""Checks of analyses whose result is an estimate, a model or a graph, against brute-force
computations over the same Parquet tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from tracelens import jobs

END = 2**63 - 1


def _con(root):
    con = duckdb.connect()
    for name in ["task_usage", "task_events", "job_events", "machine_events"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_distinct_tasks_within_five_percent(spark, data_dir, dataset):
    root = data_dir / dataset
    got = {r.machine_id: r.distinct_tasks for r in jobs.approx_distinct_tasks_per_machine(spark, str(root)).collect()}
    exact = dict(
        _con(root).execute(
            "SELECT machine_id, count(DISTINCT (job_id, task_index)) FROM task_usage GROUP BY machine_id"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_heavy_jobs_found(spark, data_dir, dataset):
    root = data_dir / dataset
    got = {r.job_id: (r.cpu_seconds, r.share) for r in jobs.approx_top_jobs_by_cpu(spark, str(root)).collect()}
    exact = _con(root).execute(
        """SELECT job_id, sum(cpu_rate * (end_us - start_us) / 1e6) AS s FROM task_usage
           WHERE cpu_rate IS NOT NULL AND start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807
           GROUP BY job_id"""
    ).df()
    exact["share"] = exact["s"] / exact["s"].sum()
    must = set(exact.loc[exact["share"] >= 0.01, "job_id"])
    never = set(exact.loc[exact["share"] < 0.005, "job_id"])
    assert must <= set(got) and not (never & set(got))
    by_job = exact.set_index("job_id")
    for j, (cpu, share) in got.items():
        assert cpu == pytest.approx(by_job.loc[j, "s"], rel=0.01)
        assert share == pytest.approx(by_job.loc[j, "share"], rel=0.01)


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_usage_quantiles_rank_error(spark, data_dir, dataset):
    root = data_dir / dataset
    got = jobs.approx_usage_quantiles_by_class(spark, str(root)).collect()
    values = _con(root).execute(
        """WITH c AS (SELECT job_id, task_index, min(scheduling_class) AS k FROM task_events GROUP BY ALL)
           SELECT c.k, u.cpu_rate FROM task_usage u JOIN c USING (job_id, task_index)
           WHERE c.k IS NOT NULL AND u.cpu_rate IS NOT NULL"""
    ).df()
    assert {r.scheduling_class for r in got} == set(values["k"])
    for r in got:
        v = np.sort(values.loc[values["k"] == r.scheduling_class, "cpu_rate"].to_numpy())
        n = len(v)
        assert r.samples == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            # Some rank of the estimate lies within 0.01 * n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _components(edges: pd.DataFrame, users: list[str]) -> dict[str, str]:
    parent: dict[tuple, tuple] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, l in edges.itertuples(index=False):
        a, b = find(("u", u)), find(("l", l))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups: dict[tuple, list[str]] = {}
    for u in users:
        groups.setdefault(find(("u", u)), []).append(u)
    return {u: min(g) for g in groups.values() for u in g}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_user_families_match_union_find(spark, data_dir, dataset):
    root = data_dir / dataset
    con = _con(root)
    edges = con.execute(
        "SELECT DISTINCT user_name, logical_job_name FROM job_events WHERE user_name IS NOT NULL AND logical_job_name IS NOT NULL"
    ).df()
    users = [r[0] for r in con.execute("SELECT DISTINCT user_name FROM job_events WHERE user_name IS NOT NULL").fetchall()]
    want = _components(edges, users)
    sizes = pd.Series(list(want.values())).value_counts().to_dict()
    got = jobs.user_job_family_components(spark, str(root)).collect()
    assert len(got) == len(users)
    for r in got:
        assert r.family == want[r.user_name]
        assert r.family_users == sizes[r.family]


def test_user_families_on_a_chain(spark):
    # Made-up names: a chain u3 - a - u2 - b - u1 plus a lone user, to force several rounds.
    from pyspark.sql import Row

    from tracelens.plans.families import user_job_family_components

    rows = [("u3", "a"), ("u2", "a"), ("u2", "b"), ("u1", "b"), ("u9", None), ("u5", "c"), (None, "c")]
    df = spark.createDataFrame(
        [Row(user_name=u, logical_job_name=l, job_id=i) for i, (u, l) in enumerate(rows)],
        "user_name string, logical_job_name string, job_id bigint",
    )
    got = {r.user_name: (r.family, r.family_users) for r in user_job_family_components(df).collect()}
    assert got == {"u1": ("u1", 3), "u2": ("u1", 3), "u3": ("u1", 3), "u9": ("u9", 1), "u5": ("u5", 1)}


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_eviction_predictor_quality(spark, data_dir):
    root = data_dir / "sf0.1"
    out = jobs.eviction_predictor(spark, str(root)).toPandas()
    assert (out["job_id"] % 5 == 0).all()
    assert out["p_evict"].between(0, 1).all()
    labels = out["label"].to_numpy()
    if min((labels == 1).sum(), (labels == 0).sum()) >= 100:
        assert _auc(labels, out["p_evict"].to_numpy()) >= 0.65


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_late_samples_lie_behind_earlier_deliveries(spark, data_dir, dataset):
    rows = _con(data_dir / dataset).execute(
        "SELECT delivered_us, start_us, end_us, job_id, task_index, machine_id"
        f" FROM read_parquet('{data_dir / dataset}/usage_deliveries.parquet') ORDER BY delivered_us"
    ).fetchall()
    want, latest, current, waiting = [], None, None, []
    for r in rows:
        if r[0] != current:
            latest = max([latest or 0, *waiting]) if waiting or latest is not None else None
            current, waiting = r[0], []
        if 0 <= r[2] < END:
            waiting.append(r[2])
            if latest is not None and r[2] < latest - 3_600_000_000:
                want.append((*r, latest - 3_600_000_000))
    got = [(r.delivered_us, r.start_us, r.end_us, r.job_id, r.task_index, r.machine_id, r.watermark_us) for r in jobs.late_usage_samples(spark, str(data_dir / dataset)).collect()]
    assert want and sorted(got) == sorted(want)


def test_load_forecast_beats_last_value_on_held_out_windows(spark, data_dir):
    from tracelens.plans.learning import evaluate_load_forecast
    from tracelens.sources import tables

    r = evaluate_load_forecast(tables.task_usage(spark, str(data_dir / "sf0.1"))).first()
    assert r.cells > 1000
    assert r.model_mae < r.last_value_mae and r.model_rmse < r.last_value_rmse


def test_forecast_targets_each_machines_next_window(spark, data_dir):
    root = str(data_dir / "sf0.01")
    got = jobs.machine_load_forecast(spark, root).collect()
    last = dict(
        _con(data_dir / "sf0.01").execute(
            """SELECT machine_id, max((end_us - 1) // 300000000) FROM task_usage
               WHERE cpu_rate IS NOT NULL AND start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807
               GROUP BY machine_id"""
        ).fetchall()
    )
    assert {r.machine_id: r.window_id for r in got} == {m: w + 1 for m, w in last.items()}
    assert all(r.forecast >= 0 for r in got)


def test_capacity_families_group_equal_machines(spark, data_dir):
    rows = jobs.machine_capacity_clusters(spark, str(data_dir / "sf0.01")).toPandas()
    assert rows["machine_id"].is_unique
    families = rows.groupby(["cpus", "memory"])
    assert (rows["family"] == families["machine_id"].transform("min")).all()
    assert (rows["family_machines"] == families["machine_id"].transform("size")).all()


def test_every_kind_of_machine_is_a_family(spark):
    from tracelens.plans.learning import machine_capacity_clusters

    events = [(0, i, 0, "p", (i % 12) / 12, 0.5) for i in range(60)]
    df = spark.createDataFrame(events, "time_us bigint, machine_id bigint, event_type int, platform_id string, cpus double, memory double")
    assert {r.family for r in machine_capacity_clusters(df).collect()} == set(range(12))
