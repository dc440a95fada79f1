"""Jobs whose purpose includes writing a table leave that table where the next run and other
readers find it."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from tracelens import jobs
from tracelens.sources import storage


def _folder(spark, job, root, table):
    return storage.latest_version(spark, f"{storage.job_workspace(spark, job, root)}/{table}")


def test_rollup_is_partitioned_by_day(spark, data_dir):
    root = str(data_dir / "sf0.01")
    out = jobs.usage_rollup_hourly(spark, root)
    version = _folder(spark, "usage_rollup_hourly", root, "rollup")
    days = [n for n in storage.list_children(spark, version) if n.startswith("day=")]
    assert days and len(days) == out.select((out.hour / 24).cast("int")).distinct().count()


def test_eviction_model_is_saved_and_loads(spark, data_dir):
    root = str(data_dir / "sf0.01")
    scored = jobs.eviction_predictor(spark, root).count()
    models = f"{storage.job_workspace(spark, 'eviction_predictor', root)}/model"
    newest = storage.list_children(spark, models)[-1]
    model = PipelineModel.load(f"{models}/{newest}")
    assert scored > 0 and len(model.stages) == 1


def test_report_and_history_are_written(spark, data_dir):
    root = str(data_dir / "sf0.001")
    report = {r.question for r in jobs.trace_questions_report(spark, root).collect()}
    assert report == {"q4", "q5", "q6_cpu", "q6_memory", "q6_disk"}
    assert _folder(spark, "trace_questions_report", root, "report") is not None
    history = jobs.machine_capacity_history(spark, root)
    assert history.count() == spark.read.parquet(_folder(spark, "machine_capacity_history", root, "history")).count()


def test_reruns_add_versions_and_never_overwrite(spark, data_dir):
    root = str(data_dir / "sf0.001")
    jobs.machine_inventory_latest(spark, root).collect()
    first = _folder(spark, "machine_inventory_latest", root, "inventory")
    again = sorted((tuple(r) for r in jobs.machine_inventory_latest(spark, root).collect()), key=str)
    second = _folder(spark, "machine_inventory_latest", root, "inventory")
    assert first != second and storage.path_exists(spark, first + "/_SUCCESS")
    columns = ["machine_id", "state", "cpus", "memory", "platform_id", "last_event_us"]
    assert again == sorted((tuple(r) for r in spark.read.parquet(first).select(*columns).collect()), key=str)


def test_printed_answers_follow_the_analyses(spark, data_dir):
    root = str(data_dir / "sf0.01")
    rows = jobs.trace_answers_printout(spark, root).collect()
    assert [(r.question, r.line) for r in rows] == sorted((r.question, r.line) for r in rows)
    lines = lambda q: [r for r in rows if r.question == q]
    capacities = sorted((r.cpus, r.machines) for r in jobs.machine_cpu_distribution(spark, root).collect())
    assert [(r.percent, r.amount) for r in lines("q1")] == [(round(c * 100), n) for c, n in capacities]
    classes = sorted((r.scheduling_class, r.jobs) for r in jobs.jobs_per_class(spark, root).collect())
    assert [(r.scheduling_class, r.amount) for r in lines("q3_jobs")] == classes
    for answer in jobs.trace_questions_report(spark, root).collect():
        (line,) = lines(answer.question)
        assert line.verdict == answer.verdict
        assert line.percent is None if answer.value is None else abs(line.percent - answer.value * 100) <= 0.0051
