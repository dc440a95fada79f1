"""Do the tasks that request the most also use the most? (CPU, memory and disk)

Rankings are bounded top-k plans: the three resources are unpivoted into one column and
ranked with ``row_number() <= k`` per resource, which Spark executes as a per-partition
group limit before a tiny shuffle. Overlaps are semi joins between two k-row tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.columns import verdict
from tracelens.operators.quantiles import exact_quantiles
from tracelens.operators.topk import top_k_per_group
from tracelens.schemas import RESOURCES, TASK_KEY
from tracelens.sources.storage import checkpoint_root


def _unpivot(df: DataFrame, columns: dict[str, str], value: str, keep: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(r).alias("resource"), F.col(c).alias(value)) for r, c in columns.items()])
    return df.select(*keep, F.inline(pairs)).where(F.col(value).isNotNull())


def _ranked(df: DataFrame, value: str, k: int) -> DataFrame:
    order = [F.col(value).desc(), F.col("job_id").asc(), F.col("task_index").asc()]
    return top_k_per_group(df, ["resource"], order, k)


def top_requests(task_events: DataFrame, k: int = 100) -> DataFrame:
    """Per resource, the ``k`` task-event rows with the largest non-null request.

    Rows, not tasks, are ranked, so one task can fill several slots.
    Columns: resource, rank, job_id, task_index, request.
    """
    requests = _unpivot(task_events, {r: req for r, (req, _) in RESOURCES.items()}, "request", list(TASK_KEY))
    return _ranked(requests, "request", k).select("resource", "rank", *TASK_KEY, "request")


def mean_usage_per_task(task_usage: DataFrame) -> DataFrame:
    """Plain mean of each usage column per task (null values skipped, samples unweighted)."""
    return task_usage.groupBy(*TASK_KEY).agg(
        *[F.avg(use).alias(resource) for resource, (_, use) in RESOURCES.items()]
    )


def top_consumers(task_usage: DataFrame, k: int = 100) -> DataFrame:
    """Per resource, the ``k`` tasks with the largest mean usage over their samples.

    Columns: resource, rank, job_id, task_index, mean_usage.
    """
    means = _unpivot(mean_usage_per_task(task_usage), {r: r for r in RESOURCES}, "mean_usage", list(TASK_KEY))
    return _ranked(means, "mean_usage", k).select("resource", "rank", *TASK_KEY, "mean_usage")


def top_task_requests(task_events: DataFrame, k: int = 100) -> DataFrame:
    """Per resource, the ``k`` tasks with the largest request, each task ranked once by its maximum."""
    per_task = task_events.groupBy(*TASK_KEY).agg(
        *[F.max(req).alias(resource) for resource, (req, _) in RESOURCES.items()]
    )
    requests = _unpivot(per_task, {r: r for r in RESOURCES}, "request", list(TASK_KEY))
    return _ranked(requests, "request", k).select("resource", "rank", *TASK_KEY, "request")


def _overlap(requesters: DataFrame, consumers: DataFrame) -> DataFrame:
    spark = requesters.sparkSession
    names = spark.createDataFrame([(r,) for r in RESOURCES], "resource string")
    # Both sides hold at most k rows per resource.
    matched = (
        requesters.join(F.broadcast(consumers.select("resource", *TASK_KEY)), ["resource", *TASK_KEY], "left_semi")
        .groupBy("resource")
        .agg(F.count("*").alias("matched"))
    )
    n_consumers = consumers.groupBy("resource").agg(F.count("*").alias("consumers"))
    out = (
        F.broadcast(names)
        .join(matched, "resource", "left")
        .join(n_consumers, "resource", "left")
        .select(
            "resource",
            F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
            F.coalesce("consumers", F.lit(0)).cast("bigint").alias("consumers"),
        )
    )
    coverage = F.try_divide(F.col("matched"), F.col("consumers"))
    return out.select("resource", "matched", "consumers", coverage.alias("coverage"), verdict(coverage).alias("verdict"))


def request_usage_overlap(task_events: DataFrame, task_usage: DataFrame, k: int = 100) -> DataFrame:
    """Per resource: top request rows whose task is a top consumer, over the number of consumers.

    Repeated request rows of one task each count, so coverage can exceed 1; the report's
    q6 figures use this form, :func:`request_usage_overlap_distinct` ranks tasks instead.
    Columns: resource, matched, consumers, coverage, verdict.
    """
    return _overlap(top_requests(task_events, k), top_consumers(task_usage, k))


def request_usage_overlap_distinct(task_events: DataFrame, task_usage: DataFrame, k: int = 100) -> DataFrame:
    """As :func:`request_usage_overlap` with each task ranked once by its largest request."""
    return _overlap(top_task_requests(task_events, k), top_consumers(task_usage, k))


def job_templates(job_events: DataFrame) -> DataFrame:
    """Each job's template: the logical name of its earliest row that has one, ties to the smallest."""
    named = job_events.where(F.col("logical_job_name").isNotNull())
    first = named.groupBy("job_id").agg(F.min(F.struct("time_us", "logical_job_name")).alias("_n"))
    return first.select("job_id", F.col("_n.logical_job_name").alias("logical_job_name"))


def suggested_requests_by_template(
    job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame, quantile: float = 0.95
) -> DataFrame:
    """Requests that would have covered the peak usage of most tasks of each job template.

    A task counts with its largest request and largest usage of a resource, where it has both.
    The suggestion is the ``quantile`` of the peaks, linearly interpolated.
    Columns: resource, logical_job_name, tasks, mean_request, suggested, ratio.
    """
    requested = task_events.groupBy(*TASK_KEY).agg(*[F.max(req).alias(f"{r}_request") for r, (req, _) in RESOURCES.items()])
    used = task_usage.groupBy(*TASK_KEY).agg(*[F.max(use).alias(f"{r}_peak") for r, (_, use) in RESOURCES.items()])
    values = F.array(
        *[F.struct(F.lit(r).alias("resource"), F.col(f"{r}_request").alias("request"), F.col(f"{r}_peak").alias("peak")) for r in RESOURCES]
    )
    tasks = requested.join(used, list(TASK_KEY)).join(job_templates(job_events), "job_id")
    rows = tasks.select("logical_job_name", F.inline(values)).where("request is not null and peak is not null")
    # Means and quantiles both start from these rows, one per task and resource.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    template = ["resource", "logical_job_name"]
    means = rows.groupBy(*template).agg(F.count("*").alias("tasks"), F.avg("request").alias("mean_request"))
    peaks = exact_quantiles(rows, template, "peak", [quantile]).select(*template, F.col("value").alias("suggested"))
    return means.join(peaks, template).select(
        *template, "tasks", "mean_request", "suggested", F.try_divide("suggested", "mean_request").alias("ratio")
    )
