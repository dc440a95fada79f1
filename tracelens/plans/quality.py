"""Data quality of the trace logs: exact repeats and invalid usage samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.schemas import END_OF_TRACE_US, TASK_USAGE, WINDOW_US

_USAGE_DOUBLES = [f.name for f in TASK_USAGE.fields if f.dataType.typeName() == "double"]


def usage_rejection_reason() -> F.Column:
    """The first rule a usage sample breaks, or null when it is valid."""
    sentinel = F.lit(END_OF_TRACE_US)
    start, end = F.col("start_us"), F.col("end_us")
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in _USAGE_DOUBLES])
    return (
        F.when((start < 0) | (end < 0) | (start == sentinel) | (end == sentinel), F.lit("sentinel_time"))
        .when(end <= start, F.lit("empty_interval"))
        .when(end - start > F.lit(WINDOW_US), F.lit("too_long"))
        .when(F.col("cpu_rate").isNull() | F.col("canonical_memory").isNull(), F.lit("missing_usage"))
        .when(negative, F.lit("negative"))
    )


def valid_usage_groups(task_usage: DataFrame) -> DataFrame:
    """Distinct valid samples with ``_copies``, how often each occurs (partial aggregation)."""
    reasoned = task_usage.withColumn("reason", usage_rejection_reason())
    return reasoned.where(F.col("reason").isNull()).groupBy(*task_usage.columns).agg(F.count("*").alias("_copies"))


def classify_usage(task_usage: DataFrame, groups: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Splits samples into (clean, quarantined).

    Clean holds one copy of every distinct valid sample. Quarantined holds every invalid
    sample with its ``reason``, plus the extra copies of repeated valid samples with reason
    'repeat'; together they account for every input row. ``groups`` may pass in
    :func:`valid_usage_groups` already computed (and persisted) by the caller.
    """
    cols = task_usage.columns
    valid = groups if groups is not None else valid_usage_groups(task_usage)
    clean = valid.select(*cols)
    extra = valid.where(F.col("_copies") > 1).select(
        *cols, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy")
    )
    invalid = task_usage.withColumn("reason", usage_rejection_reason()).where(F.col("reason").isNotNull())
    quarantined = invalid.unionByName(extra.select(*cols, F.lit("repeat").alias("reason")))
    return clean, quarantined
