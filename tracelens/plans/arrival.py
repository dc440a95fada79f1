"""Late usage samples, judged by the times at which they were delivered, and what they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import seconds, traced_time, window_of
from tracelens.schemas import HOUR_US


def late_usage_samples(usage_deliveries: DataFrame, allowed_lateness_us: int = HOUR_US) -> DataFrame:
    """Samples that end before the watermark at their delivery.

    All samples with one ``delivered_us`` arrive together. The watermark then is the latest end
    seen in earlier collections, less the allowed lateness; the first collection has none.
    Columns: those of the delivery table, and watermark_us.
    """
    traced = usage_deliveries.where(traced_time("end_us", allow_zero=True))
    # One row per collection time, at most one for every 300 seconds of the trace.
    collections = traced.groupBy("delivered_us").agg(F.max("end_us").alias("latest"))
    earlier = Window.orderBy("delivered_us").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = collections.select("delivered_us", (F.max("latest").over(earlier) - allowed_lateness_us).alias("watermark_us"))
    late = traced.join(watermarks, "delivered_us").where(F.col("end_us") < F.col("watermark_us"))
    return late.select(*usage_deliveries.columns, "watermark_us")


def hourly_cpu_by_delivery(usage_deliveries: DataFrame) -> DataFrame:
    """CPU-seconds per machine and hour, in all and as known when the hour was published.

    An hour is published one hour after it ends. A sample belongs to the hour of its start;
    its copies count once, as of the first delivery.
    Columns: machine_id, hour, samples_in_time, cpu_seconds_in_time, cpu_seconds, late_samples.
    """
    counted = usage_deliveries.where(
        F.col("cpu_rate").isNotNull()
        & (F.col("start_us") >= 0)
        & (F.col("end_us") > F.col("start_us"))
        & traced_time("end_us")
    )
    sample = [c for c in usage_deliveries.columns if c != "delivered_us"]
    hour = window_of("start_us", HOUR_US)
    samples = counted.groupBy(*sample).agg(F.min("delivered_us").alias("delivered_us")).select(
        "machine_id",
        hour.alias("hour"),
        (F.col("cpu_rate") * seconds(F.col("end_us") - F.col("start_us"))).alias("cpu_seconds"),
        (F.col("delivered_us") - 2 * HOUR_US <= hour * HOUR_US).alias("in_time"),
    )
    return samples.groupBy("machine_id", "hour").agg(
        F.count_if("in_time").alias("samples_in_time"),
        F.sum(F.when(F.col("in_time"), F.col("cpu_seconds")).otherwise(0.0)).alias("cpu_seconds_in_time"),
        F.sum("cpu_seconds").alias("cpu_seconds"),
        F.count_if(~F.col("in_time")).alias("late_samples"),
    )


def with_restatements(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Published hours beside their restated totals; hours without a restatement stand as published.

    Columns: machine_id, hour, published_cpu_seconds, cpu_seconds, late_samples.
    """
    first = published.select("machine_id", "hour", F.col("cpu_seconds").alias("published_cpu_seconds"))
    return first.join(restated, ["machine_id", "hour"], "full").select(
        "machine_id",
        "hour",
        F.coalesce("published_cpu_seconds", F.lit(0.0)).alias("published_cpu_seconds"),
        F.coalesce("cpu_seconds", "published_cpu_seconds").alias("cpu_seconds"),
        F.coalesce("late_samples", F.lit(0)).alias("late_samples"),
    )
