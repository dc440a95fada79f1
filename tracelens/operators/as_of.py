"""Looking up values as they stood at a row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import window_of
from tracelens.schemas import DAY_US


def with_latest(
    rows: DataFrame, facts: DataFrame, keys: list[str], row_time: str, fact_time: str, values: list[str], span_us: int = DAY_US
) -> DataFrame:
    """``rows`` with ``values``: each the latest non-null one among the ``facts`` of the same keys
    at or before the row's time, null if there is none.

    Of values at one time the largest counts. Facts without a key or time are left out, rows
    without a time find nothing. Rows and facts are put into one order per key and span of time,
    with the values known before the span in front, so that a key with very many rows is read by
    as many tasks as it has spans. ``rows`` is read twice.
    """
    known = facts.where(F.col(fact_time).isNotNull())
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    known = known.groupBy(*keys, F.col(fact_time).alias("_time")).agg(*[F.max(v).alias(v) for v in values])
    known = known.withColumn("_span", window_of("_time", span_us))
    asked = rows.withColumn("_time", F.col(row_time)).withColumn("_span", window_of(row_time, span_us))

    # What is known at the start of each span in which rows ask for something.
    latest = [F.max(F.when(F.col(v).isNotNull(), F.struct("_time", v))).alias(v) for v in values]
    spans = known.groupBy(*keys, "_span").agg(*latest).withColumn("_asked", F.lit(False))
    spans = spans.unionByName(
        asked.select(*keys, "_span").distinct().withColumn("_asked", F.lit(True)), allowMissingColumns=True
    )
    earlier = Window.partitionBy(*keys).orderBy("_span").rangeBetween(Window.unboundedPreceding, -1)
    carried = spans.select(*keys, "_span", "_asked", *[F.last(v, True).over(earlier)[v].alias(v) for v in values]).where("_asked")

    before, during, after = (F.lit(n).alias("_part") for n in range(3))
    nothing = [F.lit(None).cast(facts.schema[v].dataType).alias(v) for v in values]
    columns = F.struct(*rows.columns).alias("_row")
    together = (
        carried.select(*keys, "_span", F.lit(None).cast("bigint").alias("_time"), before, *values)
        .unionByName(known.select(*keys, "_span", "_time", during, *values))
        .unionByName(asked.select(*keys, "_span", "_time", after, *nothing, columns), allowMissingColumns=True)
    )
    # Carried values come first, and facts before the rows of the same time.
    order = Window.partitionBy(*keys, "_span").orderBy(F.col("_part") > 0, "_time", "_part")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = together.select("_row", "_part", *[F.last(v, True).over(upto).alias(v) for v in values])
    return found.where("_part = 2").select("_row.*", *values)
