"""Headerless, unquoted, comma-separated trace shards (plain or gzip).

Two readers are offered. :func:`scan_trace_csv` is Spark's CSV reader with the fixed
schema and quoting switched off: fast and column-pruned; it stops at a malformed value
in a column that is read. :func:`read_trace_csv_strict` reads the shards as text and checks every field
of every line with built-in expressions; a malformed line stops the job through
``raise_error``, so validation needs no separate pass over the data.

A gzip shard cannot be split, so read parallelism equals the number of shards; the
ingest job writes Parquet so that later reads split, prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens.schemas import TRACE_TABLES
from tracelens.sources.shard_lines import field_checks, plain_line


def scan_trace_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of headerless CSV shards: empty field = null, no quoting.

    A malformed value in a column that is read stops the scan.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", "")
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_trace_csv_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed rows of CSV shards; evaluating the result fails on the first malformed line.

    A line is malformed when it has the wrong number of fields or a non-empty field that
    does not parse as its column's type. Empty fields become nulls.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("_file"), F.col("value").alias("_line"))
    # A trailing newline at the end of a shard yields no row, an inner empty line is malformed.
    typed, reason = field_checks(F.col("_line"), schema, required=())
    failure = F.raise_error(
        F.concat(F.lit("malformed line ("), reason, F.lit(") in "), F.col("_file"), F.lit(": "), F.col("_line"))
    )
    # A filter is always evaluated, unlike a projected column nobody reads. Nearly all lines pass
    # one match of the whole line; only the others have their fields checked one by one.
    plain = F.regexp_like("_line", F.lit(plain_line(schema)))
    checked = lines.where(plain | F.when(reason.isNotNull(), failure).isNull())
    return checked.select(*typed)


def ingest_trace(spark: SparkSession, src_root: str, dst_root: str, tables: list[str] | None = None) -> DataFrame:
    """Converts every shard ``<src_root>/<table>/*.csv[.gz]`` of the six trace logs into a
    typed Parquet table ``<dst_root>/<table>/``, failing on any malformed line.

    Returns one row per table: table_name and rows (rows written, read back from the
    written table). Table folders must not exist yet; nothing is overwritten.
    """
    names = tables or list(TRACE_TABLES)
    for name in names:
        typed = read_trace_csv_strict(spark, f"{src_root.rstrip('/')}/{name}/", TRACE_TABLES[name])
        typed.write.mode("errorifexists").parquet(f"{dst_root.rstrip('/')}/{name}")
    counts = [
        spark.read.schema(TRACE_TABLES[n]).parquet(f"{dst_root.rstrip('/')}/{n}").agg(
            F.lit(n).alias("table_name"), F.count("*").alias("rows")
        )
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def scan_job_events(spark: SparkSession, root: str) -> DataFrame:
    """All job-event shards under ``<root>/job_events/``."""
    return scan_trace_csv(spark, f"{root.rstrip('/')}/job_events/", TRACE_TABLES["job_events"])


def scan_machine_attributes(spark: SparkSession, root: str) -> DataFrame:
    """All machine-attribute shards under ``<root>/machine_attributes/``."""
    return scan_trace_csv(spark, f"{root.rstrip('/')}/machine_attributes/", TRACE_TABLES["machine_attributes"])


def scan_machine_events(spark: SparkSession, root: str) -> DataFrame:
    """All machine-event shards under ``<root>/machine_events/``."""
    return scan_trace_csv(spark, f"{root.rstrip('/')}/machine_events/", TRACE_TABLES["machine_events"])


def scan_task_constraints(spark: SparkSession, root: str) -> DataFrame:
    """All task-constraint shards under ``<root>/task_constraints/``."""
    return scan_trace_csv(spark, f"{root.rstrip('/')}/task_constraints/", TRACE_TABLES["task_constraints"])


def scan_task_events(spark: SparkSession, root: str) -> DataFrame:
    """All task-event shards under ``<root>/task_events/``."""
    return scan_trace_csv(spark, f"{root.rstrip('/')}/task_events/", TRACE_TABLES["task_events"])


def scan_task_usage(spark: SparkSession, root: str) -> DataFrame:
    """All usage shards under ``<root>/task_usage/``."""
    return scan_trace_csv(spark, f"{root.rstrip('/')}/task_usage/", TRACE_TABLES["task_usage"])
