"""Typed readers for trace tables stored as Parquet.

A root folder holds one entry per table, either ``<root>/<name>.parquet`` (a file or a
folder) or ``<root>/<name>/`` (a folder of Parquet parts, as written by the CSV ingest).
Tables are always read with their fixed schema, so a file with a drifted schema fails at
read time instead of producing silently different types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.schemas import ALL_TABLES
from tracelens.sources.storage import path_exists


def table_path(spark: SparkSession, root: str, name: str) -> str:
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one trace table with its declared schema."""
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(spark, root, name))


def machine_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_events")


def machine_attributes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_attributes")


def job_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_events")


def task_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_events")


def task_constraints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_constraints")


def task_usage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_usage")


def usage_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usage_deliveries")


def shard_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shard_lines")
