"""Shared pieces of the streaming jobs: file-stream sources and the per-batch sink."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelens.schemas import ALL_TABLES
from tracelens.sources.storage import committed_attempt, is_directory, new_attempt_path, read_batches
from tracelens.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads trace table ``name`` under ``root`` as a stream of its Parquet files."""
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single-file table: stream its folder, keeping only that file.
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def batch_writer(path: str, result: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """A ``foreachBatch`` function writing each micro-batch's ``result`` once under ``<path>/batch=<id>``.

    A replayed batch that already has a committed attempt is skipped: Spark replays a
    batch with the same input, so the committed attempt already holds its result.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if committed_attempt(batch.sparkSession, path, batch_id) is None:
            result(batch).write.mode("errorifexists").parquet(new_attempt_path(path, batch_id))

    return write


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, so that it need not fit into memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    earlier = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(name) if earlier is None else spark.conf.set(name, earlier)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Waits until an available-now query has consumed everything, re-raising failures."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame | None:
    """Newest value of every key across the batch folders (later batches win)."""
    log = read_batches(spark, path)
    if log is None:
        return None
    newest = F.max_by(F.struct(*values), F.col("batch"))
    return log.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
