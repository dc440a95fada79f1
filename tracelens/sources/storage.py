"""Where jobs keep their tables, checkpoints and progress.

Jobs write to a shared folder that every executor can reach. Its root is read from the
session: ``spark.tracelens.outputDir`` when set, else a ``tracelens`` folder under the
cluster's ``spark.checkpoint.dir``. Only when neither is set and Spark runs in local mode (a
local run or a test) does the library create a scratch folder of its own and register it
as the checkpoint directory; on a cluster it stops with an error instead.

Tables that a job replaces (a merged log, an upserted dimension) are kept as numbered
versions ``<table>/v=000001``, ... . A version counts once Spark has written its
``_SUCCESS`` marker, so a run that stops part-way leaves the previous version current and
a rerun simply writes the next one. Streaming sinks write every attempt of micro-batch
``n`` to ``<table>/batch=n/attempt=<uuid>`` and skip a batch that already has a committed
attempt; readers take one committed attempt per batch. Nothing is ever deleted or
overwritten, so no run removes files that an earlier run produced.
"""

from __future__ import annotations

import hashlib
import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

OUTPUT_DIR_CONF = "spark.tracelens.outputDir"
_VERSION_DIR = re.compile(r"^v=(\d{6,})$")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set to a scratch folder if unset."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if sc_dir:
        return sc_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        # A folder on this machine would be invisible to the executors.
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tracelens-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using local scratch folder %s", local)
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/tracelens"


# Bumped whenever the layout of job folders changes, so that tables written in an older
# layout are never read as if they had the current one.
LAYOUT = "layout-5"


def job_workspace(spark: SparkSession, job: str, source_root: str) -> str:
    """Folder for one job over one source: stable across runs, so reruns and restarts resume."""
    digest = hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}/{LAYOUT}"


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest committed version of a versioned table, or None."""
    for name in reversed(list_children(spark, table_root)):
        if _VERSION_DIR.match(name) and path_exists(spark, f"{table_root}/{name}/_SUCCESS"):
            return f"{table_root}/{name}"
    return None


def next_version_path(spark: SparkSession, table_root: str) -> str:
    """Path for the next version of a versioned table (never an existing folder)."""
    numbers = [int(m.group(1)) for m in map(_VERSION_DIR.match, list_children(spark, table_root)) if m]
    return f"{table_root}/v={max(numbers, default=0) + 1:06d}"


def write_new_version(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as the next version of a versioned table and returns its path."""
    path = next_version_path(df.sparkSession, table_root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Paths of all committed versions, oldest first."""
    return [
        f"{table_root}/{name}"
        for name in list_children(spark, table_root)
        if _VERSION_DIR.match(name) and path_exists(spark, f"{table_root}/{name}/_SUCCESS")
    ]


def read_all_versions(spark: SparkSession, table_root: str, schema) -> DataFrame | None:
    """Union of every committed version of an append-by-version table (a ``v`` column
    names the version; partition columns of the versions are kept)."""
    paths = committed_versions(spark, table_root)
    if not paths:
        return None
    return spark.read.schema(schema).option("basePath", table_root).parquet(*paths)


def read_latest(spark: SparkSession, table_root: str, schema=None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    path = latest_version(spark, table_root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


_ATTEMPT_DIR = re.compile(r"^attempt=[0-9a-f]{32}$")
_BATCH_DIR = re.compile(r"^batch=(\d+)$")


def committed_attempt(spark: SparkSession, table_root: str, batch_id: int) -> str | None:
    """The first committed attempt folder of one micro-batch, or None."""
    folder = f"{table_root}/batch={batch_id}"
    for name in list_children(spark, folder):
        if _ATTEMPT_DIR.match(name) and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def new_attempt_path(table_root: str, batch_id: int) -> str:
    return f"{table_root}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def read_batches(spark: SparkSession, table_root: str, schema=None) -> DataFrame | None:
    """All micro-batches of a sink table, one committed attempt each, with a ``batch`` column."""
    paths = []
    for name in list_children(spark, table_root):
        m = _BATCH_DIR.match(name)
        if m:
            chosen = committed_attempt(spark, table_root, int(m.group(1)))
            if chosen:
                paths.append(chosen)
    if not paths:
        return None
    reader = spark.read.option("basePath", table_root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths).drop("attempt")
