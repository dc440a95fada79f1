"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracelens.sources.storage import checkpoint_root
from tracelens.sources.tables import table_path


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads corpus table ``name`` under ``root``."""
    return spark.read.parquet(table_path(spark, root, name))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path not used before, in the folder that the whole cluster shares."""
    return f"{checkpoint_root(spark)}/tracelens-llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back: later steps start from the files,
    so they neither recompute it nor depend on an executor that may be lost."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
