"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes what the one before it kept, written as Parquet and read again, so a lost
executor never costs more than the current stage. Stages return the columns of ``documents``;
the last adds ``token_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.llm import quality, word_bpe
from tracelens.llm.decontamination import without_leaks
from tracelens.llm.exact_dedup import without_exact_duplicates
from tracelens.llm.near_duplicates import without_near_duplicates
from tracelens.llm.storage import read_corpus, stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    return quality.accepted(docs, quality.learn_quality(docs, read_corpus(spark, root, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return without_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return without_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return without_leaks(docs, read_corpus(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds the token ids of each text."""
    return word_bpe.with_token_ids(docs, word_bpe.vocabulary())


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("benchmark leaks", keep_clean),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), "pipeline-" + name.replace(" ", "-"))
    return docs
