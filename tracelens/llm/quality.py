"""Quality scores for whole texts from a byte network trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.quality_model import ByteNetwork, train

ACCEPT = 0.7


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, so that scores can be judged on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> ByteNetwork:
    """Trains on the whole texts of at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Held-out
    documents and rows without an id or a label are left out. Without labelled rows every text
    scores one half.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows ids: small enough for every executor.
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").collect()
    found.sort(key=lambda r: (r.doc_id, r.text))
    return train([r.text.encode() for r in found], np.array([r.quality for r in found]))


def quality_score(model: ByteNetwork, text: str = "text") -> Column:
    """The model's probability that a whole text is good; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([(t or "").encode() for t in texts]))

    return score(F.col(text))


def score_documents(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) for every row of ``docs``.

    Null texts are scored as empty ones and repeated rows each; rows without an id aren't held out.
    An empty table gives an empty result; extra columns are ignored.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def accepted(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """The rows of ``docs`` that the model accepts."""
    return docs.where(quality_score(model) >= ACCEPT)
