"""Exact duplicates, found by a stream that remembers every text it has seen.

Each document is first reduced to a short arrival record: the digest of its normalised text,
its id, and where its content lies. A Structured Streaming aggregation folds the arrival
records into keyed state that Spark keeps on disk (RocksDB) and never expires: per digest the
number of copies, the id that stays and the file that holds it. New deliveries only add
arrival records, and the same checkpoint resumes with all earlier digests known.

A digest seen more than once is a hit. For hits alone the full texts are compared, those of
earlier deliveries read back from where they lie, so a digest collision never merges two
different texts. A document that is delivered again is known by its id and counts once.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens.llm.storage import new_folder, stored
from tracelens.sources.storage import path_exists
from tracelens.streaming.common import batch_writer, latest_per_key, run_until_caught_up

# State on disk. Neither log files nor write buffers take megabytes ahead for each partition.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.maintenanceInterval": "10s",  # frees the state of finished queries
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "2",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "2",
}

ARRIVALS = T.StructType(
    [
        T.StructField("digest", T.BinaryType()),
        T.StructField("sha256", T.BinaryType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("location", T.StringType()),
    ]
)


def normalised(text: str = "text") -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _read(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Documents with their normalised content, its digests, and the Parquet file that holds them (else '')."""
    text, file = normalised(), F.input_file_name()
    return docs.select(
        digest(text).alias("digest"),
        sha256(text).alias("sha256"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.when(file.endswith(".parquet"), file).otherwise("").alias("location"),
        text.alias("content"),
    )


def _arrivals(spark: SparkSession, folder: str) -> DataFrame | None:
    """The arrival records delivered so far, or None before the first delivery."""
    path = f"{folder}/arrivals"
    return spark.read.schema(ARRIVALS).parquet(path) if path_exists(spark, path) else None


def _not_in(rows: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    """Rows that no arrival record stands for: one with their text and id or, without an id, their file."""
    if arrivals is None:
        return rows
    place = F.when(F.col("doc_id").isNull(), F.col("location"))
    known = arrivals.select(F.col("sha256").alias("_sha256"), F.col("doc_id").alias("_id"), place.alias("_place")).distinct()
    same = (F.col("sha256") == F.col("_sha256")) & F.col("doc_id").eqNullSafe(F.col("_id")) & place.eqNullSafe(F.col("_place"))
    return rows.join(known, same, "left_anti")


def deliver(docs: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256, lasting: bool = True) -> None:
    """Adds the arrival records of documents that ``folder`` doesn't have yet.

    Later deliveries read texts back from the Parquet files they came from, which must stay in
    place. Texts that came from elsewhere are kept in ``folder``, unless it isn't ``lasting``.
    """
    new = _not_in(_read(docs, digest), _arrivals(docs.sparkSession, folder))
    if lasting:
        new.where("location = ''").select("doc_id", F.col("content").alias("text")).write.mode("append").parquet(f"{folder}/contents")
    new.drop("content").write.mode("append").parquet(f"{folder}/arrivals")


def _read_back(hits: DataFrame, earlier: DataFrame, folder: str, digest: Callable[[Column], Column]) -> DataFrame:
    """The documents of earlier deliveries whose digest is among the hits, from where their texts lie."""
    reader = hits.sparkSession.read.schema("doc_id bigint, text string")
    found = earlier.join(hits, "digest", "left_semi").select("digest", "doc_id", "location").distinct()
    files = [unquote(r.location) for r in found.select("location").distinct().collect() if r.location]
    texts = _read(reader.parquet(f"{folder}/contents"), digest).withColumn("location", F.lit(""))
    if files:
        texts = texts.unionByName(_read(reader.parquet(*files), digest))
    known = found.toDF("_digest", "_id", "_location")
    same = (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("location") == F.col("_location"))
    return texts.join(known, same, "left_semi")


def remember(spark: SparkSession, folder: str) -> DataFrame:
    """Folds arrival records not seen yet into the state and returns the state as a table.

    Columns: digest, copies, keep_id (largest id), location (file that holds that document).
    A stopped run resumes from its checkpoint; each arrival record counts once.
    """
    seen = (
        spark.readStream.schema(ARRIVALS)
        .parquet(f"{folder}/arrivals")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", "location")).alias("kept"))
        .select("digest", "copies", F.col("kept.doc_id").alias("keep_id"), F.col("kept.location").alias("location"))
    )
    earlier = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (
            seen.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/progress")
            .foreachBatch(batch_writer(f"{folder}/state"))
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    run_until_caught_up(query)
    state = latest_per_key(spark, f"{folder}/state", ["digest"], ["copies", "keep_id", "location"])
    if state is None:
        return spark.createDataFrame([], "digest binary, copies bigint, keep_id bigint, location string")
    return state


def exact_duplicates(
    docs: DataFrame, folder: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per document, saying which document of its group of equal texts stays.

    Texts are equal when :func:`normalised` makes them identical; null equals empty. The
    largest ``doc_id`` stays. Rows that repeat a ``doc_id`` with the same text are kept or
    dropped together, and rows without a ``doc_id`` stay only where no copy has one. Extra columns of
    ``docs`` are ignored; an empty table gives an empty result. ``folder`` holds arrival
    records and state (a new one by default).

    With a folder that holds earlier deliveries, the result has their documents too; documents
    delivered again change nothing.

    Returns doc_id, keep_id, group_size, kept, text_sha256, keep_location.
    """
    spark = docs.sparkSession
    lasting = folder is not None
    folder = folder or new_folder(spark, "exact-dedup")
    earlier = _arrivals(spark, folder)
    deliver(docs, folder, digest, lasting)
    # Read from files, the state is an even side of the joins below, which can then split a hot digest.
    state = stored(remember(spark, folder), "exact-dedup-state")
    arrivals = _arrivals(spark, folder)

    # Full texts of the hits, copies combined before the shuffle by grouping on the text itself.
    hits = state.where("copies > 1").select("digest")
    contents = _not_in(_read(docs, digest), earlier)
    if earlier is not None:
        contents = contents.unionByName(_read_back(hits, earlier, folder, digest))
    texts = contents.join(hits, "digest", "left_semi").groupBy("content").agg(F.min("digest").alias("digest"))
    collided = texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")

    if collided.isEmpty():
        return _decided(arrivals.select("digest", "doc_id", "sha256").join(state, "digest"))
    # Different texts under one digest are grouped by their full text instead.
    sure = arrivals.join(collided, "digest", "left_anti").select("digest", "doc_id", "sha256")
    mixed = contents.join(collided, "digest", "left_semi")
    groups = mixed.groupBy("content").agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", "location")).alias("k"))
    groups = groups.select("content", "copies", F.col("k.doc_id").alias("keep_id"), F.col("k.location").alias("location"))
    rows = mixed.select("doc_id", "content", "sha256")
    return _decided(sure.join(state, "digest")).unionByName(_decided(rows.join(groups, "content")))


def _decided(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        F.col("location").alias("keep_location"),
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of equal texts.

    Rows without a ``doc_id`` stay, and of rows that repeat both id and text one stays. Rows
    that share an id but not the text are judged each by its own text.
    """
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id", F.col("text_sha256").alias("_sha256"))
    known = docs.withColumn("_sha256", F.lower(F.hex(sha256(normalised()))))
    return known.join(dropped, ["doc_id", "_sha256"], "left_anti").dropDuplicates(["doc_id", "_sha256"]).select(docs.columns)
