"""The corpus operators as jobs over a folder of corpus tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.llm import token_counts, word_bpe
from tracelens.llm.decontamination import find_leaks
from tracelens.llm.exact_dedup import exact_duplicates
from tracelens.llm.license_notices import license_notices
from tracelens.llm.main_text import extract_main_text
from tracelens.llm.near_duplicates import near_duplicates
from tracelens.llm.quality import learn_quality, score_documents
from tracelens.llm.ranked_search import ranked_documents
from tracelens.llm.sharding import Tree, assign_shards
from tracelens.llm.simhash import simhash_components
from tracelens.llm.storage import new_folder, read_corpus
from tracelens.llm.web_archive import read_archive, write_archive

# 24 shards: two regions of three racks with four shards each.
SHARDS = Tree.even(2, 3, 4)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(read_corpus(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document."""
    return assign_shards(read_corpus(spark, root, "documents"), SHARDS)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names."""
    return license_notices(read_corpus(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_corpus(spark, root, "pages"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(read_corpus(spark, root, "documents"))


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, counted within the whole text."""
    docs = read_corpus(spark, root, "documents")
    return token_counts.section_tokens(docs, "doc_id", token_counts.lines(), token_counts.vocabulary())


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_leaks(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return word_bpe.token_digests(read_corpus(spark, root, "documents"), word_bpe.vocabulary())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every web page and describes the records that the archive gives back."""
    folder = new_folder(spark, "web-archive")
    write_archive(read_corpus(spark, root, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones."""
    docs = read_corpus(spark, root, "documents")
    return score_documents(docs, learn_quality(docs, read_corpus(spark, root, "labels")))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and the group of near duplicates of every document."""
    return simhash_components(read_corpus(spark, root, "documents"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that fit each benchmark item best."""
    return ranked_documents(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
