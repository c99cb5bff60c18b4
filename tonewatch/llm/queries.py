"""Predefined queries that run each operator with default settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.llm import quality
from tonewatch.llm.decontamination import Decontaminator
from tonewatch.llm.html_extraction import extract_main_text
from tonewatch.llm.language import LanguageIdentifier
from tonewatch.llm.near_duplicates import NearDuplicateDetector
from tonewatch.llm.packing import pack_documents
from tonewatch.llm.rows import ensure_min_parallelism, read_table
from tonewatch.llm.token_store import TokenStore
from tonewatch.llm.tokenizing import Vocabulary
from tonewatch.llm.urls import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    apply_rules,
    filter_urls,
)
from tonewatch.sources.scratch import new_scratch_folder

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training, excluding null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    identifier = LanguageIdentifier.train(docs.filter(~is_held_out()))
    return identifier.identify(ensure_min_parallelism(docs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base checks, and the cascade result."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.Profile.measure(docs).cascade()
    results = quality.evaluate_quality(
        ensure_min_parallelism(docs), rules, quality.COUNT_COLUMNS
    )
    too_short = F.col("n_words") < quality.MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (too_short | repetitive).alias("base_failed")
    return results.select("doc_id", *quality.COUNT_COLUMNS, base_failed, "kept")


def pack_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = ensure_min_parallelism(read_table(spark, data_dir, "documents"))
    return with_checksums(pack_documents(docs, Vocabulary.named())).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def build_and_summarise_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs, new_scratch_folder(spark, "tokens").path, Vocabulary.named()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return NearDuplicateDetector().classes(
        ensure_min_parallelism(read_table(spark, data_dir, "documents"))
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark and how many items it matches."""
    docs = ensure_min_parallelism(read_table(spark, data_dir, "documents"))
    return Decontaminator().report(docs, read_table(spark, data_dir, "benchmark"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        ensure_min_parallelism(read_table(spark, data_dir, "pages"))
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a classifier trained on the matches."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(
        pages, URL_RULES, UrlClassifier.train(apply_rules(pages, URL_RULES))
    )
