"""Pipeline that filters raw documents and packs them into training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. All stages but the last filter rows and preserve the schema.

The first stage drops null and empty texts, and the third deduplicates rows. Nulls in other
columns, very long texts and extra columns pass through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.llm.decontamination import Decontaminator
from tonewatch.llm.language import LanguageIdentifier
from tonewatch.llm.near_duplicates import NearDuplicateDetector
from tonewatch.llm.packing import pack_documents
from tonewatch.llm.quality import Profile, drop_low_quality
from tonewatch.llm.queries import is_held_out, with_checksums
from tonewatch.llm.rows import ensure_min_parallelism, read_table
from tonewatch.llm.tokenizing import Vocabulary
from tonewatch.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match no language learned from the ``lang`` labels."""
    return LanguageIdentifier.train(docs.filter(~is_held_out())).drop_rejected(
        ensure_min_parallelism(docs)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail a quality rule. Null and empty texts fail the minimum word count."""
    return drop_low_quality(
        ensure_min_parallelism(docs), Profile.measure(docs).cascade()
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id. Null text is treated as empty."""
    return NearDuplicateDetector().deduplicate(ensure_min_parallelism(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that overlap a benchmark item. Null and empty texts never match."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return Decontaminator().drop_contaminated(ensure_min_parallelism(docs), benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize texts and pack the chunks into 2,048-token sequences. Null text yields only EOS."""
    return with_checksums(
        pack_documents(ensure_min_parallelism(docs), Vocabulary.named())
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
