"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import sketches
from tonewatch.operators.messages import valid_posts
from tonewatch.plans.common import (
    create_scratch_table,
    read_stored_messages,
    read_stored_posts,
)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store author sketches per source and day; estimate daily and overall distinct counts."""
    sketch_table = create_scratch_table(spark, "author-sketches")
    sketch_table.replace(
        sketches.build_author_sketches(read_stored_posts(spark, data_dir))
    )
    return sketches.estimate_distinct_authors(sketch_table.read())


def approx_collection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from post creation to ingestion, per source."""
    return sketches.collection_delays(read_stored_posts(spark, data_dir))


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent entities (heavy hitters) in bounded memory."""
    return sketches.frequent_entities(read_stored_posts(spark, data_dir))


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of archived posts and check raw posts using only that filter."""
    filter_table = create_scratch_table(spark, "seen-filter")
    sketches.SeenFilter.of(read_stored_posts(spark, data_dir)).save(filter_table)
    incoming = valid_posts(read_stored_messages(spark, data_dir, "raw_messages"))
    return sketches.SeenFilter.load(filter_table).screen(incoming)
