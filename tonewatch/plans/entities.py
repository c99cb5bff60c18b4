"""Queries that analyse the named entities in stored posts."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import entities
from tonewatch.operators.comentions import MentionNetwork
from tonewatch.plans.common import read_stored_posts


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mention counts and sentiment for each person, organisation and place."""
    return entities.entity_sentiment(read_stored_posts(spark, data_dir))


def leading_entities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned entities per day and label, with their share of voice."""
    return entities.top_daily_entities(read_stored_posts(spark, data_dir))


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an entity's mentions spike relative to the previous week."""
    return entities.trending_entities(read_stored_posts(spark, data_dir))


def entity_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-mentioned entity pairs with their Jaccard similarity and sentiment."""
    return MentionNetwork.of(read_stored_posts(spark, data_dir)).comentions()


def entity_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each entity in the co-mention graph."""
    return MentionNetwork.of(read_stored_posts(spark, data_dir)).influence()


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities into storylines: connected components over strong co-mention edges."""
    return MentionNetwork.of(read_stored_posts(spark, data_dir)).clusters()
