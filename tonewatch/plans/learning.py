"""Model training, lexicon learning, forecasting and theme discovery on the post archive."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs import training
from tonewatch.models import themes
from tonewatch.models.forecast import forecast_last_day
from tonewatch.models.lexicon import learn_lexicon, with_lexicon_polarity
from tonewatch.plans.common import create_scratch_table, read_stored_posts
from tonewatch.sources.scratch import new_scratch_folder
from tonewatch.sources.tables import Tables


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fast classifier on the stored labels; return its held-out predictions."""
    model_dir = new_scratch_folder(spark, "sentiment-model")
    return training.train_sentiment(
        read_stored_posts(spark, data_dir), model_dir
    ).predictions


def train_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fast tagger on the stored entities; return its held-out predictions."""
    model_dir = new_scratch_folder(spark, "entity-model")
    return training.train_entities(
        read_stored_posts(spark, data_dir), model_dir
    ).predictions


def infer_story_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on news articles and predict the category of stories and held-out articles."""
    model_dir = new_scratch_folder(spark, "topic-model")
    return training.train_topics(
        read_stored_posts(spark, data_dir), model_dir
    ).predictions


def learn_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save a lexicon from the stored labels; compare it with the current lexicon."""
    lexicon = learn_lexicon(read_stored_posts(spark, data_dir))
    create_scratch_table(spark, "learned-lexicon").replace(
        lexicon.select("word", "polarity")
    )
    return with_lexicon_polarity(
        lexicon, Tables(spark, data_dir).read("sentiment_lexicon")
    )


def forecast_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly post counts per source from prior days; include actuals."""
    return forecast_last_day(read_stored_posts(spark, data_dir))


def discover_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes beyond the fixed categories, with their top terms, volume and sentiment."""
    return themes.discover_themes(read_stored_posts(spark, data_dir))
