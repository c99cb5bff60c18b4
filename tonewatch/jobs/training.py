"""Jobs that train models on the archive, holding out its last three days for evaluation.

Each job saves its model and holdout scores to a new folder.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.models.classifiers import (
    LearnedSentiment,
    LearnedTopics,
    sentiment_examples,
    topic_examples,
)
from tonewatch.models.tagger import EntityTagger, precision_and_recall, tagger_examples
from tonewatch.models.training import LearnedModel, Scores, accuracy
from tonewatch.operators.entities import explode_distinct_entities
from tonewatch.schemas import HEADLINES
from tonewatch.sources.files import Location
from tonewatch.sources.scratch import materialize

HOLDOUT_SCORES_FILE = "held-out-scores.json"

_log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """A model's predictions and scores on posts excluded from training."""

    predictions: DataFrame
    scores: Scores


def train_sentiment(posts: DataFrame, folder: Location) -> Evaluation:
    """Train a fast sentiment classifier on the stored labels and evaluate its accuracy."""
    examples = materialize(sentiment_examples(posts), "examples")
    model = LearnedSentiment.fit(examples.filter(~F.col("held_out")))
    predicted = F.col("sentiment").alias("predicted_sentiment")
    predictions = model.classify(examples.filter("held_out")).select(
        "record_id", "stored_sentiment", predicted, "confidence"
    )
    predictions = materialize(predictions, "predictions")
    scores = accuracy(
        predictions, F.col("predicted_sentiment") == F.col("stored_sentiment")
    )
    return _save_model(model, folder, Evaluation(predictions, scores))


def train_entities(posts: DataFrame, folder: Location) -> Evaluation:
    """Train a fast tagger on the stored entities and evaluate its precision and recall."""
    examples = materialize(tagger_examples(posts), "examples")
    model = EntityTagger.fit(examples.filter(~F.col("held_out")))
    held_out = examples.filter("held_out")
    entities = explode_distinct_entities(model.recognise(held_out), "record_id")
    predictions = materialize(
        entities.select("record_id", "entity", "label"), "predictions"
    )
    scores = precision_and_recall(
        predictions, explode_distinct_entities(held_out, "record_id")
    )
    return _save_model(model, folder, Evaluation(predictions, scores))


def train_topics(posts: DataFrame, folder: Location) -> Evaluation:
    """Train a topic classifier on articles, then predict on held-out articles and all stories."""
    examples = materialize(topic_examples(posts), "examples")
    is_article = F.col("source") == HEADLINES
    model = LearnedTopics.fit(examples.filter(is_article & ~F.col("held_out")))
    predictions = model.predict(
        examples.filter(~is_article | F.col("held_out"))
    ).select("record_id", "source", "topic", "predicted_topic")
    scores = accuracy(
        predictions.filter(is_article), F.col("predicted_topic") == F.col("topic")
    )
    return _save_model(model, folder, Evaluation(predictions, scores))


def _save_model(
    model: LearnedModel, folder: Location, evaluation: Evaluation
) -> Evaluation:
    model.save(folder)
    (folder / HOLDOUT_SCORES_FILE).write_json(evaluation.scores)
    _log.info("held-out scores of %s: %s", folder.path, evaluation.scores)
    return evaluation
