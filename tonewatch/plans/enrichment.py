"""Queries that run sentiment and entity models on posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.text import format_preview
from tonewatch.models import examples, pretrained
from tonewatch.models.callables import PythonClassifier, PythonRecogniser
from tonewatch.operators import model_quality
from tonewatch.operators.enrich import (
    MODEL_INPUT_LIMIT,
    Enricher,
    prepare_inputs,
    recognise,
    with_model_input,
)
from tonewatch.operators.messages import parse_json_messages
from tonewatch.plans.common import (
    create_scratch_table,
    read_stored_posts,
    word_list_classifier,
    word_list_enricher,
    word_list_recogniser,
)
from tonewatch.schemas import ANNOTATION_FIELDS, MESSAGE_KEY
from tonewatch.sources.tables import Tables


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input and a log preview for each non-blank raw message."""
    return _raw_inputs(Tables(spark, data_dir)).select(
        *MESSAGE_KEY,
        "model_input",
        F.length("text").alias("text_length"),
        (F.length("text") > MODEL_INPUT_LIMIT).alias("truncated"),
        format_preview("source", "text").alias("preview"),
    )


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stored posts with the lexicon, including positive and negative match counts."""
    classifier = word_list_classifier(Tables(spark, data_dir))
    return classifier.explain(
        prepare_inputs(read_stored_posts(spark, data_dir, spread=True))
    ).select("record_id", "positive_hits", "negative_hits", "sentiment", "confidence")


def classify_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stored posts with a model that can fail; only failed rows become ``unknown``."""
    classifier = PythonClassifier(examples.load_brittle_classifier)
    labelled = classifier.classify(
        prepare_inputs(read_stored_posts(spark, data_dir, spread=True))
    )
    return labelled.select("record_id", "sentiment", "confidence")


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract gazetteer people, organisations and places, numbered in order per stored post."""
    inputs = with_model_input(read_stored_posts(spark, data_dir, spread=True))
    posts = recognise(inputs, word_list_recogniser(Tables(spark, data_dir)))
    # Spark infers a filter from a non-outer explode, which would run the recogniser twice.
    mentions = posts.select(
        "record_id", F.posexplode_outer("entities").alias("index", "mention")
    )
    return mentions.filter(F.col("index").isNotNull()).select(
        "record_id",
        (F.col("index") + 1).alias("position"),
        F.col("mention.text").alias("entity"),
        "mention.label",
    )


def enrich_custom_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored posts with custom Python sentiment and entity models."""
    enricher = Enricher(
        PythonClassifier(examples.load_excitement_classifier),
        PythonRecogniser(examples.load_capitals_recogniser),
    )
    posts = enricher.enrich(read_stored_posts(spark, data_dir, spread=True))
    return posts.select("record_id", "text", *ANNOTATION_FIELDS)


def pretrained_sentiment_inference(
    spark: SparkSession, data_dir: str, model: PythonClassifier | None = None
) -> DataFrame:
    """Classify the full text of each raw post with ``model`` (default: pretrained transformer).

    The model is loaded on the executors, and the job fails if it cannot be loaded.
    """
    model = model or pretrained.transformer_classifier()
    labelled = model.classify(_raw_inputs(Tables(spark, data_dir), limit=None))
    return labelled.select(*MESSAGE_KEY, "id", "source", "sentiment", "confidence")


def pretrained_entity_recognition(
    spark: SparkSession, data_dir: str, model: PythonRecogniser | None = None
) -> DataFrame:
    """Tag entities in the full text of each raw post with ``model`` (default: pretrained spaCy).

    The model is loaded on the executors, and the job fails if it cannot be loaded.
    """
    model = model or pretrained.spacy_recogniser()
    tagged = recognise(_raw_inputs(Tables(spark, data_dir), limit=None), model)
    return tagged.select(*MESSAGE_KEY, "id", "source", "entities")


def reenrich_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich all stored posts into a new table and flag changed sentiment labels."""
    tables = Tables(spark, data_dir)
    output_table = create_scratch_table(spark, "reenriched-posts")
    posts = tables.read("post_archive", spread=True).withColumn(
        "old_sentiment", F.col("sentiment")
    )
    output_table.replace(word_list_enricher(tables).enrich(posts))
    label_changed = (~F.col("old_sentiment").eqNullSafe(F.col("sentiment"))).alias(
        "changed"
    )
    return output_table.read().select(
        "record_id",
        "old_sentiment",
        "sentiment",
        "confidence",
        "entities",
        label_changed,
    )


def model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sentiment model failures, missing labels and confidence by hour and source."""
    return model_quality.model_health(read_stored_posts(spark, data_dir))


def word_list_agreement(
    spark: SparkSession, data_dir: str, input_limit: int | None = MODEL_INPUT_LIMIT
) -> DataFrame:
    """Measure agreement between lexicon and stored labels by source and confidence bucket.

    Input is truncated to 512 characters by default, matching the model that produced the
    stored labels.
    """
    candidate = Enricher(
        word_list_classifier(Tables(spark, data_dir)), input_limit=input_limit
    )
    return model_quality.model_agreement(
        read_stored_posts(spark, data_dir, spread=True), candidate
    )


def _raw_inputs(tables: Tables, limit: int | None = MODEL_INPUT_LIMIT) -> DataFrame:
    raw_messages = tables.read("raw_messages", spread=True)
    return prepare_inputs(
        parse_json_messages(raw_messages, ["id", "source", "text"]), limit
    )
