"""Enrichment of posts with sentiment and named entities."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.json import with_parsed_json, upsert_json_fields
from tonewatch.functions.text import has_content
from tonewatch.schemas import ANNOTATION_FIELDS

# Maximum input characters for the pretrained models. Stored and published text is not truncated.
MODEL_INPUT_LIMIT = 512

# Entity labels to keep: people, organisations and places.
ALLOWED_ENTITY_LABELS = ("PERSON", "ORG", "GPE")


class SentimentModel(Protocol):
    def classify(self, inputs: DataFrame) -> DataFrame:
        """Set ``sentiment`` and ``confidence`` from ``model_input``, keeping rows and columns."""


class EntityModel(Protocol):
    def recognise(self, inputs: DataFrame) -> DataFrame:
        """Set ``entities`` from ``model_input``, in text order, keeping rows and columns."""


def with_model_input(
    posts: DataFrame, limit: int | None = MODEL_INPUT_LIMIT
) -> DataFrame:
    """Add ``model_input``: the text truncated to ``limit`` characters, or the full text if None."""
    text = F.col("text") if limit is None else F.substring("text", 1, limit)
    return posts.withColumn("model_input", text)


def prepare_inputs(
    posts: DataFrame, limit: int | None = MODEL_INPUT_LIMIT
) -> DataFrame:
    """Add ``model_input`` and drop posts where it is blank before inference."""
    return with_model_input(posts, limit).filter(has_content(F.col("model_input")))


def recognise(
    inputs: DataFrame,
    model: EntityModel,
    labels: Collection[str] = ALLOWED_ENTITY_LABELS,
) -> DataFrame:
    """Run an entity model and filter its mentions to ``labels``, preserving duplicates."""
    allowed_mentions = F.filter(
        "entities", lambda mention: mention["label"].isin(*labels)
    )
    return model.recognise(inputs).withColumn("entities", allowed_mentions)


@dataclass(frozen=True)
class Enricher:
    """Applies sentiment and entity models. Without an entity model, ``entities`` is null."""

    sentiment_model: SentimentModel
    entity_model: EntityModel | None = None
    input_limit: int | None = MODEL_INPUT_LIMIT
    labels: Collection[str] = ALLOWED_ENTITY_LABELS

    def enrich(self, posts: DataFrame) -> DataFrame:
        """Drop blank posts and annotate the rest. Only the ``text`` column is required.

        Existing annotations are overwritten and all other columns pass through.
        """
        labelled = self.sentiment_model.classify(
            prepare_inputs(posts, self.input_limit)
        )
        if self.entity_model is None:
            null_entities = F.lit(None).cast(ANNOTATION_FIELDS["entities"])
            annotated = labelled.withColumn("entities", null_entities)
        else:
            annotated = recognise(labelled, self.entity_model, self.labels)
        return annotated.withColumn("enriched", F.lit(True)).drop("model_input")

    def enrich_messages(self, messages: DataFrame) -> DataFrame:
        """Upsert annotations into each message's JSON ``value``, preserving its other keys."""
        parsed = with_parsed_json(messages, "_body", F.col("value"), "text string")
        posts = self.enrich(parsed.select(*messages.columns, "_body.text"))
        annotated = upsert_json_fields(posts, "value", list(ANNOTATION_FIELDS))
        return annotated.select(*messages.columns)
