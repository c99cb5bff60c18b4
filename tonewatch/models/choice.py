"""Resolve a model from a spec string, such as a command-line argument.

``pretrained[:NAME]``       the default pretrained model, or one given by name or directory
``list:PATH``               a Parquet word list: (word, polarity) or (name, label)
``learned:PATH``            a model saved by ``jobs.training``
``python:MODULE:FUNCTION``  a model loader function, imported on the workers
"""

import pkgutil
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from tonewatch.models import pretrained
from tonewatch.models.callables import PythonClassifier, PythonRecogniser
from tonewatch.models.classifiers import LearnedSentiment
from tonewatch.models.tagger import EntityTagger
from tonewatch.models.wordlists import GazetteerRecogniser, LexiconClassifier
from tonewatch.operators.enrich import EntityModel, SentimentModel
from tonewatch.sources.files import Location


def sentiment_model(spark: SparkSession, model_spec: str) -> SentimentModel:
    match model_spec.split(":", 1):
        case ["pretrained", *name]:
            return pretrained.transformer_classifier(*name)
        case ["list", path]:
            return LexiconClassifier(spark.read.parquet(path))
        case ["learned", path]:
            return LearnedSentiment.load(Location(spark, path))
        case ["python", loader]:
            return PythonClassifier(partial(_call_by_name, loader))
    raise ValueError(f"unknown sentiment model: {model_spec!r}")


def entity_model(spark: SparkSession, model_spec: str) -> EntityModel | None:
    """Return the entity model for ``model_spec``; ``none`` disables entity recognition."""
    match model_spec.split(":", 1):
        case ["none"]:
            return None
        case ["pretrained", *name]:
            return pretrained.spacy_recogniser(*name)
        case ["list", path]:
            return GazetteerRecogniser(spark.read.parquet(path))
        case ["learned", path]:
            return EntityTagger.load(Location(spark, path))
        case ["python", loader]:
            return PythonRecogniser(partial(_call_by_name, loader))
    raise ValueError(f"unknown entity model: {model_spec!r}")


def _call_by_name(function: str) -> Any:
    return pkgutil.resolve_name(function)()
