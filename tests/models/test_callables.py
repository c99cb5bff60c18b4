import os
import sys
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from tests.builders import mentions, make_text_df
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_column,
)
from tonewatch.models import examples, pretrained
from tonewatch.models.callables import PythonClassifier, PythonRecogniser
from tonewatch.models.choice import entity_model, sentiment_model
from tonewatch.models.examples import Document, Span
from tonewatch.operators.enrich import Enricher
from tonewatch.session import configured


def make_model_inputs(*values: str):
    return make_text_df(*values, column="model_input").coalesce(1)


def test_enriches_post_with_custom_models():
    spans = [Span("Ann", "PERSON"), Span("the Alps", "LOC"), Span("Acme", "ORG")]
    enricher = Enricher(
        PythonClassifier(
            lambda: lambda text: [{"label": "POSITIVE", "score": 0.912345}]
        ),
        PythonRecogniser(lambda: lambda text: Document(spans)),
    )
    expected_entities = [*mentions("Ann", label="PERSON"), *mentions("Acme")]
    enriched_df = enricher.enrich(make_text_df("hello", "  "))
    assert collect_rows(enriched_df) == [
        (0, "hello", "positive", 0.9123, expected_entities, True)
    ]


def test_inference_errors_are_isolated_per_post():
    expected = [
        ("ab", "positive", 0.502),
        ("é", "unknown", 0.0),
        ("<", "unknown", 0.0),
        ("?", "neutral", 0.0),
        ("a" * 32, "positive", 0.5312),
    ]
    classifier = PythonClassifier(examples.load_brittle_classifier)
    assert_same_rows(
        classifier.classify(make_model_inputs(*(row[0] for row in expected))).drop("n"),
        expected,
    )


def test_failed_batch_is_retried_per_text():
    def model(inputs):
        batch = [inputs] if isinstance(inputs, str) else inputs
        if "poison" in batch:
            raise ValueError("cannot read this")
        return [{"label": f"ONE OF {len(batch)}", "score": 1}] * len(batch)

    classifier = PythonClassifier(lambda: model, batch_size=2)
    labelled_df = classifier.classify(make_model_inputs("a", "b", "c", "poison"))
    assert collect_column(labelled_df, "sentiment") == [
        "one of 2",
        "one of 2",
        "one of 1",
        "unknown",
    ]


def test_model_load_error_fails_job():
    def load():
        raise OSError("weights are missing")

    with pytest.raises(PythonException, match="weights are missing"):
        PythonClassifier(load).classify(make_model_inputs("a")).collect()


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    log_path = tmp_path / "loads"

    def load():
        with log_path.open("a") as log:
            print(os.getpid(), file=log)
        return lambda text: [{"label": str(os.getpid())}]

    labelled_df = PythonClassifier(load).classify(
        make_model_inputs(*"abcdefgh" * 5).repartition(12)
    )
    assert not log_path.exists()
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        worker_pids = set(collect_column(labelled_df, "sentiment"))
    assert sorted(log_path.read_text().split()) == sorted(worker_pids)


def test_filter_on_label_does_not_reevaluate_udf():
    labelled_df = PythonClassifier(examples.load_brittle_classifier).classify(
        make_model_inputs("a")
    )
    assert (
        get_physical_plan(labelled_df.filter("sentiment = 'positive'")).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_entity_errors_fail_job_unless_tolerated():
    def model(text):
        return {"named": Document([Span("Acme", "ORG")]), "bare": object()}[text]

    posts_df = make_model_inputs("named", "bare", "poison")
    tolerant_recogniser = PythonRecogniser(lambda: model, tolerate_errors=True)
    assert collect_column(tolerant_recogniser.recognise(posts_df), "entities") == [
        mentions("Acme"),
        [],
        [],
    ]
    with pytest.raises(PythonException, match="poison"):
        PythonRecogniser(lambda: model).recognise(posts_df).collect()


def test_model_with_pipe_method_receives_batches():
    def pipe(batch):
        return (Document([Span(str(len(batch)), "ORG")]) for _ in batch)

    tagged_df = PythonRecogniser(lambda: SimpleNamespace(pipe=pipe)).recognise(
        make_model_inputs("a", "b")
    )
    assert collect_column(tagged_df, "entities") == [mentions("2")] * 2


def test_loads_pretrained_models_by_name(monkeypatch):
    # Stub transformers and spaCy so that neither needs to be installed.
    transformers = SimpleNamespace(
        pipeline=lambda task, model, **options: (task, model)
    )
    monkeypatch.setitem(sys.modules, "transformers", transformers)
    monkeypatch.setitem(sys.modules, "spacy", SimpleNamespace(load=str.upper))
    assert pretrained.load_transformer("a-model", 8).pipeline == (
        "text-classification",
        "a-model",
    )
    assert pretrained.load_spacy("a-model") == "A-MODEL"


def test_resolves_models_from_spec_strings(spark):
    classifier = sentiment_model(
        spark, "python:tonewatch.models.examples:load_excitement_classifier"
    )
    assert collect_column(
        classifier.classify(make_model_inputs("yes!")), "sentiment"
    ) == ["excited"]
    assert isinstance(entity_model(spark, "pretrained"), PythonRecogniser)
    assert entity_model(spark, "none") is None
    with pytest.raises(ValueError, match="unknown sentiment model"):
        sentiment_model(spark, "list")
