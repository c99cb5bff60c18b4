import random
import statistics

from tests.builders import archive, timestamp_at, make_df
from tests.comparing import assert_same_rows
from tonewatch.models.wordlists import LexiconClassifier
from tonewatch.operators.enrich import Enricher
from tonewatch.operators.model_quality import model_agreement, model_health


def test_model_agreement_is_binned_by_candidate_confidence():
    candidate = LexiconClassifier(
        make_df("word string, polarity string", [("bad", "negative")])
    )
    labelled_texts = [
        ("bad", "negative"),
        ("so so", "negative"),
        ("so so", "positive"),
        ("bad", "unknown"),
    ]
    posts = archive(
        *({"text": text, "sentiment": label} for text, label in labelled_texts)
    )
    agreement = model_agreement(posts, Enricher(candidate)).drop("source")
    assert_same_rows(agreement, [(0.5, 2, 1, 0.5), (0.6, 1, 1, 1.0)])
    truncated_input_agreement = model_agreement(
        posts, Enricher(candidate, input_limit=2)
    ).drop("source")
    assert_same_rows(truncated_input_agreement, [(0.5, 3, 1, 1 / 3)])


def test_model_health_excludes_failures_from_confidence_stats():
    failed_post = {"sentiment": "unknown", "confidence": 0.0}
    classified_post = {"sentiment": "positive", "confidence": 0.8}
    posts = archive(
        failed_post,
        {"confidence": 0.1},
        classified_post,
        classified_post,
        failed_post | {"source": "web"},
    )
    assert_same_rows(
        model_health(posts),
        [
            (timestamp_at(0), "youtube", 4, 1, 1, 0.25, 0.8, 0.8),
            (timestamp_at(0), "web", 1, 1, 0, 1.0, None, None),
        ],
    )


def test_median_confidence_is_exact():
    rng = random.Random(0)
    choices = [0.0, 0.5, 0.50001, 0.50002, 0.75, 1.0]
    confidences_by_source = {
        f"source {n}": rng.choices(choices, k=1 + n % 9) for n in range(60)
    }
    posts = [
        {"source": source, "sentiment": "positive", "confidence": value}
        for source, values in confidences_by_source.items()
        for value in values
    ]
    assert_same_rows(
        model_health(archive(*posts)).select("source", "median_confidence"),
        [
            (source, statistics.median(values))
            for source, values in confidences_by_source.items()
        ],
    )
