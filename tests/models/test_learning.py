import random

import pytest
from pyspark.sql import functions as F

from tests.builders import archive, timestamp_at, mentions, make_text_df
from tests.comparing import assert_same_rows, collect_rows, collect_column
from tonewatch.jobs.training import (
    HOLDOUT_SCORES_FILE,
    train_entities,
    train_sentiment,
    train_topics,
)
from tonewatch.models.choice import entity_model, sentiment_model
from tonewatch.models.forecast import forecast_last_day
from tonewatch.models.lexicon import learn_lexicon
from tonewatch.models.themes import discover_themes
from tonewatch.sources.tables import Tables

RECENT = {"ingest_ts": timestamp_at(days=9)}


@pytest.fixture
def stored(spark, data_dir):
    return Tables(spark, data_dir).read("post_archive")


def test_sentiment_classifier_beats_majority_baseline_and_can_be_loaded(
    spark, stored, folder
):
    predictions_df, scores = train_sentiment(stored, folder)
    (positive_rate,) = predictions_df.agg(
        F.expr("avg(int(stored_sentiment = 'positive'))")
    ).first()
    assert scores["accuracy"] >= max(positive_rate, 1 - positive_rate) + 0.1
    assert predictions_df.filter("confidence NOT BETWEEN 0.5 AND 1").isEmpty()
    assert (folder / HOLDOUT_SCORES_FILE).read_json() == scores

    input_df = make_text_df("wonderful", "terrible", column="model_input")
    labelled_df = sentiment_model(spark, f"learned:{folder.path}").classify(input_df)
    assert collect_column(labelled_df, "sentiment") == ["positive", "negative"]


def test_training_excludes_holdout_labels_and_later_duplicates(folder):
    training_posts = [
        {"text": "fine", "sentiment": "positive"},
        {"text": "not fine", "sentiment": "negative"},
    ]
    mislabelled = {"text": "fine", "sentiment": "negative"}
    duplicates = [mislabelled | {"id": "0", "ingest_ts": timestamp_at(1)}] * 9
    posts_df = archive(
        *training_posts,
        *duplicates,
        *[mislabelled | RECENT] * 9,
        {"sentiment": "positive"} | RECENT,
    )
    assert train_sentiment(posts_df, folder).scores == {"examples": 9, "accuracy": 0.0}


def test_tagger_meets_f1_threshold_and_can_be_loaded(spark, stored, folder):
    predictions_df, scores = train_entities(stored, folder)
    assert scores["f1"] >= 0.6
    assert (
        predictions_df.join(stored, "record_id")
        .filter("NOT contains(text, entity)")
        .isEmpty()
    )

    input_df = make_text_df(
        "My robot from Qwyxly Holdings has been fine.", "", column="model_input"
    )
    tagged_df = entity_model(spark, f"learned:{folder.path}").recognise(input_df)
    assert collect_column(tagged_df, "entities") == [mentions("Qwyxly Holdings"), []]


def test_tagger_finds_entities_of_any_length_and_case(folder):
    names = ["Federal Reserve Bank of New York", "U.S.A.", "eShop"]
    templates = [
        "We hear that {} has news.",
        "Ask {} today.",
        "It is all up to {} now.",
    ]
    posts = [
        {"text": template.format(name), "entities": mentions(name)}
        for template in templates
        for name in names
    ]
    holdout_post = {
        "text": "Both {} and {} said so, and {} did too.".format(*names),
        "entities": [],
    }
    predictions_df, _ = train_entities(
        archive(*posts * 20, holdout_post | RECENT), folder
    )
    assert_same_rows(
        predictions_df.select("entity", "label"), [(name, "ORG") for name in names]
    )


def test_topic_classifier_meets_holdout_accuracy_threshold(stored, folder):
    predictions_df, scores = train_topics(stored, folder)
    assert scores["accuracy"] >= 0.7
    assert predictions_df.filter("predicted_topic IS NULL").isEmpty()


@pytest.mark.parametrize("topic", ["health", None])
def test_story_topic_defaults_to_only_training_label_or_null(folder, topic):
    article = {"source": "newsapi", "topic": topic, "text": "clinic"}
    story = {"source": "hackernews"} | RECENT
    posts_df = archive(article, story | {"text": ""}, story | {"text": None})
    assert collect_rows(train_topics(posts_df, folder).predictions) == [
        (1, "hackernews", None, topic)
    ]


def test_lexicon_counts_each_word_once_per_post():
    posts_df = archive(
        {"text": "Great great film", "sentiment": "positive"},
        {"text": "great", "sentiment": "positive"},
        {"text": "dull film", "sentiment": "negative"},
        {"text": None, "sentiment": "negative"},
        {"text": "dull", "sentiment": "unknown"},
    )
    assert_same_rows(
        learn_lexicon(posts_df, min_posts=2),
        [("great", 2, 0, 3.0, "positive"), ("film", 1, 1, 1.0, "positive")],
    )


def test_forecast_follows_daily_seasonality_and_excludes_target_day():
    history = [
        {"ingest_ts": timestamp_at(days=day, hours=9)} for day in (0, 0, 0, 0, 2, 2)
    ]
    last_day = [
        {"ingest_ts": timestamp_at(days=3, hours=5), "source": name}
        for name in ("youtube", "new")
    ]
    forecast_df = forecast_last_day(archive(*history, *last_day))
    assert collect_column(forecast_df, "forecast", "hour_start") == [
        2.0 * (h == 9) for h in range(24)
    ]
    assert collect_column(forecast_df, "actual", "hour_start") == [
        int(h == 5) for h in range(24)
    ]


def test_forecast_beats_constant_baseline(stored):
    baseline_expr = "avg(forecast) OVER (PARTITION BY source)"
    errors_df = forecast_last_day(stored).selectExpr(
        "abs(actual - forecast)", f"abs(actual - {baseline_expr})"
    )
    forecast_error, baseline_error = map(sum, zip(*collect_rows(errors_df)))
    assert forecast_error < baseline_error


def test_themes_separate_disjoint_vocabularies():
    vocabularies = [
        {f"{stem}{letter}" for letter in "abcdefghijkl"} for stem in ("orbit", "flour")
    ]
    rng = random.Random(0)
    posts = [
        {"text": " ".join(rng.sample(sorted(words), 5))} for words in vocabularies * 80
    ]
    themes = discover_themes(
        archive(*posts, {"text": None}), themes=2, words_shown=5
    ).collect()
    assert sorted(theme.posts for theme in themes) == [1, 80, 80]
    for vocabulary in vocabularies:
        assert any(
            theme.theme and set(theme.typical_words) <= vocabulary for theme in themes
        )


def test_discovers_both_short_text_and_dominant_themes():
    rng = random.Random(0)

    def make_post(stem, sample_size, *fixed_words):
        sampled_words = rng.sample(
            [stem + letter for letter in "abcdefghijkl"], sample_size
        )
        return {"text": " ".join([*fixed_words, *sampled_words, "the", "and"])}

    stories = [make_post("tide", 2) | {"source": "hackernews"} for _ in range(200)]
    dominant_posts = [make_post("vote", 8, "election") for _ in range(300)]
    posts_df = archive(
        *stories, *dominant_posts, *(make_post("flour", 10) for _ in range(500))
    )
    themes = (
        discover_themes(posts_df, themes=3, words_shown=13).orderBy("theme").collect()
    )
    assert [theme.posts for theme in themes] == [500, 300, 200]
    assert "election" in themes[1].typical_words
    assert themes[2].typical_words[0].startswith("tide")


def test_assigns_themes_without_word_cooccurrence():
    themes_df = discover_themes(archive({"text": "alone"}, {"text": "apart"}), passes=2)
    assert themes_df.filter("theme IS NOT NULL").agg(F.sum("posts")).first()[0] == 2
