import random

import pytest

from tests.builders import make_df, make_text_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_column
from tonewatch.models.wordlists import (
    INLINE_LIMIT,
    GazetteerRecogniser,
    LexiconClassifier,
)
from tonewatch.operators.enrich import Enricher
from tonewatch.plans.common import word_list_enricher
from tonewatch.sources.store import PART, AppendOnlyTable
from tonewatch.sources.tables import Tables

parametrize_inline_and_join = pytest.mark.parametrize(
    "limit", [INLINE_LIMIT, 1], ids=["inlined", "joined"]
)

ENTITY_LABELS = {
    "Oslo": "GPE",
    "Lake Oslo": "LOC",
    "Oslo & Co.": "ORG",
    "Co. Lake": "ORG",
    "C++": "PRODUCT",
    "Zoë": "PERSON",
    "O'Neil": "PERSON",
    ".Net": "PRODUCT",
}


def find_entities_by_brute_force(text: str) -> list[dict]:
    """Return leftmost-longest entity matches by trying every name at each position."""
    entities, start = [], 0
    while start < len(text):
        matches = [
            name
            for name in ENTITY_LABELS
            if text.startswith(name, start)
            and not text[:start][-1:].isalnum()
            and not text[start + len(name) :][:1].isalnum()
        ]
        name = max(matches, key=len, default="")
        if name:
            entities.append({"text": name, "label": ENTITY_LABELS[name]})
        start += max(len(name), 1)
    return entities


@parametrize_inline_and_join
def test_lexicon_classifier_predicts_majority_polarity(limit):
    lexicon_rows = [("good", "positive"), ("bad", "negative"), ("naïve", "negative")]
    expected = [
        ("nothing listed, not naive or goodness", 0, 0, "positive", 0.5),
        ("good/BAD", 1, 1, "positive", 0.5),
        ("<b>NAÏVE</b> bad2bad good", 1, 3, "negative", 0.6667),
        ("good " * 16 + "bad " * 14, 16, 14, "positive", 0.5312),
    ] * 2
    classifier = LexiconClassifier(
        make_df("word string, polarity string", lexicon_rows), limit
    )
    input_df = make_text_df(*(row[0] for row in expected), column="model_input")
    assert_same_rows(classifier.explain(input_df).drop("n"), expected)


def generate_entity_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [
        *ENTITY_LABELS,
        *" " * 8,
        "Lake ",
        " & Co. Lake",
        "oslo",
        "é",
        "7",
        "😀",
        "𝐀",
        "_",
        "\n",
    ]
    return ["".join(rng.choices(fragments, k=i % 12)) for i in range(400)]


@parametrize_inline_and_join
def test_gazetteer_matches_brute_force_scan(limit):
    samples = generate_entity_texts()
    recogniser = GazetteerRecogniser(
        make_df("name string, label string", ENTITY_LABELS.items()), limit
    )
    actual = collect_column(
        recogniser.recognise(make_text_df(*samples, column="model_input")), "entities"
    )
    assert actual == [find_entities_by_brute_force(text) for text in samples]


@parametrize_inline_and_join
def test_streaming_enrichment_matches_batch(folder, run, limit):
    lexicon_df = make_df(
        "word string, polarity string", [("oslo", "positive"), ("lake", "negative")]
    )
    gazetteer_df = make_df("name string, label string", ENTITY_LABELS.items())
    enricher = Enricher(
        LexiconClassifier(lexicon_df, limit), GazetteerRecogniser(gazetteer_df, limit)
    )
    posts_df = make_text_df(*generate_entity_texts())
    expected_df = Enricher(
        LexiconClassifier(lexicon_df), GazetteerRecogniser(gazetteer_df)
    ).enrich(posts_df)
    source = AppendOnlyTable(folder / "in", posts_df.schema)
    sink = AppendOnlyTable(folder / "out", expected_df.schema)
    source.append(posts_df)
    run.wait([run.start("enrich", enricher.enrich(source.stream()), sink.append)])
    assert_same_rows(sink.read().drop(PART), expected_df)


def test_empty_word_lists_produce_no_matches():
    input_df = make_text_df("good Oslo", column="model_input")
    labelled_df = LexiconClassifier(
        make_df("word string, polarity string", [])
    ).classify(input_df)
    tagged_df = GazetteerRecogniser(make_df("name string, label string", [])).recognise(
        labelled_df
    )
    assert_same_rows(tagged_df, [(0, "good Oslo", "positive", 0.5, [])])


def test_word_list_enrichment_avoids_shuffle_and_python_udfs(spark, data_dir):
    tables = Tables(spark, data_dir)
    plan = get_physical_plan(
        word_list_enricher(tables).enrich(tables.read("post_archive"))
    )
    assert ") Exchange" not in plan
    assert "EvalPython" not in plan
