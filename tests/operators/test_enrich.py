import json
import random

import pytest

from tests.builders import make_df, mentions, message, messages, make_text_df
from tests.comparing import collect_rows, collect_column
from tonewatch.models.wordlists import GazetteerRecogniser, LexiconClassifier
from tonewatch.operators.enrich import Enricher, prepare_inputs

ANNOTATIONS = {
    "sentiment": "negative",
    "confidence": 0.6667,
    "entities": mentions("Acme"),
    "enriched": True,
}


@pytest.fixture(scope="module")
def enricher():
    gazetteer_rows = [
        ("Acme", "ORG"),
        ("Ann", "PERSON"),
        ("Oslo", "GPE"),
        ("Alps", "LOC"),
        ("Bo", "person"),
    ]
    return Enricher(
        LexiconClassifier(
            make_df("word string, polarity string", [("bad", "negative")])
        ),
        GazetteerRecogniser(make_df("name string, label string", gazetteer_rows)),
    )


def test_drops_posts_with_blank_model_input():
    posts = make_text_df(None, "", "   ", "\t\n\xa0\x1c", " " * 512 + "word", "\u200b")
    assert collect_column(prepare_inputs(posts), "text") == ["\u200b"]


def test_input_limit_counts_code_points():
    inputs = prepare_inputs(make_text_df("😀" * 511 + "ab"))
    assert collect_column(inputs, "model_input") == ["😀" * 511 + "a"]


def test_input_limit_preserves_original_text_and_can_be_disabled(enricher):
    text = "x" * 512 + " bad"
    unlimited_enricher = Enricher(enricher.sentiment_model, input_limit=None)
    assert collect_rows(enricher.enrich(make_text_df(text))) == [
        (0, text, "positive", 0.5, [], True)
    ]
    assert collect_rows(unlimited_enricher.enrich(make_text_df(text))) == [
        (0, text, "negative", 0.6667, None, True)
    ]


def test_enrich_keeps_only_person_org_and_gpe_entities(enricher):
    (entities,) = collect_column(
        enricher.enrich(make_text_df("Ann, Alps, Oslo, Bo, Acme, Ann")), "entities"
    )
    assert [mention["text"] for mention in entities] == ["Ann", "Oslo", "Acme", "Ann"]


def test_enrich_overwrites_annotations_and_preserves_other_columns(enricher):
    posts = make_df(
        "text string, sentiment string, shard int", [("bad Acme", "positive", 7)]
    )
    result = enricher.enrich(posts).first().asDict(recursive=True)
    assert result == {"text": "bad Acme", "shard": 7} | ANNOTATIONS


@pytest.mark.parametrize(
    "stale",
    [
        "",
        '"sentiment": "positive", "entities": 3,',
        '"confidence": null,',
        '"\\u0065nriched": 0,',
    ],
)
def test_enrich_messages_preserves_non_annotation_keys(enricher, stale):
    other_fields = '"id": 12, "score": "x", "geo": {"at": [1.5, null]}, "url": null, "text": "bad Acme}"'
    input_df = messages(message(f" {{{stale} {other_fields} }}\n"))
    (value,) = collect_column(enricher.enrich_messages(input_df), "value", "msg_offset")
    assert json.loads(value) == json.loads(f"{{{other_fields}}}") | ANNOTATIONS
    assert len(json.loads(value, object_pairs_hook=list)) == 9


def test_unreadable_and_blank_messages_are_skipped(enricher):
    # The first payload is intentionally truncated.
    input_df = messages(
        message('{"text": "bad'), message({"text": " "}), message({}), message(None)
    )
    assert enricher.enrich_messages(input_df).isEmpty()


def test_enrich_messages_passes_other_fields_through_verbatim(enricher):
    other_fields = '"n": 12345678901234567890.123, "big":1e400, "twice": {"sentiment": 1, "a":1, "a":[2]}'
    input_df = messages(
        message(f'{{"sentiment": {{"a": 1, "a": 2}},{other_fields},"text":"bad Acme"}}')
    )
    (value,) = collect_column(enricher.enrich_messages(input_df), "value", "msg_offset")
    assert value.decode().startswith(
        f'{{{other_fields},"text":"bad Acme","sentiment":"negative"'
    )


def test_enrich_messages_accepts_same_payloads_as_json_loads_and_emits_valid_json(
    enricher,
):
    """Fuzz a valid message by splicing in random JSON fragments."""
    rng = random.Random(0)
    valid_json = '{"text":"bad Acme", "enriched":[{"a":"],"},-1.5e3], "q\\"":{"b":null},"c":"\\\\"}'
    fragments = [*'{}[]",:\\ \n1', "", ",{}]", '"sentiment":0,', "null"]

    def mutate_payload():
        position = rng.randint(len('{"text":"bad Acme"'), len(valid_json))
        return (
            valid_json[:position]
            + rng.choice(fragments)
            + valid_json[position + rng.randint(0, 2) :]
        )

    def try_parse_json(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    payloads = [mutate_payload() for _ in range(3000)]
    enriched_rows = enricher.enrich_messages(
        messages(*map(message, payloads))
    ).collect()
    expected = {
        offset: body | ANNOTATIONS
        for offset, body in enumerate(map(try_parse_json, payloads))
        if body
    }
    assert 300 < len(expected) < 2000
    assert {row.msg_offset: json.loads(row.value) for row in enriched_rows} == expected
