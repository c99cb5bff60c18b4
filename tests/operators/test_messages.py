import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import archive, make_df, message, messages
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_column,
)
from tonewatch.operators.messages import (
    decode,
    encode_metrics,
    encode_posts,
    field_profile,
    valid_posts,
)
from tonewatch.schemas import METRIC_FIELDS, to_ddl
from tonewatch.sources.tables import Tables

# Synthetic payloads that are intentionally malformed.
MALFORMED_MESSAGES = [
    None,
    "",
    "plain text",
    '{"id": "1", "source": "a"',
    '{"id": "1", "source": "a"} and more',
    '{"id": "1", "source": "a"}, {"id": "2"}',
    '{"id":"a","source":"s"},{}] junk',
    '{"id":"a","source":"s"},null]',
    '{"id":"a","source":"s"},{"x":[1',
    "{'id': '1', 'source': 'a'}",
    '[{"id": "1", "source": "a"}]',
    "null",
    "7",
    '"text"',
    b'{"id": "\xff", "source": "a"}',
]

JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**65), 2**65),
    st.floats(-1e6, 1e6),
    st.text(st.characters(codec="utf-8"), max_size=5),
    st.lists(st.integers(0, 9), max_size=1),
    st.just({}),
)


def test_decode_requires_single_complete_json_object():
    decoded_df = decode(messages(*map(message, [*MALFORMED_MESSAGES, " {} "])), ["id"])
    assert collect_column(decoded_df, "readable", "msg_offset") == [False] * len(
        MALFORMED_MESSAGES
    ) + [True]
    assert decoded_df.filter("id IS NOT NULL").isEmpty()


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(JSON_VALUES, JSON_VALUES, JSON_VALUES), min_size=40, max_size=40)
)
def test_type_mismatch_nulls_only_affected_field(values):
    def build_expected_row(score, confidence, enriched):
        return (
            score if type(score) is int and -(2**31) <= score < 2**31 else None,
            float(confidence) if type(confidence) in (int, float) else None,
            enriched if type(enriched) is bool else None,
            "last",
        )

    fields = ["score", "confidence", "enriched", "id"]
    input_df = messages(*(message(dict(zip(fields, [*row, "last"]))) for row in values))
    decoded_df = decode(input_df, fields).orderBy("msg_offset").select(*fields)
    assert collect_rows(decoded_df) == [build_expected_row(*row) for row in values]


def test_confidence_must_be_finite_number():
    values = ['"NaN"', '"Infinity"', '"-INF"', '"0.5"', "-1e999"]
    input_df = messages(*(message(f'{{"confidence": {value}}}') for value in values))
    assert (
        collect_column(decode(input_df, ["confidence"]), "confidence", "msg_offset")
        == [None] * 5
    )


def test_string_field_decodes_non_string_values_as_json_text():
    input_df = messages(
        *(message({"id": value}) for value in (17, 1.5, True, [1], "é😀"))
    )
    ids = collect_column(decode(input_df, ["id"]), "id", "msg_offset")
    assert ids == ["17", "1.5", "true", "[1]", "é😀"]


def test_string_field_preserves_numeric_literals_verbatim():
    numbers = ["12345678901234567890.123", "1e400", "-1E-400", "0.10", "1" + "0" * 40]
    input_df = messages(
        *(message(f'{{"id" : {number}, "text": "2.50"}}') for number in numbers)
    )
    decoded_df = decode(input_df, ["id", "text"]).select("id", "text")
    assert_same_rows(decoded_df, [(number, "2.50") for number in numbers])


def test_entity_arrays_preserve_order_and_nulls():
    entities = [{"text": "B", "label": None}, None, {"text": "A", "label": "ORG"}]
    invalid_values = [None, "x", {}, [1, {"id": "inner"}], [["a"], "b"]]
    input_df = messages(
        *(
            message({"entities": value, "id": "1"})
            for value in (entities, [], *invalid_values)
        )
    )
    decoded_df = decode(input_df, ["entities", "id"])
    assert collect_column(decoded_df, "entities", "msg_offset") == [
        entities,
        [],
        *[None] * 5,
    ]
    assert collect_column(decoded_df, "id", "msg_offset") == ["1"] * 7


def test_valid_posts_requires_id_and_source_but_allows_empty_strings():
    bodies = [
        {"id": "", "source": ""},
        {"id": 1, "source": "a"},
        {"id": "1"},
        {"source": "a"},
    ]
    valid_df = valid_posts(messages(*map(message, bodies)))
    assert_same_rows(valid_df.select("id", "source"), [("", ""), ("1", "a")])


def test_filter_on_decoded_fields_does_not_reparse_json(spark, data_dir):
    posts = valid_posts(Tables(spark, data_dir).read("raw_messages"), ["text", "score"])
    assert (
        get_physical_plan(posts.filter("score > 3").select("id", "text")).count(
            "from_json("
        )
        == 1
    )


def test_encode_posts_uses_source_specific_schema():
    record = {
        "text": 'é "x"',
        "topic": "t",
        "url": "u",
        "video_id": "v",
        "sentiment": "positive",
    }
    record |= {"id": "1", "score": 2, "like_count": 3, "created_at": "1700000000"}
    sources = ("hackernews", "newsapi", "youtube")
    posts = archive(*(record | {"source": source} for source in sources))
    common_fields = {"id": "1", "text": 'é "x"', "created_at": "1700000000"}
    assert list(
        map(json.loads, collect_column(encode_posts(posts), "value", "record_id"))
    ) == [
        common_fields
        | {"source": "hackernews", "url": "u", "score": 2, "created_at": 1700000000},
        common_fields | {"source": "newsapi", "topic": "t", "url": "u"},
        common_fields
        | {"source": "youtube", "topic": "t", "video_id": "v", "like_count": 3},
    ]


def test_story_timestamp_is_encoded_as_number_only_if_it_round_trips():
    posts = archive(
        *({"source": "hackernews", "created_at": ts} for ts in ("0", "007", "x"))
    )
    payloads = collect_column(encode_posts(posts), "value", "record_id")
    assert [json.loads(value)["created_at"] for value in payloads] == [0, "007", "x"]


def test_encode_metrics_omits_null_fields():
    metric = {
        "window_start": "2024-01-01 00:00:00",
        "source": "youtube",
        "post_count": 2,
    }
    assert (
        json.loads(
            encode_metrics(make_df(to_ddl(METRIC_FIELDS), [metric])).first().value
        )
        == metric
    )


def test_field_profile_counts_top_level_keys_by_last_value_type():
    bodies = [
        {"a": "1", "b": {"nested": 1}},
        {"a": "2", "b": {"nested": 2}},
        {"a": 1, "b": None, 'q"\\': [True]},
        '{"a": "first", "a": false}',
        {},
    ]
    assert_same_rows(
        field_profile(messages(*map(message, [*bodies, *MALFORMED_MESSAGES]))).drop(
            "topic_name"
        ),
        [
            ("a", "string", 2, 0.4),
            ("a", "number", 1, 0.2),
            ("a", "boolean", 1, 0.2),
            ("b", "object", 2, 0.4),
            ("b", "null", 1, 0.2),
            ('q"\\', "array", 1, 0.2),
        ],
    )
