from tests.builders import archive, message, messages, make_post
from tests.comparing import assert_same_rows, collect_rows, collect_column
from tonewatch.operators import dashboard
from tonewatch.schemas import METRICS_TOPIC


def test_recent_messages_keeps_last_200_and_flags_last_20():
    buffer = dashboard.recent_messages(
        messages(*(make_post(str(n), n) for n in range(1, 2206)))
    )
    assert collect_column(buffer, "id", "position") == [
        str(n) for n in range(2006, 2206)
    ]
    assert (
        collect_column(buffer, "is_latest", "position") == [False] * 180 + [True] * 20
    )


def test_unreadable_messages_do_not_count_toward_buffer_size():
    input_df = messages(
        make_post("a", 0), make_post("b", 1), *(message(None, n) for n in range(2, 50))
    )
    assert collect_column(
        dashboard.recent_messages(input_df, size=2), "id", "position"
    ) == ["a", "b"]


def test_metric_update_counts_as_one_event():
    update = message({"source": "newsapi", "sentiment": "positive", "post_count": 9})
    events = messages(
        make_post("1", sentiment="positive"),
        make_post("2", sentiment="unknown"),
        message({}),
    )
    buffer = dashboard.recent_messages(
        events.union(messages(update, topic=METRICS_TOPIC))
    )
    assert_same_rows(
        dashboard.panels(buffer),
        [
            ("events", None, None, 4),
            ("sources", None, None, 2),
            ("labels", None, None, 2),
            ("distribution", None, "positive", 2),
            ("distribution", None, "unknown", 2),
            ("by_source", "newsapi", "positive", 1),
            ("by_source", "youtube", "positive", 1),
            ("by_source", "youtube", "unknown", 1),
            ("by_source", "unknown", "unknown", 1),
        ],
    )


def test_archive_summary_counts_are_case_sensitive():
    posts = archive(
        *({"id": "1", "sentiment": label} for label in ("positive", "POSITIVE", None))
    )
    assert collect_rows(dashboard.archive_summary_counts(posts)) == [(3, 1, 1, 2)]
    assert collect_rows(dashboard.archive_summary_counts(archive())) == [(0, 0, 0, 0)]


def test_sentiment_distribution_sorts_by_count_then_label():
    posts = archive(*({"sentiment": label} for label in ("b", "a", None, "unknown")))
    assert collect_rows(dashboard.sentiment_distribution(posts)) == [
        ("unknown", 2, 0.5, 1),
        ("a", 1, 0.25, 2),
        ("b", 1, 0.25, 3),
    ]


def test_null_topic_group_is_distinct_from_source_subtotal():
    posts = archive({"topic": "ai", "confidence": 0.5}, {"sentiment": "positive"})
    assert_same_rows(
        dashboard.sentiment_by_source_and_topic(posts).drop("source"),
        [
            ("source", None, "unknown", 1, 0.5, 0.5),
            ("source", None, "positive", 1, 0.5, None),
            ("topic", "ai", "unknown", 1, 1.0, 0.5),
            ("topic", None, "positive", 1, 1.0, None),
        ],
    )


def test_event_fields_preserves_last_raw_value_per_key():
    body = '{"a": 1, "A": "x\\ny", "a": 1e-400, "topic_name": 0,'
    body += ' "e": [{"k": ","}], "t": true, "n": null }'
    fields = dashboard.event_fields(
        dashboard.recent_messages(messages(message(body), message({})))
    )
    topic_field = ("topic_name", "string", "enriched.nlp", None, '"enriched.nlp"')
    assert_same_rows(
        fields.drop("msg_partition", "msg_offset"),
        [
            (1, "a", "number", None, 0.0, "1e-400"),
            (1, "A", "string", "x\ny", None, '"x\\ny"'),
            (1, "e", "array", None, None, '[{"k": ","}]'),
            (1, "t", "boolean", "true", None, "true"),
            (1, "n", "null", None, None, "null"),
            (1, *topic_field),
            (2, *topic_field),
        ],
    )
