import json
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameReader

from tests.builders import BASE_TIME, make_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tonewatch.models import examples, pretrained
from tonewatch.models.callables import PythonClassifier, PythonRecogniser
from tonewatch.plans import (
    collection,
    collection_sql,
    common_sql,
    enrichment,
    enrichment_sql,
    entities,
    entities_sql,
    estimates,
    estimates_sql,
    history,
    history_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    messages,
    messages_sql,
    replays,
    replays_sql,
    reports,
    reports_sql,
)
from tonewatch.plans.catalogue import discover_queries
from tonewatch.plans.common import read_stored_posts
from tonewatch.schemas import SOURCES

SQL_BY_QUERY = {
    collection.ingest_stories: collection_sql.STORY_POSTS,
    collection.ingest_headlines: collection_sql.HEADLINE_POSTS,
    collection.ingest_comments: collection_sql.COMMENT_POSTS,
    collection.stream_ingest_stories: collection_sql.STORY_POSTS,
    collection.stream_ingest_comments: collection_sql.COMMENT_TEXTS,
    collection.payload_rejects: collection_sql.REJECTED_ENTRIES,
    collection.producer_failure_rates: collection_sql.FAILURE_RATES,
    collection.missed_stories: collection_sql.MISSED_STORIES,
    collection.poll_yield: collection_sql.NEW_ARTICLES_PER_REQUEST,
    collection.video_comment_fanout: collection_sql.SEARCH_FANOUT,
    collection.upsert_comment_likes: collection_sql.CURRENT_COMMENTS,
    collection.feeds_to_sentiment_windows: collection_sql.FEED_WINDOW_METRICS,
    collection.stories_to_dashboard: collection_sql.RECENT_STORIES,
    messages.union_raw_topics: messages_sql.RAW_POSTS,
    messages.decode_enriched_messages: messages_sql.DECODED_ENRICHED_MESSAGES,
    messages.message_field_profile: messages_sql.FIELD_PROFILE,
    messages.topic_liveness: messages_sql.TOPIC_LIVENESS,
    messages.topic_throughput: messages_sql.TOPIC_THROUGHPUT,
    messages.lost_offsets: messages_sql.OFFSET_GAPS,
    messages.producer_silences: messages_sql.PRODUCER_IDLE_PERIODS,
    messages.enrichment_backlog: messages_sql.ENRICHMENT_BACKLOG,
    messages.lateness_losses: messages_sql.LATE_DROP_COUNTS,
    enrichment.prepare_model_input: enrichment_sql.MODEL_INPUTS,
    enrichment.classify_sentiment: enrichment_sql.WORD_LIST_LABELS,
    enrichment.classify_with_fallback: enrichment_sql.FAILING_MODEL_LABELS,
    enrichment.extract_entities: enrichment_sql.GAZETTEER_MENTIONS,
    enrichment.enrich_custom_models: enrichment_sql.EXAMPLE_MODEL_ANNOTATIONS,
    enrichment.reenrich_archive: enrichment_sql.REENRICHED_POSTS,
    enrichment.model_health: enrichment_sql.MODEL_HEALTH,
    enrichment.word_list_agreement: enrichment_sql.WORD_LIST_AGREEMENT,
    entities.entity_sentiment: entities_sql.ENTITY_SENTIMENT,
    entities.leading_entities_daily: entities_sql.TOP_DAILY_ENTITIES,
    entities.trending_entities: entities_sql.TRENDING_ENTITIES,
    entities.entity_comentions: entities_sql.ENTITY_COMENTIONS,
    entities.entity_clusters: entities_sql.STORYLINES,
    reports.recent_messages: reports_sql.RECENT_MESSAGES,
    reports.dashboard_snapshot: reports_sql.DASHBOARD_PANELS,
    reports.archive_kpis: reports_sql.ARCHIVE_SUMMARY_COUNTS,
    reports.sentiment_distribution: reports_sql.LABEL_SHARES,
    reports.sentiment_by_source_and_topic: reports_sql.LABEL_SHARES_BY_TOPIC,
    reports.sentiment_trend: reports_sql.HOURLY_TREND,
    reports.sentiment_shift_alerts: reports_sql.SENTIMENT_SHIFTS,
    reports.video_sentiment: reports_sql.VIDEO_SENTIMENT,
    reports.newest_comments_per_video: reports_sql.NEWEST_COMMENTS,
    reports.publisher_sentiment: reports_sql.PUBLISHER_SENTIMENT,
    reports.cross_source_links: reports_sql.CROSS_SOURCE_LINKS,
    history.archive_first_seen: history_sql.FIRST_DELIVERIES,
    history.posts_unseen: history_sql.UNSEEN_POSTS,
    history.merge_posts_into_archive: history_sql.MERGED_POSTS,
    history.sentiment_windows: history_sql.TOPIC_WINDOW_METRICS,
    history.backfill_window_metrics: history_sql.STORED_WINDOW_METRICS,
    history.backfill_windows_by_created_time: history_sql.WINDOW_METRICS_BY_CREATION,
    history.rollup_window_metrics: history_sql.ROLLED_UP_METRICS,
    history.reconcile_window_metrics: history_sql.RECONCILED_METRICS,
    learning.learn_sentiment_lexicon: learning_sql.WORD_POLARITIES,
    live.stream_enrich_posts: live_sql.ENRICHED_RAW_MESSAGES,
    live.stream_sentiment_windows: live_sql.WINDOW_METRICS,
    live.stream_raw_to_windows: live_sql.RAW_WINDOW_METRICS,
    live.stream_upsert_window_metrics: live_sql.LATEST_WINDOW_METRICS,
    live.stream_entity_windows: live_sql.ENTITY_WINDOWS,
    live.stream_sliding_sentiment: live_sql.SLIDING_WINDOW_SENTIMENT,
    live.stream_video_bursts: live_sql.COMMENT_BURSTS,
    live.stream_dashboard_totals: live_sql.ALL_TIME_TOTALS,
    live.stream_archive_posts: live_sql.DAILY_ARCHIVE_COUNTS,
    live.stream_first_seen_posts: live_sql.FIRST_ARRIVALS,
    live.stream_dedup_expiring: live_sql.DEDUPLICATED_MESSAGES,
    live.stream_enrichment_lag: live_sql.ENRICHMENT_LAGS,
    live.stream_service_progress: live_sql.SERVICE_TOTALS,
    replays.stream_window_updates: replays_sql.UPDATES_PER_DELIVERY,
    replays.stream_late_messages: replays_sql.LATE_MESSAGES,
    replays.stream_windows_restart: replays_sql.UNINTERRUPTED_METRICS,
    replays.stream_ingest_headlines: replays_sql.HEADLINES_BY_RUN,
    replays.stream_enrich_from_latest: replays_sql.LABELS_BY_RUN,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        collection.feeds_to_sentiment_windows,
        collection.upsert_comment_likes,
        messages.decode_enriched_messages,
        messages.message_field_profile,
        entities.entity_sentiment,
        history.merge_posts_into_archive,
        history.reconcile_window_metrics,
        live.stream_first_seen_posts,
        live.stream_dedup_expiring,
        live.stream_service_progress,
    ],
)
def test_query_matches_reference_sql_with_nulls_and_duplicates(spark, data_dir, query):
    edge_case_dir = Path(data_dir).with_name("odd")
    if not edge_case_dir.exists():
        pytest.skip("there are no tables named odd beside sf0.01")
    assert_matches_sql(
        query(spark, str(edge_case_dir)), SQL_BY_QUERY[query], str(edge_case_dir)
    )


def test_all_queries_are_discovered_and_documented(pytestconfig):
    queries = discover_queries()
    docs = (pytestconfig.rootpath / "docs" / "queries.md").read_text()
    assert set(SQL_BY_QUERY) < set(queries.values())
    assert all(query.__doc__ for query in queries.values())
    assert [name for name in queries if f"| `{name}` |" not in docs] == []


def test_encoded_posts_round_trip_to_stored_values(spark, data_dir):
    stored_rows = read_stored_posts(spark, data_dir).collect()
    expected = {row.record_id: row for row in stored_rows if row.source in SOURCES}
    encoded_rows = messages.encode_raw_posts(spark, data_dir).collect()
    assert sorted(row.record_id for row in encoded_rows) == sorted(expected)
    for record_id, topic, value in encoded_rows:
        row, payload = expected[record_id], json.loads(value)
        assert topic == f"raw.{row.source}"
        assert payload.get("text") == row.text
        assert all(str(payload[field]) == str(row[field]) for field in payload)


def test_topic_read_falls_back_to_stored_tables_without_kafka(
    spark, data_dir, monkeypatch
):
    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS", raising=False)
    result_df = messages.authenticated_topic_read(spark, data_dir).select(
        "topic_name", "connection"
    )
    topics = ("enriched.nlp", "analytics.sentiment")
    assert_same_rows(
        result_df.distinct(), [(topic, "stored tables") for topic in topics]
    )


def test_topic_read_uses_sasl_ssl_with_kafka_credentials(spark, data_dir, monkeypatch):
    # Use a dummy address and credentials, and stub the Kafka connector with a DataFrame.
    for name, value in {
        "BOOTSTRAP_SERVERS": "b.example",
        "USERNAME": "u",
        "PASSWORD": "p",
    }.items():
        monkeypatch.setenv(f"KAFKA_{name}", value)
    kafka_df = make_df(
        "topic string, partition int, offset long, timestamp timestamp, value binary,"
        " headers array<struct<key:string,value:binary>>",
        [
            ("enriched.nlp", 0, n, BASE_TIME, value, [])
            for n, value in enumerate([b'{"id": 7}', b"?"])
        ],
    )
    options = {}
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda self, **kwargs: options.update(kwargs) or self,
    )
    monkeypatch.setattr(DataFrameReader, "load", lambda self: kafka_df)
    result_df = messages.authenticated_topic_read(spark, data_dir)
    assert collect_rows(result_df.select("id", "connection")) == [("7", "SASL_SSL")]
    assert options["subscribe"] == "enriched.nlp,analytics.sentiment"
    assert (options["startingOffsets"], options["kafka.sasl.mechanism"]) == (
        "earliest",
        "PLAIN",
    )


def test_inference_runs_custom_models_on_executors(spark, data_dir):
    def load_length_scorer():
        return lambda text: [{"label": "LONG", "score": len(text)}]

    classifier = PythonClassifier(load_length_scorer)
    labelled_df = enrichment.pretrained_sentiment_inference(spark, data_dir, classifier)
    recogniser = PythonRecogniser(examples.load_capitals_recogniser)
    tagged_df = enrichment.pretrained_entity_recognition(spark, data_dir, recogniser)
    assert labelled_df.filter("sentiment = 'long'").count() == tagged_df.count()
    assert not labelled_df.filter("confidence > 512").isEmpty()
    assert not tagged_df.filter("size(entities) > 0").isEmpty()


def test_inference_fails_if_model_cannot_be_loaded(spark, data_dir, tmp_path):
    missing_model = pretrained.transformer_classifier(str(tmp_path))
    with pytest.raises(PythonException):
        enrichment.pretrained_sentiment_inference(
            spark, data_dir, missing_model
        ).collect()


def test_latest_events_include_all_json_fields(spark, data_dir):
    parse_json = partial(json.loads, parse_float=Decimal)
    union_sql = common_sql.parse_json_messages(
        "(FROM enriched_messages UNION ALL FROM metric_messages)"
    )
    with connect_duckdb(data_dir) as connection:
        columns = "ingest_ts, topic_name, msg_partition, msg_offset, body"
        latest_rows = connection.sql(
            f"SELECT {columns} FROM {union_sql} ORDER BY ALL"
        ).fetchall()[-20:]
    expected = {
        (position, partition, offset, field): value
        for position, (_, topic, partition, offset, body) in enumerate(latest_rows, 1)
        for field, value in (parse_json(body) | {"topic_name": topic}).items()
    }
    rows = reports.latest_events(spark, data_dir).collect()
    assert {row[:4]: parse_json(row.json_value) for row in rows} == expected
    assert len(rows) == len(expected)


@pytest.mark.parametrize(
    ("query", "promise"),
    [
        (
            entities.entity_influence,
            "abs(sum(influence) - 1) < 0.01 AND min(influence) > 0",
        ),
        (
            learning.discover_themes,
            "abs(sum(share) - 1) < 1e-9 AND count(typical_words) = 10",
        ),
        (learning.forecast_post_volume, "count(*) = 24 * count(DISTINCT source)"),
        (
            learning.infer_story_topics,
            "count(predicted_topic) = count(DISTINCT record_id)",
        ),
        (
            learning.train_sentiment_classifier,
            "min(confidence) >= 0.5 AND max(confidence) <= 1",
        ),
        (
            learning.train_entity_tagger,
            "count(DISTINCT label) = 3 AND min(length(entity)) > 0",
        ),
    ],
)
def test_nondeterministic_query_satisfies_invariant(spark, data_dir, query, promise):
    assert collect_rows(
        query(spark, data_dir).selectExpr(f"count(*) > 0 AND {promise}")
    ) == [(True,)]


def test_approx_distinct_authors_is_within_tolerance(spark, data_dir):
    rows = collect_rows(estimates.approx_distinct_authors(spark, data_dir))
    with connect_duckdb(data_dir) as connection:
        exact_counts = connection.sql(estimates_sql.EXACT_AUTHORS).fetchall()
    assert {row[:3]: row[3] for row in rows} == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact_counts
    }


def test_approx_collection_delay_is_within_rank_bounds(spark, data_dir):
    rows = collect_rows(estimates.approx_collection_delay(spark, data_dir))
    with connect_duckdb(data_dir) as connection:
        bounds = {
            row[:3]: row[3:]
            for row in connection.sql(estimates_sql.DELAY_BOUNDS).fetchall()
        }
    assert {row[:3] for row in rows} == set(bounds)
    for *key, delay in rows:
        low, high = bounds[tuple(key)]
        assert low <= delay <= high


def test_approx_frequent_entities_is_within_tolerance(spark, data_dir):
    rows = collect_rows(estimates.approx_frequent_entities(spark, data_dir))
    with connect_duckdb(data_dir) as connection:
        exact_counts = {
            row[:2]: row[2]
            for row in connection.sql(entities_sql.ENTITY_SENTIMENT).fetchall()
        }
    total = sum(exact_counts.values())
    assert {key for key in exact_counts if exact_counts[key] >= 0.005 * total} <= {
        row[:2] for row in rows
    }
    for entity, label, *counts in rows:
        assert exact_counts[entity, label] >= 0.004 * total
        assert counts == [
            pytest.approx(exact_counts[entity, label], abs=0.001 * total),
            total,
        ]


def test_approx_seen_filter_is_consistent_with_archive(spark, data_dir):
    flagged_df = estimates.approx_seen_filter(spark, data_dir)
    approx_new_keys = set(
        collect_rows(flagged_df.filter("NOT maybe_seen").select("source", "id"))
    )
    exact_new_keys = set(
        collect_rows(history.posts_unseen(spark, data_dir).select("source", "id"))
    )
    assert approx_new_keys <= exact_new_keys
    assert len(approx_new_keys) >= 0.99 * len(exact_new_keys)
