"""Tests for physical plan optimisations that only matter at scale."""

import re

import pytest

from tests.comparing import get_physical_plan
from tonewatch.plans import enrichment, entities, history, messages, reports

SCANNED_COLUMNS = {
    reports.sentiment_distribution: "sentiment",
    reports.cross_source_links: "record_id, id, source, url, sentiment, ingest_ts",
    entities.leading_entities_daily: "sentiment, entities, ingest_ts",
    enrichment.classify_with_fallback: "record_id, text",
    enrichment.extract_entities: "record_id, text",
    messages.topic_liveness: "topic_name, ingest_ts",
    history.sentiment_windows: "ingest_ts, value",
}


@pytest.mark.parametrize("query", SCANNED_COLUMNS)
def test_query_uses_single_scan_with_column_pruning(spark, data_dir, query):
    plan = re.sub(r"#\d+L?", "", get_physical_plan(query(spark, data_dir)))
    assert re.findall(r"Scan parquet ?\nOutput \[\d+\]: \[(.*)\]", plan) == [
        SCANNED_COLUMNS[query]
    ]


@pytest.mark.parametrize(
    "query", [reports.newest_comments_per_video, entities.leading_entities_daily]
)
def test_top_n_applies_partial_window_group_limit_before_shuffle(
    spark, data_dir, query
):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, data_dir))
    )


def test_recent_messages_pushes_down_timestamp_filter(spark, data_dir):
    assert "GreaterThanOrEqual(ingest_ts" in get_physical_plan(
        reports.recent_messages(spark, data_dir)
    )


def test_entity_extraction_evaluates_regex_once_per_post(spark, data_dir):
    assert (
        get_physical_plan(enrichment.extract_entities(spark, data_dir)).count(
            "regexp_extract_all("
        )
        == 1
    )
