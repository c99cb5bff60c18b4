"""DuckDB reference SQL for the final results of the ``live`` queries."""

from tonewatch.plans.collection_sql import COMMENT_POSTS, HEADLINE_POSTS, STORY_POSTS
from tonewatch.plans.common_sql import (
    CURRENT_METRICS,
    FIRST_ARRIVED,
    NET_SENTIMENT,
    SENTIMENT_COUNTS,
    classify_posts,
    enrich_posts,
    floor_time,
    model_inputs,
    parse_json_messages,
    seconds_between,
    valid_posts,
    window_metrics,
)

_RAW_POSTS = valid_posts("raw_messages")
_ENRICHED_POSTS = valid_posts("enriched_messages")

ENRICHED_RAW_MESSAGES = f"""
    SELECT topic_name, msg_partition, msg_offset, id, source, text, sentiment, confidence,
           found_entities AS entities, true AS enriched
    FROM {enrich_posts(parse_json_messages("raw_messages"))}"""

WINDOW_METRICS = window_metrics(_ENRICHED_POSTS, "ingest_ts")

RAW_WINDOW_METRICS = window_metrics(classify_posts(FIRST_ARRIVED), "ingest_ts")

LATEST_WINDOW_METRICS = f"""
    SELECT window_start, window_end, source, sentiment, post_count, avg_confidence
    FROM {CURRENT_METRICS}"""

ENTITY_WINDOWS = f"""
    SELECT {floor_time("ingest_ts", 300)} AS window_start, mention.text AS entity,
           mention.label AS label, count(*) AS posts, {SENTIMENT_COUNTS},
           avg(confidence) AS avg_confidence
    FROM (SELECT *, unnest(list_distinct(entities)) AS mention FROM {_ENRICHED_POSTS})
    WHERE mention.text IS NOT NULL AND mention.label IS NOT NULL GROUP BY ALL"""

SLIDING_WINDOW_SENTIMENT = f"""
    SELECT {floor_time("ingest_ts", 300)} - to_minutes(5 * step) AS window_start, source, topic,
           count(*) AS posts, {SENTIMENT_COUNTS}, {NET_SENTIMENT}
    FROM (SELECT *, unnest(range(12)) AS step FROM {_ENRICHED_POSTS}) GROUP BY ALL"""

COMMENT_BURSTS = f"""
    WITH spaced AS (
        SELECT *, lag(ingest_ts) OVER (PARTITION BY video_id ORDER BY ingest_ts) AS previous_ts
        FROM {_ENRICHED_POSTS} WHERE source = 'youtube' AND video_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER ({seconds_between("previous_ts", "ingest_ts")} > 300)
                      OVER (PARTITION BY video_id ORDER BY ingest_ts) AS burst
        FROM spaced)
    SELECT video_id, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts, count(*) AS comments,
           {SENTIMENT_COUNTS}
    FROM numbered GROUP BY video_id, burst"""

ALL_TIME_TOTALS = f"""
    SELECT coalesce(source, 'unknown') AS source, coalesce(sentiment, 'unknown') AS sentiment,
           count(*) AS events, max(ingest_ts) AS last_ts
    FROM {parse_json_messages("enriched_messages")} GROUP BY 1, 2"""

DAILY_ARCHIVE_COUNTS = f"""
    SELECT timezone('UTC', ingest_ts)::DATE AS ingest_date, source, count(*) AS messages,
           count(DISTINCT id) AS posts, coalesce(sum(len(entities)), 0)::BIGINT AS mentions,
           min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts
    FROM {_ENRICHED_POSTS} GROUP BY ALL"""

FIRST_ARRIVALS = f"""
    SELECT source, id, text, topic, score, like_count, ingest_ts FROM {FIRST_ARRIVED}"""

DEDUPLICATED_MESSAGES = f"""
    SELECT topic_name, msg_partition, msg_offset, source, id, ingest_ts FROM {_RAW_POSTS}
    WINDOW copies AS (
        PARTITION BY source, id ORDER BY ingest_ts, topic_name, msg_partition, msg_offset)
    QUALIFY coalesce({seconds_between("lag(ingest_ts) OVER copies", "ingest_ts")} > 7200, true)"""

ENRICHMENT_LAGS = f"""
    SELECT sent.topic_name AS raw_topic, sent.msg_partition AS raw_partition,
           sent.msg_offset AS raw_offset, done.msg_partition AS enriched_partition,
           done.msg_offset AS enriched_offset, source, id,
           {seconds_between("sent.ingest_ts", "done.ingest_ts")} AS lag_seconds
    FROM {_RAW_POSTS} sent JOIN {_ENRICHED_POSTS} done USING (source, id)
    WHERE id <> '' AND source <> '' AND lag_seconds BETWEEN 0 AND 3600"""

SERVICE_TOTALS = f"""
    SELECT service, coalesce(items, 0)::BIGINT AS items_read, published,
           items_read - published AS skipped
    FROM (SELECT 'stories' AS service, count(*) AS items,
                 (SELECT count(*) FROM ({STORY_POSTS})) AS published FROM story_fetches
          UNION ALL SELECT 'headlines', sum(len(response.articles)),
                           (SELECT count(*) FROM ({HEADLINE_POSTS})) FROM headline_polls
          UNION ALL SELECT 'comments', sum(len(response.items)),
                           (SELECT count(*) FROM ({COMMENT_POSTS})) FROM comment_fetches
          UNION ALL SELECT 'enricher', count(*),
                           (SELECT count(*) FROM {model_inputs(parse_json_messages("raw_messages"))})
                    FROM raw_messages)"""
