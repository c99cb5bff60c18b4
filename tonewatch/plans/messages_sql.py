"""DuckDB reference SQL for the ``messages`` queries."""

from tonewatch.plans.common_sql import (
    ALL_MESSAGES,
    decode_messages,
    floor_time,
    model_inputs,
    parse_json_messages,
    seconds_between,
    valid_posts,
)

_POST_COLUMNS = (
    "id, source, text, author, topic, url, video_id, created_at, score, like_count"
)

RAW_POSTS = f"""
    SELECT topic_name, msg_partition, msg_offset, ingest_ts, {_POST_COLUMNS} FROM {parse_json_messages("raw_messages")}
    WHERE topic_name IN ('raw.hackernews', 'raw.newsapi', 'raw.youtube')"""

DECODED_ENRICHED_MESSAGES = f"""
    SELECT msg_partition, msg_offset, ingest_ts, id IS NOT NULL AND source IS NOT NULL AS valid,
           {_POST_COLUMNS}, sentiment, confidence, entities, enriched
    FROM {decode_messages("enriched_messages")}"""

FIELD_PROFILE = f"""
    WITH bodies AS MATERIALIZED (
        SELECT topic_name, body, row_number() OVER () AS number,
               count(*) OVER (PARTITION BY topic_name) AS objects
        FROM {parse_json_messages(ALL_MESSAGES)}),
    fields AS (
        SELECT topic_name, objects, entry.key AS field,
               CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                    WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(entry.type) END AS json_type
        FROM bodies, json_each(body) AS entry
        QUALIFY row_number() OVER (PARTITION BY number, entry.key ORDER BY entry.id DESC) = 1)
    SELECT topic_name, field, json_type, count(*) AS messages, messages / max(objects) AS share
    FROM fields GROUP BY topic_name, field, json_type"""

TOPIC_LIVENESS = f"""
    SELECT topic_name, required, count(ingest_ts) AS messages, max(ingest_ts) AS last_ts,
           CASE WHEN messages > 0 THEN 'pass' WHEN required THEN 'fail' ELSE 'warn' END AS status
    FROM (VALUES ('raw.hackernews', true), ('enriched.nlp', true), ('analytics.sentiment', false))
        AS expected (topic_name, required)
    LEFT JOIN {ALL_MESSAGES} USING (topic_name) GROUP BY topic_name, required"""

TOPIC_THROUGHPUT = f"""
    SELECT topic_name, {floor_time("arrived_at", 60)} AS minute_start, count(*) AS messages,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
           count(*) - count(body) AS unreadable,
           max({seconds_between("ingest_ts", "arrived_at")}) AS max_delay_seconds
    FROM {decode_messages(ALL_MESSAGES)} GROUP BY ALL"""

OFFSET_GAPS = f"""
    SELECT topic_name, msg_partition,
           lag(msg_offset) OVER (PARTITION BY topic_name, msg_partition ORDER BY msg_offset) + 1
               AS first_missing,
           msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing,
           arrived_at AS resumed_at
    FROM {ALL_MESSAGES} QUALIFY missing > 0"""

PRODUCER_IDLE_PERIODS = f"""
    WITH times AS (
        SELECT topic_name, ingest_ts FROM raw_messages
        UNION SELECT topic_name, max(ingest_ts) OVER () FROM raw_messages)
    SELECT topic_name, ingest_ts AS silent_from,
           lead(ingest_ts) OVER (PARTITION BY topic_name ORDER BY ingest_ts) AS silent_until,
           {seconds_between("silent_from", "silent_until")} AS silent_seconds
    FROM times
    JOIN (VALUES ('raw.hackernews', 60), ('raw.newsapi', 1800), ('raw.youtube', 7200))
        AS limits (topic_name, longest) USING (topic_name)
    QUALIFY silent_seconds > longest"""

ENRICHMENT_BACKLOG = f"""
    WITH published AS (
        SELECT source, id, min(ingest_ts) AS raw_ts
        FROM {model_inputs(valid_posts("raw_messages"))} GROUP BY ALL),
    annotated AS (
        SELECT source, id, min(ingest_ts) AS enriched_ts
        FROM {valid_posts("enriched_messages")} GROUP BY ALL),
    events AS (
        SELECT source, raw_ts AS happened, 1 AS change FROM published
        UNION ALL
        SELECT source, greatest(raw_ts, enriched_ts), -1
        FROM published JOIN annotated USING (source, id)),
    windows AS (
        SELECT source, {floor_time("happened", 300)} AS window_start,
               count(*) FILTER (change = 1) AS published, count(*) FILTER (change = -1) AS done
        FROM events GROUP BY ALL)
    SELECT *, sum(published - done) OVER (PARTITION BY source ORDER BY window_start)::BIGINT
                  AS backlog
    FROM windows"""

LATE_DROP_COUNTS = f"""
    WITH arrivals AS (
        SELECT ingest_ts, {floor_time("arrived_at", 60)} AS batch,
               {floor_time("ingest_ts", 300)} + INTERVAL 5 MINUTE AS closes
        FROM {valid_posts("enriched_messages")}),
    clocked AS (
        SELECT closes, max(ingest_ts) OVER (
            ORDER BY batch GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM arrivals)
    SELECT waited::DOUBLE AS lateness_seconds, count(*) AS posts,
           count(*) FILTER (closes + to_seconds(waited) <= clock) AS dropped,
           dropped / posts AS dropped_share
    FROM (SELECT *, unnest([0, 120, 600, 3600, 21600]) AS waited FROM clocked) GROUP BY waited"""
