"""DuckDB reference SQL for the ``replays`` queries."""

from tonewatch.plans.collection_sql import HEADLINE_POSTS
from tonewatch.plans.common_sql import (
    classify_posts,
    floor_time,
    parse_json_messages,
    utc_text,
    valid_posts,
    window_metrics,
)

_POSTS_WITH_WATERMARK = f"""(
    WITH posts AS (
        SELECT * EXCLUDE (window_start), {floor_time("arrived_at", 21600)} AS delivery,
               {floor_time("ingest_ts", 300)} AS window_start
        FROM {valid_posts("enriched_messages")}),
    cutoffs AS (
        SELECT delivery, max(max(ingest_ts)) OVER (
            ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 2 MINUTE AS cutoff
        FROM posts GROUP BY delivery)
    SELECT *, coalesce(window_start + INTERVAL 5 MINUTE <= cutoff, false) AS is_late
    FROM posts JOIN cutoffs USING (delivery))"""

UPDATES_PER_DELIVERY = f"""
    SELECT delivery, {utc_text("start")} AS window_start, source, sentiment,
           sum(posts) OVER so_far::BIGINT AS post_count,
           sum(total) OVER so_far / nullif(sum(known) OVER so_far, 0) AS avg_confidence
    FROM (SELECT delivery, window_start AS start, source, sentiment, count(*) AS posts,
                 sum(confidence) AS total, count(confidence) AS known
          FROM {_POSTS_WITH_WATERMARK} WHERE NOT is_late GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY start, source, sentiment ORDER BY delivery)"""

LATE_MESSAGES = f"""
    SELECT msg_partition, msg_offset, id, source, ingest_ts, delivery, window_start, cutoff
    FROM {_POSTS_WITH_WATERMARK} WHERE is_late"""

UNINTERRUPTED_METRICS = window_metrics(valid_posts("enriched_messages"), "ingest_ts")

HEADLINES_BY_RUN = f"""
    SELECT id, url, text, topic, fetched_at,
           if(fetched_at < (SELECT min(fetched_at) FROM headline_polls) + INTERVAL 12 HOUR, 1, 2)
               AS run
    FROM ({HEADLINE_POSTS})"""

_FIRST_ARRIVAL = "(SELECT min(arrived_at) FROM raw_messages)"

LABELS_BY_RUN = f"""
    SELECT topic_name, msg_partition, msg_offset,
           if(arrived_at < {_FIRST_ARRIVAL} + INTERVAL 12 HOUR, 1, 2) AS run,
           id, sentiment, confidence
    FROM {classify_posts(parse_json_messages("raw_messages"))}
    WHERE arrived_at >= {_FIRST_ARRIVAL} + INTERVAL 6 HOUR"""
