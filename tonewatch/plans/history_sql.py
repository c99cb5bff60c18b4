"""DuckDB reference SQL for the ``history`` queries."""

from tonewatch.plans.common_sql import (
    CREATED_TIME,
    CURRENT_METRICS,
    FIRST_ARRIVED,
    FIRST_STORED,
    current_metrics,
    first_rows,
    valid_posts,
    window_metrics,
)

FIRST_DELIVERIES = f"""
    SELECT source, id, record_id, ingest_ts, topic, score, like_count, sentiment, copies, last_seen
    FROM {FIRST_STORED} JOIN (
        SELECT source, id, count(*) AS copies, max(ingest_ts) AS last_seen
        FROM post_archive GROUP BY ALL) USING (source, id)"""

UNSEEN_POSTS = f"""
    SELECT source, id, text, topic, ingest_ts
    FROM {FIRST_ARRIVED} ANTI JOIN post_archive USING (source, id)"""

_VERSION_COLUMNS = "text, score, like_count, sentiment, confidence, ingest_ts"
_LATEST_STORED = first_rows(
    "post_archive", "source, id", "ingest_ts DESC, record_id DESC"
)
_LATEST_SENT = first_rows(
    valid_posts("enriched_messages"),
    "source, id",
    "ingest_ts DESC, msg_partition DESC, msg_offset DESC",
)

MERGED_POSTS = f"""
    WITH applied AS (
        SELECT source, id, if(stored_ts IS NULL, 'inserted', 'updated') AS action, {_VERSION_COLUMNS}
        FROM {_LATEST_SENT}
        LEFT JOIN (SELECT source, id, ingest_ts AS stored_ts FROM {_LATEST_STORED})
            USING (source, id)
        WHERE stored_ts IS NULL OR ingest_ts > stored_ts)
    FROM applied
    UNION ALL
    SELECT source, id, 'kept', {_VERSION_COLUMNS}
    FROM {_LATEST_STORED} ANTI JOIN applied USING (source, id)"""

TOPIC_WINDOW_METRICS = window_metrics(valid_posts("enriched_messages"), "ingest_ts")

STORED_WINDOW_METRICS = f"""
    SELECT *, left(window_start, 10)::DATE AS window_date
    FROM ({window_metrics("post_archive", "ingest_ts")})"""

WINDOW_METRICS_BY_CREATION = window_metrics("post_archive", CREATED_TIME)

ROLLED_UP_METRICS = f"""
    SELECT grain, timezone('UTC', date_trunc(grain, window_start::TIMESTAMP)) AS period_start,
           source, sentiment, count(*) AS windows, sum(post_count)::BIGINT AS post_count,
           sum(avg_confidence * post_count)
               / nullif(sum(post_count) FILTER (avg_confidence IS NOT NULL), 0) AS avg_confidence
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {CURRENT_METRICS})
    GROUP BY grain, period_start, source, sentiment"""

RECONCILED_METRICS = f"""
    SELECT *, bool_or(status NOT IN ('match', 'no_posts')) OVER (PARTITION BY window_start)
                  AS needs_backfill
    FROM (SELECT coalesce(p.window_start, r.window_start) AS window_start,
                 coalesce(p.source, r.source) AS source,
                 coalesce(p.sentiment, r.sentiment) AS sentiment,
                 p.post_count AS published_count, p.avg_confidence AS published_confidence,
                 r.post_count AS recomputed_count, r.avg_confidence AS recomputed_confidence,
                 CASE WHEN p.post_count IS NULL THEN 'unpublished'
                      WHEN r.post_count IS NULL THEN 'no_posts'
                      WHEN p.post_count < r.post_count THEN 'undercounted'
                      WHEN p.post_count > r.post_count THEN 'overcounted'
                      WHEN (p.avg_confidence IS NULL) <> (r.avg_confidence IS NULL)
                        OR abs(p.avg_confidence - r.avg_confidence) > 1e-9 THEN 'confidence_differs'
                      ELSE 'match' END AS status
          FROM {current_metrics("audit_metric_messages")} p
          FULL JOIN ({window_metrics(valid_posts("audit_enriched_messages"), "ingest_ts")}) r
            ON p.window_start = r.window_start AND p.source = r.source
           AND p.sentiment IS NOT DISTINCT FROM r.sentiment)"""
