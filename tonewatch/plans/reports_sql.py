"""DuckDB reference SQL for the ``reports`` queries."""

from tonewatch.plans.common_sql import (
    CREATED_TIME,
    FIRST_STORED,
    NET_SENTIMENT,
    SENTIMENT_COUNTS,
    first_rows,
    floor_time,
    parse_json_messages,
    seconds_between,
)

RECENT_MESSAGES = f"""
    SELECT row_number() OVER (ORDER BY ingest_ts, topic_name, msg_partition, msg_offset)::INT
               AS position,
           position > count(*) OVER () - 20 AS is_latest, topic_name, msg_partition, msg_offset,
           ingest_ts, id, source, topic, sentiment, confidence, text, window_start, post_count,
           avg_confidence
    FROM (FROM {parse_json_messages("(FROM enriched_messages UNION ALL FROM metric_messages)")}
          ORDER BY ingest_ts DESC, topic_name DESC, msg_partition DESC, msg_offset DESC
          LIMIT 200)"""

DASHBOARD_PANELS = f"""
    WITH buffer AS MATERIALIZED ({RECENT_MESSAGES})
    SELECT 'events' AS panel, NULL::VARCHAR AS source, NULL::VARCHAR AS sentiment, count(*) AS n
    FROM buffer
    UNION ALL SELECT 'sources', NULL, NULL, count(DISTINCT source) FROM buffer
    UNION ALL SELECT 'labels', NULL, NULL, count(DISTINCT sentiment) FROM buffer
    UNION ALL SELECT 'distribution', NULL, coalesce(sentiment, 'unknown'), count(*)
              FROM buffer GROUP BY 3
    UNION ALL SELECT 'by_source', coalesce(source, 'unknown'), coalesce(sentiment, 'unknown'),
                     count(*)
              FROM buffer GROUP BY 2, 3"""

ARCHIVE_SUMMARY_COUNTS = """
    SELECT count(*) AS events, count(DISTINCT (source, id)) AS posts,
           count(DISTINCT source) AS sources, count(DISTINCT sentiment) AS labels
    FROM post_archive"""

LABEL_SHARES = """
    SELECT *, posts / sum(posts) OVER () AS share,
           row_number() OVER (ORDER BY posts DESC, sentiment)::INT AS rank
    FROM (SELECT coalesce(sentiment, 'unknown') AS sentiment, count(*) AS posts
          FROM post_archive GROUP BY 1)"""

LABEL_SHARES_BY_TOPIC = """
    SELECT level, source, topic, sentiment, count(*) AS posts,
           posts / sum(posts) OVER (PARTITION BY level, source, topic) AS share,
           avg(confidence) AS avg_confidence
    FROM (SELECT unnest(['source', 'topic']) AS level, source, unnest([NULL, topic]) AS topic,
                 coalesce(sentiment, 'unknown') AS sentiment, confidence
          FROM post_archive)
    GROUP BY level, source, topic, sentiment"""

_BY_HOUR = (
    f"(SELECT *, {floor_time('ingest_ts', 3600)} AS hour_start FROM post_archive)"
)

HOURLY_TREND = f"""
    WITH calendar AS (
        SELECT source, unnest((
            SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)
            FROM {_BY_HOUR})) AS hour_start
        FROM (SELECT DISTINCT source FROM post_archive)),
    hours AS (
        SELECT source, hour_start, count(record_id) AS posts, {SENTIMENT_COUNTS}, {NET_SENTIMENT}
        FROM calendar LEFT JOIN {_BY_HOUR} USING (source, hour_start) GROUP BY ALL)
    SELECT *, sum(positive - negative) OVER moving / nullif(sum(positive + negative) OVER moving, 0)
                  AS moving_net_sentiment
    FROM hours WINDOW moving AS (PARTITION BY source ORDER BY hour_start ROWS 23 PRECEDING)"""

SENTIMENT_SHIFTS = f"""
    WITH hours AS (
        SELECT source, hour_start, count(*) AS posts, {SENTIMENT_COUNTS} FROM {_BY_HOUR}
        WHERE sentiment IN ('positive', 'negative') GROUP BY ALL),
    compared AS (
        SELECT this.*, sum(earlier.posts)::BIGINT AS baseline_posts,
               sum(earlier.negative) AS baseline_negative
        FROM hours this JOIN hours earlier ON earlier.source = this.source
         AND epoch(this.hour_start) - epoch(earlier.hour_start) BETWEEN 3600 AND 86400
        GROUP BY ALL)
    SELECT source, hour_start, posts, negative / posts AS negative_share, baseline_posts,
           baseline_negative / baseline_posts AS baseline_share,
           if(negative_share > baseline_share, 'worse', 'better') AS direction
    FROM compared WHERE posts >= 10 AND baseline_posts >= 10
      AND 5 * abs(negative * baseline_posts - baseline_negative * posts)
          >= posts * baseline_posts"""

_COMMENTS = "(FROM post_archive WHERE source = 'youtube' AND video_id IS NOT NULL)"

VIDEO_SENTIMENT = f"""
    SELECT video_id, count(*) AS comments, count(DISTINCT nullif(author, '')) AS authors,
           {SENTIMENT_COUNTS}, sum(liked)::BIGINT AS likes,
           sum(if(sentiment = 'positive', 1, -1) * (liked + 1)) FILTER (has_tone)
               / sum(liked + 1) FILTER (has_tone) AS weighted_sentiment
    FROM (SELECT *, greatest(like_count, 0)::BIGINT AS liked,
                 sentiment IN ('positive', 'negative') AS has_tone
          FROM {first_rows(_COMMENTS, "video_id, id", "ingest_ts DESC, record_id DESC")})
    GROUP BY ALL"""

NEWEST_COMMENTS = f"""
    SELECT video_id,
           row_number() OVER (PARTITION BY video_id ORDER BY created_ts DESC NULLS LAST, id)::INT
               AS rank,
           id, created_ts, text, like_count
    FROM (SELECT *, {CREATED_TIME} AS created_ts
          FROM {first_rows(_COMMENTS, "video_id, id", "ingest_ts, record_id")})
    QUALIFY rank <= 20"""

PUBLISHER_SENTIMENT = rf"""
    SELECT regexp_replace(lower(regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/?#:]*)', 1)),
                          '^www\.', '') AS host,
           count(*) AS posts, count(DISTINCT source) AS sources, {SENTIMENT_COUNTS}, {NET_SENTIMENT}
    FROM {FIRST_STORED} WHERE host <> '' GROUP BY ALL"""

_FIRST_PER_URL = first_rows("post_archive", "source, url", "ingest_ts, record_id")

CROSS_SOURCE_LINKS = f"""
    SELECT url, story.id AS story_id, story.ingest_ts AS story_ts,
           story.sentiment AS story_sentiment, article.ingest_ts AS article_ts,
           article.sentiment AS article_sentiment, stories,
           {seconds_between("article.ingest_ts", "story.ingest_ts")} AS lead_seconds
    FROM {_FIRST_PER_URL} story JOIN {_FIRST_PER_URL} article USING (url)
    JOIN (SELECT url, count(DISTINCT id) AS stories FROM post_archive
          WHERE source = 'hackernews' GROUP BY ALL) USING (url)
    WHERE story.source = 'hackernews' AND article.source = 'newsapi' AND url <> ''"""
