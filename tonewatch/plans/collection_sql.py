"""DuckDB reference SQL for the ``collection`` queries."""

from tonewatch.plans.common_sql import (
    classify_posts,
    first_rows,
    floor_time,
    window_metrics,
)
from tonewatch.schemas import FEED_PAYLOADS


def _unnest_entries(feed: str, array_column: str) -> str:
    return f"""(
        SELECT *, unnest({array_column}) AS entry, generate_subscripts({array_column}, 1)::INT AS position
        FROM (SELECT DISTINCT * FROM {feed}))"""


_LISTINGS = _unnest_entries("story_polls", "ids")
_ARTICLES = _unnest_entries("headline_polls", "response.articles")
_THREADS = f"""(
    SELECT *, entry.snippet.topLevelComment.snippet AS comment
    FROM {_unnest_entries("comment_fetches", "response.items")})"""
_VALID_THREADS = f"(FROM {_THREADS} WHERE entry.id IS NOT NULL AND comment IS NOT NULL)"
_SEARCH_HITS = f"""(
    SELECT *, entry.id.videoId AS video_id FROM {_unnest_entries("video_searches", "response.items")}
    WHERE search_query IN ('artificial intelligence', 'technology news', 'stock market')
      AND position <= 5 AND entry.id.videoId IS NOT NULL)"""
_NEWS_SCOPE = """
    language = 'en' AND category IN ('technology', 'business', 'science', 'health', 'general')"""
_ACCEPTED_ARTICLES = f"""(
    FROM {_ARTICLES}
    WHERE {_NEWS_SCOPE} AND position <= 10 AND entry.title IS NOT NULL AND entry.url <> '')"""
_FIRST_ARTICLES = first_rows(
    _ACCEPTED_ARTICLES, "entry.url", "fetched_at, fetch_id, position"
)

STORY_POSTS = f"""
    SELECT item.id::VARCHAR AS id, 'hackernews' AS source, item.title AS text,
           coalesce(item.url, '') AS url, coalesce(item."by", '') AS author,
           coalesce(item.score, 0) AS score, coalesce(item.time, 0)::VARCHAR AS created_at,
           f.fetched_at
    FROM story_fetches f JOIN {_LISTINGS} l ON l.poll_id = f.poll_id AND l.entry = f.item.id
    WHERE position <= 30 AND item.title <> ''
    QUALIFY row_number() OVER (PARTITION BY item.id ORDER BY f.fetched_at, fetch_id) = 1"""

HEADLINE_POSTS = f"""
    SELECT md5(entry.url) AS id, 'newsapi' AS source,
           entry.title || ' ' || coalesce(entry.description, '') AS text,
           coalesce(entry.author, '') AS author, category AS topic, entry.url AS url,
           coalesce(entry.publishedAt, '') AS created_at, fetched_at
    FROM {_FIRST_ARTICLES}"""

COMMENT_POSTS = f"""
    SELECT t.entry.id AS id, 'youtube' AS source, coalesce(comment.textDisplay, '') AS text,
           coalesce(comment.authorDisplayName, '') AS author, video_id, search_query AS topic,
           coalesce(comment.likeCount, 0) AS like_count,
           coalesce(comment.publishedAt, '') AS created_at, t.fetched_at
    FROM {_SEARCH_HITS} s JOIN {_VALID_THREADS} t USING (poll_id, video_id)
    WHERE t.position <= 20
    QUALIFY row_number() OVER (PARTITION BY t.entry.id
        ORDER BY s.fetched_at, s.fetch_id, s.position, t.fetched_at, t.fetch_id, t.position) = 1"""

COMMENT_TEXTS = (
    f"SELECT id, text, video_id, topic, like_count, fetched_at FROM ({COMMENT_POSTS})"
)

REJECTED_ENTRIES = f"""
    SELECT DISTINCT 'story_fetches' AS feed, fetch_id, 1 AS position, fetched_at,
           'missing id' AS reason
    FROM story_fetches WHERE item.title <> '' AND item.id IS NULL
    UNION ALL
    SELECT 'headline_polls', fetch_id, position, fetched_at,
           CASE WHEN entry IS NULL THEN 'missing article'
                WHEN entry.title IS NULL THEN 'missing title' ELSE 'missing url' END
    FROM {_ARTICLES} WHERE entry.title IS NULL OR coalesce(entry.url, '') = ''
    UNION ALL
    SELECT 'comment_fetches', fetch_id, position, fetched_at,
           CASE WHEN entry IS NULL THEN 'missing thread'
                WHEN entry.id IS NULL THEN 'missing id' ELSE 'missing comment snippet' END
    FROM {_THREADS} WHERE entry.id IS NULL OR comment IS NULL"""

FAILURE_RATES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, {floor_time("fetched_at", 3600)} AS hour_start, count(*) AS requests,
           count(*) FILTER ({payload} IS NULL) AS failed, failed / requests AS failure_rate,
           2 * failed > requests AS alert
    FROM (SELECT DISTINCT * FROM {feed}) GROUP BY hour_start"""
    for feed, payload in FEED_PAYLOADS.items()
)

MISSED_STORIES = f"""
    SELECT entry AS story_id, min(fetched_at) AS first_listed, count(DISTINCT poll_id) AS polls,
           min(position) AS best_position,
           if(best_position > 30, 'beyond_limit', 'no_usable_item') AS reason
    FROM {_LISTINGS} WHERE entry IS NOT NULL
      AND entry NOT IN (SELECT id::BIGINT FROM ({STORY_POSTS}))
    GROUP BY entry"""

NEW_ARTICLES_PER_REQUEST = f"""
    SELECT category, {floor_time("fetched_at", 3600)} AS hour_start, count(*) AS requests,
           coalesce(sum(accepted), 0)::BIGINT AS articles,
           coalesce(sum(firsts), 0)::BIGINT AS new_articles,
           new_articles / requests AS new_per_request
    FROM (SELECT DISTINCT fetch_id, category, fetched_at FROM headline_polls WHERE {_NEWS_SCOPE})
    LEFT JOIN (SELECT fetch_id, count(*) AS accepted FROM {_ACCEPTED_ARTICLES} GROUP BY ALL)
        USING (fetch_id)
    LEFT JOIN (SELECT fetch_id, count(*) AS firsts FROM {_FIRST_ARTICLES} GROUP BY ALL)
        USING (fetch_id)
    GROUP BY category, hour_start"""

SEARCH_FANOUT = f"""
    SELECT s.fetch_id, position, search_query, video_id, count(f.fetch_id) AS fetches,
           count(f.fetch_id) FILTER (f.response IS NULL) AS failed_fetches,
           coalesce(sum(sound), 0)::BIGINT AS threads
    FROM {_SEARCH_HITS} s
    LEFT JOIN (SELECT DISTINCT * FROM comment_fetches) f USING (poll_id, video_id)
    LEFT JOIN (SELECT fetch_id, count(*) AS sound FROM {_VALID_THREADS} WHERE position <= 20
               GROUP BY ALL) t ON t.fetch_id = f.fetch_id
    GROUP BY ALL"""

CURRENT_COMMENTS = f"""
    SELECT entry.id AS id, arg_min(video_id, seen) AS video_id,
           arg_max(coalesce(comment.textDisplay, ''), seen) AS text,
           arg_min(coalesce(comment.likeCount, 0), seen) AS first_likes,
           arg_max(coalesce(comment.likeCount, 0), seen) AS like_count,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings
    FROM (SELECT *, row_number() OVER (ORDER BY fetched_at, fetch_id, position) AS seen
          FROM {_VALID_THREADS})
    GROUP BY entry.id"""

_ALL_POSTS = f"""(
    ({STORY_POSTS}) UNION ALL BY NAME ({HEADLINE_POSTS}) UNION ALL BY NAME ({COMMENT_POSTS}))"""

FEED_WINDOW_METRICS = window_metrics(classify_posts(_ALL_POSTS), "fetched_at")

RECENT_STORIES = f"""
    SELECT id, row_number() OVER (ORDER BY fetched_at, id::BIGINT)::INT AS position,
           position > count(*) OVER () - 20 AS is_latest, text, fetched_at, sentiment, confidence
    FROM (FROM {classify_posts(f"({STORY_POSTS})")} ORDER BY fetched_at DESC, id::BIGINT DESC
          LIMIT 200)"""
