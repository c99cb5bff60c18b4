"""Names and schema definitions for the feeds, topics and tables."""

from collections.abc import Mapping
from datetime import timedelta

# Values of a post's ``source`` field.
STORIES = "hackernews"
HEADLINES = "newsapi"
COMMENTS = "youtube"
SOURCES = (STORIES, HEADLINES, COMMENTS)

# How often each collector polls its provider.
POLL_INTERVALS = {
    STORIES: timedelta(seconds=30),
    HEADLINES: timedelta(minutes=15),
    COMMENTS: timedelta(minutes=60),
}

# Topic names.
RAW_TOPICS = {
    STORIES: "raw.hackernews",
    HEADLINES: "raw.newsapi",
    COMMENTS: "raw.youtube",
}
ENRICHED_TOPIC = "enriched.nlp"
METRICS_TOPIC = "analytics.sentiment"

# The id comes first because Spark sorts by a prefix of the first key, and source is low-cardinality.
POST_KEY = ("id", "source")

# JSON fields of raw posts, their annotations, and window metrics.
POST_FIELDS = {
    "id": "string",
    "source": "string",
    "text": "string",
    "author": "string",
    "topic": "string",
    "url": "string",
    "video_id": "string",
    "created_at": "string",
    "score": "int",
    "like_count": "int",
}

ANNOTATION_FIELDS = {
    "sentiment": "string",
    "confidence": "double",
    "entities": "array<struct<text:string,label:string>>",
    "enriched": "boolean",
}

ENRICHED_FIELDS = POST_FIELDS | ANNOTATION_FIELDS

METRIC_FIELDS = {
    "window_start": "string",
    "window_end": "string",
    "source": "string",
    "sentiment": "string",
    "post_count": "bigint",
    "avg_confidence": "double",
}

METRIC_KEY = ("window_start", "source", "sentiment")

MESSAGE_KEY = ("topic_name", "msg_partition", "msg_offset")

# Sort keys that give a total order: messages by producer timestamp, messages by arrival time,
# and stored posts by ingestion time.
SENT_ORDER = ("ingest_ts", *MESSAGE_KEY)
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_KEY)
STORED_ORDER = ("ingest_ts", "record_id")


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of field names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


MESSAGE_SCHEMA = """
    msg_offset bigint, msg_partition int, topic_name string, ingest_ts timestamp,
    arrived_at timestamp, value binary, headers map<string,string>"""

ARCHIVE_SCHEMA = f"record_id bigint, {to_ddl(ENRICHED_FIELDS)}, ingest_ts timestamp"

# One row per request. Nested field names match the providers' APIs.
FEED_SCHEMAS = {
    "story_polls": "poll_id bigint, fetched_at timestamp, ids array<bigint>",
    "story_fetches": """
        fetch_id bigint, poll_id bigint, fetched_at timestamp,
        item struct<id:bigint, title:string, url:string, score:int, `by`:string, time:bigint>""",
    "headline_polls": """
        fetch_id bigint, poll_id bigint, fetched_at timestamp, category string, language string,
        response struct<articles:array<struct<
            title:string, description:string, author:string, url:string, publishedAt:string>>>""",
    "video_searches": """
        fetch_id bigint, poll_id bigint, fetched_at timestamp, search_query string,
        response struct<items:array<struct<id:struct<videoId:string>>>>""",
    "comment_fetches": """
        fetch_id bigint, poll_id bigint, fetched_at timestamp, video_id string,
        response struct<items:array<struct<id:string, snippet:struct<topLevelComment:struct<
            snippet:struct<textDisplay:string, authorDisplayName:string, likeCount:int,
                           publishedAt:string>>>>>>""",
}

SOURCE_FEEDS = {
    STORIES: ("story_polls", "story_fetches"),
    HEADLINES: ("headline_polls",),
    COMMENTS: ("video_searches", "comment_fetches"),
}

# The column of each feed that holds the API response; it is null for a failed request.
FEED_PAYLOADS = {
    "story_polls": "ids",
    "story_fetches": "item",
    "headline_polls": "response",
    "video_searches": "response",
    "comment_fetches": "response",
}

# The SQL expression for the array of entries in each feed's response.
FEED_ENTRIES = {
    "story_polls": "ids",
    "story_fetches": "array(item)",
    "headline_polls": "response.articles",
    "video_searches": "response.items",
    "comment_fetches": "response.items",
}

MESSAGE_TABLES = ("raw_messages", "enriched_messages", "metric_messages")

# Captured input and output of a window job, used for reconciliation.
AUDIT_TABLES = ("audit_enriched_messages", "audit_metric_messages")

TABLE_SCHEMAS = {
    **FEED_SCHEMAS,
    **dict.fromkeys(MESSAGE_TABLES + AUDIT_TABLES, MESSAGE_SCHEMA),
    "post_archive": ARCHIVE_SCHEMA,
    "sentiment_lexicon": "word string, polarity string",
    "entity_gazetteer": "name string, label string",
}
