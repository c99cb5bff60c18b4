"""Queries that ingest landed feed responses as posts and report on ingestion health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.time import to_utc_date
from tonewatch.jobs.archive import CommentLikes
from tonewatch.jobs.backfill import backfill_from_feeds
from tonewatch.jobs.dashboard import DASHBOARD_TOPICS, Dashboard
from tonewatch.operators import comments, headlines, rejects, stories
from tonewatch.operators.dashboard import get_most_recent
from tonewatch.operators.messages import parse_json_messages
from tonewatch.plans.common import (
    create_scratch_broker,
    create_scratch_run,
    create_scratch_table,
    word_list_enricher,
)
from tonewatch.schemas import (
    COMMENTS,
    ENRICHED_TOPIC,
    FEED_SCHEMAS,
    HEADLINES,
    RAW_TOPICS,
    STORIES,
)
from tonewatch.sources.files import Location
from tonewatch.sources.scratch import new_scratch_folder
from tonewatch.sources.tables import Tables
from tonewatch.streaming.collectors import Collector

_COLLECTED_FIELDS = {
    STORIES: ("id", "source", "text", "url", "author", "score", "created_at"),
    HEADLINES: ("id", "source", "text", "author", "topic", "url", "created_at"),
    COMMENTS: (
        "id",
        "source",
        "text",
        "author",
        "video_id",
        "topic",
        "like_count",
        "created_at",
    ),
}


def ingest_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the story collector and return the published posts."""
    return _run_collector(Collector.of_stories(), Tables(spark, data_dir))


def ingest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the headline collector, quarantine invalid articles and return the published posts."""
    quarantine = new_scratch_folder(spark, "quarantine")
    return _run_collector(Collector.of_headlines(), Tables(spark, data_dir), quarantine)


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment collector, quarantine invalid threads and return the published posts."""
    quarantine = new_scratch_folder(spark, "quarantine")
    return _run_collector(Collector.of_comments(), Tables(spark, data_dir), quarantine)


def stream_ingest_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both story feeds, restart the collector and return the published posts."""
    return _run_collector(Collector.of_stories(), Tables(spark, data_dir), launches=2)


def stream_ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both comment feeds, restart the collector and return the published posts."""
    posts = _run_collector(Collector.of_comments(), Tables(spark, data_dir), launches=2)
    return posts.drop("source", "author", "created_at")


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed entries and return their locations and reject reasons."""
    tables = Tables(spark, data_dir)
    quarantine = create_scratch_table(spark, "quarantine")
    rejected_records = rejects.find_feed_rejects(
        {name: tables.records(name) for name in rejects.POST_FEEDS}
    )
    quarantine.replace(rejected_records.filter(F.col("position").isNotNull()))
    return quarantine.read().drop("content")


def producer_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly share of failed requests of each feed, with an alert above one half."""
    tables = Tables(spark, data_dir)
    return rejects.failure_rates({name: tables.read(name) for name in FEED_SCHEMAS})


def missed_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stories listed in the feed but never published, so they can be backfilled."""
    tables = Tables(spark, data_dir)
    return stories.missed_stories(
        tables.read("story_polls"), tables.read("story_fetches")
    )


def poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new articles per request by category and hour, to help allocate API quota."""
    return headlines.poll_yield(Tables(spark, data_dir).read("headline_polls"))


def video_comment_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetches and threads for each tracked search's videos, including those with none."""
    tables = Tables(spark, data_dir)
    return comments.search_fanout(
        tables.read("video_searches"), tables.read("comment_fetches")
    )


def upsert_comment_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert comment fetches into the current likes table: history first, then the latest day."""
    fetches = Tables(spark, data_dir).read("comment_fetches")
    likes = CommentLikes(new_scratch_folder(spark, "comment-likes"))
    (last_date,) = fetches.agg(to_utc_date(F.max("fetched_at"))).first()
    likes.apply(fetches.filter(to_utc_date("fetched_at") < last_date))
    likes.apply(fetches.filter(to_utc_date("fetched_at") == last_date))
    return likes.read()


def feeds_to_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end backfill from landed feeds to five-minute sentiment metrics."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_folder(spark, "backfill")
    return backfill_from_feeds(tables, word_list_enricher(tables), output_dir).read()


def stories_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minimal deployment: ingest, enrich and display stories without the window job."""
    tables = Tables(spark, data_dir)
    broker = create_scratch_broker(spark)
    run = create_scratch_run(spark)
    run.wait(Collector.of_stories().start(tables, broker, run))
    raw_messages = broker.read([RAW_TOPICS[STORIES]])
    broker.publish(
        ENRICHED_TOPIC, word_list_enricher(tables).enrich_messages(raw_messages)
    )

    display_cols = ["id", "source", "text", "sentiment", "confidence"]
    events = parse_json_messages(broker.read(DASHBOARD_TOPICS), display_cols).select(
        *display_cols, "topic_name", F.col("ingest_ts").alias("fetched_at")
    )
    dashboard = Dashboard(new_scratch_folder(spark, "dashboard"))
    dashboard.show_buffer(
        get_most_recent(events, ["fetched_at", F.col("id").try_cast("bigint")])
    )
    return dashboard.buffer().select(
        "id", "position", "is_latest", "text", "fetched_at", "sentiment", "confidence"
    )


def _run_collector(
    collector: Collector,
    tables: Tables,
    quarantine: Location | None = None,
    launches: int = 1,
) -> DataFrame:
    broker = create_scratch_broker(tables.spark)
    run = create_scratch_run(tables.spark)
    for _ in range(launches):
        run.wait(collector.start(tables, broker, run, quarantine))
    return collector.published(
        broker, [*_COLLECTED_FIELDS[collector.source], "fetched_at"]
    )
