"""Dashboard queries, and sentiment reports over all stored posts."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs.dashboard import Dashboard
from tonewatch.operators import audiences, dashboard, trends
from tonewatch.plans.common import read_stored_posts
from tonewatch.schemas import MESSAGE_KEY
from tonewatch.sources.scratch import new_scratch_folder
from tonewatch.sources.tables import Tables


def recent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 200 posts and metric updates in a common schema, flagging the latest 20."""
    post_cols = ("id", "source", "topic", "sentiment", "confidence", "text")
    metric_cols = ("window_start", "post_count", "avg_confidence")
    recent_df = dashboard.recent_messages(_read_dashboard_messages(spark, data_dir))
    return recent_df.select(
        "position", "is_latest", *MESSAGE_KEY, "ingest_ts", *post_cols, *metric_cols
    )


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key and raw value of the last 20 messages, including entities and unknown keys."""
    messages_df = _read_dashboard_messages(spark, data_dir)
    return dashboard.event_fields(
        dashboard.recent_messages(messages_df, dashboard.LATEST_SHOWN)
    )


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from the start of both topics and return its panel metrics."""
    dashboard_job = Dashboard(new_scratch_folder(spark, "dashboard"))
    dashboard_job.refresh(_read_dashboard_messages(spark, data_dir))
    return dashboard_job.panels()


def archive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and the distinct posts, sources and labels in the archive."""
    return dashboard.archive_summary_counts(read_stored_posts(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored posts per sentiment label, ranked by descending frequency."""
    return dashboard.sentiment_distribution(read_stored_posts(spark, data_dir))


def sentiment_by_source_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by source, with a drill-down to each news category and tracked search."""
    return dashboard.sentiment_by_source_and_topic(read_stored_posts(spark, data_dir))


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly sentiment series per source, with 24-hour rolling net sentiment."""
    return trends.sentiment_trend(read_stored_posts(spark, data_dir))


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a source's negative share deviates sharply from the previous 24 hours."""
    return trends.sentiment_shifts(read_stored_posts(spark, data_dir))


def video_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comments, commenters, likes and like-weighted sentiment per video."""
    return audiences.video_sentiment(read_stored_posts(spark, data_dir))


def newest_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently created comments for each video."""
    return audiences.newest_comments(read_stored_posts(spark, data_dir))


def publisher_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate story and article counts and sentiment by URL host."""
    return audiences.publisher_sentiment(read_stored_posts(spark, data_dir))


def cross_source_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stories and articles on URL and return the lead time and both sentiment labels."""
    return audiences.cross_source_links(read_stored_posts(spark, data_dir))


def _read_dashboard_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).messages(["enriched_messages", "metric_messages"])
