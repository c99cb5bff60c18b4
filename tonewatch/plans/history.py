"""Queries that maintain the post archive and recompute metrics from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.time import parse_created_at
from tonewatch.jobs import backfill
from tonewatch.jobs.archive import CurrentPosts
from tonewatch.operators.dedup import compact, unseen_posts
from tonewatch.operators.messages import valid_posts
from tonewatch.operators.windows import (
    current_metrics,
    metric_updates,
    reconcile,
    roll_up,
    window_metrics,
)
from tonewatch.plans.common import (
    create_scratch_table,
    read_stored_messages,
    read_stored_posts,
)
from tonewatch.schemas import ARRIVAL_ORDER, AUDIT_TABLES
from tonewatch.sources.scratch import new_scratch_folder


def archive_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive into a new table; return each post's first record and copy count."""
    table = create_scratch_table(spark, "first-seen-posts")
    table.replace(compact(read_stored_posts(spark, data_dir)))
    record_columns = (
        "record_id",
        "ingest_ts",
        "topic",
        "score",
        "like_count",
        "sentiment",
    )
    return table.read().select("source", "id", *record_columns, "copies", "last_seen")


def posts_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw posts not yet in the archive, so an incremental run enriches only new posts."""
    columns = ("source", "id", "text", "topic", "ingest_ts")
    raw = valid_posts(
        read_stored_messages(spark, data_dir, "raw_messages"), ["text", "topic"]
    )
    unseen = unseen_posts(
        raw.select(*columns, *ARRIVAL_ORDER), read_stored_posts(spark, data_dir)
    )
    return unseen.select(*columns)


def merge_posts_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched topic into a table of current posts; return each post's merge action."""
    current_posts = CurrentPosts(new_scratch_folder(spark, "current-posts"))
    current_posts.load_archive(read_stored_posts(spark, data_dir))
    merged = current_posts.merge(
        read_stored_messages(spark, data_dir, "enriched_messages")
    )
    version_columns = (
        "text",
        "score",
        "like_count",
        "sentiment",
        "confidence",
        "ingest_ts",
    )
    return merged.select("source", "id", "action", *version_columns)


def sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute metrics for the enriched topic in one batch, including late data."""
    enriched = read_stored_messages(spark, data_dir, "enriched_messages")
    return window_metrics(valid_posts(enriched, ["sentiment", "confidence"]))


def backfill_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the five-minute metrics from all stored posts into a table partitioned by day."""
    output_dir = new_scratch_folder(spark, "window-metrics")
    return backfill.backfill_window_metrics(
        read_stored_posts(spark, data_dir), output_dir
    ).read()


def backfill_windows_by_created_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute metrics by post creation time; unknown times get null window bounds."""
    return window_metrics(
        read_stored_posts(spark, data_dir), parse_created_at(F.col("created_at"))
    )


def rollup_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the metric changelog by hour and day, using only the latest total per window."""
    updates = metric_updates(read_stored_messages(spark, data_dir, "metric_messages"))
    return roll_up(current_metrics(updates))


def reconcile_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published and recomputed totals to find the windows that need a backfill."""
    enriched, updates = (
        read_stored_messages(spark, data_dir, name) for name in AUDIT_TABLES
    )
    recomputed = window_metrics(valid_posts(enriched, ["sentiment", "confidence"]))
    return reconcile(current_metrics(metric_updates(updates)), recomputed)
