"""Aggregations of stored posts by video, publisher and URL."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.measures import (
    NEGATIVE,
    POSITIVE,
    net_sentiment,
    sentiment_counts,
)
from tonewatch.functions.text import extract_web_host
from tonewatch.functions.time import parse_created_at, seconds_between
from tonewatch.operators.dedup import first_by, deduplicate_stored_posts, last_by
from tonewatch.schemas import COMMENTS, HEADLINES, STORED_ORDER, STORIES

_COMMENT_KEY = ("id", "video_id")


def newest_comments(posts: DataFrame, per_video: int = 20) -> DataFrame:
    """Return the latest comments for each video by creation time, with null timestamps last.

    Spark pushes the rank filter down as a group limit before the shuffle, so each task shuffles
    at most ``per_video`` rows per video, even for hot keys.
    """
    comments = first_by(
        _select_video_comments(posts, "created_at", "text", "like_count"),
        _COMMENT_KEY,
        STORED_ORDER,
    )
    newest_first = Window.partitionBy("video_id").orderBy(
        F.desc_nulls_last("created_ts"), "id"
    )
    return (
        comments.withColumn("created_ts", parse_created_at(F.col("created_at")))
        .withColumn("rank", F.row_number().over(newest_first))
        .filter(F.col("rank") <= per_video)
        .select("video_id", "rank", "id", "created_ts", "text", "like_count")
    )


def video_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate sentiment per video from each comment's latest record, weighted by 1 + likes."""
    comments = last_by(
        _select_video_comments(posts, "author", "sentiment", "like_count"),
        _COMMENT_KEY,
        STORED_ORDER,
    )
    likes = F.greatest("like_count", F.lit(0)).cast("bigint")
    sign = F.when(F.col("sentiment") == POSITIVE, 1).when(
        F.col("sentiment") == NEGATIVE, -1
    )
    weighted_score = sign * (likes + 1)
    return comments.groupBy("video_id").agg(
        F.count("*").alias("comments"),
        F.count_distinct(F.nullif("author", F.lit(""))).alias("authors"),
        *sentiment_counts(),
        F.sum(likes).alias("likes"),
        (F.sum(weighted_score) / F.sum(F.abs(weighted_score))).alias(
            "weighted_sentiment"
        ),
    )


def publisher_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate post counts and sentiment per URL host after deduplicating posts."""
    deduplicated = deduplicate_stored_posts(
        posts.withColumn("host", extract_web_host("url")), "host", "sentiment"
    )
    return (
        deduplicated.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("source").alias("sources"),
            *sentiment_counts(),
        )
        .select("*", net_sentiment())
    )


def cross_source_links(posts: DataFrame) -> DataFrame:
    """Return URLs seen as both a story and an article, with the earliest record of each.

    Both sources are aggregated together rather than joined, so duplicates cause no fan-out.
    """
    record = F.struct(*STORED_ORDER, "id", "sentiment")
    is_story = F.col("source") == STORIES
    per_story = (
        posts.filter(F.col("source").isin(STORIES, HEADLINES) & (F.col("url") != ""))
        .groupBy("id", "url")
        .agg(
            F.min(F.when(is_story, record)).alias("story"),
            F.min(F.when(~is_story, record)).alias("article"),
        )
    )
    links = per_story.groupBy("url").agg(
        F.min("story").alias("story"),
        F.min("article").alias("article"),
        F.count("story").alias("stories"),
    )
    return links.filter(
        F.col("story").isNotNull() & F.col("article").isNotNull()
    ).select(
        "url",
        F.col("story.id").alias("story_id"),
        F.col("story.ingest_ts").alias("story_ts"),
        F.col("story.sentiment").alias("story_sentiment"),
        F.col("article.ingest_ts").alias("article_ts"),
        F.col("article.sentiment").alias("article_sentiment"),
        "stories",
        seconds_between("article.ingest_ts", "story.ingest_ts").alias("lead_seconds"),
    )


def _select_video_comments(posts: DataFrame, *columns: str) -> DataFrame:
    comments = posts.filter(
        (F.col("source") == COMMENTS) & F.col("video_id").isNotNull()
    )
    return comments.select(*_COMMENT_KEY, *STORED_ORDER, *columns)
