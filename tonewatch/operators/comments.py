"""Transformations for the comment feed: video searches and each video's fetched threads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.text import coalesce_empty
from tonewatch.operators.dedup import first_by
from tonewatch.operators.skew import HotKeys, join_skewed
from tonewatch.schemas import COMMENTS, POST_KEY

# Video search queries tracked by default.
SEARCHES = ("artificial intelligence", "technology news", "stock market")

# Videos recur across polls, so the join key matches a fetch only to searches from the same poll.
_VIDEO_KEY = ("poll_id", "video_id")


@dataclass(frozen=True)
class CommentScope:
    """Search queries to track, with limits on videos per search and threads per video."""

    searches: tuple[str, ...] = SEARCHES
    videos_per_search: int = 5
    threads_per_video: int = 20

    def threads(self) -> Column:
        return F.slice("response.items", 1, self.threads_per_video)


def thread_defect(thread: Column) -> Column:
    """Return the validation error for a comment thread, or null if it is valid."""
    return (
        F.when(thread.isNull(), "missing thread")
        .when(thread["id"].isNull(), "missing id")
        .when(_top_level_comment(thread).isNull(), "missing comment snippet")
    )


def search_hits(searches: DataFrame, scope: CommentScope = CommentScope()) -> DataFrame:
    """Explode the top results of each tracked search into one row per video."""
    video_ids = F.slice("response.items.id.videoId", 1, scope.videos_per_search)
    return (
        searches.filter(F.col("search_query").isin(*scope.searches))
        .select("*", F.posexplode(video_ids).alias("index", "video_id"))
        .filter(F.col("video_id").isNotNull())
        .withColumn("position", F.col("index") + 1)
        .drop("response", "index")
    )


def comment_sightings(
    searches: DataFrame, fetches: DataFrame, scope: CommentScope = CommentScope()
) -> DataFrame:
    """Convert each valid thread on a tracked video to a post with an ``arrival`` sort key.

    A comment's topic comes from the first search in the poll that found its video. Later
    searches are dropped before the join to avoid fan-out.
    """
    first_search = F.min(F.struct("fetched_at", "fetch_id", "position", "search_query"))
    videos = (
        search_hits(searches, scope)
        .groupBy(*_VIDEO_KEY)
        .agg(first_search.alias("search"))
    )
    pages = fetches.select(
        *_VIDEO_KEY, "fetch_id", "fetched_at", scope.threads().alias("threads")
    )
    valid_threads = _valid_threads(
        join_skewed(pages, videos, _VIDEO_KEY), F.col("threads")
    )
    comment = _top_level_comment(F.col("thread"))
    return valid_threads.select(
        F.col("thread.id").alias("id"),
        F.lit(COMMENTS).alias("source"),
        coalesce_empty(comment["textDisplay"]).alias("text"),
        coalesce_empty(comment["authorDisplayName"]).alias("author"),
        "video_id",
        F.col("search.search_query").alias("topic"),
        F.coalesce(comment["likeCount"], F.lit(0)).alias("like_count"),
        coalesce_empty(comment["publishedAt"]).alias("created_at"),
        "fetched_at",
        F.struct("search", "fetched_at", "fetch_id", "index").alias("arrival"),
    )


def comment_posts(
    searches: DataFrame, fetches: DataFrame, scope: CommentScope = CommentScope()
) -> DataFrame:
    """Return one post per comment thread, keeping its first occurrence across tracked searches."""
    occurrences = comment_sightings(searches, fetches, scope)
    return first_by(occurrences, POST_KEY, ["arrival"]).drop("arrival")


def search_fanout(
    searches: DataFrame, fetches: DataFrame, scope: CommentScope = CommentScope()
) -> DataFrame:
    """Count fetches, failed fetches and valid threads for each video a tracked search returned."""
    valid_threads = F.filter(
        scope.threads(), lambda thread: thread_defect(thread).isNull()
    )
    requests = fetches.select(
        "fetch_id",
        *_VIDEO_KEY,
        F.col("response").isNull().alias("failed"),
        F.array_size(valid_threads).alias("threads"),
    ).distinct()
    per_video = requests.groupBy(*_VIDEO_KEY).agg(
        F.count("*").alias("fetches"),
        F.count_if("failed").alias("failed_fetches"),
        F.sum("threads").alias("threads"),
    )
    hits = search_hits(searches, scope)
    joined = HotKeys.measure(hits, _VIDEO_KEY).join(
        hits.distinct(), per_video, _VIDEO_KEY, "left"
    )
    count_cols = ["fetches", "failed_fetches", "threads"]
    return joined.select(
        "fetch_id", "position", "search_query", "video_id", *count_cols
    ).fillna(0)


def comment_histories(fetches: DataFrame) -> DataFrame:
    """Return each thread's first and last occurrence and count. ``fetches`` must be distinct."""
    comment = _top_level_comment(F.col("thread"))
    order_by = ("fetched_at", "fetch_id", "index")
    likes = F.coalesce(comment["likeCount"], F.lit(0)).alias("likes")
    occurrences = _valid_threads(fetches, F.col("response.items")).select(
        F.col("thread.id").alias("id"),
        F.struct(*order_by, likes, "video_id").alias("first"),
        F.struct(
            *order_by, likes, coalesce_empty(comment["textDisplay"]).alias("text")
        ).alias("last"),
        F.lit(1).alias("sightings"),
    )
    return merge_histories(occurrences)


def merge_histories(histories: DataFrame) -> DataFrame:
    """Merge histories into one per thread. They must cover disjoint fetches, in any order."""
    return histories.groupBy("id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("sightings").alias("sightings"),
    )


def current_comments(histories: DataFrame) -> DataFrame:
    """Return each comment's latest text and like count, along with its initial like count."""
    return histories.select(
        "id",
        "first.video_id",
        "last.text",
        F.col("first.likes").alias("first_likes"),
        F.col("last.likes").alias("like_count"),
        F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"),
        "sightings",
    )


def _top_level_comment(thread: Column) -> Column:
    return thread["snippet"]["topLevelComment"]["snippet"]


def _valid_threads(fetches: DataFrame, threads: Column) -> DataFrame:
    exploded = fetches.select("*", F.posexplode(threads).alias("index", "thread"))
    return exploded.filter(thread_defect(F.col("thread")).isNull())
