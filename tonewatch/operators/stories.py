"""Story feed transformations. Polls list new IDs, and each ID is then fetched as an item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.text import coalesce_empty
from tonewatch.operators.dedup import first_by
from tonewatch.schemas import POST_KEY, STORIES

# Default number of most recent story IDs to collect from each poll.
STORIES_PER_POLL = 30

LISTING_KEY = ("story_id", "poll_id")


def has_title(item: Column) -> Column:
    """Check for a non-empty title. Whitespace passes; the enricher drops blank posts later."""
    return item["title"] != ""


def listings(polls: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode each poll's first ``limit`` IDs. Nulls are dropped but still occupy a position."""
    ids = F.col("ids") if limit is None else F.slice("ids", 1, limit)
    entries = polls.select(
        "poll_id", "fetched_at", F.posexplode(ids).alias("index", "story_id")
    )
    return entries.filter(F.col("story_id").isNotNull()).select(
        *LISTING_KEY,
        F.col("fetched_at").alias("listed_at"),
        (F.col("index") + 1).alias("position")
    )


def story_snapshots(fetches: DataFrame) -> DataFrame:
    """Convert each titled story fetch to a post with its listing key and ``arrival`` sort key."""
    item = F.col("item")
    return fetches.filter(item["id"].isNotNull() & has_title(item)).select(
        item["id"].cast("string").alias("id"),
        F.lit(STORIES).alias("source"),
        item["title"].alias("text"),
        coalesce_empty(item["url"]).alias("url"),
        coalesce_empty(item["by"]).alias("author"),
        F.coalesce(item["score"], F.lit(0)).alias("score"),
        F.coalesce(item["time"], F.lit(0)).cast("string").alias("created_at"),
        "fetched_at",
        F.struct("fetched_at", "fetch_id").alias("arrival"),
        item["id"].alias("story_id"),
        "poll_id",
    )


def listed_sightings(
    polls: DataFrame, fetches: DataFrame, limit: int = STORIES_PER_POLL
) -> DataFrame:
    """Return the earliest titled fetch per poll and story, for stories listed within ``limit``.

    Both sides are deduplicated on the join key first. The join reuses those two shuffles, and
    retry storms or duplicate rows cannot skew a single task.
    """
    listing_keys = listings(polls, limit).select(*LISTING_KEY).distinct()
    first_fetches = first_by(story_snapshots(fetches), LISTING_KEY, ["arrival"])
    return first_fetches.join(listing_keys, list(LISTING_KEY), "left_semi").drop(
        *LISTING_KEY
    )


def story_posts(
    polls: DataFrame, fetches: DataFrame, limit: int = STORIES_PER_POLL
) -> DataFrame:
    """Deduplicate ``listed_sightings`` to one post per story, keeping the earliest."""
    return first_by(
        listed_sightings(polls, fetches, limit), POST_KEY, ["arrival"]
    ).drop("arrival")


def missed_stories(
    polls: DataFrame, fetches: DataFrame, limit: int = STORIES_PER_POLL
) -> DataFrame:
    """Return stories that were listed but never ingested as posts, with the reason."""
    fetched_keys = story_snapshots(fetches).select(
        *LISTING_KEY, F.lit(True).alias("fetched")
    )
    listing_status = (
        listings(polls)
        .unionByName(fetched_keys, allowMissingColumns=True)
        .groupBy(*LISTING_KEY)
        .agg(
            *(F.min(name).alias(name) for name in ("listed_at", "position", "fetched"))
        )
        .filter(F.col("position").isNotNull())
    )
    stories = listing_status.groupBy("story_id").agg(
        F.min("listed_at").alias("first_listed"),
        F.count("*").alias("polls"),
        F.min("position").alias("best_position"),
        F.count_if(F.col("fetched") & (F.col("position") <= limit)).alias("collected"),
    )
    reason = F.when(F.col("best_position") > limit, "beyond_limit").otherwise(
        "no_usable_item"
    )
    return (
        stories.filter(F.col("collected") == 0)
        .drop("collected")
        .withColumn("reason", reason)
    )
