"""What went wrong in the feeds: corrupt lines, failed requests and defective entries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.time import HOUR, floor_time
from tonewatch.operators.comments import thread_defect
from tonewatch.operators.headlines import article_defect
from tonewatch.operators.stories import has_title
from tonewatch.schemas import FEED_ENTRIES, FEED_PAYLOADS

REJECT_SCHEMA = """
    feed string, fetch_id bigint, position int, fetched_at timestamp, reason string,
    content string"""


def _story_reject_reason(item: Column) -> Column:
    """Return the reject reason or null. Untitled stories pass, as a later fetch may add a title."""
    return F.when(has_title(item) & item["id"].isNull(), "missing id")


_ENTRY_VALIDATORS = {
    "story_fetches": _story_reject_reason,
    "headline_polls": article_defect,
    "comment_fetches": thread_defect,
}

# The feeds whose entries become posts.
POST_FEEDS = tuple(_ENTRY_VALIDATORS)


def find_feed_rejects(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the deduplicated rejects from each feed's ``records``, with their content.

    ``position`` is an invalid entry's position in the response. It is null for failed requests
    and corrupt lines.
    """
    return reduce(DataFrame.union, map(_find_rejects, feeds, feeds.values())).distinct()


def failure_rates(
    feeds: Mapping[str, DataFrame], alert_threshold: float = 0.5
) -> DataFrame:
    """Compute each feed's hourly request failure rate. Empty responses are not failures."""
    requests = reduce(
        DataFrame.union, map(_request_outcomes, feeds, feeds.values())
    ).distinct()
    return (
        requests.groupBy("feed", floor_time("fetched_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("requests"), F.count_if("failed").alias("failed"))
        .withColumn("failure_rate", F.col("failed") / F.col("requests"))
        .withColumn("alert", F.col("failure_rate") > alert_threshold)
    )


def _request_id(requests: DataFrame) -> Column:
    return F.col("fetch_id" if "fetch_id" in requests.columns else "poll_id").alias(
        "fetch_id"
    )


def _has_failed(feed: str) -> Column:
    return F.col(FEED_PAYLOADS[feed]).isNull()


def _request_outcomes(feed: str, requests: DataFrame) -> DataFrame:
    failed = _has_failed(feed).alias("failed")
    return requests.select(
        F.lit(feed).alias("feed"), _request_id(requests), "fetched_at", failed
    )


def _find_rejects(feed: str, records: DataFrame) -> DataFrame:
    """Find all three reject types in one scan; the outer explode keeps records with no entries."""
    reason = F.when(F.col("corrupt_line").isNotNull(), "corrupt line")
    reason = reason.when(_has_failed(feed), "failed request")
    position = F.lit(None).cast("int")
    content = F.col("corrupt_line")
    if feed in POST_FEEDS:
        entries = F.when(~_has_failed(feed), F.expr(FEED_ENTRIES[feed]))
        records = records.select(
            "*", F.posexplode_outer(entries).alias("index", "entry")
        )
        position = F.col("index") + 1
        reason = reason.when(
            position.isNotNull(), _ENTRY_VALIDATORS[feed](F.col("entry"))
        )
        entry_json = F.coalesce(F.to_json("entry"), F.lit("null"))
        content = F.when(position.isNotNull(), entry_json).otherwise(content)
    return records.select(
        F.lit(feed).alias("feed"),
        _request_id(records),
        position.alias("position"),
        "fetched_at",
        reason.alias("reason"),
        content.alias("content"),
    ).filter(F.col("reason").isNotNull())
