"""Backfill jobs that recompute results from landed responses or stored posts."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.time import DAY
from tonewatch.operators.comments import comment_posts
from tonewatch.operators.enrich import Enricher
from tonewatch.operators.headlines import headline_posts
from tonewatch.operators.rejects import find_feed_rejects
from tonewatch.operators.stories import story_posts
from tonewatch.operators.windows import window_metrics, with_window_date
from tonewatch.schemas import FEED_SCHEMAS, POST_FIELDS
from tonewatch.sources.files import Location
from tonewatch.sources.landed import Feeds, intact
from tonewatch.sources.store import Table


def backfill_from_feeds(feeds: Feeds, enricher: Enricher, output: Location) -> Table:
    """Run the full pipeline and return the window metrics table.

    Overwrites the ``quarantine``, ``raw_posts``, ``enriched_posts`` and ``window_metrics`` tables
    under ``output``. Windows are based on fetch time, so reruns produce the same rows.
    """
    parsed_feeds = {name: feeds.parsed(name) for name in FEED_SCHEMAS}
    Table(output / "quarantine").replace(find_feed_rejects(parsed_feeds))

    valid_feeds = {name: intact(df) for name, df in parsed_feeds.items()}
    posts = story_posts(valid_feeds["story_polls"], valid_feeds["story_fetches"])
    for source_posts in (
        headline_posts(valid_feeds["headline_polls"]),
        comment_posts(valid_feeds["video_searches"], valid_feeds["comment_fetches"]),
    ):
        posts = posts.unionByName(source_posts, allowMissingColumns=True)
    raw_table = Table(output / "raw_posts", partition_by="source")
    raw_table.replace(posts.select(*POST_FIELDS, "fetched_at"))

    enriched_table = Table(output / "enriched_posts")
    enriched_table.replace(enricher.enrich(raw_table.read()))

    metrics_table = Table(output / "window_metrics")
    metrics_table.replace(window_metrics(enriched_table.read(), time="fetched_at"))
    return metrics_table


def backfill_window_metrics(
    posts: DataFrame, output: Location, days: Collection[date] | None = None
) -> Table:
    """Recompute metrics for ``days`` (all by default), overwriting only those partitions."""
    if days is not None:
        posts = posts.filter(reduce(or_, map(_is_ingested_on, days), F.lit(False)))
    table = Table(output, partition_by="window_date", rebalance=True)
    table.replace(with_window_date(window_metrics(posts)), days)
    return table


def _is_ingested_on(day: date) -> Column:
    """Build a range predicate on ``ingest_ts`` so the Parquet scan can skip row groups."""
    day_start = datetime.combine(day, time.min, UTC)
    return (F.col("ingest_ts") >= day_start) & (F.col("ingest_ts") < day_start + DAY)
