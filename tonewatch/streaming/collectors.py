"""Story, headline and comment collectors that publish new posts from landed feeds to raw topics.

Each collector runs two queries. The first parses each landed file once, quarantines invalid
records and joins the feeds of each poll. The second deduplicates posts against its state and
publishes the new ones. In drain mode, they run as an incremental batch job. Neither query depends
on topic retention.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.text import format_preview
from tonewatch.operators.comments import CommentScope, comment_sightings
from tonewatch.operators.dedup import first_by
from tonewatch.operators.headlines import HeadlineScope, headline_sightings
from tonewatch.operators.messages import INTEGER_PATTERN, encode_posts, valid_posts
from tonewatch.operators.rejects import REJECT_SCHEMA, find_feed_rejects
from tonewatch.operators.stories import STORIES_PER_POLL, listed_sightings
from tonewatch.schemas import (
    COMMENTS,
    FEED_ENTRIES,
    FEED_PAYLOADS,
    HEADLINES,
    POLL_INTERVALS,
    POST_FIELDS,
    POST_KEY,
    RAW_TOPICS,
    SOURCE_FEEDS,
    STORIES,
)
from tonewatch.sources.files import Location
from tonewatch.sources.landed import Feeds, intact
from tonewatch.sources.store import BatchId, AppendOnlyTable
from tonewatch.sources.topics import Broker
from tonewatch.streaming.dedup import deduplicate_posts
from tonewatch.streaming.progress import ProgressLogger, Service
from tonewatch.streaming.run import Run

_REQUEST_ORDER = "fetched_at:timestamp, fetch_id:bigint"

# Ranges of consecutive polls are assigned to buckets round-robin.
_POLLS_PER_BUCKET = 256
_NUM_BUCKETS = 4096

# Maximum trigger interval for the publisher, to limit how long posts wait in the outbox.
_OUTBOX_DELAY = timedelta(seconds=5)


class _Outbox(AppendOnlyTable):
    """Posts waiting to be published, plus one metrics row per part with the input item count.

    Spark lists every part when checking for new files, so a running collector deletes the parts
    it has written and published during the current run.
    """

    def __init__(self, folder: Location, arrival_ddl: str):
        post_ddl = "id string, source string, value string, ingest_ts timestamp"
        super().__init__(
            folder,
            f"{post_ddl}, arrival struct<{arrival_ddl}>, items bigint, tallied int",
        )
        self._own_from = self.last_part() + 1
        self._in_last_batch: Sequence[int] = ()

    def mark_published(self, parts: Sequence[int]) -> None:
        """Record ``parts`` as published and clean up the previous batch's parts.

        The current batch may still be replayed, but the previous one is committed.
        """
        for part in self._in_last_batch:
            if self._own_from <= part < max(parts, default=0):
                self._part(part).remove()
        self._in_last_batch = parts


@dataclass(frozen=True)
class Collector:
    """Ingests one source's feeds and publishes its new posts.

    ``sightings`` extracts posts from the feeds, each with an ``arrival`` struct for ordering.
    The ``arrival`` attribute declares that struct's fields.
    """

    name: str
    source: str
    sightings: Callable[..., DataFrame]
    arrival: str

    @classmethod
    def of_stories(cls, limit: int = STORIES_PER_POLL) -> "Collector":
        return cls(
            "stories", STORIES, partial(listed_sightings, limit=limit), _REQUEST_ORDER
        )

    @classmethod
    def of_headlines(cls, scope: HeadlineScope = HeadlineScope()) -> "Collector":
        extract_posts = partial(headline_sightings, scope=scope)
        return cls(
            "headlines", HEADLINES, extract_posts, f"{_REQUEST_ORDER}, index:int"
        )

    @classmethod
    def of_comments(cls, scope: CommentScope = CommentScope()) -> "Collector":
        search_ddl = (
            f"search:struct<{_REQUEST_ORDER}, position:int, search_query:string>"
        )
        extract_posts = partial(comment_sightings, scope=scope)
        return cls(
            "comments",
            COMMENTS,
            extract_posts,
            f"{search_ddl}, {_REQUEST_ORDER}, index:int",
        )

    def start(
        self,
        feeds: Feeds,
        broker: Broker,
        run: Run,
        quarantine: Location | None = None,
        progress: ProgressLogger = ProgressLogger(),
    ) -> list[StreamingQuery]:
        """Start the queries that publish each post once, regardless of feed order or delay."""
        run = run.by_default_every(POLL_INTERVALS[self.source])
        outbox = _Outbox(run.checkpoint / f"sighted-{self.name}", self.arrival)
        ingest = partial(
            self._read, run.checkpoint / f"shelved-{self.name}", quarantine, outbox
        )
        reader = run.start(
            f"read-{self.name}", self._arriving(feeds), ingest, cache=True
        )
        if run.drain:
            run.wait([reader])
        new_posts = deduplicate_posts(outbox.stream(), ["arrival"])
        publish = partial(self._publish, outbox, broker, progress)
        publish_run = replace(run, every=min(run.every, _OUTBOX_DELAY))
        return [
            reader,
            publish_run.start(f"publish-{self.name}", new_posts, publish, "update"),
        ]

    def published(self, broker: Broker, fields: Sequence[str]) -> DataFrame:
        """Read posts from the source's raw topic. ``fields`` may include ``fetched_at``."""
        messages = broker.read([RAW_TOPICS[self.source]])
        posts = valid_posts(messages, (name for name in fields if name in POST_FIELDS))
        return posts.withColumnRenamed("ingest_ts", "fetched_at").select(*fields)

    def _arriving(self, feeds: Feeds) -> DataFrame:
        """Union the source's feeds into one stream with a struct column per feed."""
        streams = (
            feeds.records(feed, streaming=True).select(
                "poll_id", F.struct("*").alias(feed)
            )
            for feed in SOURCE_FEEDS[self.source]
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)

    def _by_feed(self, df: DataFrame) -> Mapping[str, DataFrame]:
        feeds = SOURCE_FEEDS[self.source]
        return {
            feed: df.filter(F.isnotnull(feed)).select(f"{feed}.*") for feed in feeds
        }

    def _read(
        self,
        history_dir: Location,
        quarantine: Location | None,
        outbox: _Outbox,
        batch_df: DataFrame,
        batch: BatchId,
    ) -> None:
        """Append the batch's posts to the outbox, plus a metrics row with the input item count.

        For sources that join two feeds, requests are stored by poll bucket and every poll in this
        batch is rejoined in full. Only the buckets for those polls are read.
        """
        *parent_feeds, item_feed = SOURCE_FEEDS[self.source]
        # List the history files before this batch is appended to them.
        requests = (
            _with_earlier_requests(batch_df, history_dir) if parent_feeds else batch_df
        )
        item_count = _materialize_batch(
            batch_df, item_feed, history_dir if parent_feeds else None
        )
        if quarantine is not None:
            quarantine_table(quarantine).append(
                find_feed_rejects(self._by_feed(batch_df)), batch
            )
        extracted_posts = self.sightings(*map(intact, self._by_feed(requests).values()))
        posts = encode_posts(
            first_by(extracted_posts, POST_KEY, ["arrival"]), INTEGER_PATTERN
        )
        posts = posts.select(
            *POST_KEY, "value", F.col("fetched_at").alias("ingest_ts"), "arrival"
        )
        metrics_df = batch_df.sparkSession.range(1, numPartitions=1).select(
            F.lit(f"{batch.stream}/{batch.number}").alias("id"),
            F.lit(item_count).cast("bigint").alias("items"),
            F.lit(outbox.last_part() + 1).alias("tallied"),
        )
        outbox.append(posts.unionByName(metrics_df, allowMissingColumns=True), batch)

    def _publish(
        self,
        outbox: _Outbox,
        broker: Broker,
        progress: ProgressLogger,
        batch_df: DataFrame,
        batch: BatchId,
    ) -> None:
        observation = Observation()
        metrics = F.sum("items").alias("items"), F.collect_set("tallied").alias("parts")
        posts = batch_df.observe(observation, *metrics).filter(F.isnotnull("value"))
        preview = format_preview(
            "topic" if self.source == HEADLINES else "source", "text"
        )
        service = Service(self.name, RAW_TOPICS[self.source], preview)
        progress.publish(
            service, posts.select("value", "ingest_ts"), observation, broker, batch
        )
        outbox.mark_published(observation.get["parts"])


def quarantine_table(folder: Location) -> AppendOnlyTable:
    """Return the table in which a collector stores the output of ``find_feed_rejects``."""
    return AppendOnlyTable(folder, REJECT_SCHEMA)


def _materialize_batch(
    batch_df: DataFrame, item_feed: str, history_dir: Location | None
) -> int:
    """Populate the batch's cache and return its item count.

    The same pass appends the batch to ``history_dir``, if given. Branches of a downstream plan run
    concurrently, so each would reread the source if the cache were not populated first.
    """
    request = F.col(item_feed)
    observation = Observation()
    is_valid = request.isNotNull() & request["corrupt_line"].isNull()
    item_count = F.when(is_valid, F.array_size(F.expr(FEED_ENTRIES[item_feed])))
    observed_df = (
        batch_df.select("*", f"{item_feed}.{FEED_PAYLOADS[item_feed]}")
        .select(*batch_df.columns, item_count.alias("items"))
        .observe(observation, F.sum("items").alias("items"))
    )
    if history_dir is None:
        observed_df.select("items").write.format("noop").mode("append").save()
    else:
        # A replayed batch appends duplicate requests, which does not change which rows match.
        bucketed_df = (
            observed_df.drop("items")
            .filter(F.isnotnull("poll_id"))
            .withColumn("shelf", _poll_bucket())
        )
        bucketed_df.write.partitionBy("shelf").parquet(history_dir.path, mode="append")
    return observation.get["items"] or 0


def _poll_bucket() -> Column:
    return F.expr(f"pmod(poll_id div {_POLLS_PER_BUCKET}, {_NUM_BUCKETS})")


def _with_earlier_requests(batch_df: DataFrame, history_dir: Location) -> DataFrame:
    """Union the batch with previously stored requests from the same polls."""
    if not history_dir.exists():
        return batch_df
    bucket_dirs = (
        history_dir / f"shelf={bucket}"
        for (bucket,) in batch_df.select(_poll_bucket()).distinct().collect()
    )
    paths = [bucket_dir.path for bucket_dir in bucket_dirs if bucket_dir.exists()]
    history_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(*paths)
    return batch_df.union(
        history_df.join(batch_df.select("poll_id").distinct(), "poll_id", "left_semi")
    )
