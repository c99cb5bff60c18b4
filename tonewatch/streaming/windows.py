"""Windowed aggregation jobs that publish five-minute running totals as a changelog."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.time import (
    floor_time,
    to_interval_string,
    to_microseconds,
    to_utc_date,
)
from tonewatch.operators.enrich import SentimentModel, prepare_inputs
from tonewatch.operators.messages import encode_metrics, valid_posts
from tonewatch.operators.windows import (
    WINDOW,
    merge_window_totals,
    as_metrics,
    current_metrics,
    metric_updates,
    window_totals,
    with_window_date,
)
from tonewatch.schemas import (
    ARRIVAL_ORDER,
    METRIC_FIELDS,
    METRIC_KEY,
    METRICS_TOPIC,
    POST_KEY,
)
from tonewatch.sources.files import Location
from tonewatch.sources.store import BatchId, AppendOnlyTable, Table
from tonewatch.sources.topics import Broker
from tonewatch.streaming.dedup import deduplicate_posts
from tonewatch.streaming.run import Run

# Default watermark delay: how long a window accepts messages after it ends.
ALLOWED_LATENESS = timedelta(minutes=2)

# Row limit and columns for the console preview of each batch of posts.
PREVIEW_ROWS = 20
_PREVIEW_FIELDS = ("id", "source", "topic", "sentiment", "confidence", "text")

_ARRIVAL_FIELDS = (
    "msg_partition",
    "msg_offset",
    "id",
    "source",
    "ingest_ts",
    "arrived_at",
)
_LATE_SCHEMA = """
    msg_partition int, msg_offset bigint, id string, source string, ingest_ts timestamp,
    arrived_at timestamp, window_start timestamp, cutoff timestamp"""

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WindowConfig:
    """Window size and watermark delay. A window closes ``lateness`` after its end, in event time."""

    size: timedelta = WINDOW
    lateness: timedelta = ALLOWED_LATENESS

    def watermarked(self, posts: DataFrame) -> DataFrame:
        return posts.withWatermark("ingest_ts", to_interval_string(self.lateness))


class LateMessageSink:
    """A side output for messages that arrive after their window has closed.

    Spark drops late rows without exposing them, so this sink tracks the watermark itself. The
    maximum event time is saved with each output part, which keeps the watermark and the output
    consistent across retries and restarts.
    """

    def __init__(self, folder: Location):
        self.journal = AppendOnlyTable(folder, _LATE_SCHEMA)

    def record(
        self, batch_df: DataFrame, batch: BatchId, windowing: WindowConfig
    ) -> None:
        if self.journal.has(batch):
            return
        prev_max_micros = F.lit(self.journal.notes().get("newest_micros")).cast(
            "bigint"
        )
        watermark = prev_max_micros - to_microseconds(windowing.lateness)
        window_start = floor_time("ingest_ts", windowing.size).alias("window_start")
        is_late = (
            F.unix_micros(window_start) + to_microseconds(windowing.size) <= watermark
        )
        stats = batch_df.agg(
            F.greatest(F.max(F.unix_micros("ingest_ts")), prev_max_micros).alias(
                "newest_micros"
            ),
            F.count_if(is_late).alias("dropped"),
        ).first()
        late_df = batch_df.filter(is_late).select(
            *_ARRIVAL_FIELDS,
            window_start,
            F.timestamp_micros(watermark).alias("cutoff")
        )
        self.journal.append(late_df, batch, stats.asDict())
        _log.info("batch %d: dropped %d late messages", batch.number, stats["dropped"])


def start_window_job(
    messages: DataFrame,
    broker: Broker,
    run: Run,
    windowing: WindowConfig = WindowConfig(),
    late: LateMessageSink | None = None,
    preview: bool = False,
) -> list[StreamingQuery]:
    """Aggregate enriched messages by window and publish each updated group's running totals.

    With ``late``, the messages are unioned with the totals in one query, so both share the same
    micro-batches. With ``preview``, a sample of each batch's posts and updates is printed.
    """
    posts = valid_posts(messages, ["sentiment", "confidence"])
    stream = as_metrics(
        window_totals(windowing.watermarked(posts), _updated_at(), size=windowing.size)
    )
    if late is not None:
        stream = stream.unionByName(
            posts.select(*_ARRIVAL_FIELDS), allowMissingColumns=True
        )

    def publish_batch(batch_df: DataFrame, batch: BatchId) -> None:
        is_update = F.col("post_count").isNotNull()
        _publish_metrics(batch_df.filter(is_update), broker, batch)
        if late is not None:
            late.record(batch_df.filter(~is_update), batch, windowing)
        if preview:
            batch_df.filter(is_update).select(*METRIC_FIELDS).show(
                PREVIEW_ROWS, truncate=False
            )

    should_cache = preview or late is not None
    queries = [
        run.start("windows", stream, publish_batch, "update", cache=should_cache)
    ]
    if preview:
        # Avoid Spark's console sink, which collects each entire batch on the driver.
        preview_df = valid_posts(messages, _PREVIEW_FIELDS).select(*_PREVIEW_FIELDS)
        queries.append(
            run.start("preview", preview_df, lambda df, _: df.show(PREVIEW_ROWS))
        )
    return queries


def start_raw_window_job(
    messages: DataFrame,
    model: SentimentModel,
    broker: Broker,
    run: Run,
    size: timedelta = WINDOW,
) -> list[StreamingQuery]:
    """Deduplicate, classify and count raw messages in one query, with no intermediate topic.

    Each batch's totals are merged into a table in the checkpoint directory. Its windows never
    close, so late posts are still counted.
    """
    table = Table(run.checkpoint / "window-totals", partition_by="window_date")

    def merge_totals(existing: DataFrame, changes: DataFrame) -> DataFrame:
        max_exprs = (
            F.max(name).alias(name) for name in ("updated_at", "version", "window_date")
        )
        return merge_window_totals(existing.unionByName(changes), *max_exprs)

    def count_and_publish(posts: DataFrame, batch: BatchId) -> None:
        totals = window_totals(
            model.classify(prepare_inputs(posts)), _updated_at(), size=size
        )
        changes = totals.withColumns(
            {
                "version": F.lit(table.last_part() + 1),
                "window_date": to_utc_date("window.start"),
            }
        )
        table.upsert(
            changes,
            ["window_date", "window", "source", "sentiment"],
            merge_totals,
            batch,
        )
        updated_totals = table.read(table.last_part()).filter(
            F.col("version") == table.last_part()
        )
        _publish_metrics(as_metrics(updated_totals), broker, batch)

    posts = valid_posts(messages, ["text"]).select(
        *POST_KEY, "text", "ingest_ts", *ARRIVAL_ORDER
    )
    return [
        run.start(
            "raw-windows",
            deduplicate_posts(posts, ARRIVAL_ORDER),
            count_and_publish,
            "update",
        )
    ]


def metrics_table(folder: Location) -> Table:
    return Table(folder, partition_by="window_date")


def start_metrics_upsert(
    messages: DataFrame, folder: Location, run: Run
) -> list[StreamingQuery]:
    """Upsert the latest totals from the metric changelog into ``metrics_table(folder)``."""
    table = metrics_table(folder)

    def upsert_batch(updates: DataFrame, batch: BatchId) -> None:
        table.upsert(
            with_window_date(current_metrics(updates)),
            ["window_date", *METRIC_KEY],
            lambda existing, changes: current_metrics(existing.unionByName(changes)),
            batch,
        )

    return [run.start("upsert-metrics", metric_updates(messages), upsert_batch)]


def read_latest_metrics(broker: Broker) -> DataFrame:
    """Return the latest published totals for each group."""
    return current_metrics(metric_updates(broker.read([METRICS_TOPIC]))).select(
        *METRIC_FIELDS
    )


def _updated_at() -> Column:
    return F.max("arrived_at").alias("updated_at")


def _publish_metrics(metrics: DataFrame, broker: Broker, batch: BatchId) -> None:
    """Publish each update with its latest post's arrival time, so replays are deterministic."""
    messages = encode_metrics(metrics).select(
        "value", F.col("updated_at").alias("ingest_ts")
    )
    broker.publish(METRICS_TOPIC, messages, batch)
