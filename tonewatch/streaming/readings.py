"""Streaming aggregations of the enriched topic: by entity, by topic, by video, and all-time."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.measures import net_sentiment, sentiment_counts
from tonewatch.functions.time import HOUR, to_interval_string
from tonewatch.operators.dashboard import sentiment_by_source
from tonewatch.operators.dedup import last_by
from tonewatch.operators.entities import ENTITY_KEY, explode_distinct_entities
from tonewatch.operators.messages import parse_json_messages, valid_posts
from tonewatch.schemas import COMMENTS
from tonewatch.sources.files import Location
from tonewatch.sources.store import PART, BatchId, AppendOnlyTable, Table
from tonewatch.streaming.run import Run
from tonewatch.streaming.windows import ALLOWED_LATENESS, WindowConfig


class Changelog:
    """Stores every update of a streaming aggregation and reads back the latest row per key."""

    def __init__(self, totals: DataFrame, keys: Sequence[str], folder: Location):
        self._totals = totals
        self._keys = keys
        self.journal = AppendOnlyTable(folder, totals.schema)

    def start(self, run: Run) -> list[StreamingQuery]:
        return [run.start("changelog", self._totals, self.journal.append, "update")]

    def current(self) -> DataFrame:
        return last_by(self.journal.read(), self._keys, [PART]).drop(PART)


def entity_windows(
    messages: DataFrame, folder: Location, windowing: WindowConfig = WindowConfig()
) -> Changelog:
    """Aggregate post counts, sentiment counts and average confidence per entity and window."""
    posts = windowing.watermarked(
        valid_posts(messages, ["sentiment", "confidence", "entities"])
    )
    totals = (
        explode_distinct_entities(posts, "ingest_ts", "sentiment", "confidence")
        .groupBy(F.window("ingest_ts", to_interval_string(windowing.size)), *ENTITY_KEY)
        .agg(
            F.count("*").alias("posts"),
            *sentiment_counts(),
            F.avg("confidence").alias("avg_confidence"),
        )
    )
    return Changelog(_with_window_start(totals), ["window_start", *ENTITY_KEY], folder)


def sliding_sentiment(
    messages: DataFrame,
    folder: Location,
    length: timedelta = HOUR,
    windowing: WindowConfig = WindowConfig(),
) -> Changelog:
    """Aggregate sentiment per source and topic over sliding windows.

    Windows span ``length`` and slide by ``windowing.size``.
    """
    sliding_window = F.window(
        "ingest_ts", to_interval_string(length), to_interval_string(windowing.size)
    )
    totals = (
        windowing.watermarked(valid_posts(messages, ["topic", "sentiment"]))
        .groupBy(sliding_window, "source", "topic")
        .agg(F.count("*").alias("posts"), *sentiment_counts())
        .select("*", net_sentiment())
    )
    return Changelog(
        _with_window_start(totals), ["window_start", "source", "topic"], folder
    )


def start_dashboard_totals(
    messages: DataFrame, table: Table, run: Run
) -> list[StreamingQuery]:
    """Maintain all-time event counts per source and sentiment in ``table``."""
    events = parse_json_messages(messages, ["source", "sentiment"])
    totals = sentiment_by_source(events, F.max("ingest_ts").alias("last_ts"))

    def overwrite_table(batch_df: DataFrame, batch: BatchId) -> None:
        table.replace(batch_df, batch=batch)

    return [run.start("dashboard-totals", totals, overwrite_table, "complete")]


_BURST_SCHEMA = """
    video_id string, first_ts timestamp, last_ts timestamp, comments bigint, positive bigint,
    negative bigint"""

# Merge sessions within each partition before the shuffle to reduce skew from popular videos.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


@dataclass(frozen=True)
class VideoBursts:
    """Groups each video's comments into bursts: session windows with an inactivity ``gap``."""

    folder: Location
    run: Run
    gap: timedelta = timedelta(minutes=5)
    lateness: timedelta = ALLOWED_LATENESS

    def start(self, messages: DataFrame) -> list[StreamingQuery]:
        """Append each burst to ``folder`` when its session window closes."""
        bursts = (
            valid_posts(messages, ["video_id", "sentiment"])
            .filter((F.col("source") == COMMENTS) & F.col("video_id").isNotNull())
            .withWatermark("ingest_ts", to_interval_string(self.lateness))
            .groupBy(
                F.session_window("ingest_ts", to_interval_string(self.gap)), "video_id"
            )
            .agg(
                F.min("ingest_ts").alias("first_ts"),
                F.max("ingest_ts").alias("last_ts"),
                F.count("*").alias("comments"),
                *sentiment_counts(),
            )
            .drop("session_window")
        )
        return [
            self.run.start_files(
                "bursts", bursts, self.folder, settings=_LOCAL_SESSION_MERGE_CONF
            )
        ]

    def ended(self) -> DataFrame:
        return self.folder.spark.read.schema(_BURST_SCHEMA).parquet(self.folder.path)

    def ongoing(self) -> DataFrame:
        """Read the open bursts from the query's latest checkpointed state."""
        reader = self.folder.spark.read.format("statestore")
        state_df = reader.load((self.run.checkpoint / "bursts").path)
        # State columns are named after their aggregate functions, so rename them by position.
        state_fields = tuple(state_df.schema["value"].dataType.names)
        if state_fields != (
            "session_window",
            "video_id",
            "min",
            "max",
            "count",
            "count",
            "count",
        ):
            raise RuntimeError(
                f"this version of Spark stores sessions differently: {state_fields}"
            )
        value_schema = (
            f"struct<session struct<start:timestamp, end:timestamp>, {_BURST_SCHEMA}>"
        )
        return (
            state_df.select(F.col("value").cast(value_schema))
            .select("value.*")
            .drop("session")
        )


def _with_window_start(totals: DataFrame) -> DataFrame:
    return totals.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )
