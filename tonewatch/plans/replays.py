"""Streaming jobs run over stored input replayed in batches.

These show which records a live job would have dropped as late, and that it recovers from a restart.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.time import HOUR, floor_time, to_microseconds
from tonewatch.operators.enrich import Enricher
from tonewatch.operators.messages import parse_json_messages
from tonewatch.operators.windows import WINDOW
from tonewatch.plans.common import (
    create_scratch_broker,
    create_scratch_run,
    read_stored_messages,
    word_list_classifier,
)
from tonewatch.schemas import (
    ENRICHED_TOPIC,
    HEADLINES,
    MESSAGE_KEY,
    METRIC_KEY,
    METRICS_TOPIC,
    RAW_TOPICS,
)
from tonewatch.sources.scratch import new_scratch_folder
from tonewatch.sources.store import PART
from tonewatch.sources.tables import Tables
from tonewatch.sources.topics import FolderBroker
from tonewatch.streaming.collectors import Collector
from tonewatch.streaming.enricher import with_source_offsets, start_enricher
from tonewatch.streaming.replay import DELIVERY_INTERVAL, Replay
from tonewatch.streaming.run import Run
from tonewatch.streaming.windows import (
    LateMessageSink,
    read_latest_metrics,
    start_window_job,
)


def stream_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog the window job publishes when input arrives in six-hour batches."""
    fields = [*METRIC_KEY, "post_count", "avg_confidence"]
    updates_df = parse_json_messages(
        _run_deliveries(spark, data_dir).read([METRICS_TOPIC]), fields
    )
    return updates_df.select(
        floor_time("ingest_ts", DELIVERY_INTERVAL).alias("delivery"), *fields
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages the window job drops as late when input arrives in six-hour batches."""
    late_sink = LateMessageSink(new_scratch_folder(spark, "late-messages"))
    _run_deliveries(spark, data_dir, late_sink)
    message_cols = ("msg_partition", "msg_offset", "id", "source", "ingest_ts")
    delivery_col = floor_time("arrived_at", DELIVERY_INTERVAL).alias("delivery")
    return late_sink.journal.read().select(
        *message_cols, delivery_col, "window_start", "cutoff"
    )


def stream_windows_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the window job midway through its busiest window and return the latest metrics.

    A final restart has no new input and must be a no-op.
    """
    enriched_df = Tables(spark, data_dir).read("enriched_messages")
    counts_df = enriched_df.groupBy(
        F.unix_micros(floor_time("ingest_ts", WINDOW)).alias("start")
    ).count()
    peak_window_start = (
        counts_df.orderBy(F.desc("count"), "start").limit(1).select("start").scalar()
    )
    is_after_stop = F.unix_micros("ingest_ts") >= peak_window_start + to_microseconds(
        WINDOW / 2
    )
    messages_df = read_stored_messages(spark, data_dir, "enriched_messages")
    replay = Replay(messages_df, is_after_stop, new_scratch_folder(spark, "replay"))
    broker = create_scratch_broker(spark)
    run = create_scratch_run(spark)
    for _ in replay:
        run.wait(start_window_job(replay.stream(), broker, run))
    run.wait(start_window_job(replay.stream(), broker, run))
    return read_latest_metrics(broker)


def stream_ingest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the headline collector after 12 hours; return each post with its ``run`` number."""
    polls_df = Tables(spark, data_dir).read("headline_polls")
    replay = Replay(
        polls_df,
        _hours_since_start(polls_df, "fetched_at") >= 12,
        new_scratch_folder(spark, "replay"),
    )
    broker = create_scratch_broker(spark)
    run = create_scratch_run(spark)
    topic_log = broker.journal(RAW_TOPICS[HEADLINES])
    last_parts = []
    for _ in replay:
        run.wait(Collector.of_headlines().start(replay, broker, run))
        last_parts.append(topic_log.last_part())
    fields = ["id", "url", "text", "topic"]
    return parse_json_messages(topic_log.read(), fields).select(
        *fields, F.col("ingest_ts").alias("fetched_at"), _run_number(last_parts)
    )


def stream_enrich_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the enricher from the latest offsets at hour 6, stop it at hour 12, and restart it.

    Both runs request the latest offsets, but the second resumes from the checkpoint, so it also
    enriches messages that arrived during the downtime. Returns each result with its ``run`` number.
    """
    tables = Tables(spark, data_dir)
    broker = create_scratch_broker(spark)
    run = create_scratch_run(spark)
    raw_df = tables.read("raw_messages", spread=True)
    elapsed_hours = _hours_since_start(tables.read("raw_messages"), "arrived_at")
    enricher = Enricher(word_list_classifier(tables))
    # The raw topics are replayed through one directory; each message keeps its own topic name.
    input_log = broker.journal("raw")
    output_log = broker.journal(ENRICHED_TOPIC)

    def read_from_latest() -> DataFrame:
        return broker.stream(["raw"], run.checkpoint, start="latest")

    input_log.append(raw_df.filter(elapsed_hours < 6))
    messages_df = read_from_latest()
    input_log.append(raw_df.filter((elapsed_hours >= 6) & (elapsed_hours < 12)))
    run.wait(start_enricher(messages_df, enricher, broker, run, keep_times=True))
    first_run_last_part = output_log.last_part()
    input_log.append(raw_df.filter(elapsed_hours >= 12))
    run.wait(start_enricher(read_from_latest(), enricher, broker, run, keep_times=True))

    fields = ["id", "sentiment", "confidence"]
    enriched_df = parse_json_messages(with_source_offsets(output_log.read()), fields)
    return enriched_df.select(*MESSAGE_KEY, _run_number([first_run_last_part]), *fields)


def _run_deliveries(
    spark: SparkSession, data_dir: str, late: LateMessageSink | None = None
) -> FolderBroker:
    messages_df = read_stored_messages(spark, data_dir, "enriched_messages")
    replay = Replay.of_deliveries(messages_df, new_scratch_folder(spark, "replay"))
    broker = create_scratch_broker(spark)
    run = Run(new_scratch_folder(spark, "checkpoint"))
    replay.feed(start_window_job(replay.stream(), broker, run, late=late))
    return broker


def _hours_since_start(df: DataFrame, time: str) -> Column:
    """Return each row's whole hours elapsed since the earliest ``time`` value in ``df``."""
    (start_micros,) = df.agg(F.unix_micros(F.min(time))).first()
    return F.floor((F.unix_micros(time) - start_micros) / to_microseconds(HOUR))


def _run_number(last_parts: list[int]) -> Column:
    """Return the number of the run that published each message, given each run's last part."""
    return sum(
        ((F.col(PART) > last_part).cast("int") for last_part in last_parts), F.lit(1)
    ).alias("run")
