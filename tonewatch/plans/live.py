"""Streaming jobs run over the stored topics with all input available at startup."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.messages import parse_json_messages, valid_posts
from tonewatch.plans.common import (
    read_message_stream,
    create_scratch_broker,
    create_scratch_run,
    create_scratch_table,
    word_list_classifier,
    word_list_enricher,
)
from tonewatch.schemas import (
    ANNOTATION_FIELDS,
    ENRICHED_TOPIC,
    MESSAGE_KEY,
    METRIC_FIELDS,
)
from tonewatch.sources.files import Location
from tonewatch.sources.scratch import new_scratch_folder
from tonewatch.sources.store import PART, AppendOnlyTable
from tonewatch.sources.tables import Tables
from tonewatch.streaming import archive, readings, windows
from tonewatch.streaming.collectors import Collector
from tonewatch.streaming.dedup import SLOT_KEY, flag_duplicates
from tonewatch.streaming.enricher import ENRICHER, with_source_offsets, start_enricher
from tonewatch.streaming.lag import enrichment_lag
from tonewatch.streaming.progress import ProgressLogger


def stream_enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enricher and return each published post with its raw topic, partition and offset."""
    tables = Tables(spark, data_dir)
    broker = create_scratch_broker(spark)
    run = create_scratch_run(spark)
    raw_df = tables.stream("raw_messages", spread=True)
    enricher = word_list_enricher(tables)
    run.wait(start_enricher(raw_df, enricher, broker, run, keep_times=True))
    fields = ["id", "source", "text", *ANNOTATION_FIELDS]
    published_df = with_source_offsets(broker.read([ENRICHED_TOPIC]))
    return parse_json_messages(published_df, fields).select(*MESSAGE_KEY, *fields)


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window job with previews and return the latest metrics on the analytics topic."""
    broker = create_scratch_broker(spark)
    run = create_scratch_run(spark)
    run.wait(
        windows.start_window_job(
            _read_enriched_stream(spark, data_dir), broker, run, preview=True
        )
    )
    return windows.read_latest_metrics(broker)


def stream_raw_to_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, classify and aggregate the raw topics in one job; return the latest metrics."""
    tables = Tables(spark, data_dir)
    broker = create_scratch_broker(spark)
    run = create_scratch_run(spark)
    raw_df = tables.stream("raw_messages", spread=True)
    classifier = word_list_classifier(tables)
    run.wait(windows.start_raw_window_job(raw_df, classifier, broker, run))
    return windows.read_latest_metrics(broker)


def stream_upsert_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metric changelog into a table of current metrics, ignoring stale updates."""
    output_dir = new_scratch_folder(spark, "current-metrics")
    run = create_scratch_run(spark)
    updates_df = read_message_stream(spark, data_dir, "metric_messages")
    run.wait(windows.start_metrics_upsert(updates_df, output_dir, run))
    return windows.metrics_table(output_dir).read().select(*METRIC_FIELDS)


def stream_entity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mention counts and sentiment per entity in five-minute windows."""
    return _drain_to_current_metrics(readings.entity_windows, spark, data_dir)


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per source and topic in one-hour windows sliding every five minutes."""
    return _drain_to_current_metrics(readings.sliding_sentiment, spark, data_dir)


def stream_video_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each video's comments into bursts and return both closed and open bursts."""
    run = create_scratch_run(spark)
    bursts = readings.VideoBursts(new_scratch_folder(spark, "bursts"), run)
    run.wait(bursts.start(_read_enriched_stream(spark, data_dir)))
    return bursts.ended().unionByName(bursts.ongoing())


def stream_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time event counts per source and sentiment so the dashboard needs no replay."""
    totals_table = create_scratch_table(spark, "dashboard-totals")
    run = create_scratch_run(spark)
    run.wait(
        readings.start_dashboard_totals(
            _read_enriched_stream(spark, data_dir), totals_table, run
        )
    )
    return totals_table.read()


def stream_archive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the enriched topic by date and summarize the archived rows per date and source."""
    output_dir = new_scratch_folder(spark, "archive")
    run = create_scratch_run(spark)
    run.wait(
        archive.start_archiver(_read_enriched_stream(spark, data_dir), output_dir, run)
    )
    return (
        archive.read_archived_posts(output_dir)
        .groupBy("ingest_date", "source")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("id").alias("posts"),
            F.sum(F.coalesce(F.array_size("entities"), F.lit(0))).alias("mentions"),
            F.min("ingest_ts").alias("first_ts"),
            F.max("ingest_ts").alias("last_ts"),
        )
    )


def stream_first_seen_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw topics, keeping the first arrival of each post."""
    output_dir = new_scratch_folder(spark, "first-seen")
    run = create_scratch_run(spark)
    raw_df = read_message_stream(spark, data_dir, "raw_messages")
    run.wait(archive.start_first_seen_posts(raw_df, output_dir, run))
    posts_df = archive.first_seen_table(output_dir).read()
    return posts_df.select(
        "source", "id", "text", "topic", "score", "like_count", "ingest_ts"
    )


def stream_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw messages, dropping those whose post was seen in the previous two hours."""
    posts_df = valid_posts(read_message_stream(spark, data_dir, "raw_messages"))
    message_cols = (*MESSAGE_KEY, "source", "id", "ingest_ts")
    output_dir = new_scratch_folder(spark, "repeats")
    run = create_scratch_run(spark)
    changelog = readings.Changelog(
        flag_duplicates(posts_df.select(*message_cols)), SLOT_KEY, output_dir
    )
    run.wait(changelog.start(run))
    return changelog.current().filter("passes").select(*message_cols)


def stream_enrichment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw messages to their enriched messages in the next hour; return the lag in seconds."""
    raw_df = read_message_stream(spark, data_dir, "raw_messages")
    lag_df = enrichment_lag(raw_df, _read_enriched_stream(spark, data_dir))
    run = create_scratch_run(spark)
    lag_table = AppendOnlyTable(
        new_scratch_folder(spark, "enrichment-lag"), lag_df.schema
    )
    run.wait([run.start("enrichment-lag", lag_df, lag_table.append)])
    return lag_table.read().drop(PART)


def stream_service_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collectors and the enricher and sum each service's per-batch progress metrics."""
    tables = Tables(spark, data_dir)
    broker = create_scratch_broker(spark)
    run = create_scratch_run(spark)
    progress = ProgressLogger(new_scratch_folder(spark, "progress"))
    collectors = [
        Collector.of_stories(),
        Collector.of_headlines(),
        Collector.of_comments(),
    ]
    raw_df = tables.stream("raw_messages", spread=True)
    enricher = word_list_enricher(tables)
    queries = start_enricher(
        raw_df, enricher, broker, run, keep_times=True, progress=progress
    )
    for collector in collectors:
        queries += collector.start(tables, broker, run, progress=progress)
    run.wait(queries)
    services = [*(collector.name for collector in collectors), ENRICHER]
    return reduce(DataFrame.union, map(progress.totals, services))


def _read_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_stream(spark, data_dir, "enriched_messages")


def _drain_to_current_metrics(
    reading: Callable[[DataFrame, Location], readings.Changelog],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    changelog = reading(
        _read_enriched_stream(spark, data_dir), new_scratch_folder(spark, "changelog")
    )
    run = create_scratch_run(spark)
    run.wait(changelog.start(run))
    return changelog.current()
