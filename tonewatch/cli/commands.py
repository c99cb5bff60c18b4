"""CLI command handlers. Each handler's docstring is used as its ``--help`` text."""

import json
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs import training
from tonewatch.jobs.backfill import backfill_from_feeds, backfill_window_metrics
from tonewatch.jobs.dashboard import DASHBOARD_TOPICS, Dashboard
from tonewatch.models.choice import entity_model, sentiment_model
from tonewatch.operators.comments import CommentScope
from tonewatch.operators.enrich import MODEL_INPUT_LIMIT, Enricher
from tonewatch.operators.headlines import HeadlineScope
from tonewatch.operators.monitoring import expected_topics, topic_liveness
from tonewatch.plans.catalogue import discover_queries
from tonewatch.schemas import ENRICHED_TOPIC, METRICS_TOPIC, RAW_TOPICS
from tonewatch.sources.files import Location
from tonewatch.sources.kafka import KafkaBroker
from tonewatch.sources.landed import Feeds, LandedJson
from tonewatch.sources.scratch import new_scratch_folder
from tonewatch.sources.tables import Tables
from tonewatch.sources.topics import Broker, FolderBroker
from tonewatch.streaming.archive import start_archiver
from tonewatch.streaming.collectors import Collector
from tonewatch.streaming.enricher import start_enricher
from tonewatch.streaming.progress import ProgressLogger
from tonewatch.streaming.run import Run
from tonewatch.streaming.windows import (
    LateMessageSink,
    WindowConfig,
    start_metrics_upsert,
    start_window_job,
)

FEED_FORMATS = {"json": LandedJson, "parquet": Tables}

TRAINING_JOBS = {
    "sentiment": training.train_sentiment,
    "entities": training.train_entities,
    "topics": training.train_topics,
}


def collect_stories(spark: SparkSession, args: Namespace) -> None:
    """Publish the stories that are new in the landed id lists and items."""
    _run_collector(spark, args, Collector.of_stories(args.limit))


def collect_headlines(spark: SparkSession, args: Namespace) -> None:
    """Publish the articles that are new in the landed category responses."""
    scope = HeadlineScope(tuple(args.categories), args.language, args.page_size)
    _run_collector(spark, args, Collector.of_headlines(scope))


def collect_comments(spark: SparkSession, args: Namespace) -> None:
    """Publish the comments that are new under the videos of the tracked searches."""
    scope = CommentScope(
        tuple(args.searches), args.videos_per_search, args.threads_per_video
    )
    _run_collector(spark, args, Collector.of_comments(scope))


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Add sentiment and entities to the raw topics' posts and publish them."""
    raw_stream = _subscribe(spark, args, *RAW_TOPICS.values())
    run = _build_run_config(spark, args)
    enricher = _build_enricher(spark, args)
    broker = _build_broker(spark, args)
    progress = ProgressLogger(preview=args.preview)
    run.wait(
        start_enricher(raw_stream, enricher, broker, run, args.keep_times, progress)
    )


def windows(spark: SparkSession, args: Namespace) -> None:
    """Publish running post counts and mean confidences per window, source and sentiment."""
    enriched_stream = _subscribe(spark, args, ENRICHED_TOPIC)
    run = _build_run_config(spark, args)
    window_config = WindowConfig(args.window, args.lateness)
    late_sink = (
        LateMessageSink(Location(spark, args.late_output)) if args.late_output else None
    )
    run.wait(
        start_window_job(
            enriched_stream,
            _build_broker(spark, args),
            run,
            window_config,
            late_sink,
            args.preview,
        )
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Store the enriched topic in a table partitioned by day."""
    enriched_stream = _subscribe(spark, args, ENRICHED_TOPIC)
    run = _build_run_config(spark, args)
    run.wait(start_archiver(enriched_stream, Location(spark, args.output), run))


def store_metrics(spark: SparkSession, args: Namespace) -> None:
    """Keep a table at the newest totals of the analytics topic."""
    metrics_stream = _subscribe(spark, args, METRICS_TOPIC)
    run = _build_run_config(spark, args)
    run.wait(start_metrics_upsert(metrics_stream, Location(spark, args.output), run))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the figures of the most recent messages, and the latest of them."""
    folder = (
        Location(spark, args.output)
        if args.output
        else new_scratch_folder(spark, "dashboard")
    )
    view = Dashboard(folder)
    view.refresh(
        _build_broker(spark, args).read(DASHBOARD_TOPICS), args.size, args.latest
    )
    panels_df = view.panels()
    panels_df.show(panels_df.count(), truncate=False)
    view.latest_table().show(args.latest, truncate=60)


def check(spark: SparkSession, args: Namespace) -> int:
    """Check that messages flow; exit with 1 if a required topic has none."""
    topics = expected_topics(args.require_metrics)
    results = topic_liveness(_build_broker(spark, args).read(topics), topics).collect()
    for result in results:
        print(f"{result.status}: {result.topic_name} has {result.messages} messages")
    return int(any(result.status == "fail" for result in results))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Run the whole flow as one batch, from the landed feeds to tables of posts and metrics."""
    backfill_from_feeds(
        _build_feeds(spark, args),
        _build_enricher(spark, args),
        Location(spark, args.output),
    )


def backfill_metrics(spark: SparkSession, args: Namespace) -> None:
    """Recompute the window metrics of some days from the stored posts."""
    posts_df = spark.read.parquet(args.archive)
    backfill_window_metrics(posts_df, Location(spark, args.output), args.days)


def train(spark: SparkSession, args: Namespace) -> None:
    """Learn a model from the stored posts, save it, and print its held-out scores."""
    posts_df = spark.read.parquet(args.archive)
    evaluation = TRAINING_JOBS[args.model](posts_df, Location(spark, args.output))
    print(json.dumps(evaluation.scores))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result_df = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _run_collector(spark: SparkSession, args: Namespace, collector: Collector) -> None:
    feeds = _build_feeds(spark, args)
    broker = _build_broker(spark, args)
    run = _build_run_config(spark, args)
    quarantine = Location(spark, args.quarantine)
    progress = ProgressLogger(preview=args.preview)
    run.wait(collector.start(feeds, broker, run, quarantine, progress))


def _build_feeds(spark: SparkSession, args: Namespace) -> Feeds:
    return FEED_FORMATS[args.format](spark, args.feeds)


def _build_broker(spark: SparkSession, args: Namespace) -> Broker:
    if args.topics:
        return FolderBroker(Location(spark, args.topics))
    broker = KafkaBroker.from_environment(spark)
    if broker is None:
        raise SystemExit("give --topics or set KAFKA_BOOTSTRAP_SERVERS")
    return broker


def _build_run_config(spark: SparkSession, args: Namespace) -> Run:
    return Run(Location(spark, args.checkpoint), args.drain, args.every)


def _subscribe(spark: SparkSession, args: Namespace, *topics: str) -> DataFrame:
    checkpoint = Location(spark, args.checkpoint)
    options = dict(args.source_option)
    return _build_broker(spark, args).stream(topics, checkpoint, args.start, **options)


def _build_enricher(spark: SparkSession, args: Namespace) -> Enricher:
    return Enricher(
        sentiment_model(spark, args.sentiment_model),
        entity_model(spark, args.entity_model),
        input_limit=None if args.whole_texts else MODEL_INPUT_LIMIT,
    )
