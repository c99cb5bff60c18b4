from datetime import timedelta

from tests.builders import make_df, write_feed_file, make_story_fetch, make_story_poll
from tests.comparing import assert_same_rows
from tonewatch.models.wordlists import LexiconClassifier
from tonewatch.operators.enrich import Enricher
from tonewatch.operators.stories import story_posts
from tonewatch.operators.windows import window_metrics
from tonewatch.schemas import ENRICHED_TOPIC, METRIC_FIELDS, METRICS_TOPIC, RAW_TOPICS
from tonewatch.sources.landed import LandedJson
from tonewatch.streaming.collectors import Collector
from tonewatch.streaming.enricher import start_enricher
from tonewatch.streaming.run import Run
from tonewatch.streaming.windows import (
    metrics_table,
    start_metrics_upsert,
    start_window_job,
)

STORY_FEEDS = ("story_polls", "story_fetches")


def test_streaming_pipeline_started_before_input_matches_batch_result(
    spark, folder, broker
):
    feeds = LandedJson(spark, (folder / "feeds").path)
    lexicon_df = make_df("word string, polarity string", [("bad", "negative")])
    enricher = Enricher(LexiconClassifier(lexicon_df))
    collect_run, enrich_run, window_run, upsert_run = (
        Run(folder / name, every=timedelta(milliseconds=200))
        for name in ("collect", "enrich", "count", "store")
    )
    raw_df = broker.stream(RAW_TOPICS.values(), enrich_run.checkpoint)
    enriched_df = broker.stream([ENRICHED_TOPIC], window_run.checkpoint)
    updates_df = broker.stream([METRICS_TOPIC], upsert_run.checkpoint)
    queries_in_dependency_order = [
        *Collector.of_stories().start(feeds, broker, collect_run),
        *start_enricher(raw_df, enricher, broker, enrich_run, keep_times=True),
        *start_window_job(enriched_df, broker, window_run),
        *start_metrics_upsert(updates_df, folder / "metrics", upsert_run),
    ]
    try:
        for poll_id, titles in (
            (1, {1: "bad", 2: "fine"}),
            (2, {2: "bad", 3: "bad bad", 4: " "}),
        ):
            fetches = (
                make_story_fetch(poll_id + n, poll_id, id=n, title=titles[n])
                for n in titles
            )
            write_feed_file(feeds.folder, "story_fetches", *fetches)
            write_feed_file(
                feeds.folder, "story_polls", make_story_poll(poll_id, list(titles))
            )
            for query in queries_in_dependency_order:
                query.processAllAvailable()
    finally:
        for query in queries_in_dependency_order:
            query.stop()

    posts_df = enricher.enrich(story_posts(*map(feeds.read, STORY_FEEDS)))
    metrics_df = metrics_table(folder / "metrics").read().select(*METRIC_FIELDS)
    assert posts_df.count() == 3
    assert_same_rows(metrics_df, window_metrics(posts_df, time="fetched_at"))
    assert "1" not in (collect_run.checkpoint / "sighted-stories").partition_values(
        "part"
    )
