from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import timestamp_at, make_df, message, messages, make_post
from tests.comparing import assert_same_rows
from tonewatch.models.wordlists import LexiconClassifier
from tonewatch.operators.enrich import Enricher
from tonewatch.operators.messages import valid_posts
from tonewatch.schemas import ENRICHED_TOPIC, RAW_TOPICS
from tonewatch.streaming.archive import read_archived_posts, start_archiver
from tonewatch.streaming.enricher import start_enricher
from tonewatch.streaming.progress import ProgressLogger
from tonewatch.streaming.run import Run


def test_enricher_starts_at_latest_offset_then_resumes_from_checkpoint(
    broker, run, crash_before_commit
):
    enricher = Enricher(LexiconClassifier(make_df("word string, polarity string", [])))

    def run_enricher():
        raw_stream = broker.stream(RAW_TOPICS.values(), run.checkpoint, start="latest")
        run.wait(start_enricher(raw_stream, enricher, broker, run))

    broker.publish(
        "raw.youtube", messages(make_post("before the first launch", text="x"))
    )
    run_enricher()
    broker.publish("raw.youtube", messages(make_post("a", text="x"), message(None)))
    broker.publish("raw.newsapi", messages(make_post("b", text="x")))
    run_enricher()
    crash_before_commit()
    run_enricher()
    enriched_df = valid_posts(broker.read([ENRICHED_TOPIC]), ["enriched"])
    assert_same_rows(enriched_df.select("id", "enriched"), [("a", True), ("b", True)])
    assert enriched_df.filter(enriched_df.ingest_ts == timestamp_at(0)).isEmpty()


def test_enricher_counts_each_message_once_when_model_rescans_batch(
    inbox, folder, broker, run
):
    lexicon_df = make_df("word string, polarity string", [("x", "negative")])
    enricher = Enricher(LexiconClassifier(lexicon_df, 0))
    progress = ProgressLogger(folder / "progress")
    for batch in (
        [make_post("a", text="x"), make_post("b", text=" "), message(None)],
        [make_post("c")],
        [],
    ):
        inbox.deliver(*batch)
        run.wait(
            start_enricher(inbox.stream(), enricher, broker, run, progress=progress)
        )
    assert_same_rows(progress.totals("enricher"), [("enricher", 4, 1, 3)])


def test_archiver_stores_each_valid_message_exactly_once(
    inbox, folder, run, crash_before_commit
):
    output = folder / "archive"
    for batch in (
        [make_post("a", 1440), message({"id": "no source"})],
        [make_post("a", 1439)],
    ):
        inbox.deliver(*batch)
        run.wait(start_archiver(inbox.stream(), output, run))
        crash_before_commit()
    archived_df = read_archived_posts(output)
    assert_same_rows(
        archived_df.selectExpr("id", "day(ingest_date)"), [("a", 1), ("a", 2)]
    )
    assert archived_df.select("record_id").distinct().count() == 2
    assert sorted(output.partition_values("ingest_date")) == [
        "2024-01-01",
        "2024-01-02",
    ]


def test_running_job_processes_new_input(inbox, folder):
    batch_counts = []
    run = Run(folder / "checkpoint", every=timedelta(milliseconds=100))
    query = run.start(
        "count",
        inbox.stream(),
        lambda batch_df, batch: batch_counts.append(batch_df.count()),
    )
    try:
        inbox.deliver(make_post("a"), make_post("b"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(batch_counts) == 2


def test_job_stops_when_any_query_fails(inbox, folder):
    def failing_sink(batch_df, batch):
        raise OSError("the disk is full")

    run = Run(folder / "checkpoint")
    inbox.deliver(make_post("a"))
    healthy_query = run.start("healthy", inbox.stream(), lambda batch_df, batch: None)
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        run.wait([healthy_query, run.start("failing", inbox.stream(), failing_sink)])
    assert not healthy_query.isActive
