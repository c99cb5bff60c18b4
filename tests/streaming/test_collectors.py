import json
import logging
import os
import re
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    make_article,
    timestamp_at,
    make_comment_fetch,
    make_headline_poll,
    write_feed_file,
    make_story_fetch,
    make_story_poll,
    table,
    make_comment_thread,
    make_video_search,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tonewatch.operators.comments import comment_posts
from tonewatch.operators.stories import story_posts
from tonewatch.schemas import SOURCE_FEEDS
from tonewatch.sources.landed import LandedJson
from tonewatch.sources.store import AppendOnlyTable
from tonewatch.sources.tables import Tables
from tonewatch.sources.topics import FolderBroker
from tonewatch.streaming.collectors import Collector, quarantine_table
from tonewatch.streaming.progress import ProgressLogger
from tonewatch.streaming.run import Run

STORIES = Collector.of_stories()
HEADLINES = Collector.of_headlines()
COMMENTS = Collector.of_comments()


@pytest.fixture
def feeds(spark, folder):
    return LandedJson(spark, (folder / "feeds").path)


def test_story_is_published_once_regardless_of_arrival_order_or_lateness(
    feeds, broker, run
):
    def write_fetch(fetch_id, poll_id, story_id, title, **overrides):
        fetch = make_story_fetch(fetch_id, poll_id, id=story_id, title=title)
        write_feed_file(feeds.folder, "story_fetches", fetch | overrides)

    write_feed_file(feeds.folder, "story_polls", make_story_poll(1, [1, 2]))
    write_fetch(2, 1, 1, "retry")
    write_fetch(1, 1, 1, "with its poll")
    write_fetch(5, 2000, 3, "before its poll")
    write_fetch(6, 2000, 4, "never listed")
    run.wait(STORIES.start(feeds, broker, run))
    late_fields = {"fetched_at": timestamp_at(days=-5)}
    write_feed_file(
        feeds.folder,
        "story_polls",
        make_story_poll(2000, [1, 3]),
        make_story_poll(0, [5]) | late_fields,
    )
    write_fetch(3, 1, 2, "after its poll")
    write_fetch(7, 2000, 1, "refetched")
    write_fetch(0, 0, 5, "five days behind", **late_fields)
    for file in Path(feeds.folder).rglob("*.json"):
        os.utime(file, (1, 1))
    run.wait(STORIES.start(feeds, broker, run))

    published_df = STORIES.published(broker, ("id", "text"))
    titles = ["with its poll", "after its poll", "before its poll", "five days behind"]
    assert_same_rows(published_df, zip("1235", titles))
    batch_df = story_posts(*map(feeds.read, SOURCE_FEEDS["hackernews"]))
    assert_same_rows(published_df, batch_df.select("id", "text"))


def test_article_is_not_republished_or_recounted_after_crash(
    feeds, folder, broker, run, crash_before_commit
):
    progress = ProgressLogger(folder / "progress")
    for fetch_id, (category, urls) in enumerate([("health", "ab"), ("science", "bc")]):
        poll = make_headline_poll(
            fetch_id, [make_article(url) for url in urls], category
        )
        write_feed_file(feeds.folder, "headline_polls", poll)
        run.wait(HEADLINES.start(feeds, broker, run, progress=progress))
        crash_before_commit()
    assert_same_rows(
        HEADLINES.published(broker, ("url", "topic")),
        [("a", "health"), ("b", "health"), ("c", "science")],
    )
    assert collect_rows(progress.totals("headlines")) == [("headlines", 4, 3, 1)]


def test_comments_join_searches_regardless_of_arrival_order(feeds, broker, run):
    def make_fetch(poll_id, thread_ids):
        return make_comment_fetch(
            poll_id,
            poll_id,
            "v",
            [
                make_comment_thread(thread_id, likeCount=poll_id)
                for thread_id in thread_ids
            ],
        )

    batches = [
        ([1, 2], [make_fetch(1, "ab"), make_fetch(3, "d")]),
        ([], [make_fetch(2, "bc")]),
        ([3], []),
    ]
    for poll_ids, fetches in batches:
        write_feed_file(
            feeds.folder,
            "video_searches",
            *(make_video_search(poll_id, poll_id, ["v"]) for poll_id in poll_ids),
        )
        write_feed_file(feeds.folder, "comment_fetches", *fetches)
        run.wait(COMMENTS.start(feeds, broker, run))
    published_df = COMMENTS.published(broker, ("id", "like_count"))
    assert_same_rows(published_df, [("a", 1), ("b", 1), ("c", 2), ("d", 3)])
    batch_df = comment_posts(*map(feeds.read, SOURCE_FEEDS["youtube"]))
    assert_same_rows(published_df, batch_df.select("id", "like_count"))


def test_rerun_reads_incrementally_without_topic_history(feeds, folder, run):
    """Each run starts with an empty topic to simulate retention deleting all messages."""
    story = {"source": "hackernews", "text": "é", "author": "", "url": "", "score": 0}
    for poll_id in (1, 1000):
        fetches = (
            make_story_fetch(10 * poll_id + n, poll_id, id=n, title="é", time=poll_id)
            for n in (1, poll_id)
        )
        write_feed_file(
            feeds.folder, "story_polls", make_story_poll(poll_id, [1, poll_id])
        )
        write_feed_file(
            feeds.folder,
            "story_fetches",
            *fetches,
            "a corrupt line, made up for the test",
        )
        broker = FolderBroker(folder / f"topics-{poll_id}")
        reader, publisher = STORIES.start(feeds, broker, run, folder / "quarantine")
        run.wait([publisher])
        payloads = [
            json.loads(row.value) for row in broker.read(["raw.hackernews"]).collect()
        ]
        assert payloads == [story | {"id": str(poll_id), "created_at": poll_id}]
        assert [batch.numInputRows for batch in reader.recentProgress] == [4]
    reasons_df = quarantine_table(folder / "quarantine").read().select("reason")
    assert collect_rows(reasons_df) == [("corrupt line",)] * 2


@pytest.mark.parametrize(
    "collector", [STORIES, HEADLINES, COMMENTS], ids=lambda collector: collector.name
)
def test_staging_write_scans_each_feed_once(feeds, broker, run, monkeypatch, collector):
    plans = {}
    original_append = AppendOnlyTable.append

    def capture_plan(self, df, batch):
        plans[Path(self.folder.path).name] = get_physical_plan(df)
        original_append(self, df, batch)

    monkeypatch.setattr(AppendOnlyTable, "append", capture_plan)
    for feed in SOURCE_FEEDS[collector.source]:
        write_feed_file(feeds.folder, feed, "a corrupt line, made up for the test")
    run.wait(collector.start(feeds, broker, run))
    scans = re.findall(r"\(\d+\) InMemoryTableScan", plans[f"sighted-{collector.name}"])
    assert len(scans) == len(SOURCE_FEEDS[collector.source])


def test_progress_counts_all_items_including_invalid_and_duplicate(
    spark, folder, broker, run
):
    story_fetch = make_story_fetch(1, 1, id=1, title="t")
    headline_poll = make_headline_poll(
        1, [make_article("a"), make_article(None), make_article("b", None), None]
    )
    comment_fetch = make_comment_fetch(
        1, 1, "v", [make_comment_thread("a"), make_comment_thread(None), None]
    )
    null_poll_id = {"poll_id": None}
    requests_by_feed = {
        "story_polls": [make_story_poll(1, [1, None]), make_story_poll(2, None)],
        "story_fetches": [
            story_fetch,
            story_fetch,
            story_fetch | null_poll_id,
            make_story_fetch(2, 1),
        ],
        "headline_polls": [
            headline_poll,
            headline_poll | null_poll_id,
            make_headline_poll(2, None),
            make_headline_poll(3, []),
        ],
        "video_searches": [make_video_search(1, 1, ["v", None])],
        "comment_fetches": [
            comment_fetch,
            comment_fetch,
            comment_fetch | null_poll_id,
            make_comment_fetch(2, 1, "v", None),
        ],
    }
    for feed, requests in requests_by_feed.items():
        table(feed, *requests).write.parquet((folder / f"{feed}.parquet").path)
    progress = ProgressLogger(folder / "progress")
    for collector, item_count in [(STORIES, 4), (HEADLINES, 8), (COMMENTS, 9)]:
        run.wait(
            collector.start(Tables(spark, folder.path), broker, run, progress=progress)
        )
        assert collect_rows(progress.totals(collector.name)) == [
            (collector.name, item_count, 1, item_count - 1)
        ]


def test_progress_excludes_empty_files_corrupt_lines_and_polls(
    feeds, folder, broker, run
):
    progress = ProgressLogger(folder / "progress")
    for feed, lines in [
        ("story_fetches", []),
        ("story_fetches", ["a corrupt line, made up for the test"]),
        ("story_polls", [make_story_poll(1, [1, 2])]),
    ]:
        write_feed_file(feeds.folder, feed, *lines)
        run.wait(STORIES.start(feeds, broker, run, progress=progress))
    assert collect_rows(progress.totals("stories")) == [("stories", 0, 0, 0)]


def test_batch_interrupted_before_staging_write_is_counted_once(
    feeds, folder, broker, run, monkeypatch
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    progress = ProgressLogger(folder / "progress")
    write_feed_file(feeds.folder, "story_polls", make_story_poll(1, [1]))
    write_feed_file(
        feeds.folder,
        "story_fetches",
        *(make_story_fetch(n, 1, id=n, title="t") for n in (1, 2)),
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(AppendOnlyTable, "append", interrupt)
        STORIES.start(feeds, broker, run, progress=progress)
    run.wait(STORIES.start(feeds, broker, run, progress=progress))
    assert collect_rows(progress.totals("stories")) == [("stories", 2, 1, 1)]


def test_quarantine_adds_only_shuffle_and_write_jobs(spark, feeds, folder):
    def run_and_count_jobs(name, quarantine_dir):
        run = Run(folder / name, drain=True)
        broker = FolderBroker(folder / f"topics-{name}")
        reader, publisher = COMMENTS.start(feeds, broker, run, quarantine_dir)
        run.wait([publisher])
        assert [batch.numInputRows for batch in reader.recentProgress] == [2]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(reader.runId))

    write_feed_file(feeds.folder, "video_searches", make_video_search(1, 1, ["v"]))
    write_feed_file(
        feeds.folder,
        "comment_fetches",
        make_comment_fetch(1, 1, "v", [make_comment_thread("a"), None]),
    )
    assert (
        run_and_count_jobs("with", folder / "quarantine")
        == run_and_count_jobs("without", None) + 2
    )


def test_invalid_comment_records_are_quarantined_once_without_failing_stream(
    spark, folder, broker, run
):
    search = make_video_search(1, 1, ["v", None])
    fetch = make_comment_fetch(
        1,
        1,
        "v",
        [
            make_comment_thread("a"),
            None,
            make_comment_thread(None),
            {"id": "b"},
            make_comment_thread("a"),
        ],
    )
    requests_by_feed = {
        "video_searches": [
            search,
            search,
            make_video_search(2, 1, []) | {"response": None},
        ],
        "comment_fetches": [
            fetch,
            fetch,
            make_comment_fetch(2, 1, "v", None),
            make_comment_fetch(3, 1, "v", []),
            make_comment_fetch(4, None, None, [make_comment_thread("c"), None]),
        ],
    }
    for feed, requests in requests_by_feed.items():
        table(feed, *requests).write.parquet((folder / f"{feed}.parquet").path)
    run.wait(
        COMMENTS.start(Tables(spark, folder.path), broker, run, folder / "quarantine")
    )
    assert collect_rows(COMMENTS.published(broker, ("id", "text"))) == [("a", "")]
    assert_same_rows(
        quarantine_table(folder / "quarantine")
        .read()
        .select("feed", "fetch_id", "position", "reason"),
        [
            ("video_searches", 2, None, "failed request"),
            ("comment_fetches", 1, 2, "missing thread"),
            ("comment_fetches", 1, 3, "missing id"),
            ("comment_fetches", 1, 4, "missing comment snippet"),
            ("comment_fetches", 2, None, "failed request"),
            ("comment_fetches", 4, 2, "missing thread"),
        ],
    )


def test_batch_is_logged_with_preview(feeds, broker, run, caplog):
    articles = [*(make_article(url, "two\nlines " + "x" * 80) for url in "abc"), None]
    write_feed_file(
        feeds.folder,
        "headline_polls",
        make_headline_poll(1, articles),
        make_headline_poll(2, None),
    )
    with caplog.at_level(logging.INFO, "tonewatch.streaming.progress"):
        run.wait(
            HEADLINES.start(feeds, broker, run, progress=ProgressLogger(preview=2))
        )
    assert caplog.messages == [
        "headlines batch 0: read 4, published 3, skipped 1",
        *["headlines sent [science] two lines " + "x" * 50] * 2,
    ]


@pytest.mark.parametrize(
    ("collector", "seconds"), [(STORIES, 30), (HEADLINES, 900), (COMMENTS, 3600)]
)
def test_trigger_interval_matches_provider_poll_interval(
    feeds, folder, broker, collector, seconds
):
    trigger_intervals = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Run,
            "start",
            lambda run, *args, **kwargs: trigger_intervals.append(run.every),
        )
        collector.start(feeds, broker, Run(folder))
    assert trigger_intervals[0] == timedelta(seconds=seconds)
    assert trigger_intervals[1] <= timedelta(seconds=5)
