import json
import shlex

import pytest

from tests.builders import (
    archive,
    make_article,
    timestamp_at,
    make_comment_fetch,
    make_df,
    make_headline_poll,
    write_feed_file,
    mentions,
    make_story_fetch,
    make_story_poll,
    make_comment_thread,
    make_video_search,
)
from tests.comparing import assert_same_rows, collect_rows
from tonewatch.cli import main
from tonewatch.sources.store import Table

METRICS = [
    ("2024-01-01 00:00:00", "hackernews", "positive", 1),
    ("2024-01-01 00:00:00", "newsapi", "negative", 2),
    ("2024-01-01 00:05:00", "youtube", "negative", 2),
]
METRIC_COLUMNS = ("window_start", "source", "sentiment", "post_count")
MODEL_ARGS = "--sentiment-model list:@/words --entity-model list:@/names"


@pytest.fixture
def tonewatch(spark, folder):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", folder.path) for arg in shlex.split(command)], spark
    )


@pytest.fixture
def landed(folder):
    feeds_path = (folder / "feeds").path
    articles = [make_article("a", "bad"), None, make_article("b", "bad")]
    comments = [
        make_comment_thread(comment_id, textDisplay="bad") for comment_id in "cd"
    ]
    write_feed_file(
        feeds_path, "story_polls", make_story_poll(1, [8, 7]), make_story_poll(2, None)
    )
    write_feed_file(
        feeds_path, "story_fetches", make_story_fetch(1, 1, id=7, title="Acme ships")
    )
    write_feed_file(feeds_path, "headline_polls", make_headline_poll(2, articles))
    write_feed_file(feeds_path, "video_searches", make_video_search(3, 1, ["v"]))
    write_feed_file(
        feeds_path, "comment_fetches", make_comment_fetch(6, 1, "v", [*comments, None])
    )


@pytest.fixture
def word_lists(folder):
    lexicon_df = make_df("word string, polarity string", [("bad", "negative")])
    lexicon_df.write.parquet((folder / "words").path)
    make_df("name string, label string", [("Acme", "ORG")]).write.parquet(
        (folder / "names").path
    )


@pytest.mark.usefixtures("landed", "word_lists")
def test_end_to_end_pipeline_from_feeds_to_dashboard(
    spark, tonewatch, folder, capsys, caplog
):
    topic_args = "--topics @/topics"
    assert tonewatch(f"check {topic_args}") == 1
    for feed in ("stories", "headlines", "comments"):
        path_args = (
            f"--feeds @/feeds --quarantine @/quarantine/{feed} --checkpoint @/{feed}"
        )
        tonewatch(f"collect-{feed} {topic_args} {path_args} --drain")
    tonewatch(
        f"enrich {topic_args} --checkpoint @/enrich --drain --keep-times --preview 9 {MODEL_ARGS}"
    )
    assert "enricher batch 0: read 5, published 5, skipped 0" in caplog.messages
    assert "enricher sent positive 0.5 [hackernews] Acme ships" in caplog.messages
    assert tonewatch(f"check {topic_args}") == 0
    assert tonewatch(f"check {topic_args} --require-metrics") == 1

    tonewatch(
        f"windows {topic_args} --checkpoint @/windows --drain --late-output @/late"
    )
    tonewatch(
        f"store-metrics {topic_args} --checkpoint @/store --drain --output @/metrics"
    )
    assert_same_rows(Table(folder / "metrics").read().select(*METRIC_COLUMNS), METRICS)

    tonewatch(
        f"archive {topic_args} --checkpoint @/archive --drain --output @/post_archive.parquet"
    )
    tonewatch("query archive_kpis --tables @ --output @/figures")
    assert collect_rows(spark.read.parquet((folder / "figures").path)) == [(5, 5, 3, 2)]

    capsys.readouterr()
    tonewatch(f"dashboard {topic_args}")
    stdout = capsys.readouterr().out
    assert "Acme ships" in stdout
    assert "analytics.sentiment" in stdout
    assert '[{"text":"Acme","label":"ORG"}]' in stdout
    assert all(field in stdout for field in ("confidence", "video_id", "window_end"))


@pytest.mark.usefixtures("landed")
@pytest.mark.parametrize(
    ("command", "source", "posts"),
    [
        ("collect-stories --limit 1", "hackernews", 0),
        ("collect-headlines --page-size 2 --categories science", "newsapi", 1),
        (
            "collect-comments --threads-per-video 1 --searches 'stock market'",
            "youtube",
            1,
        ),
    ],
)
def test_streaming_collectors_apply_limits_and_quarantine_invalid_records(
    spark, tonewatch, folder, broker, command, source, posts
):
    path_args = "--feeds @/feeds --topics @/topics --quarantine @/quarantine --checkpoint @/progress"
    tonewatch(f"{command} {path_args} --drain")
    assert broker.read([f"raw.{source}"]).count() == posts
    assert (
        spark.read.parquet(
            (folder / "quarantine").path, recursiveFileLookup=True
        ).count()
        == 1
    )


@pytest.mark.usefixtures("landed", "word_lists")
def test_backfill_is_idempotent(tonewatch, folder):
    for _ in range(2):
        tonewatch(f"backfill --feeds @/feeds --output @ {MODEL_ARGS}")
    assert_same_rows(
        Table(folder / "window_metrics").read().select(*METRIC_COLUMNS), METRICS
    )
    story_df = Table(folder / "enriched_posts").read().filter("source = 'hackernews'")
    assert collect_rows(story_df.select("entities")) == [(mentions("Acme"),)]
    assert Table(folder / "raw_posts").read().count() == 5
    assert Table(folder / "quarantine").read().count() == 3


def test_train_and_backfill_metrics_from_archive(tonewatch, folder, capsys):
    posts = (
        {"text": "x", "sentiment": "negative", "ingest_ts": timestamp_at(days=day)}
        for day in (0, 9)
    )
    archive(*posts).write.parquet((folder / "archive").path)
    tonewatch("train sentiment --archive @/archive --output @/model")
    assert json.loads(capsys.readouterr().out) == {"examples": 1, "accuracy": 1.0}
    tonewatch(
        "backfill-metrics --archive @/archive --output @/metrics --days 2024-01-10"
    )
    assert Table(folder / "metrics").read().count() == 1


def test_exits_when_no_broker_is_configured(tonewatch, monkeypatch):
    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS", raising=False)
    with pytest.raises(SystemExit, match="--topics"):
        tonewatch("check")
