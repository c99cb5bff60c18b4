import re
from datetime import date

import pytest

from tests.builders import (
    archive,
    timestamp_at,
    make_comment_fetch,
    message,
    messages,
    make_post,
    table,
    make_comment_thread,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tonewatch.jobs.archive import CommentLikes, CurrentPosts
from tonewatch.jobs.backfill import backfill_window_metrics
from tonewatch.jobs.dashboard import DASHBOARD_TOPICS, Dashboard
from tonewatch.session import configured
from tonewatch.sources.store import Table

EARLY_FETCH = make_comment_fetch(
    1, 1, "v", [make_comment_thread("c", likeCount=5), make_comment_thread("d")]
)
NEXT_DAY_FETCH = make_comment_fetch(
    2000, 2, "w", [make_comment_thread("c", textDisplay="edited", likeCount=3)]
)


def test_merge_updates_post_only_when_change_is_strictly_newer(folder):
    current_posts = CurrentPosts(folder)
    current_posts.load_archive(
        archive(*({"id": key, "text": "stored", "score": 1} for key in "abcc"))
    )
    changes = messages(
        make_post("a", 0, text="same time"),
        make_post("b", 2000, text="next day"),
        make_post("b", 5, text="in between"),
        make_post("d", -5, text="new"),
    )
    expected_rows = [
        ("a", "stored", 1),
        ("b", "next day", None),
        ("c", "stored", 1),
        ("d", "new", None),
    ]
    for actions in (["kept", "updated", "kept", "inserted"], ["kept"] * 4):
        merged = current_posts.merge(changes).select("id", "text", "score", "action")
        assert_same_rows(
            merged, [(*row, action) for row, action in zip(expected_rows, actions)]
        )


@pytest.fixture
def merge_plan(folder, monkeypatch):
    """Capture the physical plan of the DataFrame written by a merge."""
    plans, original_replace = [], Table.replace

    def capture_plan(target, df, *args):
        plans.append(get_physical_plan(df))
        original_replace(target, df, *args)

    current_posts = CurrentPosts(folder)
    current_posts.load_archive(archive({"id": "a"}, {"id": "b"}))
    monkeypatch.setattr(Table, "replace", capture_plan)
    current_posts.merge(messages(make_post("a", 1), make_post("c", 1)))
    (plan,) = plans
    return plan


def test_merge_scans_stored_text_column_once(merge_plan):
    assert len(re.findall(r"Scan parquet ?\nOutput .*\btext#", merge_plan)) == 1


def test_merge_aggregates_changes_once(merge_plan):
    assert len(set(re.findall(r"partial_max_by\(.*", merge_plan))) == 1


def test_change_with_null_timestamp_does_not_update_existing_post(folder):
    current_posts = CurrentPosts(folder)
    current_posts.load_archive(archive({"id": "a", "text": "stored"}))
    changes = messages(
        *(make_post(key, text="no time") | {"ingest_ts": None} for key in "abb")
    )
    merged = current_posts.merge(changes).select("id", "text", "action")
    assert_same_rows(merged, [("a", "stored", "kept"), ("b", "no time", "inserted")])


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["broadcast", "shuffled"]
)
def test_merge_handles_null_empty_and_duplicate_keys(spark, folder, broadcast_limit):
    archived_posts = archive(
        {"id": None, "text": "no id"},
        {"id": "a", "source": None, "text": "no source"},
        {"id": "", "text": "empty id"},
        {"id": "a", "text": "first copy"},
        {"id": "a", "text": "second copy"},
        {"id": "b", "text": "ahead", "ingest_ts": timestamp_at(days=3)},
        {"id": "c", "text": "alone in its day", "ingest_ts": timestamp_at(days=-1)},
    )
    changes = messages(
        make_post(None, 1, text="no post"),
        message(None),
        *[make_post("", 1, text=None)] * 2,
        make_post("a", 0, text="same time"),
        make_post("b", 1, text="days behind"),
        make_post("c", 2000, text="moved"),
        *(make_post("d", 1, text=text) for text in ("sent first", "sent last")),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        current_posts = CurrentPosts(folder)
        current_posts.load_archive(archived_posts)
        merged = current_posts.merge(changes).select("source", "id", "text", "action")
    assert_same_rows(
        merged,
        [
            ("youtube", None, "no id", "kept"),
            (None, "a", "no source", "kept"),
            ("youtube", "", None, "updated"),
            ("youtube", "a", "second copy", "kept"),
            ("youtube", "b", "ahead", "kept"),
            ("youtube", "c", "moved", "updated"),
            ("youtube", "d", "sent last", "inserted"),
        ],
    )


def test_merge_handles_empty_source_or_target(folder):
    current_posts = CurrentPosts(folder)
    current_posts.load_archive(archive())
    assert current_posts.merge(messages()).isEmpty()
    for changes, action in [([make_post("a")], "inserted"), ([], "kept")]:
        assert collect_rows(
            current_posts.merge(messages(*changes)).select("id", "action")
        ) == [("a", action)]


@pytest.mark.parametrize(
    "loads",
    [
        [[EARLY_FETCH, NEXT_DAY_FETCH, EARLY_FETCH]],
        [[NEXT_DAY_FETCH], [EARLY_FETCH, NEXT_DAY_FETCH], [EARLY_FETCH]],
    ],
    ids=["one load", "overlapping loads out of order"],
)
def test_comment_likes_are_independent_of_batching_and_load_order(folder, loads):
    for batch in loads:
        CommentLikes(folder).apply(table("comment_fetches", *batch))
    assert_same_rows(
        CommentLikes(folder).read(),
        [
            ("c", "v", "edited", 5, 3, timestamp_at(1), timestamp_at(2000), 2),
            ("d", "v", "", 0, 0, timestamp_at(1), timestamp_at(1), 1),
        ],
    )


def test_interrupted_comment_likes_load_can_be_retried(folder, monkeypatch):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    fetches = table("comment_fetches", EARLY_FETCH)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "upsert", interrupt)
        CommentLikes(folder).apply(fetches)
    CommentLikes(folder).apply(fetches)
    assert_same_rows(
        CommentLikes(folder).read().select("id", "sightings"), [("c", 1), ("d", 1)]
    )


def test_backfill_overwrites_only_the_requested_date(folder):
    timestamps = [
        timestamp_at(days=0),
        timestamp_at(days=1, microseconds=-1),
        timestamp_at(days=1),
        timestamp_at(days=2),
    ]
    backfill_window_metrics(archive(*({"ingest_ts": ts} for ts in timestamps)), folder)
    doubled_archive = archive(*({"ingest_ts": ts} for ts in timestamps * 2))
    metrics = backfill_window_metrics(
        doubled_archive, folder, [date(2024, 1, 2)]
    ).read()
    assert_same_rows(
        metrics.select("window_date", "post_count"),
        [
            (date(2024, 1, day), count)
            for day, count in [(1, 1), (1, 1), (2, 2), (3, 1)]
        ],
    )


def test_dashboard_shows_zero_counts_for_empty_topics(folder, broker):
    dashboard = Dashboard(folder / "dashboard")
    dashboard.refresh(broker.read(DASHBOARD_TOPICS))
    panel_counts = collect_rows(dashboard.panels().select("panel", "n"))
    assert panel_counts == [("events", 0), ("sources", 0), ("labels", 0)]
    assert dashboard.latest().isEmpty()


def test_dashboard_sorts_posts_oldest_first_and_counts_descending(folder):
    dashboard = Dashboard(folder)
    newest_first = (
        make_post(str(n), -n, sentiment=label) for n, label in enumerate("abb")
    )
    dashboard.refresh(messages(*newest_first), shown=2)
    assert collect_rows(dashboard.latest().select("id")) == [("1",), ("0",)]
    distribution = (
        dashboard.panels().filter("panel = 'distribution'").select("sentiment", "n")
    )
    assert collect_rows(distribution) == [("b", 2), ("a", 1)]
