from tests.builders import archive, timestamp_at
from tests.comparing import assert_same_rows, collect_rows, collect_column
from tonewatch.operators import audiences


def test_newest_comments_sorts_by_utc_timestamp_with_nulls_last():
    created_at_by_id = {
        "unknown": "",
        "b": "2024-01-01T10:00:00Z",
        "a": "2024-01-01T12:00:00+02:00",
        "newest": "2024-01-01T09:00:00-05:00",
        "unknown too": None,
    }
    posts = [
        {"id": post_id, "video_id": "v", "created_at": ts}
        for post_id, ts in created_at_by_id.items()
    ]
    newest_df = audiences.newest_comments(archive(*posts * 2), per_video=4)
    assert collect_column(newest_df, "id", "rank") == ["newest", "a", "b", "unknown"]


def test_video_sentiment_uses_latest_like_count_per_comment():
    comments = [
        {"id": "1", "sentiment": "negative", "like_count": 99, "author": "ann"},
        {"id": "1", "sentiment": "positive", "like_count": 2, "author": "ann"},
        {"id": "2", "sentiment": "negative", "like_count": -5, "author": ""},
        {"id": "3", "like_count": 2**31 - 1, "author": "ann"},
    ]
    posts = archive(
        *(comment | {"video_id": "v"} for comment in comments), {"id": "no video"}
    )
    assert collect_rows(audiences.video_sentiment(posts)) == [
        ("v", 3, 1, 1, 1, 2**31 + 1, 0.5)
    ]


def test_publisher_sentiment_uses_url_from_first_delivery():
    posts = archive(
        {"id": "a", "url": "https://www.a.example/1", "sentiment": "negative"},
        {"id": "b", "url": "HTTP://A.example:80", "source": "newsapi"},
        {"id": "c", "url": ""},
        {"id": "c", "url": "https://later.example"},
    )
    assert_same_rows(
        audiences.publisher_sentiment(posts), [("a.example", 2, 2, 0, 1, -1.0)]
    )


def test_cross_source_links_does_not_fan_out_on_duplicates():
    story = {"source": "hackernews", "url": "u"}
    article = {"source": "newsapi", "url": "u"}
    posts = [
        story | {"id": "2", "ingest_ts": timestamp_at(9)},
        story | {"id": "1", "ingest_ts": timestamp_at(1)},
        article | {"id": "1", "ingest_ts": timestamp_at(2), "sentiment": "positive"},
        story | {"url": ""},
        article | {"url": ""},
        story | {"url": "only a story"},
    ]
    links = audiences.cross_source_links(archive(*posts * 3))
    assert collect_rows(links) == [
        ("u", "1", timestamp_at(1), None, timestamp_at(2), "positive", 2, -60.0)
    ]
