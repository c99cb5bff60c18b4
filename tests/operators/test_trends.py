from tests.builders import archive, timestamp_at
from tests.comparing import assert_same_rows, collect_rows
from tonewatch.operators.trends import sentiment_shifts, sentiment_trend


def make_hourly_posts(
    hour: int, positive_count: int, negative_count: int, source: str = "youtube"
) -> list[dict]:
    labels = ["positive"] * positive_count + ["negative"] * negative_count
    return [
        {"ingest_ts": timestamp_at(hours=hour), "source": source, "sentiment": label}
        for label in labels
    ]


def test_sentiment_trend_fills_missing_hours_for_each_source():
    posts = archive(
        *make_hourly_posts(0, 3, 0),
        *make_hourly_posts(1, 0, 1),
        *make_hourly_posts(3, 1, 0, "web")
    )
    assert_same_rows(
        sentiment_trend(posts, moving_hours=2).drop("positive", "negative"),
        [
            ("youtube", timestamp_at(hours=0), 3, 1.0, 1.0),
            ("youtube", timestamp_at(hours=1), 1, -1.0, 0.5),
            ("youtube", timestamp_at(hours=2), 0, None, -1.0),
            ("youtube", timestamp_at(hours=3), 0, None, None),
            *(("web", timestamp_at(hours=hour), 0, None, None) for hour in range(3)),
            ("web", timestamp_at(hours=3), 1, 1.0, 1.0),
        ],
    )


def test_sentiment_shift_at_exact_threshold_is_flagged():
    # In floating point, 0.3 - 0.1 falls just short of 0.2.
    posts = archive(*make_hourly_posts(0, 9, 1), *make_hourly_posts(24, 7, 3))
    assert collect_rows(sentiment_shifts(posts)) == [
        ("youtube", timestamp_at(days=1), 10, 0.3, 10, 0.1, "worse")
    ]


def test_sentiment_shift_requires_minimum_posts_in_previous_24_hours():
    posts = archive(
        *make_hourly_posts(0, 10, 0),
        *make_hourly_posts(25, 0, 10),
        *make_hourly_posts(26, 9, 0)
    )
    assert sentiment_shifts(posts).isEmpty()
