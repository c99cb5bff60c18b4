from tests.builders import archive, timestamp_at, make_df, message, messages
from tests.comparing import assert_same_rows
from tonewatch.operators.windows import (
    current_metrics,
    metric_updates,
    reconcile,
    roll_up,
    window_metrics,
)


def update(
    start_time: str,
    post_count: int | None,
    avg_confidence: float | None,
    minutes: int = 0,
) -> dict:
    fields = {
        "window_start": f"2024-01-01 {start_time}",
        "post_count": post_count,
        "avg_confidence": avg_confidence,
    }
    return message({"source": "youtube"} | fields, minutes)


def test_window_end_is_exclusive_and_average_ignores_null_confidences():
    posts = archive(
        {"ingest_ts": timestamp_at(0), "sentiment": "positive", "confidence": 0.9},
        {
            "ingest_ts": timestamp_at(5, microseconds=-1),
            "sentiment": "positive",
            "confidence": 0.7,
        },
        {"ingest_ts": timestamp_at(1), "sentiment": "positive"},
        {"ingest_ts": timestamp_at(5)},
        {"ingest_ts": None, "sentiment": "unknown", "confidence": 0.0},
    )
    assert_same_rows(
        window_metrics(posts),
        [
            (
                "2024-01-01 00:00:00",
                "2024-01-01 00:05:00",
                "youtube",
                "positive",
                3,
                0.8,
            ),
            ("2024-01-01 00:05:00", "2024-01-01 00:10:00", "youtube", None, 1, None),
            (None, None, "youtube", "unknown", 1, 0.0),
        ],
    )


def test_current_metrics_keeps_highest_count_and_breaks_ties_by_latest_update():
    changelog = messages(
        update("00:00:00", 3, 0.2, minutes=2),
        update("00:00:00", 3, 0.1, minutes=1),
        update("00:00:00", 2, 0.9, minutes=3),
        update("00:05:00", None, 0.5),
        update("25:00:00", 1, 0.5),
    )
    current_df = current_metrics(metric_updates(changelog))
    assert_same_rows(current_df.select("post_count", "avg_confidence"), [(3, 0.2)])


def test_roll_up_weights_non_null_averages_by_post_count():
    changelog = messages(
        update("00:00:00", 1, 0.1),
        update("00:00:00", 3, 0.5),
        update("00:55:00", 1, 0.9),
        update("01:00:00", 6, None),
    )
    assert_same_rows(
        roll_up(current_metrics(metric_updates(changelog))).drop("source", "sentiment"),
        [
            ("hour", timestamp_at(0), 2, 4, 0.6),
            ("hour", timestamp_at(60), 1, 6, None),
            ("day", timestamp_at(0), 3, 10, 0.6),
        ],
    )


def test_reconcile_flags_window_for_backfill_if_any_group_with_posts_mismatches():
    cases = [
        ("a", None, (2, None), (2, None), "match", False),
        ("a", "x", (2, 0.5), None, "no_posts", False),
        ("b", None, (2, 0.5), (2, 0.5 + 1e-12), "match", True),
        ("b", "x", None, (1, 0.5), "unpublished", True),
        ("c", "x", (1, 0.5), (2, 0.6), "undercounted", True),
        ("d", "x", (3, 0.5), (2, 0.5), "overcounted", True),
        ("e", "x", (2, None), (2, 0.5), "confidence_differs", True),
    ]
    schema = "window_start string, source string, sentiment string, post_count long"
    published_df, recomputed_df = (
        make_df(
            f"{schema}, avg_confidence double",
            (
                (case[0], "youtube", case[1], *case[metrics_index])
                for case in cases
                if case[metrics_index]
            ),
        )
        for metrics_index in (2, 3)
    )
    reconciled_df = reconcile(published_df, recomputed_df)
    assert_same_rows(
        reconciled_df.select("window_start", "sentiment", "status", "needs_backfill"),
        [case[:2] + case[4:] for case in cases],
    )
