from tests.builders import timestamp_at, mentions, message, make_post
from tests.comparing import assert_same_rows
from tonewatch.sources.store import AppendOnlyTable, Table
from tonewatch.streaming import readings
from tonewatch.streaming.lag import enrichment_lag


def test_entity_totals_accumulate_until_window_closes(inbox, folder, run):
    post_fields = {"entities": mentions("Acme", "Acme"), "sentiment": "negative"}
    batches = [
        [
            make_post("a", 0, **post_fields),
            make_post("b", 7, confidence=0.5, **post_fields),
        ],
        [
            make_post("late", 1, **post_fields),
            make_post("c", 8, entities=mentions("Acme")),
        ],
    ]
    for batch in batches:
        inbox.deliver(*batch)
        changelog = readings.entity_windows(inbox.stream(), folder / "entities")
        run.wait(changelog.start(run))
    assert_same_rows(
        changelog.current(),
        [
            (timestamp_at(0), "Acme", "ORG", 1, 0, 1, None),
            (timestamp_at(5), "Acme", "ORG", 2, 0, 1, 0.5),
        ],
    )


def test_message_falls_in_twelve_one_hour_sliding_windows(inbox, folder, run):
    inbox.deliver(
        make_post("a", 55, sentiment="positive"),
        make_post("b", 60, sentiment="negative"),
    )
    changelog = readings.sliding_sentiment(inbox.stream(), folder / "sliding")
    run.wait(changelog.start(run))
    assert_same_rows(
        changelog.current().select("window_start", "net_sentiment"),
        [
            (timestamp_at(0), 1.0),
            *((timestamp_at(minute), 0.0) for minute in range(5, 60, 5)),
            (timestamp_at(60), -1.0),
        ],
    )


def test_burst_spans_batches_and_ends_when_gap_exceeds_five_minutes(inbox, folder, run):
    bursts = readings.VideoBursts(folder / "bursts", run)
    for minutes in ([0, 5], [10, 15.5, 18]):
        inbox.deliver(
            *(make_post("c", minute, video_id="v") for minute in minutes),
            make_post("no video")
        )
        run.wait(bursts.start(inbox.stream()))
    assert_same_rows(
        bursts.ended(), [("v", timestamp_at(0), timestamp_at(10), 3, 0, 0)]
    )
    assert_same_rows(
        bursts.ongoing(), [("v", timestamp_at(15.5), timestamp_at(18), 2, 0, 0)]
    )


def test_dashboard_totals_recover_after_crash(inbox, folder, run, crash_before_commit):
    totals_table = Table(folder / "totals")
    batches = [make_post("a", 900), message({}), message(None)], [
        make_post("a", sentiment="unknown")
    ]
    for batch in batches:
        inbox.deliver(*batch)
        run.wait(readings.start_dashboard_totals(inbox.stream(), totals_table, run))
        crash_before_commit()
    assert_same_rows(
        totals_table.read(),
        [
            ("youtube", "unknown", 2, timestamp_at(900)),
            ("unknown", "unknown", 1, timestamp_at(0)),
        ],
    )


def test_lag_joins_messages_within_one_hour_across_batches(
    inbox, second_inbox, folder, run
):
    raw_inbox, enriched_inbox = inbox, second_inbox
    raw_inbox.deliver(make_post("a", 30), make_post("", 30))
    for minutes in ([29.9, 30, 30.01], [90, 90.1]):
        enriched_inbox.deliver(
            *(make_post(key, minute) for minute in minutes for key in ("a", ""))
        )
        lag_df = enrichment_lag(raw_inbox.stream(), enriched_inbox.stream())
        output_table = AppendOnlyTable(folder / "lags", lag_df.schema)
        run.wait([run.start("lag", lag_df, output_table.append)])
    assert_same_rows(
        output_table.read().select("lag_seconds"), [(0.0,), (0.6,), (3600.0,)]
    )
