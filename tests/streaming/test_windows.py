import json

from tests.builders import timestamp_at, make_df, message, messages, make_post
from tests.comparing import assert_same_rows, collect_rows
from tonewatch.models.wordlists import LexiconClassifier
from tonewatch.operators.messages import parse_json_messages
from tonewatch.schemas import METRICS_TOPIC
from tonewatch.streaming import windows
from tonewatch.streaming.replay import Replay
from tonewatch.streaming.run import Run


def read_changelog(broker) -> list[tuple]:
    """Return the published updates in order as (window start minute, count, mean confidence)."""
    fields = ["window_start", "post_count", "avg_confidence"]
    updates_df = parse_json_messages(
        broker.journal(METRICS_TOPIC).read(), fields
    ).orderBy("part", "window_start")
    return [
        (int(start[14:16]), *metrics)
        for start, *metrics in collect_rows(updates_df.select(*fields))
    ]


def test_messages_are_aggregated_until_their_window_closes(folder, broker):
    batches = [
        [
            make_post("a", 1, confidence=1),
            make_post("b", 4.9, confidence=0.5),
            message({"id": "no source"}),
        ],
        [make_post("c", 6.9, confidence=0.5)],
        [make_post("behind the watermark, but its window is open", 0.5, confidence=0)],
        [make_post("closes the first window", 7)],
        [make_post("late", 4.9), make_post("d", 5, confidence=1)],
    ]
    input_rows = [
        row | {"arrived_at": timestamp_at(days=i)}
        for i, batch in enumerate(batches)
        for row in batch
    ]
    replay = Replay.of_deliveries(messages(*input_rows), folder / "replay")
    late_sink = windows.LateMessageSink(folder / "late")
    replay.feed(
        windows.start_window_job(
            replay.stream(), broker, Run(folder / "run"), late=late_sink
        )
    )

    assert read_changelog(broker) == [
        (0, 2, 0.75),
        (5, 1, 0.5),
        (0, 3, 0.5),
        (5, 2, 0.5),
        (5, 3, 0.75),
    ]
    dropped_df = late_sink.journal.read().select("id", "window_start", "cutoff")
    assert collect_rows(dropped_df) == [("late", timestamp_at(0), timestamp_at(5))]
    assert late_sink.journal.notes()["dropped"] == 1


def test_updates_are_published_exactly_once_across_restarts_and_replays(
    inbox, broker, run, crash_before_commit
):
    def run_job():
        run.wait(windows.start_window_job(inbox.stream(), broker, run))

    inbox.deliver(make_post("a", 11))
    run_job()
    crash_before_commit()
    run_job()
    inbox.deliver(make_post("b", 12), make_post("late", 0))
    run_job()
    run_job()
    assert read_changelog(broker) == [(10, 1, None), (10, 2, None)]


def test_updates_are_published_without_nulls_and_previewed(inbox, broker, run, capsys):
    inbox.deliver(make_post("a", text="some text"))
    run.wait(windows.start_window_job(inbox.stream(), broker, run, preview=True))
    bounds = {
        "window_start": "2024-01-01 00:00:00",
        "window_end": "2024-01-01 00:05:00",
    }
    payload = json.loads(broker.read([METRICS_TOPIC]).first().value)
    assert payload == bounds | {"source": "youtube", "post_count": 1}
    stdout = capsys.readouterr().out
    assert "some text" in stdout
    assert bounds["window_end"] in stdout


def test_raw_window_job_restores_deduplication_and_aggregation_state(
    inbox, broker, run, crash_before_commit
):
    model = LexiconClassifier(
        make_df("word string, polarity string", [("good", "positive")])
    )

    def run_job():
        run.wait(windows.start_raw_window_job(inbox.stream(), model, broker, run))

    inbox.deliver(make_post("a", 1, text="good good"), make_post("blank", 1, text=" "))
    run_job()
    crash_before_commit()
    inbox.deliver(
        make_post("a", 2, text="x"),
        make_post("blank", 2, text="x"),
        make_post("b", 3, text="x"),
    )
    run_job()
    assert read_changelog(broker) == [(0, 1, 0.75), (0, 2, 0.625)]


def test_metrics_upsert_ignores_stale_updates(inbox, folder, run):
    def make_update(day: int, count: int) -> dict:
        window_start = f"2024-01-0{day} 00:00:00"
        return message(
            {"window_start": window_start, "source": "youtube", "post_count": count}
        )

    for batch in (
        [make_update(1, 5), make_update(2, 1), make_update(3, 1)],
        [make_update(1, 4), make_update(2, 2)],
    ):
        inbox.deliver(*batch)
        run.wait(windows.start_metrics_upsert(inbox.stream(), folder / "metrics", run))
    metrics_df = windows.metrics_table(folder / "metrics").read()
    assert_same_rows(
        metrics_df.selectExpr("day(window_date)", "post_count"),
        [(1, 5), (2, 2), (3, 1)],
    )
