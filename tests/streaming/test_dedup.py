import random

from tests.builders import timestamp_at, make_post
from tests.comparing import assert_same_rows
from tonewatch.operators.messages import valid_posts
from tonewatch.schemas import SENT_ORDER
from tonewatch.sources.store import AppendOnlyTable
from tonewatch.streaming.archive import first_seen_table, start_first_seen_posts
from tonewatch.streaming.dedup import SLOT_KEY, flag_duplicates
from tonewatch.streaming.readings import Changelog


def build_dedup_stream(inbox):
    return flag_duplicates(
        valid_posts(inbox.stream()).select("id", "source", *SENT_ORDER)
    )


def run_dedup_stream(inbox, folder, run):
    changelog = Changelog(build_dedup_stream(inbox), SLOT_KEY, folder / "verdicts")
    run.wait(changelog.start(run))
    return changelog.current().filter("passes").select("id", "ingest_ts")


def test_only_first_arrival_of_each_post_is_emitted(
    inbox, folder, run, crash_before_commit
):
    output_dir = folder / "first-seen"
    inbox.deliver(
        *(make_post("a", minute, score=minute or None) for minute in (3, 0, 2, 1))
    )
    (query,) = start_first_seen_posts(inbox.stream(), output_dir, run)
    run.wait([query])
    assert query.lastProgress.numInputRows == 4
    crash_before_commit()
    inbox.deliver(
        make_post("a", 10**6),
        make_post("a", 9, source="web"),
        make_post("old", -(10**6), score=1),
    )
    run.wait(start_first_seen_posts(inbox.stream(), output_dir, run))
    assert_same_rows(
        first_seen_table(output_dir).read().select("source", "id", "score"),
        [("youtube", "a", None), ("web", "a", None), ("youtube", "old", 1)],
    )


def test_duplicate_is_emitted_only_after_two_hour_gap_across_batches(
    inbox, folder, run
):
    rng = random.Random(0)
    events = sorted(
        (rng.randrange(0, 3000, 30), rng.choice("abcd")) for _ in range(120)
    )
    expected, last_seen = [], {}
    for minute, key in events:
        if key not in last_seen or minute - last_seen[key] > 120:
            expected.append((key, timestamp_at(minute)))
        last_seen[key] = minute

    for start in range(0, 120, 40):
        inbox.deliver(
            *(make_post(key, minute) for minute, key in events[start : start + 40])
        )
        deduplicated_df = run_dedup_stream(inbox, folder, run)
    assert_same_rows(deduplicated_df, expected)


def test_inactive_keys_are_evicted_from_state(spark, inbox, folder, run):
    for key, minute in (("old", 0), ("new", 600), ("new", 601)):
        inbox.deliver(make_post(key, minute))
        run_dedup_stream(inbox, folder, run)
    state_df = spark.read.format("statestore").load((run.checkpoint / "changelog").path)
    assert_same_rows(state_df.select("key.id").distinct(), [("new",)])


def test_keeps_earliest_of_out_of_order_duplicates(inbox, folder, run):
    final_table = AppendOnlyTable(folder / "final", "id string, ingest_ts timestamp")
    for batch in (
        [make_post("a", 130)],
        [make_post("a", 110), make_post("much later", 900)],
    ):
        inbox.deliver(*batch)
        current_df = run_dedup_stream(inbox, folder, run)
        deduplicated_df = (
            build_dedup_stream(inbox).filter("passes").select("id", "ingest_ts")
        )
        run.wait([run.start("final", deduplicated_df, final_table.append)])
    assert_same_rows(
        current_df, [("a", timestamp_at(110)), ("much later", timestamp_at(900))]
    )
    assert_same_rows(
        final_table.read().select("id", "ingest_ts"), [("a", timestamp_at(110))]
    )
