import random
from itertools import pairwise

import pytest

from tests.builders import timestamp_at, message, messages, make_post
from tests.comparing import assert_same_rows, collect_rows
from tonewatch.functions.time import MINUTE
from tonewatch.operators import monitoring


@pytest.mark.parametrize(("required", "status"), [(False, "warn"), (True, "fail")])
def test_empty_topic_fails_liveness_check_only_if_required(required, status):
    input_df = messages(message(None, 1), message(None, 9, topic_name="other"))
    assert collect_rows(
        monitoring.topic_liveness(input_df, monitoring.expected_topics(required))
    ) == [
        ("raw.hackernews", True, 0, None, "fail"),
        ("enriched.nlp", True, 1, timestamp_at(1), "pass"),
        ("analytics.sentiment", required, 0, None, status),
    ]


def test_topic_throughput_counts_bytes_and_preserves_negative_delays():
    early_arrival = {"minutes": 1, "arrived_at": timestamp_at(seconds=58.5)}
    input_df = messages(
        message('{"a":"é"}', **early_arrival), message(None, **early_arrival)
    )
    assert collect_rows(monitoring.topic_throughput(input_df)) == [
        ("enriched.nlp", timestamp_at(0), 2, 10, 1, -1.5)
    ]


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_offset_gaps_are_independent_of_block_size(block_size):
    offsets_by_partition = {
        partition: sorted(random.Random(partition).sample(range(-5, 150), 50))
        for partition in range(2)
    }
    rows = [
        message(None, offset, msg_partition=partition, msg_offset=offset)
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    expected_gaps = [
        (
            partition,
            prev_offset + 1,
            next_offset - 1,
            next_offset - prev_offset - 1,
            timestamp_at(next_offset),
        )
        for partition, offsets in offsets_by_partition.items()
        for prev_offset, next_offset in pairwise(offsets)
        if next_offset > prev_offset + 1
    ]
    assert_same_rows(
        monitoring.find_offset_gaps(messages(*rows), block_size).drop("topic_name"),
        expected_gaps,
    )


def test_idle_periods_exceed_two_poll_intervals_and_include_ongoing_gaps():
    seconds = sorted(random.Random(0).sample(range(0, 3000, 10), 70))
    stories = messages(
        *(message(None, second / 60) for second in seconds), topic="raw.hackernews"
    )
    idle_periods = monitoring.find_producer_idle_periods(
        stories.union(messages(message(None, 60)))
    )
    expected = [
        (
            "raw.hackernews",
            timestamp_at(seconds=start),
            timestamp_at(seconds=end),
            float(end - start),
        )
        for start, end in pairwise([*seconds, 3600])
        if end - start > 60
    ]
    assert_same_rows(idle_periods, expected)


def test_enrichment_backlog_counts_only_published_posts_with_text():
    raw_df = messages(
        make_post("slow", 1, text="x"),
        make_post("slow", 7, text="x"),
        make_post("never", 2, text="x"),
        make_post("blank", 2, text=" "),
        make_post("enriched first", 11, text="x"),
    )
    enriched_df = messages(
        make_post("slow", 12),
        make_post("enriched first", 0),
        make_post("unpublished", 3),
    )
    assert_same_rows(
        monitoring.enrichment_backlog(raw_df, enriched_df),
        [("youtube", timestamp_at(0), 2, 0, 2), ("youtube", timestamp_at(10), 1, 2, 1)],
    )


def test_longer_watermark_delay_drops_fewer_late_posts():
    arrivals = {
        0: [make_post("clock", 7), make_post("same batch", 0)],
        1: [make_post("a", 4), make_post("b", 5)],
    }
    rows = (
        row | {"arrived_at": timestamp_at(minute)}
        for minute in arrivals
        for row in arrivals[minute]
    )
    late_drops = monitoring.count_late_drops(messages(*rows), [2 * MINUTE, 3 * MINUTE])
    assert_same_rows(late_drops, [(120.0, 4, 1, 0.25), (180.0, 4, 0, 0.0)])
