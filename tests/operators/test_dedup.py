import random

import pytest

from tests.builders import archive, timestamp_at, make_df, message, messages, make_post
from tests.comparing import assert_same_rows, collect_rows
from tonewatch.operators.dedup import compact, first_by, last_by, unseen_posts
from tonewatch.operators.messages import valid_posts


@pytest.mark.parametrize("partitions", [1, 5])
def test_first_by_and_last_by_select_whole_rows_regardless_of_partitioning(partitions):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "", None]), n, rng.choice([None, n])) for n in range(60)]
    shuffled_df = make_df(
        "key string, n int, vote int", rng.sample(rows, 60)
    ).repartition(partitions)
    expected_first = {row[0]: row for row in reversed(rows)}
    expected_last = {row[0]: row for row in rows}
    assert_same_rows(first_by(shuffled_df, ["key"], ["n"]), expected_first.values())
    assert_same_rows(last_by(shuffled_df, ["key"], ["n"]), expected_last.values())


def test_compact_keeps_earliest_delivery_and_is_idempotent():
    posts = archive(
        {"id": "1", "ingest_ts": timestamp_at(9), "score": 50},
        {"id": "1", "ingest_ts": timestamp_at(1), "score": None},
        {"id": "1", "ingest_ts": timestamp_at(1), "score": 2},
        {"id": "1", "source": "newsapi"},
    )
    compacted_df = compact(posts)
    assert_same_rows(
        compacted_df.select("source", "record_id", "score", "copies", "last_seen"),
        [
            ("youtube", 1, None, 3, timestamp_at(9)),
            ("newsapi", 3, None, 1, timestamp_at(0)),
        ],
    )
    assert_same_rows(
        compact(compacted_df).select(*posts.columns),
        compacted_df.select(*posts.columns),
    )


def test_unseen_posts_keeps_first_arrival():
    delayed_message = message(
        {"id": "new", "source": "youtube", "text": "slow"},
        0,
        arrived_at=timestamp_at(9),
    )
    raw_df = messages(
        delayed_message,
        make_post("new", 5, text="fast"),
        make_post("old"),
        make_post("old", source="web"),
    )
    unseen_df = unseen_posts(
        valid_posts(raw_df, ["text"]), archive({"id": "old"}, {"id": "old"})
    )
    rows = collect_rows(unseen_df.select("id", "source", "text").orderBy("id"))
    assert rows == [("new", "youtube", "fast"), ("old", "web", None)]
