from datetime import date

from tests.builders import archive, timestamp_at, mentions
from tests.comparing import assert_same_rows, collect_rows
from tonewatch.operators.comentions import MentionNetwork
from tonewatch.operators.entities import (
    entity_sentiment,
    top_daily_entities,
    trending_entities,
)


def naming(names: str, day: int = 0, **fields) -> dict:
    """Build a post with one ORG mention per character in `names`."""
    return {"entities": mentions(*names), "ingest_ts": timestamp_at(days=day)} | fields


def test_entity_sentiment_counts_each_post_once_and_skips_incomplete_mentions():
    incomplete_mentions = [
        None,
        {"text": "A", "label": None},
        {"text": None, "label": "ORG"},
    ]
    posts_with_mentions = [
        naming("AA", sentiment="negative"),
        naming("A", day=1, source="web"),
    ]
    posts = archive(
        *posts_with_mentions, {"entities": incomplete_mentions}, {"entities": None}
    )
    assert collect_rows(entity_sentiment(posts)) == [
        ("A", "ORG", 3, 2, 2, 0, 1, -1.0, timestamp_at(), timestamp_at(days=1))
    ]


def test_top_daily_entities_computes_share_before_top_n_filter():
    posts = archive(naming("CBA"), naming("CCD"), naming("E", day=1))
    assert_same_rows(
        top_daily_entities(posts, top=2).select(
            "ingest_date", "rank", "entity", "posts", "share"
        ),
        [
            (date(2024, 1, 1), 1, "C", 2, 0.4),
            (date(2024, 1, 1), 2, "A", 1, 0.2),
            (date(2024, 1, 2), 1, "E", 1, 1.0),
        ],
    )


def test_trending_entities_uses_previous_seven_days_as_baseline():
    posts = archive(
        {"ingest_ts": timestamp_at(days=0)},
        *[naming("AB", day=1)] * 14,
        naming("B", day=6),
        *[naming("ABN", day=7)] * 6,
        *[naming("F", day=7)] * 4,
    )
    trending_df = trending_entities(posts).select("entity", "posts", "prior_posts")
    assert_same_rows(trending_df, [("A", 6, 14), ("N", 6, 0)])


def test_comentions_counts_each_pair_once_per_post(tiny_tasks):
    other_posts = map(naming, ["AB", "AC", "AD", "EA", "B"])
    posts = archive(naming("BAB", sentiment="negative"), *other_posts)
    assert_same_rows(
        MentionNetwork.of(posts).comentions().drop("label_a", "label_b"),
        [("A", "B", 2, 1, 2 / 6), *(("A", entity, 1, 0, 1 / 5) for entity in "CDE")],
    )


def test_clusters_ignore_weak_edges():
    entity_groups = ["BC", "BC", "CD", "CD", "AB", "DH", "DH", *["H"] * 40]
    clusters = MentionNetwork.of(archive(*map(naming, entity_groups))).clusters()
    assert_same_rows(
        clusters.select("entity", "cluster_entity", "cluster_size"),
        [("A", "A", 1), ("B", "B", 3), ("C", "B", 3), ("D", "B", 3), ("H", "H", 1)],
    )
