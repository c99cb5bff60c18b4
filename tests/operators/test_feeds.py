import hashlib
import json

from pyspark.sql import functions as F

from tests.builders import (
    make_article,
    timestamp_at,
    make_comment_fetch,
    make_headline_poll,
    make_story_fetch,
    make_story_poll,
    table,
    make_comment_thread,
    make_video_search,
)
from tests.comparing import assert_same_rows, collect_rows
from tonewatch.operators.comments import comment_posts, search_fanout
from tonewatch.operators.headlines import HeadlineScope, headline_posts, poll_yield
from tonewatch.operators.rejects import failure_rates, find_feed_rejects
from tonewatch.operators.stories import missed_stories, story_posts


def test_story_posts_fills_missing_fields_with_defaults():
    posts = story_posts(
        table("story_polls", make_story_poll(1, [7])),
        table("story_fetches", make_story_fetch(1, 1, id=7, title=" ")),
    )
    assert collect_rows(posts) == [
        ("7", "hackernews", " ", "", "", 0, "0", timestamp_at(1))
    ]


def test_story_posts_keeps_first_titled_fetch_listed_by_same_poll():
    polls = [
        make_story_poll(1, [1, 2, 2]),
        make_story_poll(2, [1, 2, 3]),
        make_story_poll(3, None),
    ]
    fetches = [
        make_story_fetch(6, 2, id=1, title="refetched", score=50),
        make_story_fetch(1, 1, id=1, title="first", score=1),
        make_story_fetch(2, 1, id=2, title=""),
        make_story_fetch(7, 2, id=2, title="titled later"),
        make_story_fetch(3, 1, id=3, title="listed by another poll"),
        make_story_fetch(4, 1, title="no id"),
        make_story_fetch(5, 1),
    ]
    posts = story_posts(
        table("story_polls", *polls * 2), table("story_fetches", *fetches * 2)
    )
    assert_same_rows(posts.select("text", "score"), [("first", 1), ("titled later", 0)])


def test_null_ids_count_toward_limit_and_missed_stories_include_reason():
    polls = table(
        "story_polls",
        make_story_poll(1, [5, *[None] * 28, 30, 31]),
        make_story_poll(2, [5]),
    )
    fetches = table(
        "story_fetches", *(make_story_fetch(n, 1, id=n, title="t") for n in (30, 31))
    )
    assert collect_rows(story_posts(polls, fetches).select("id")) == [("30",)]
    assert_same_rows(
        missed_stories(polls.union(polls), fetches),
        [
            (5, timestamp_at(1), 2, 1, "no_usable_item"),
            (31, timestamp_at(1), 1, 31, "beyond_limit"),
        ],
    )


def test_article_id_is_md5_of_url():
    url = "https://news.example/é"
    posts = headline_posts(
        table("headline_polls", make_headline_poll(1, [make_article(url)]))
    )
    digest = hashlib.md5(url.encode()).hexdigest()
    assert collect_rows(posts) == [
        (digest, "newsapi", "t ", "", "science", url, "", timestamp_at(1))
    ]


def test_headline_posts_keeps_first_category_and_skips_invalid_articles():
    polls = table(
        "headline_polls",
        make_headline_poll(
            3, [make_article("a"), make_article("a?ref=1", title="")], "business"
        ),
        make_headline_poll(
            2,
            [None, make_article("b", title=None), make_article(""), make_article("a")],
            "health",
        ),
        make_headline_poll(1, [make_article("a")], "Health"),
        make_headline_poll(0, [make_article("a")], language="de"),
        make_headline_poll(4, None, "business"),
    )
    posts = headline_posts(polls).select("url", "topic")
    assert_same_rows(posts, [("a", "health"), ("a?ref=1", "business")])
    assert_same_rows(
        poll_yield(polls.union(polls)),
        [
            ("health", timestamp_at(0), 1, 1, 1, 1.0),
            ("business", timestamp_at(0), 2, 2, 1, 0.5),
        ],
    )


def test_invalid_articles_count_toward_page_size():
    polls = table(
        "headline_polls",
        make_headline_poll(1, [*[None] * 9, make_article("10"), make_article("11")]),
    )
    assert collect_rows(headline_posts(polls).select("url")) == [("10",)]
    assert headline_posts(polls, HeadlineScope(page_size=11)).count() == 2


def test_comment_topic_comes_from_first_matching_video_search():
    searches = table(
        "video_searches",
        make_video_search(1, 1, ["v"], "untracked"),
        make_video_search(2, 1, [None, "v"], "technology news"),
        make_video_search(3, 1, ["v"]),
        make_video_search(8, 2, ["v"]),
    )
    fetches = table(
        "comment_fetches",
        make_comment_fetch(
            9, 2, "v", [make_comment_thread("c", textDisplay="edited", likeCount=9)]
        ),
        make_comment_fetch(
            4,
            1,
            "v",
            [
                None,
                {"id": "x"},
                make_comment_thread(None),
                make_comment_thread("c", textDisplay="<b>"),
            ],
        ),
        make_comment_fetch(
            5, 3, "v", [make_comment_thread("of a poll without searches")]
        ),
    )
    assert collect_rows(comment_posts(searches, fetches)) == [
        ("c", "youtube", "<b>", "", "v", "technology news", 0, "", timestamp_at(4))
    ]


def test_comment_posts_limits_to_five_videos_and_twenty_threads(tiny_tasks):
    searches = table("video_searches", make_video_search(1, 1, list("abcdef")))
    fetches = [
        make_comment_fetch(
            n,
            1,
            video_id,
            [make_comment_thread(f"{video_id}{rank}") for rank in range(21)],
        )
        for n, video_id in enumerate("aaaaaabcdef")
    ]
    posts = comment_posts(searches, table("comment_fetches", *fetches))
    expected = [(f"{video_id}{rank}",) for video_id in "abcde" for rank in range(20)]
    assert_same_rows(posts.select("id"), expected)


def test_search_fanout_includes_unfetched_videos_and_deduplicates_requests():
    searches = table("video_searches", make_video_search(1, 1, ["a", None, "b"]))
    fetches = [
        make_comment_fetch(
            2, 1, "a", [make_comment_thread("x"), make_comment_thread("x"), None]
        ),
        make_comment_fetch(3, 1, "a", None),
        make_comment_fetch(4, 2, "b", [make_comment_thread("y")]),
    ]
    assert_same_rows(
        search_fanout(searches.union(searches), table("comment_fetches", *fetches * 2)),
        [(1, 1, "stock market", "a", 2, 1, 2), (1, 3, "stock market", "b", 0, 0, 0)],
    )


def test_each_feed_reject_is_reported_once_with_reason():
    requests = {
        "story_polls": [make_story_poll(1, None), make_story_poll(2, [])],
        "story_fetches": [
            make_story_fetch(1, 1, title="t"),
            make_story_fetch(2, 1, id=2),
            make_story_fetch(3, 1),
        ],
        "headline_polls": [
            make_headline_poll(1, [make_article("a"), None, make_article("")]),
            make_headline_poll(2, []),
        ],
        "comment_fetches": [
            make_comment_fetch(1, 1, "v", [make_comment_thread(None), {"id": "x"}])
        ],
    }
    null_string = F.lit(None).cast("string")
    rejects = find_feed_rejects(
        {
            feed: table(feed, *rows * 2).withColumn("corrupt_line", null_string)
            for feed, rows in requests.items()
        }
    )
    assert_same_rows(
        rejects.select("feed", "fetch_id", "position", "reason"),
        [
            ("story_polls", 1, None, "failed request"),
            ("story_fetches", 1, 1, "missing id"),
            ("story_fetches", 3, None, "failed request"),
            ("headline_polls", 1, 2, "missing article"),
            ("headline_polls", 1, 3, "missing url"),
            ("comment_fetches", 1, 1, "missing id"),
            ("comment_fetches", 1, 2, "missing comment snippet"),
        ],
    )
    assert json.loads(
        rejects.filter("reason = 'missing url'").first().content
    ) == make_article("")


def test_alert_requires_failure_rate_above_half():
    polls = [
        make_story_poll(1, None),
        make_story_poll(1, None),
        make_story_poll(2, []),
        make_story_poll(60, None),
    ]
    assert_same_rows(
        failure_rates({"story_polls": table("story_polls", *polls)}).drop("feed"),
        [(timestamp_at(0), 2, 1, 0.5, False), (timestamp_at(60), 1, 1, 1.0, True)],
    )
