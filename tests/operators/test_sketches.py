import math
import random
from collections import Counter
from datetime import date

import pytest

from tests.builders import BASE_TIME, archive, timestamp_at, make_df, mentions
from tests.comparing import collect_rows
from tonewatch.operators import sketches
from tonewatch.sources.store import Table


def test_overall_author_estimate_deduplicates_across_days():
    authors_by_day = {0: range(6000), 1: range(3000, 9000)}
    posts = [
        {"author": f"a{n}", "ingest_ts": timestamp_at(days=day)}
        for day in authors_by_day
        for n in authors_by_day[day]
    ]
    author_sketches = sketches.build_author_sketches(
        archive(*posts, {"author": ""}, {"source": "no author"})
    )
    rows = collect_rows(sketches.estimate_distinct_authors(author_sketches))
    assert {day: (count, authors) for _, day, count, authors in rows} == {
        date(2024, 1, 1): (6000, pytest.approx(6000, rel=0.05)),
        date(2024, 1, 2): (6000, pytest.approx(6000, rel=0.05)),
        None: (12000, pytest.approx(9000, rel=0.05)),
    }


def test_delay_percentile_rank_error_is_within_half_percent():
    rng = random.Random(0)
    delays = sorted(int(rng.paretovariate(1) * 100) - 150 for _ in range(20_000))
    creation_times = (
        str(int(BASE_TIME.timestamp()) - delay)
        for delay in rng.sample(delays, len(delays))
    )
    posts = archive(
        *({"created_at": ts} for ts in creation_times),
        {"source": "x", "created_at": "0"},
    )
    rows = collect_rows(sketches.collection_delays(posts))
    assert [row[:3] for row in rows] == [("youtube", p, 20_000) for p in (50, 90, 99)]
    for _, percentile, count, delay in rows:
        min_rank, max_rank = (
            (percentile + error) / 100 * count for error in (-0.5, 0.5)
        )
        assert (
            delays[math.floor(min_rank) - 1] <= delay <= delays[math.ceil(max_rank) - 1]
        )


def test_finds_frequent_entities_when_cardinality_exceeds_sketch_capacity():
    counts = Counter({'hot "one"': 10_000, "at the threshold": 150, "under it": 119})
    counts.update(f"rare {n}" for n in range(30_000 - counts.total()))
    names = random.Random(0).sample(list(counts.elements()), 30_000)
    posts = archive(*({"entities": mentions(*names[n::1000])} for n in range(1000)), {})
    rows = collect_rows(sketches.frequent_entities(posts))
    assert {entity: (count, total) for entity, _, count, total in rows} == {
        name: (pytest.approx(counts[name], abs=30), 30_000)
        for name in ('hot "one"', "at the threshold")
    }


def test_reloaded_seen_filter_has_no_false_negatives_and_few_false_positives(folder):
    seen_keys = [("youtube", str(n)) for n in range(5000)]
    unseen_keys = [("newsapi", str(n)) for n in range(5000)]
    sketches.SeenFilter.of(make_df("source string, id string", seen_keys * 2)).save(
        Table(folder)
    )
    loaded_filter = sketches.SeenFilter.load(Table(folder))
    rows = collect_rows(
        loaded_filter.screen(
            make_df("source string, id string", (seen_keys + unseen_keys) * 2)
        )
    )
    hits_by_source = Counter(source for source, _, maybe_seen in rows if maybe_seen)
    assert len(rows) == 10_000
    assert hits_by_source["youtube"] == 5000
    assert hits_by_source["newsapi"] < 50
    assert loaded_filter.blocks.count() < 5000 / 10
