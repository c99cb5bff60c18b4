import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)
from tonewatch.llm import alignment, order_minhash
from tonewatch.llm.components import find_component_roots
from tonewatch.llm.near_duplicates import NearDuplicateDetector
from tonewatch.llm.order_minhash import OrderMinHash, label_occurrences


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def cluster_by_brute_force(texts):
    doc_shingles = [
        list(zip(*(text.split()[shift:] for shift in range(5)))) for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
        if min_id != max_id and 2 * len(set(left) & set(right)) > len(set(left)):
            if 5 * edit_distance(left, right) <= max(len(left), len(right)):
                cluster_ids = [
                    min_id if label == max_id else label for label in cluster_ids
                ]
    return list(enumerate(cluster_ids))


@settings(max_examples=300, deadline=None)
@given(
    *[st.lists(st.integers(0, 2), max_size=30)] * 2,
    st.integers(0, 20),
    st.integers(1, 9),
)
def test_banded_edit_distance_is_exact_within_band(left, right, band, strip_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIP", strip_size)
        actual = alignment.banded_edit_distance(np.array(left), np.array(right), band)
    exact = edit_distance(left, right)
    assert actual == exact if exact <= band else actual > band


def test_occurrence_labels_are_consistent_across_texts():
    twice, thrice = (
        label_occurrences(np.array(x, np.uint64)) for x in ([7, 8, 7], [7, 7, 7])
    )
    assert len(set(thrice)) == 3
    assert len(set(twice) & set(thrice)) == 2


def test_sketches_match_pairs_at_threshold_and_are_order_sensitive():
    sketcher = OrderMinHash()
    rng = np.random.default_rng(0)
    matched_pairs = 0
    reversed_matches = 0
    for _ in range(1000):
        words = rng.integers(0, 1 << 32, 104, dtype=np.uint32)
        shingles = sketcher.shingles(words)
        words[10:90:20] += 1
        sketch = sketcher.sketch(shingles)
        matched_pairs += (sketch == sketcher.sketch(sketcher.shingles(words))).any()
        reversed_matches += (sketch == sketcher.sketch(shingles[::-1])).sum()
    assert matched_pairs >= 995
    assert reversed_matches == 0


def test_chunked_sketch_matches_single_pass(monkeypatch):
    shingles = OrderMinHash().shingles(np.arange(500, dtype=np.uint32))
    single_pass = OrderMinHash().sketch(shingles)
    monkeypatch.setattr(order_minhash, "_RANKS_AT_ONCE", 1500)
    assert OrderMinHash().sketch(shingles).tolist() == single_pass.tolist()


def test_finds_component_roots_of_chains_stars_and_cycles():
    chain = random.Random(0).sample(range(1, 13), 12)
    pairs = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (50, 51),
        (50, 51),
    ]
    edges_df = make_df(
        "node long, parent long", ((max(pair), min(pair)) for pair in pairs)
    )
    expected = [
        *((node, 1) for node in range(2, 13)),
        *((node, 50) for node in range(51, 100)),
    ]
    assert_same_rows(find_component_roots(edges_df), expected)


def test_clusters_match_brute_force_with_oversized_buckets():
    rng = random.Random(1)
    original = generate_text("family", 64)
    passage = generate_text("quoted", 44)
    variants = [
        replace_words(original, *rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(30)
    ]
    quoting_texts = [
        f"{passage} {generate_text(n, rng.randint(5, 30))}" for n in range(24)
    ]
    near_duplicates = [
        replace_words(text, -1 - rng.randrange(5)) for text in quoting_texts[:10]
    ]
    parts = [generate_text(n, 12) for n in range(100, 103)]
    recombined = [
        f"{prefix} {passage} {suffix}" for prefix in parts for suffix in parts
    ]
    texts = [*variants, *quoting_texts, *near_duplicates, *recombined, *variants[:3]]
    small_block_detector = NearDuplicateDetector(block_texts=4, rare_texts=2)
    expected = cluster_by_brute_force(texts)
    assert 10 < len({label for _, label in expected}) < len(texts) - 20
    assert_same_rows(
        small_block_detector.classes(documents(enumerate(texts))), expected
    )


def test_clusters_edge_cases_and_texts_near_threshold():
    near = generate_text("near", 104)
    far = generate_text("far", 104)
    halves = [generate_text("one"), generate_text("other")]
    rows_with_clusters = [
        (10, near, 10),
        (11, replace_words(near, 10, 30, 50, 70), 10),
        (12, far, 12),
        (13, replace_words(far, 0, 10, 30, 50, 70), 13),
        (14, " ".join(halves), 14),
        (15, " ".join(halves[::-1]), 15),
        (16, replace_words(generate_text("long", 30_000), *range(7, 30_000, 100)), 4),
        (17, "Two words", 17),
        (18, " two\nWORDS", 17),
        (19, "two others", 19),
    ]
    rows = make_edge_case_documents()
    clusters_df = NearDuplicateDetector().classes(
        documents(rows + [row[:2] for row in rows_with_clusters])
    )
    expected = [(doc_id, 1 if doc_id in (2, 3) else doc_id) for doc_id, _ in rows]
    assert_same_rows(clusters_df, expected + [row[::2] for row in rows_with_clusters])


def test_deduplicate_keeps_one_row_per_cluster_with_all_columns():
    repeated_text = generate_text("hot")
    duplicates = [(n, repeated_text, "z") for n in range(100, 400)]
    tie_break_rows = [
        (None, repeated_text, "z"),
        (100, repeated_text, "a"),
        (500, replace_words(repeated_text, 9), "z"),
    ]
    edge_cases = [(*row, None) for row in make_edge_case_documents()]
    docs_df = documents(
        edge_cases + duplicates + tie_break_rows,
        "doc_id long, text string, source string",
    )
    deduplicated_df = NearDuplicateDetector().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [edge_cases[0], *edge_cases[3:6], *edge_cases[7:], tie_break_rows[1]]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "source"), expected)


def test_empty_input_returns_no_clusters():
    assert NearDuplicateDetector().classes(documents([])).isEmpty()
