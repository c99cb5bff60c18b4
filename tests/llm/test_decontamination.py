import random

import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)
from tonewatch.llm.decontamination import Decontaminator

BENCHMARK_SCHEMA = "item_id long, text string"


def max_window_matches(text, item):
    """Return the maximum match count in a 13-word window over all alignments of item and text."""
    words_by_position = dict(enumerate(text.split()))
    item_words = item.split()
    max_matches = 0
    for offset in range(-len(item_words), len(words_by_position)):
        matches = [
            words_by_position.get(position + offset) == word
            for position, word in enumerate(item_words)
        ]
        max_matches = max(
            max_matches,
            *(sum(matches[start : start + 13]) for start in range(len(item_words))),
        )
    return max_matches


@pytest.mark.parametrize("block_words", [1_000_000, 400])
def test_overlaps_match_brute_force_reference(block_words):
    rng = random.Random(0)
    items = [
        generate_text(("item", n), length)
        for n, length in enumerate([8, 10, 12, 13, 20, 30, 45])
    ]
    texts = []
    for n in range(120):
        item = rng.choice(items)
        length = len(item.split())
        perturbed_item = replace_words(
            item, *rng.sample(range(length), rng.randint(0, length // 2))
        )
        texts.append(
            f"{generate_text(n, rng.choice([0, 9]))} {perturbed_item} {generate_text(-n, rng.choice([0, 9]))}"
        )
    expected = [
        (doc_id, item_id, matches)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (matches := max_window_matches(text, item)) >= min(10, len(item.split()))
    ]
    assert 40 < len(expected) < 100
    overlaps_df = Decontaminator(block_words=block_words).overlaps(
        documents(enumerate(texts)), documents(enumerate(items), BENCHMARK_SCHEMA)
    )
    assert_same_rows(overlaps_df.select("doc_id", "item_id", "matches"), expected)


def test_locates_overlaps_regardless_of_case_punctuation_and_script():
    item = generate_text("item", 20)
    cjk_item = "".join(map(chr, range(0x4E00, 0x4E10)))
    reformatted_item = item.upper().replace(" ", ",\n")
    docs = documents(
        [
            (1, f"{generate_text(1, 7)} {reformatted_item}! {generate_text(2)}"),
            (2, f"a b{cjk_item}。"),
        ]
    )
    overlaps_df = Decontaminator().overlaps(
        docs, documents([(1, item), (2, cjk_item)], BENCHMARK_SCHEMA)
    )
    assert_same_rows(overlaps_df, [(1, 1, 13, 7, 26), (2, 2, 13, 2, 17)])
    assert not any(
        keyword in get_physical_plan(overlaps_df)
        for keyword in ("Python", "Pandas", "InArrow", "Cartesian")
    )


def test_handles_edge_cases_in_documents_and_benchmark():
    rows = [*make_edge_case_documents(), (7, "la " * 3000)]
    long_text_suffix = " ".join(rows[3][1].split()[-15:])
    items = [
        (1, long_text_suffix),
        (1, long_text_suffix),
        (None, generate_text("no id")),
        (2, generate_text("one id")),
    ]
    items += [
        (3, None),
        (4, ""),
        (5, generate_text("twice", 7)),
        (6, "la " * 500),
        (7, "la " * 20),
    ]
    docs = documents(rows)
    benchmark = documents(items, BENCHMARK_SCHEMA)
    item_counts = [0, 0, 0, 1, 1, 0, 0, 1, 0, 2]
    short_item_counts = [0, 0, 0, 0, 0, 1, 1, 0, 0, 0]
    assert_same_rows(
        Decontaminator().report(docs, benchmark),
        [
            (doc_id, any(counts), *counts)
            for (doc_id, _), *counts in zip(rows, item_counts, short_item_counts)
        ],
    )
    clean_df = Decontaminator().drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    expected = [
        row
        for row, *counts in zip(rows, item_counts, short_item_counts)
        if not any(counts)
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_short_items_of_every_length_require_full_match():
    items = [
        (n, " ".join(f"w{n}x{position}" for position in range(n % 7 + 1)))
        for n in range(42)
    ]
    rows, expected = [], []
    for n, item in items:
        length = len(item.split())
        rows += [
            (n, item),
            (100 + n, f"{generate_text(n, 5)} {item.upper()}! {generate_text(-n, 5)}"),
        ]
        rows += [(200 + n, replace_words(item, length // 2)), (300 + n, f"{item}s")]
        expected += [(n, n, length, 0, length - 1), (100 + n, n, length, 5, length + 4)]
    overlaps_df = Decontaminator(block_words=130).overlaps(
        documents(rows), documents(items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(overlaps_df, expected)


def test_short_items_can_be_counted_without_flagging_contamination():
    docs = documents([(1, f"{generate_text(1)} yes"), (2, f"yes {generate_text(2)}")])
    benchmark = documents([(1, "Yes."), (2, generate_text(2, 20))], BENCHMARK_SCHEMA)
    decontaminator = Decontaminator(short_items_contaminate=False)
    assert_same_rows(
        decontaminator.report(docs, benchmark), [(1, False, 0, 1), (2, True, 1, 1)]
    )
    assert_same_rows(
        decontaminator.drop_contaminated(docs, benchmark).select("doc_id"), [(1,)]
    )


def test_handles_empty_tables():
    rows = [(1, generate_text(1))]
    report = Decontaminator().report(documents(rows), documents([], BENCHMARK_SCHEMA))
    assert_same_rows(report, [(1, False, 0, 0)])
    assert (
        Decontaminator()
        .report(documents([]), documents(rows, BENCHMARK_SCHEMA))
        .isEmpty()
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        Decontaminator(masks=["11111"])


@pytest.mark.parametrize(("window", "substitutions"), [(35, 3), (13, 14)])
def test_rejects_invalid_window_settings(window, substitutions):
    with pytest.raises(ValueError, match="at most 34 words"):
        Decontaminator(window=window, substitutions=substitutions)


def test_max_size_window_is_fully_verified():
    words = generate_text("wide", 40).split()
    docs = documents([(1, " ".join(words[:34])), (2, " ".join(words[:30]))])
    overlaps_df = Decontaminator(window=34).overlaps(
        docs, documents([(9, " ".join(words))], BENCHMARK_SCHEMA)
    )
    assert_same_rows(overlaps_df.select("doc_id", "item_id", "matches"), [(1, 9, 34)])
