import math
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tonewatch.llm.packing import BestFitPacker, assemble_sequences, pack_documents


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    packer, free_space, used_space = BestFitPacker(20, max_open_bins), [], Counter()
    for length in lengths:
        best_fit = min((space for space in free_space if space >= length), default=20)
        if best_fit < 20:
            free_space.remove(best_fit)
        elif len(free_space) == max_open_bins and length < 20:
            free_space.remove(min(free_space))
        free_space += [best_fit - length] * (best_fit > length)
        bin_id, offset = packer.place(length)
        assert offset == 20 - best_fit == used_space[bin_id]
        assert packer.open == len(free_space) <= max_open_bins
        used_space[bin_id] += length


def test_pieces_cover_edge_case_documents_and_fill_sequences_without_gaps(
    vocabulary, plain_ids
):
    rows = [
        *make_edge_case_documents(),
        (7, " a" * 63),
        (8, " a" * 64),
        (9, " a" * 127),
    ]
    packed_df = pack_documents(documents(rows), vocabulary, capacity=64, open_bins=3)

    expected = []
    for doc_id, text in rows:
        ids = np.array(plain_ids(text), "<u4")
        ends = range(len(ids), 0, -64)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )
    pieces = packed_df.orderBy("offset").collect()
    assert_same_rows([(*piece[:4], piece.ids) for piece in pieces], expected)

    sequences = defaultdict(bytes)
    for piece in pieces:
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )


def test_packing_is_near_optimal_and_avoids_shuffle(vocabulary):
    rng = random.Random(0)
    docs_df = documents(
        (n, generate_text(n, int(rng.lognormvariate(4.5, 1)))) for n in range(600)
    )
    packed_df = pack_documents(docs_df.coalesce(1), vocabulary)
    sequence_count, token_count = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert sequence_count <= math.ceil(token_count / 2048) + 1
    assert "Exchange" not in get_physical_plan(packed_df)


def test_packing_equal_lengths_is_independent_of_row_order(vocabulary):
    rows = [(n, "same length") for n in range(30)]
    forward_df, reversed_df = (
        documents(ordered_rows).coalesce(1) for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(
        *(pack_documents(df, vocabulary, 16) for df in (forward_df, reversed_df))
    )


def test_empty_input_returns_no_pieces(vocabulary):
    assert pack_documents(documents([]), vocabulary).isEmpty()
