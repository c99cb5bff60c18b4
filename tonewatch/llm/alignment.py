"""Edit-distance comparison and clustering of shingle sequences."""

from collections.abc import Sequence

import numpy as np

from tonewatch.llm.order_minhash import label_occurrences

_STRIP = 128
_MIN_BAND_WIDTH = 256
_OVERLAP_COLUMNS = 4096


def max_allowed_edits(length: np.ndarray | int, threshold: float) -> np.ndarray:
    """Return the largest edit count with similarity >= ``threshold``, given the longer length."""
    return np.floor(length * (1 - threshold) + 1e-9).astype(np.int64)


def banded_edit_distance(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Return the edit distance if it is at most ``band``, otherwise a value above ``band``.

    Only diagonals reachable within that cost are computed. Vertical deltas are stored in two bit
    vectors (Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic
    programming", 1999), over a row window that slides down with each strip of columns.
    """
    columns, rows = sorted((left, right), key=len)
    length_diff = len(rows) - len(columns)
    if length_diff > band or not len(columns):
        return length_diff
    slack = (band - length_diff) // 2
    top = bottom = top_distance = v_pos = v_neg = 0
    for start in range(0, len(columns), _STRIP):
        strip = columns[start : start + _STRIP]
        n_dropped = max(0, start - slack) - top
        n_added = min(len(rows), start + len(strip) + length_diff + slack) - bottom
        v_pos |= _low_bits_mask(n_added) << (bottom - top)
        top_distance += (v_pos & _low_bits_mask(n_dropped)).bit_count() - (
            v_neg & _low_bits_mask(n_dropped)
        ).bit_count()
        v_pos = v_pos >> n_dropped
        v_neg = v_neg >> n_dropped
        top, bottom = top + n_dropped, bottom + n_added
        window_mask = _low_bits_mask(bottom - top)
        for bits in np.packbits(
            strip[:, None] == rows[top:bottom], axis=1, bitorder="little"
        ):
            match_mask = int.from_bytes(bits.tobytes(), "little")
            d_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
            h_pos = (v_neg | ~(d_zero | v_pos)) << 1 | 1
            h_neg = (d_zero & v_pos) << 1
            v_pos = (h_neg | ~(d_zero | h_pos)) & window_mask
            v_neg = d_zero & h_pos & window_mask
        top_distance += len(strip)
    return top_distance + v_pos.bit_count() - v_neg.bit_count()


def merge_similar_clusters(
    sequences: Sequence[np.ndarray],
    threshold: float,
    classes: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    """Merge the clusters labelled by ``classes`` when a candidate pair in ``wanted`` is similar.

    Shingle overlap gives an upper bound on similarity, so few pairs need alignment. Pairs pruned
    by the bound or already in the same cluster are skipped.
    """
    lengths = np.array([len(sequence) for sequence in sequences])
    max_len = np.maximum.outer(lengths, lengths)
    min_edits = max_len - _overlaps(sequences)
    max_edits = max_allowed_edits(max_len, threshold)
    left_indices, right_indices = np.nonzero(
        np.triu(wanted & (min_edits <= max_edits), 1)
    )
    closest_first = np.argsort(min_edits[left_indices, right_indices], kind="stable")
    classes = classes.copy()
    for pair in zip(
        left_indices[closest_first].tolist(), right_indices[closest_first].tolist()
    ):
        left, right = pair
        if classes[left] != classes[right] and _is_within_edit_distance(
            sequences[left],
            sequences[right],
            int(min_edits[pair]),
            int(max_edits[pair]),
        ):
            classes[classes == classes[right]] = classes[left]
    return classes


def _is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, min_edits: int, max_edits: int
) -> bool:
    """Check the distance with a widening band, so long texts with few edits are cheap to verify."""
    band = min(max_edits, max(_MIN_BAND_WIDTH, 2 * min_edits))
    while banded_edit_distance(left, right, band) > max_edits:
        if band == max_edits:
            return False
        band = min(max_edits, 4 * band)
    return True


def _overlaps(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Count the occurrence-labelled shingles shared by each pair of sequences."""
    seq_ids = np.repeat(
        np.arange(len(sequences)), [len(sequence) for sequence in sequences]
    )
    labelled = np.concatenate([label_occurrences(sequence) for sequence in sequences])
    _, shingle_ids, doc_freq = np.unique(
        labelled, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    seq_ids = seq_ids[is_shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    width = int(columns.max(initial=-1)) + 1
    overlaps = np.zeros((len(sequences), len(sequences)), np.int64)
    for start in range(0, width, _OVERLAP_COLUMNS):
        in_chunk = columns // _OVERLAP_COLUMNS == start // _OVERLAP_COLUMNS
        incidence = np.zeros(
            (len(sequences), min(_OVERLAP_COLUMNS, width - start)), np.float32
        )
        incidence[seq_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _low_bits_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1
