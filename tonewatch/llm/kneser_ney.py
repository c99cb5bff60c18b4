"""Character n-gram models with interpolated Kneser-Ney smoothing, stored as sorted hash arrays.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
An n-gram is a row of code points: the context followed by the predicted character.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Unseen characters back off to a uniform distribution of this size, shared by all languages.
_ALPHABET_SIZE = 1 << 12
# Unicode has no letters beyond its first four planes.
_LETTER_CODEPOINT_LIMIT = 0x40000


@dataclass(frozen=True)
class Ngrams:
    """Dictionary-encoded n-grams of a batch of texts: distinct values and an index per position.

    Texts are lower-cased, and each run of anything but letters and accents collapses to one space.
    """

    distinct: np.ndarray
    occurrences: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[str], order: int) -> "Ngrams":
        joined_text = "".join(f" {text} " for text in texts)
        symbols = _build_symbol_table()[
            np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        ]
        is_non_space = symbols != _SPACE
        keep_mask = is_non_space | np.roll(is_non_space, 1)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
        lengths = np.add.reduceat(keep_mask, np.cumsum(sizes) - sizes, dtype=np.int64)
        if not lengths.any():
            return cls(np.empty((0, order), "<u4"), np.empty(0, np.int32), lengths)

        # Left-pad each text with spaces so that n-grams do not cross text boundaries.
        pad_indices = np.repeat(np.cumsum(lengths) - lengths, order - 1)
        windows = sliding_window_view(
            np.insert(symbols[keep_mask], pad_indices, _SPACE), order
        )
        is_valid = np.insert(np.ones(lengths.sum(), bool), pad_indices, False)[
            order - 1 :
        ]
        encoded = pa.array(_hash_ngrams(windows)[is_valid]).dictionary_encode()
        occurrences = encoded.indices.to_numpy()
        window_indices = np.empty(len(encoded.dictionary), np.int64)
        window_indices[occurrences] = np.flatnonzero(is_valid)
        return cls(windows[window_indices], occurrences, lengths)

    def counts(self) -> np.ndarray:
        return np.bincount(self.occurrences, minlength=len(self.distinct))

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` (one per distinct n-gram) over each text; 0 if it has no n-grams."""
        means = np.zeros(len(self.per_text))
        non_empty = self.per_text > 0
        starts = (np.cumsum(self.per_text) - self.per_text)[non_empty]
        means[non_empty] = (
            np.add.reduceat(values[self.occurrences], starts) / self.per_text[non_empty]
        )
        return means


@dataclass(frozen=True)
class _SortedMap:
    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights for each order, from 1 up."""

    levels: tuple[tuple[_SortedMap, _SortedMap], ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Fit a model from the counts of distinct highest-order n-grams.

        Lower orders use continuation counts (distinct preceding characters) instead of raw counts.
        With no counts, the model is uniform.
        """
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        levels = []
        while ngrams.size:
            keys, first_indices, inverse = np.unique(
                _hash_ngrams(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_indices]
            counts = np.bincount(inverse, counts)
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            n1 = np.sum(counts == 1) + 1
            n2 = np.sum(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            discounted_probs = ((counts - discount) / totals[context_ids]).astype(
                np.float32
            )
            backoff_weights = (discount * np.bincount(context_ids) / totals).astype(
                np.float32
            )
            levels.append(
                (
                    _SortedMap(keys, discounted_probs),
                    _SortedMap(contexts, backoff_weights),
                )
            )
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
        return cls(tuple(reversed(levels)))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for order, (discounted_probs, backoff_weights) in enumerate(
            self.levels, start=1
        ):
            probability *= backoff_weights.get(
                _hash_ngrams(ngrams[:, -order:-1]), default=1
            )
            probability += discounted_probs.get(
                _hash_ngrams(ngrams[:, -order:]), default=0
            )
        return -np.log2(probability)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return hashes


@cache
def _build_symbol_table() -> np.ndarray:
    symbols = np.full(sys.maxunicode + 1, _SPACE, "<u4")
    for character in map(chr, range(_LETTER_CODEPOINT_LIMIT)):
        if unicodedata.category(character)[0] in "LM":
            symbols[ord(character)] = ord(character.lower()[0])
    return symbols
