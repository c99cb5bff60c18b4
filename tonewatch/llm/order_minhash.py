"""Word shingles and their Order MinHash sketches.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
2019.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tonewatch.llm.batches import Ragged

WORD_HASH_DTYPE = "<u4"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RANKS_AT_ONCE = 1 << 22


def hash_words(texts: pa.Array) -> Ragged:
    """Lowercase each text, split it on whitespace and return a 32-bit hash per word."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, encoded.dictionary.to_pylist()), WORD_HASH_DTYPE
    )
    return Ragged.of_lengths(
        hashes[encoded.indices.to_numpy()], words.value_lengths().to_numpy()
    )


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each with its occurrence index."""
    sorted_shingles = np.sort(shingles)
    if not (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        return shingles
    occurrence_idx = np.empty_like(shingles)
    ranks = np.arange(len(shingles)) - np.searchsorted(sorted_shingles, sorted_shingles)
    occurrence_idx[np.argsort(shingles, kind="stable")] = ranks
    return np.where(
        occurrence_idx > 0, _splitmix64_finalise(shingles + occurrence_idx), shingles
    )


@dataclass(frozen=True)
class OrderMinHash:
    """Locality-sensitive hashing for edit similarity.

    Each of ``sketches`` hash functions selects the ``picks`` lowest-ranked shingles, in text order.
    Two texts share a sketch key only if the selected shingles and their order match. With the
    defaults, two non-repetitive texts with an edit similarity of 0.8 share at least one key in
    99.9% of cases, and more similar texts almost always do.
    """

    shingle_words: int = 5
    picks: int = 3
    sketches: int = 20

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Hash each word n-gram. A text shorter than ``shingle_words`` yields a single shingle."""
        num_shingles = max(1, len(words) - self.shingle_words + 1)
        hashes = np.ones(num_shingles, np.uint64)
        for offset in range(min(self.shingle_words, len(words))):
            hashes *= _HASH_MULTIPLIER
            hashes += words[offset : offset + num_shingles]
        return _splitmix64_finalise(hashes)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per hash function, identifying it and its selected shingles in order."""
        labelled = label_occurrences(shingles)
        batch_size = max(1, _RANKS_AT_ONCE // len(shingles))
        multiplier_batches = (
            self._multipliers[start : start + batch_size]
            for start in range(0, self.sketches, batch_size)
        )
        min_indices = np.hstack(
            [self._least(batch[:, None] * labelled) for batch in multiplier_batches]
        )
        keys = self._multipliers
        for selected_shingles in shingles[np.sort(min_indices, axis=0)]:
            keys = keys * _HASH_MULTIPLIER + selected_shingles
        return keys.view(np.int64)

    def _least(self, ranks: np.ndarray) -> np.ndarray:
        """Return the indices of the smallest ranks in each row, as one column per input row."""
        min_indices = np.empty((min(self.picks, ranks.shape[1]), len(ranks)), np.int64)
        for indices in min_indices:
            ranks.argmin(axis=1, out=indices)
            ranks[np.arange(len(ranks)), indices] = np.iinfo(np.uint64).max
        return min_indices

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return _splitmix64_finalise(
            np.arange(1, self.sketches + 1, dtype=np.uint64)
        ) | np.uint64(1)


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
