"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.batches import (
    Batches,
    Ragged,
    map_batches,
    slice_by_size,
    concat_ranges,
)
from tonewatch.llm.rows import coalesce_empty
from tonewatch.llm.tokenizing import Vocabulary

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"
_LOOKAHEAD_BYTES = 1 << 24
_SEQUENCES_PER_TASK = 1 << 36


class BestFitPacker:
    """Best-fit packer with at most ``limit`` open bins; closes the fullest when it needs another.

    Bit ``n`` of a bitmask is set when some open bin has exactly ``n`` free slots, so finding either
    the tightest fit or the fullest bin is a search for the lowest set bit (Csirik and Johnson,
    "Bounded space on-line bin packing: best is better than first", 2001).
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity = capacity
        self.limit = limit
        self.started = 0
        self.open = 0
        self._free_bits = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if fit_mask := self._free_bits >> length:
            free_slots = length + _lowest_set_bit_index(fit_mask)
            bin_id = self._take(free_slots)
        else:
            if self.open == self.limit and length < self.capacity:
                self._take(_lowest_set_bit_index(self._free_bits))
            bin_id, free_slots = self.started, self.capacity
            self.started += 1
        if free_slots > length:
            self._bins_by_free[free_slots - length].append(bin_id)
            self._free_bits |= 1 << (free_slots - length)
            self.open += 1
        return bin_id, self.capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bins = self._bins_by_free[free_slots]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_slots
        self.open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, open_bins: int = 4096
) -> DataFrame:
    """Tokenize (doc_id, text) rows and pack them into sequences of at most ``capacity`` tokens.

    Return (doc_id, piece, start, length, sequence_id, offset, ids) for each piece. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder and the others each fill
    a sequence. ``start`` is a piece's position in its document, ``offset`` is its position in its
    sequence, and ``ids`` holds token ids as little-endian unsigned 32-bit integers.

    Each partition is packed independently, so there is no shuffle. Within each 16 MB of text,
    pieces are packed longest first, which wastes far less space than input order. Rows are sorted
    within the partition, so task retries are deterministic.

    Null or empty text yields a single end-of-text token. Duplicate rows and rows with a null id
    are packed like any other. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")

    def pack_partition(batches: Batches) -> Batches:
        packer = BestFitPacker(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in batches:
            for chunk in slice_by_size(batch["text"], _LOOKAHEAD_BYTES):
                token_ids = vocabulary.encode(batch["text"][chunk])
                yield _place_pieces(
                    batch["doc_id"][chunk], token_ids, packer, base_sequence_id
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into sequences, recording their document boundaries.

    Return (sequence_id, length, ids, doc_ids, offsets) for each sequence.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _place_pieces(
    doc_ids: pa.Array, token_ids: Ragged, packer: BestFitPacker, base_sequence_id: int
) -> pa.RecordBatch:
    piece_counts = -(-token_ids.lengths // packer.capacity)
    doc_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_ids.lengths[doc_idx]
        - (piece_counts[doc_idx] - 1 - piece_idx) * packer.capacity
    )
    lengths = np.minimum(ends, packer.capacity)
    longest_first = np.argsort(-lengths, kind="stable")
    placements = np.empty((len(lengths), 2), np.int64)
    placements[longest_first] = [
        packer.place(size) for size in lengths[longest_first].tolist()
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "sequence_id": placements[:, 0] + base_sequence_id,
            "offset": placements[:, 1].copy(),
            "ids": Ragged.of_lengths(token_ids.values, lengths).to_arrow(),
        }
    )


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
