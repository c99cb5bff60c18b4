"""Classify shingles as rare or common by document frequency.

Shingles are shuffled as packed arrays, one per batch and shard, instead of one row each.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.batches import Batches, Ragged, map_batches, slice_by_size
from tonewatch.llm.order_minhash import WORD_HASH_DTYPE, OrderMinHash, label_occurrences
from tonewatch.sources.scratch import materialize

_SLICE_BYTES = 1 << 22
_SHINGLES_PER_SHARD = 1 << 18
_ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("node", "<i8")])
# Replaces the node ids of a shingle that is already known to be common.
_COMMON_SHINGLE_SENTINEL = -1


@dataclass(frozen=True)
class ShingleCensus:
    """Rare shingle counts per text.

    ``tallies`` has columns (group, node, rare). It counts each text's rare shingles by ``group``,
    the minimum node id among the texts that contain the shingle.
    """

    tallies: DataFrame
    lengths: DataFrame

    @classmethod
    def take(
        cls, words: DataFrame, sketcher: OrderMinHash, max_doc_freq: int
    ) -> "ShingleCensus":
        """Count the rare shingles in (node, length, words) rows.

        A shingle is rare if it occurs in at most ``max_doc_freq`` texts.
        """
        num_shards = (
            words.agg(F.sum("length")).first()[0] or 0
        ) // _SHINGLES_PER_SHARD + 1

        def shard_shingles(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in slice_by_size(batch["words"], _SLICE_BYTES):
                    entries = _collapse_common_shingles(
                        _build_shingle_entries(batch[chunk], sketcher), max_doc_freq
                    )
                    shard_ids = (entries["shingle"] % num_shards).astype(np.int64)
                    unique_shards, sizes = np.unique(shard_ids, return_counts=True)
                    packed = Ragged.of_lengths(
                        entries[np.argsort(shard_ids)], sizes
                    ).to_arrow()
                    yield pa.record_batch({"shard": unique_shards, "entries": packed})

        def count_rare_shingles(shard: pa.Table) -> pa.Table:
            entries = Ragged.from_arrow(
                shard["entries"].combine_chunks(), _ENTRY_DTYPE
            ).values
            entries = _collapse_common_shingles(entries, max_doc_freq)
            entries = entries[entries["node"] != _COMMON_SHINGLE_SENTINEL]
            min_nodes = entries["node"][
                np.searchsorted(entries["shingle"], entries["shingle"])
            ]
            members = pa.table({"group": min_nodes, "node": entries["node"].copy()})
            grouped = members.group_by(["group", "node"], use_threads=False)
            return grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "rare"}
            )

        sharded = map_batches(words, shard_shingles, "shard long, entries binary")
        counts = sharded.groupBy("shard").applyInArrow(
            count_rare_shingles, "group long, node long, rare long"
        )
        return cls(materialize(counts, "census"), words.select("node", "length"))

    def rare_counts(self) -> DataFrame:
        """Return (node, rare) for texts with at least one rare shingle."""
        return self.tallies.groupBy("node").agg(F.sum("rare").alias("rare"))

    def groups(self) -> DataFrame:
        """Return (group, node, length), grouping texts that share a rare shingle."""
        edges = self.tallies.filter("group != node")
        members = edges.select(
            "group", F.explode(F.array("group", "node")).alias("node")
        )
        return members.distinct().join(self.lengths, "node")


def _build_shingle_entries(batch: pa.RecordBatch, sketcher: OrderMinHash) -> np.ndarray:
    word_hashes = Ragged.from_arrow(batch["words"], WORD_HASH_DTYPE)
    shingles = [label_occurrences(sketcher.shingles(hashes)) for hashes in word_hashes]
    lengths = list(map(len, shingles))
    entries = np.empty(sum(lengths), _ENTRY_DTYPE)
    entries["shingle"] = np.concatenate(shingles)
    entries["node"] = np.repeat(batch["node"].to_numpy(), lengths)
    return entries


def _collapse_common_shingles(entries: np.ndarray, max_doc_freq: int) -> np.ndarray:
    """Sort entries by shingle and node, collapsing each common shingle to one sentinel entry."""
    entries = entries[np.lexsort((entries["node"], entries["shingle"]))]
    _, first_indices, doc_freqs = np.unique(
        entries["shingle"], return_index=True, return_counts=True
    )
    is_common = (doc_freqs > max_doc_freq) | (
        entries["node"][first_indices] == _COMMON_SHINGLE_SENTINEL
    )
    entries["node"][first_indices[is_common]] = _COMMON_SHINGLE_SENTINEL
    keep_mask = np.repeat(~is_common, doc_freqs)
    keep_mask[first_indices] = True
    return entries[keep_mask]
