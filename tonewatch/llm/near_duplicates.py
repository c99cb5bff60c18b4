"""Near-duplicate clustering: Order MinHash finds candidates and banded alignment verifies them.

Two texts are similar if their sequences of five-word shingles have an edit similarity of at least
the threshold. A cluster is a connected component of the similarity graph.

Exact duplicates are merged first. Texts that share a sketch key form candidate groups. A group that
fits in one block is processed by a single task, which emits only the edges of a spanning forest.
Oversized groups come from a widely quoted passage or from one text with many variants, and are
pruned without losing connectivity:

1. Count shingle frequencies across the oversized groups. Texts that share a rare shingle form small
   groups of their own. Two texts that share none can be similar only if both consist mostly of
   common shingles, so all other texts are removed from the oversized group.
2. Compare the remaining texts with a pivot, the group's most typical member. Those connected to the
   pivot belong to one cluster and need no comparison with each other. They are marked ``settled``.
3. Compare the few unmatched texts with the whole group, block by block.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.text import quote_identifier
from tonewatch.llm.alignment import merge_similar_clusters
from tonewatch.llm.batches import Batches, map_batches, map_records, slice_by_size
from tonewatch.llm.components import find_component_roots
from tonewatch.llm.order_minhash import WORD_HASH_DTYPE, OrderMinHash, hash_words
from tonewatch.llm.rows import (
    coalesce_empty,
    row_key,
    text_digest,
    aggregate_for_skew_join,
    unique_column_name,
)
from tonewatch.llm.shingle_census import ShingleCensus
from tonewatch.sources.scratch import materialize

_SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Cluster and deduplicate documents by edit similarity.

    ``block_texts`` and ``block_shingles`` set the block size, and a shingle is rare if it occurs in
    at most ``rare_texts`` texts. These three settings bound the work per task without dropping
    any matches.
    """

    threshold: float = 0.8
    sketcher: OrderMinHash = field(default_factory=OrderMinHash)
    block_texts: int = 256
    block_shingles: int = 1 << 20
    rare_texts: int = 32

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, class_id) per (doc_id, text) row; class_id is the cluster's minimum id.

        Texts are compared in full, ignoring case and whitespace differences. Null text is treated
        as empty, and all texts with no words form one cluster. Texts under five words match only
        identical word sequences. Duplicate rows share a cluster. Rows with a null id are included,
        and a cluster with only null ids has a null class_id. Other columns are ignored.
        """
        doc_digests, texts = self._classify(docs)
        class_ids = texts.select("digest", "root").join(
            _select_cluster_representatives(texts), "root"
        )
        return doc_digests.join(class_ids, "digest").select("doc_id", "class_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each cluster, preserving all columns.

        Ties are broken by text digest and then by the other columns, so results are deterministic.
        """
        _, texts = self._classify(docs)
        key_col = unique_column_name(docs, "key")
        rank_col = unique_column_name(docs, "rank")
        representatives = _select_cluster_representatives(texts).select(
            row_key(F.col("class_id"), F.col("leader")).alias(key_col)
        )
        keyed = docs.withColumn(key_col, row_key(F.col("doc_id"), text_digest("text")))
        tiebreaker = F.struct(
            *(quote_identifier(name) for name in docs.columns if name != "text")
        )
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(F.to_json(tiebreaker))
        )
        ranked = keyed.join(
            representatives, keyed[key_col] == representatives[key_col], "left_semi"
        ).withColumn(rank_col, row_number)
        return ranked.filter(F.col(rank_col) == 1).drop(key_col, rank_col)

    def _classify(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return (doc_id, digest) per input row and (digest, doc_id, root) per distinct text."""
        docs = docs.select(
            F.col("doc_id").cast("long"),
            text_digest("text").alias("digest"),
            F.make_valid_utf8(coalesce_empty("text")).alias("text"),
        )
        sketches = materialize(self._sketched(docs), "sketches")
        texts = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.first("length").alias("length"),
            F.first("sketch").alias("sketch"),
        )
        texts = materialize(
            texts.withColumn("node", F.monotonically_increasing_id()), "texts"
        )
        groups = materialize(self._in_blocks(_group_by_sketch(texts)), "groups")
        words = materialize(
            _load_text_words(docs, texts.join(groups, "node", "left_semi")), "words"
        )
        roots = find_component_roots(self._links(groups, words))
        clustered = texts.join(roots, "node", "left").withColumn(
            "root", F.nvl("root", "node")
        )
        return sketches.select("doc_id", "digest"), clustered.select(
            "digest", "doc_id", "root"
        )

    def _sketched(self, docs: DataFrame) -> DataFrame:
        def compute_sketches(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in slice_by_size(batch["text"], _SLICE_BYTES):
                    shingles = list(
                        map(self.sketcher.shingles, hash_words(batch["text"][chunk]))
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "digest": batch["digest"][chunk],
                            "length": list(map(len, shingles)),
                            "sketch": list(map(self.sketcher.sketch, shingles)),
                        }
                    )

        schema = "doc_id long, digest binary, length long, sketch array<long>"
        return map_batches(docs, compute_sketches, schema)

    def _links(self, groups: DataFrame, words: DataFrame) -> DataFrame:
        """Return edges that connect all similar texts within each candidate group."""
        oversized = groups.filter("blocks > 1").drop("block", "blocks")
        unsettled_cols = ["group", "node", "length", F.lit(False).alias("settled")]
        members = groups.filter("blocks = 1").select(*unsettled_cols)
        if oversized.isEmpty():
            single_tile_members = members.withColumns(
                {"tile": F.lit(0), "side": F.lit(0)}
            )
            return _to_edges(self._compare(single_tile_members, words))

        oversized_group_words = words.join(oversized, "node", "left_semi")
        shingle_counts = ShingleCensus.take(
            oversized_group_words, self.sketcher, self.rare_texts
        )
        candidates = oversized.join(
            shingle_counts.rare_counts(), "node", "left"
        ).fillna(0, "rare")
        candidates = candidates.filter(
            F.col("rare") <= F.col("length") * (1 - self.threshold) + 1e-9
        )
        pivot_edges, candidates = self._settle(materialize(candidates, "crowds"), words)
        # Use negative ids to avoid colliding with sketch groups, which use non-negative node ids.
        rare_shingle_groups = shingle_counts.groups().withColumn(
            "group", -1 - F.col("group")
        )
        members = members.union(rare_shingle_groups.select(*unsettled_cols)).union(
            candidates
        )
        return _to_edges(self._compare(self._tiled(members), words)).union(pivot_edges)

    def _settle(
        self, candidates: DataFrame, words: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Compare each oversized group with its pivot, the most typical member.

        Return the edges found and the candidates, flagged ``settled`` if connected to the pivot.
        """
        pivot_order = F.struct(
            F.col("rare") / F.col("length"), -F.col("shared"), "node"
        )
        pivots = aggregate_for_skew_join(
            candidates, "group", F.min(pivot_order)["node"].alias("pivot")
        )
        members = self._in_blocks(candidates).join(pivots, "group")
        is_pivot = F.col("node") == F.col("pivot")
        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        tile = F.explode(F.when(is_pivot, all_blocks).otherwise(F.array("block")))
        tiles = members.select(
            "group", "node", tile.alias("tile"), is_pivot.alias("settled")
        )
        comparisons = materialize(
            self._compare(tiles.withColumn("side", F.lit(0)), words), "reached"
        )
        pivot_matches = (
            comparisons.filter("settled").select("group", "node", "settled").distinct()
        )
        flagged = candidates.join(pivot_matches, ["group", "node"], "left").fillna(
            False, "settled"
        )
        return _to_edges(comparisons), flagged.select(
            "group", "node", "length", "settled"
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Add each group's block count (``blocks``) and each member's hash-assigned ``block``."""
        block_counts = aggregate_for_skew_join(
            members, "group", self._blocks_for(F.lit(True)).alias("blocks")
        )
        with_counts = members.join(block_counts, "group")
        return with_counts.withColumn(
            "block", F.pmod(F.xxhash64("node"), F.col("blocks"))
        )

    def _blocks_for(self, condition: Column) -> Column:
        weight = F.greatest("length", F.lit(self.block_shingles // self.block_texts))
        return F.ceil(
            F.sum(F.when(condition, weight).otherwise(0)) / self.block_shingles
        )

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Replicate each member to its block's tiles (block pairs), skipping fully settled ones."""
        members = materialize(members, "members")
        is_settled = F.col("settled")
        block_counts = self._blocks_for(~is_settled).alias("open"), self._blocks_for(
            is_settled
        ).alias("closed")
        with_counts = members.join(
            aggregate_for_skew_join(members, "group", *block_counts).filter("open > 0"),
            "group",
        )
        open_blocks = F.col("open")
        total_blocks = F.col("open") + F.col("closed")
        block = F.when(
            is_settled, open_blocks + F.pmod(F.xxhash64("node"), F.col("closed"))
        )
        block = block.otherwise(F.pmod(F.xxhash64("node"), open_blocks))
        partner_blocks = F.sequence(
            F.lit(0), F.when(is_settled, open_blocks).otherwise(total_blocks) - 1
        )
        paired = with_counts.select(
            "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
        )
        tile = F.least("block", "partner") * total_blocks + F.greatest(
            "block", "partner"
        )
        side = F.signum(F.col("block") - F.col("partner")).cast("int")
        return paired.select(
            "group", tile.alias("tile"), side.alias("side"), "node", "settled"
        )

    def _compare(self, tiles: DataFrame, words: DataFrame) -> DataFrame:
        """Cluster the members of each tile and return (group, node, parent, settled).

        ``parent`` is the minimum node id in the member's cluster within the tile. Settled members
        start as one cluster, and any member merged into it becomes settled. On side 0 all pairs
        are compared; otherwise only pairs from opposite sides are.
        """

        def cluster_tiles(records: Iterator[tuple]) -> Iterator[tuple]:
            for (group, _), tile_records in groupby(records, itemgetter(0, 1)):
                _, _, nodes, sides, is_settled, word_buffers = zip(*tile_records)
                sides = np.array(sides)
                is_settled = np.array(is_settled)
                labels = merge_similar_clusters(
                    [
                        self.sketcher.shingles(np.frombuffer(buffer, WORD_HASH_DTYPE))
                        for buffer in word_buffers
                    ],
                    self.threshold,
                    classes=np.where(is_settled, -1, np.arange(len(nodes))),
                    wanted=sides[:, None] == -sides,
                )
                settled_labels = set(labels[is_settled].tolist())
                parents = {}
                for node, label in zip(nodes, labels.tolist()):
                    yield group, node, parents.setdefault(
                        label, node
                    ), label in settled_labels

        partitioned = tiles.join(words.select("node", "words"), "node").repartition(
            "group", "tile"
        )
        ordered = partitioned.sortWithinPartitions("group", "tile", "node")
        members = ordered.select("group", "tile", "node", "side", "settled", "words")
        return map_records(
            members,
            cluster_tiles,
            "group long, node long, parent long, settled boolean",
        )


def _group_by_sketch(texts: DataFrame) -> DataFrame:
    """Return (group, node, length, shared) for texts that share a sketch key.

    Buckets with the same minimum node id are merged into one group, since similar texts collide in
    most of their buckets. ``shared`` counts the buckets through which a text belongs to the group.
    """
    keys = texts.select(F.explode("sketch").alias("key"), "node", "length")
    buckets = aggregate_for_skew_join(
        keys, "key", F.min("node").alias("group"), F.count("*").alias("size")
    )
    collisions = keys.join(buckets.filter("size > 1"), "key").groupBy(
        "group", "node", "length"
    )
    return collisions.agg(F.count("*").alias("shared"))


def _load_text_words(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (node, length, words) for the given texts, reading each from its minimum-id row."""

    def hash_batch_words(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_size(batch["text"], _SLICE_BYTES):
                words = hash_words(batch["text"][chunk]).to_arrow()
                yield batch[chunk].drop_columns("text").append_column("words", words)

    join_key = row_key(F.col("doc_id"), F.col("digest")).alias("key")
    text_keys = texts.select(join_key, "node", "length")
    matched = (
        docs.select(join_key, "text")
        .join(text_keys, "key")
        .dropDuplicates(["key"])
        .drop("key")
    )
    return map_batches(
        matched, hash_batch_words, "node long, length long, words binary"
    )


def _to_edges(comparisons: DataFrame) -> DataFrame:
    return comparisons.filter("node != parent").select("node", "parent")


def _select_cluster_representatives(texts: DataFrame) -> DataFrame:
    """Return (root, class_id, leader) with each cluster's minimum id and that row's text digest."""
    min_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))
    class_id = min_row["doc_id"].alias("class_id")
    leader_digest = min_row["digest"].alias("leader")
    return aggregate_for_skew_join(texts, "root", class_id, leader_digest)
