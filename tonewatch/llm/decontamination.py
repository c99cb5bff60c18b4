"""Detect benchmark passages in training documents using spaced seeds, entirely in Spark SQL.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it
tolerates substitutions there (Ma, Tromp and Li, "PatternHunter", 2002). Each hit is then verified
by comparing the surrounding words.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.rows import coalesce_empty, row_key, text_digest, unique_column_name
from tonewatch.sources.scratch import materialize

# A word is a run of letters and digits, or one character of a script written without spaces.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_WORD_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
_PASSAGES_PER_BLOCK = 100
# Word matches around a hit are stored as a bitmask in one long, excluding the sign bit.
_MAX_WORDS_COMPARED = 63


@dataclass(frozen=True)
class Decontaminator:
    """Detects overlaps of ``window`` consecutive words with at most ``substitutions`` mismatches.

    Case and punctuation are ignored. A benchmark item too short for that must appear in full.
    Items under ``least_item_words`` words use exact matching instead of seeds and are counted
    separately, since they may match by chance. Disable ``short_items_contaminate`` to count these
    items without flagging the document.

    The masks are validated as lossless: at least one still matches wherever the substitutions
    occur. The benchmark is broadcast in blocks of at most ``block_words`` words to avoid shuffling
    document words; each additional block costs one more scan. Short items, if any, are broadcast
    in separate blocks.
    """

    masks: Sequence[str] = ("101111", "111011", "1100001011")
    window: int = 13
    substitutions: int = 3
    least_item_words: int = 8
    block_words: int = 1_000_000
    short_items_contaminate: bool = True

    def __post_init__(self) -> None:
        max_window = (_MAX_WORDS_COMPARED + self._shortest_mask) // 2
        if not 0 <= self.substitutions < self.window <= max_window:
            raise ValueError(
                f"window must exceed substitutions and be at most {max_window} words"
            )
        placements = [
            {start + offset for offset in _set_bit_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {replaced}")
        if self.least_item_words < self._shortest_mask:
            raise ValueError(
                "least_item_words must not be below the length of the shortest mask"
            )
        if self.block_words < 10 * self.window:
            raise ValueError("block_words must be at least ten windows")

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return (doc_id, item_id, matches, first_word, last_word) for each overlapping pair.

        The inputs are (doc_id, text) and (item_id, text). ``matches`` counts the matching words in
        the best window. The zero-based word positions span the verified seeds in the document.
        Duplicate rows in either input produce a single output row.
        """
        return self._overlaps(docs, benchmark).drop("key", "short")

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return (doc_id, contaminated, n_items, n_short_items) per row; the counts are disjoint.

        Texts are never truncated, and null or empty text in either input matches nothing.
        Duplicate rows and rows with a null id are each evaluated on their own text; items with a
        null id count as one. Other columns are ignored. An empty benchmark flags no rows.
        """
        grouped_overlaps = self._overlaps(docs, benchmark).groupBy("key")
        counts = grouped_overlaps.agg(
            F.bool_or(self._is_leak()).alias("contaminated"),
            F.count_if(~F.col("short")).alias("n_items"),
            F.count_if("short").alias("n_short_items"),
        )
        joined = docs.select("doc_id", _document_key()).join(
            materialize(counts, "leaks"), "key", "left"
        )
        return joined.drop("key").fillna(
            {"contaminated": False, "n_items": 0, "n_short_items": 0}
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows that ``report`` flags as contaminated, preserving all columns."""
        key_col = unique_column_name(docs, "leak")
        leaks = self._overlaps(docs, benchmark).filter(self._is_leak())
        leaks = leaks.select(F.col("key").alias(key_col)).distinct()
        return docs.join(
            materialize(leaks, "leaks"), _document_key() == F.col(key_col), "left_anti"
        )

    @property
    def _shortest_mask(self) -> int:
        return min(map(len, self.masks))

    def _is_leak(self) -> Column:
        return ~F.col("short") | F.lit(self.short_items_contaminate)

    def _overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        seeds = self._seeds(docs.select("doc_id", _document_key(), _words()))
        hits = (
            self._hits(seeds, block)
            for block in self._blocks(self._passages(benchmark))
        )
        scored = self._scored(reduce(DataFrame.union, hits))
        return _filter_confirmed_matches(
            reduce(DataFrame.unionByName, self._short_hits(docs, benchmark), scored)
        )

    def _short_hits(self, docs: DataFrame, benchmark: DataFrame) -> list[DataFrame]:
        """Return exact matches of the items too short to seed, as one DataFrame per block."""
        words = _tokenize_words().alias("words")
        items = benchmark.select("item_id", words)
        items = items.filter(
            F.size("words").between(1, self.least_item_words - 1)
        ).distinct()
        items = materialize(
            items.withColumn("passage", F.monotonically_increasing_id()), "short"
        )
        lengths = [
            length for (length,) in items.select(F.size("words")).distinct().collect()
        ]
        if not lengths:
            return []
        texts = docs.select("doc_id", _document_key(), words).withColumn(
            "needed", F.explode(F.lit(lengths))
        )
        last = F.size("words") - F.col("needed")
        exploded = texts.withColumn(
            "at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
        )
        phrases = exploded.select(
            *("doc_id", "key", "needed", "at"),
            (F.col("at") + F.col("needed") - 1).alias("until"),
            F.col("needed").alias("matches"),
            F.lit(True).alias("short"),
            F.array_join(F.slice("words", F.col("at") + 1, "needed"), " ").alias(
                "phrase"
            ),
        )
        phrase = F.array_join("words", " ").alias("phrase")
        blocks = (block.select("item_id", phrase) for block in self._blocks(items))
        return [
            phrases.join(F.broadcast(block), "phrase").drop("phrase")
            for block in blocks
        ]

    def _passages(self, benchmark: DataFrame) -> DataFrame:
        """Split items into (item_id, needed, words, passage) chunks that overlap by one window."""
        items = benchmark.select("item_id", _words()).distinct()
        items = items.filter(F.size("words") >= self.least_item_words)
        step = max(1, self.block_words // _PASSAGES_PER_BLOCK)
        start = F.explode(F.sequence(F.lit(1), F.size("words"), F.lit(step)))
        passages = items.withColumn("start", start).select(
            "item_id",
            F.least(F.size("words"), F.lit(self.window - self.substitutions)).alias(
                "needed"
            ),
            F.slice("words", "start", step + self.window).alias("words"),
            F.monotonically_increasing_id().alias("passage"),
        )
        return materialize(passages, "passages")

    def _blocks(self, passages: DataFrame) -> list[DataFrame]:
        """Hash-partition passages, increasing the block count until all fit in ``block_words``."""
        n_blocks = 1
        while True:
            block_id = F.pmod(F.xxhash64("passage"), F.lit(n_blocks))
            sizes = passages.groupBy(block_id).agg(F.sum(F.size("words")).alias("size"))
            max_size = sizes.agg(F.max("size")).first()[0] or 0
            if max_size <= self.block_words:
                return [passages.filter(block_id == i) for i in range(n_blocks)]
            n_blocks = math.ceil(n_blocks * max_size / self.block_words)

    def _seeds(self, texts: DataFrame) -> DataFrame:
        """Generate a seed for each position ``at`` in ``words`` and each mask that fits there."""
        last = F.size("words") - self._shortest_mask
        exploded = texts.withColumn(
            "at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
        )

        def hash_seed(mask: str) -> Column:
            seed_words = (
                F.get("words", F.col("at") + offset)
                for offset in _set_bit_offsets(mask)
            )
            in_bounds = F.col("at") + len(mask) <= F.size("words")
            return F.when(in_bounds, F.xxhash64(F.lit(int(mask, 2)), *seed_words))

        seeds = F.array(*map(hash_seed, self.masks))
        return exploded.select("*", F.posexplode(seeds).alias("mask", "seed"))

    def _hits(self, seeds: DataFrame, block: DataFrame) -> DataFrame:
        """Join on seed and record the word matches around each hit in the ``agreement`` bitmask."""
        context_offsets = range(self._shortest_mask - self.window, self.window)
        context_words = [
            F.get("words", F.col("at") + offset) for offset in context_offsets
        ]
        passage_words = [
            F.get("quoted", F.col("to") + offset) for offset in context_offsets
        ]
        # Deduplicate seeds with identical context within a passage; one position is enough.
        targets = self._seeds(block).groupBy("seed", "passage", F.array(*context_words))
        targets = targets.agg(F.min("at").alias("to")).select("seed", "passage", "to")
        hits = seeds.join(F.broadcast(targets), "seed")
        hits = hits.join(
            F.broadcast(block.withColumnRenamed("words", "quoted")), "passage"
        )
        match_bits = (
            F.when(doc_word == passage_word, F.lit(1 << bit).cast("long")).otherwise(0)
            for bit, (doc_word, passage_word) in enumerate(
                zip(context_words, passage_words)
            )
        )
        seed_end = F.col("at") + F.get(
            F.lit([len(mask) - 1 for mask in self.masks]), "mask"
        )
        return hits.select(
            *("doc_id", "key", "item_id", "needed", "at"),
            seed_end.alias("until"),
            reduce(add, match_bits).alias("agreement"),
        )

    def _scored(self, hits: DataFrame) -> DataFrame:
        match_counts = (
            F.bit_count(
                F.shiftright("agreement", start).bitwiseAND((1 << self.window) - 1)
            )
            for start in range(self.window - self._shortest_mask + 1)
        )
        scores = {"matches": F.greatest(F.lit(0), *match_counts), "short": F.lit(False)}
        return hits.withColumns(scores).drop("agreement")


def _filter_confirmed_matches(scored: DataFrame) -> DataFrame:
    is_confirmed = F.col("matches") >= F.col("needed")
    pairs = scored.groupBy("doc_id", "key", "item_id").agg(
        F.max(F.when(is_confirmed, F.col("matches"))).alias("matches"),
        F.min(F.when(is_confirmed, F.col("at"))).alias("first_word"),
        F.max(F.when(is_confirmed, F.col("until"))).alias("last_word"),
        F.bool_and(F.when(is_confirmed, F.col("short"))).alias("short"),
    )
    return pairs.filter("matches IS NOT NULL")


def _set_bit_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _document_key() -> Column:
    return row_key(F.col("doc_id"), text_digest("text")).alias("key")


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        F.lower(coalesce_empty("text")), F.lit(_WORD_PATTERN), 0
    )


def _words() -> Column:
    return F.transform(_tokenize_words(), lambda word: F.hash(word)).alias("words")
