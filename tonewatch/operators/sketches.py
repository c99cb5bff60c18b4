"""Approximate aggregations and membership tests over posts using compact sketches."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.time import parse_created_at, seconds_between, to_utc_date
from tonewatch.operators.entities import valid_mentions
from tonewatch.schemas import POST_KEY
from tonewatch.sources.store import Table


def build_author_sketches(posts: DataFrame, precision: int = 15) -> DataFrame:
    """Build a HyperLogLog author sketch per source and day (default standard error under 0.6%)."""
    return (
        posts.filter(F.col("author") != "")
        .groupBy("source", to_utc_date("ingest_ts").alias("ingest_date"))
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg("author", precision).alias("sketch"),
        )
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per source from sketches, daily and overall (null date)."""
    grouped = sketches.groupingSets(
        [["source", "ingest_date"], ["source"]], "source", "ingest_date"
    )
    return grouped.agg(
        F.sum("posts").alias("posts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
    )


def collection_delays(
    posts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of creation-to-ingestion latency per source."""
    delay = seconds_between(parse_created_at(F.col("created_at")), "ingest_ts")
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        posts.select("source", delay.alias("delay"))
        .groupBy("source")
        .agg(
            F.count("delay").alias("posts"),
            F.percentile_approx("delay", fractions, math.ceil(1 / rank_error)).alias(
                "delays"
            ),
        )
    )
    return summaries.select(
        "*", F.posexplode("delays").alias("index", "delay_seconds")
    ).select(
        "source",
        F.get(F.lit(list(percentiles)), "index").alias("percentile"),
        "posts",
        "delay_seconds",
    )


def frequent_entities(posts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find entities with roughly ``min_share`` or more of mentions using a frequent-items sketch.

    The sketch is sized to keep the count error below 10% of the threshold. Filtering at 90% of
    the threshold therefore includes every entity that meets it and none below 80% of it.
    """
    top_k = math.ceil(1.25 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    mentions = posts.select(F.explode(valid_mentions()).alias("mention"))
    summary = mentions.agg(
        F.expr(f"approx_top_k(to_json(mention), {top_k}, {max_items_tracked})").alias(
            "top"
        ),
        F.count("*").alias("total_mentions"),
    )
    entity = F.from_json("item", "text string, label string")
    return (
        summary.select(F.inline("top"), "total_mentions")
        .filter(F.col("count") >= 0.9 * min_share * F.col("total_mentions"))
        .select(
            entity["text"].alias("entity"),
            entity["label"].alias("label"),
            F.col("count").alias("mentions"),
            "total_mentions",
        )
    )


_BLOOM_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


@dataclass(frozen=True)
class SeenFilter:
    """A blocked Bloom filter of post keys, stored as a table with one row per 256-bit block.

    Each key maps to a single block, so building the filter is an aggregation and testing
    membership is a join. The filter never has to fit on one machine.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, posts: DataFrame, bits_per_key: int = 16) -> "SeenFilter":
        """Build a filter from posts. The false positive rate is under 0.2% at 16 bits per key."""
        (key_count,) = posts.agg(F.approx_count_distinct(_key_hash())).first()
        block_count = 1 + key_count * bits_per_key // (64 * len(_BLOOM_WORD_COLUMNS))
        blocks = posts.groupBy(_bloom_block_index(block_count)).agg(
            *(F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items())
        )
        return cls(blocks, block_count)

    @classmethod
    def load(cls, table: Table) -> "SeenFilter":
        return cls(table.read(), table.notes()["block_count"])

    def save(self, table: Table) -> None:
        table.replace(self.blocks, notes={"block_count": self.block_count})

    def screen(self, posts: DataFrame) -> DataFrame:
        """Return each distinct key with a ``maybe_seen`` flag that has no false negatives."""
        keys = (
            posts.select("source", "id")
            .distinct()
            .select("*", _bloom_block_index(self.block_count))
        )
        mask_matches = (
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bloom_bit_masks().items()
        )
        maybe_seen = F.coalesce(reduce(and_, mask_matches), F.lit(False)).alias(
            "maybe_seen"
        )
        return keys.join(self.blocks, "block", "left").select(
            "source", "id", maybe_seen
        )


def _key_hash() -> Column:
    return F.xxhash64(*POST_KEY)


def _bloom_block_index(block_count: int) -> Column:
    return F.pmod(_key_hash(), block_count).alias("block")


def _bloom_bit_masks() -> dict[str, Column]:
    """Build a mask per block word, setting two bits chosen by 6-bit slices of a secondary hash."""
    secondary_hash = F.xxhash64(_key_hash())

    def build_bit_mask(slice_index: int) -> Column:
        position = (
            F.shiftright(secondary_hash, 6 * slice_index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        word: build_bit_mask(2 * i).bitwiseOR(build_bit_mask(2 * i + 1))
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
